"""Reusable DataFrame operators: relational helpers, key assignment, sizing and skew."""

from lodgestar.operators.keys import gapless_keys, sorted_keys
from lodgestar.operators.relational import (attach_scalars, dedup_keep_first, distinct_rows, drop_columns,
                                            filter_mismatch, first_non_null, left_join_suffix,
                                            missing_keys, normalize_headers, null_safe_join,
                                            project_columns, rename_columns, row_count)
from lodgestar.operators.sizing import broadcast_if_small

__all__ = [
    "attach_scalars", "broadcast_if_small", "dedup_keep_first", "distinct_rows", "drop_columns",
    "filter_mismatch", "first_non_null", "gapless_keys", "left_join_suffix", "missing_keys",
    "normalize_headers", "null_safe_join", "project_columns", "rename_columns", "row_count",
    "sorted_keys",
]
