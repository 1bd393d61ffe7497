"""Scalar column functions: pure ``Column -> Column`` expressions, all JVM-side."""

from lodgestar.functions.dates import (date_parts, iso_week, month_start, parse_date,
                                       season, valid_date_text)
from lodgestar.functions.flags import occupancy_flag
from lodgestar.functions.money import is_plain_money, money_form, parse_money, strip_money
from lodgestar.functions.text import EDGE_WHITESPACE, normalize_name, strip_edges, word_set

__all__ = [
    "EDGE_WHITESPACE", "date_parts", "is_plain_money",
    "iso_week", "money_form", "month_start", "normalize_name", "occupancy_flag",
    "parse_date", "parse_money", "season", "strip_edges", "strip_money", "valid_date_text",
    "word_set",
]
