"""Relational building blocks with the null and order rules the warehouse needs.

Three null rules coexist and each operator states its own:

* joins and de-duplication treat null keys as equal (``eqNullSafe``);
* :func:`first_non_null` drops null keys;
* :func:`missing_keys` and :func:`filter_mismatch` treat null as never matching.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project_columns(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Select, reorder or copy columns."""
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by mapping; names absent from the frame are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop helper columns; an absent name is an error (Spark would ignore it)."""
    cols = list(columns)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"cannot drop absent columns {missing}; frame has {df.columns}")
    return df.drop(*cols)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lower-case every column name."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def filter_mismatch(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows where any column pair differs; a null on either side counts as different."""
    cond = F.lit(False)
    for a, b in pairs:
        cond = cond | F.coalesce(F.col(a) != F.col(b), F.lit(True))
    return df.where(cond)


def null_safe_join(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                   right_keys: Sequence[str] | None = None, how: str = "left") -> DataFrame:
    """Equi-join on the given keys where null keys match each other.

    ``<=>`` still plans as a hash or sort-merge join on (coalesce, is-null) pairs.
    """
    right_keys = list(right_keys or left_keys)
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        term = left[lk].eqNullSafe(right[rk])
        cond = term if cond is None else cond & term
    return left.join(right, cond, how)


def left_join_suffix(left: DataFrame, right: DataFrame, key: str, suffix: str = "_det",
                     right_key: str | None = None) -> DataFrame:
    """Left join where right-hand columns that clash with left names get ``suffix``.

    Clashes are found case-insensitively, as Spark resolves names that way. Values
    are not coalesced: the left column keeps its value even when null. The right
    key column is dropped after the join.
    """
    right_key = right_key or key
    left_names = {c.lower() for c in left.columns}
    renamed = {c: f"{c}{suffix}" for c in right.columns
               if c != right_key and c.lower() in left_names}
    tmp_key = f"__rk_{right_key}"
    r = rename_columns(right, renamed).withColumnRenamed(right_key, tmp_key)
    joined = left.join(r, left[key].eqNullSafe(r[tmp_key]), "left")
    return joined.drop(tmp_key)


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the first whole row per key in the given order; null keys form one group.

    ``row_number() = 1`` lets Catalyst insert a partial WindowGroupLimit before the
    shuffle, so a key holding a large share of the rows is cut to one row per
    input partition map-side and the hot group never reaches one task whole.
    The order columns must break all ties.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    rn = "__first_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def first_non_null(df: DataFrame, key: str, columns: Sequence[str], order: str) -> DataFrame:
    """First non-null value of each column per key in ``order``; rows with a null key are dropped.

    Values may come from different rows. Aggregated with partial (map-side) combine.
    """
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in columns]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def missing_keys(source: DataFrame, target: DataFrame, keys: Sequence[str],
                 target_keys: Sequence[str] | None = None) -> DataFrame:
    """Distinct source key tuples absent from the target; a tuple with a null is always missing."""
    target_keys = list(target_keys or keys)
    t = target.select(*[F.col(tk).alias(k) for tk, k in zip(target_keys, keys)]).distinct()
    return source.select(*keys).distinct().join(t, list(keys), "left_anti")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows; nulls are equal."""
    return df.distinct()


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One-row frame with the row count."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def sort_rows(df: DataFrame, columns: Sequence[str], position: str | None = None) -> DataFrame:
    """Ascending sort with nulls last (Spark's default puts nulls first).

    With ``position`` set, adds the 1-based position in that order; numbering
    runs in one partition, so use it on small frames only.
    """
    order = [F.col(c).asc_nulls_last() for c in columns]
    if position is None:
        return df.orderBy(*order)
    return df.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("bigint")).orderBy(position)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row global aggregate (totals, maxima) to every row of ``df``.

    ``one_row`` must be an aggregate without grouping keys, so it has exactly
    one row; it is broadcast, and no rows of ``df`` are paired with each other.
    """
    return df.crossJoin(F.broadcast(one_row))
