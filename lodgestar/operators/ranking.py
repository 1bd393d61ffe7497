"""Exact ranks within groups without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values are cut into buckets of about 0.3% relative width by a monotone function of the value.
BUCKETS_PER_DOUBLING = 256


def _bucket(v):
    """A non-decreasing integer function of a double: equal values share a bucket, order is kept."""
    mag = F.log2(F.lit(1.0) + F.abs(v)) * F.lit(BUCKETS_PER_DOUBLING)
    return F.floor(F.signum(v) * mag).cast("bigint")


def rank_within(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Add rank, dense_rank and group_size for ``value`` descending within ``groups``.

    rank counts the rows with a strictly greater value plus one (gaps after
    ties); dense_rank counts the distinct greater values plus one. Rows are
    first reduced to (group, value, count); those are cut into monotone value
    buckets; a running total over each group's bucket list (at most a few
    thousand buckets) gives each bucket its offset, and a window over one
    bucket of distinct values finishes the count. No task sees a whole group.
    """
    g = list(groups)
    vals = df.groupBy(*g, value).agg(F.count(F.lit(1)).alias("__c")).withColumn("__b", _bucket(F.col(value)))
    per_bucket = vals.groupBy(*g, "__b").agg(F.sum("__c").alias("__bc"), F.count(F.lit(1)).alias("__bd"))
    above = Window.partitionBy(*g).orderBy(F.col("__b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = per_bucket.select(
        *g, "__b",
        F.coalesce(F.sum("__bc").over(above), F.lit(0)).alias("__rows_above"),
        F.coalesce(F.sum("__bd").over(above), F.lit(0)).alias("__vals_above"),
        F.sum("__bc").over(whole).alias("group_size"))
    inside = Window.partitionBy(*g, "__b").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*g, value]
    alias = {c: f"__k{i}" for i, c in enumerate(keys)}
    o = offsets.select(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(g)], F.col("__b").alias("__ob"),
                       "__rows_above", "__vals_above", "group_size")
    on = F.col("__b") == F.col("__ob")
    for i, c in enumerate(g):
        on = on & F.col(c).eqNullSafe(F.col(f"__o{i}"))
    ranked = vals.join(o, on).select(
        *[F.col(c).alias(alias[c]) for c in keys],
        (F.col("__rows_above") + F.coalesce(F.sum("__c").over(inside), F.lit(0)) + 1).cast("int").alias("rank"),
        (F.col("__vals_above") + F.coalesce(F.count(F.lit(1)).over(inside), F.lit(0)) + 1).cast("int")
        .alias("dense_rank"),
        F.col("group_size").cast("bigint").alias("group_size"))
    cond = None
    for c in keys:
        term = F.col(c).eqNullSafe(F.col(alias[c]))
        cond = term if cond is None else cond & term
    return df.join(ranked, cond, "left").select(*df.columns, "rank", "dense_rank", "group_size")
