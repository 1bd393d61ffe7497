"""Gapless surrogate keys without sending every row to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows sharing the high bits of the order value are numbered together; with a unique
# integer order value a bucket holds at most 2**BUCKET_BITS rows.
BUCKET_BITS = 16


def gapless_keys(df: DataFrame, order_col: str, key_name: str,
                 bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``key_name`` = 1..N in ascending order of the unique integer ``order_col``.

    The order value is cut into ranges of ``2**bucket_bits``; each range is numbered
    in its own window task, and a running total of the per-range counts (one row per
    non-empty range, so about N / 65536 rows) gives each range its offset. The
    result equals a global ``row_number()`` while no task sees more than one range.
    A null order value raises.
    """
    bucket = "__key_bucket"
    missing = F.raise_error(F.lit(f"{order_col} is null: the row has no place in the order")).cast("bigint")
    b = df.withColumn(bucket, F.when(F.col(order_col).isNull(), missing)
                      .otherwise(F.shiftright(F.col(order_col), bucket_bits)))
    counts = b.groupBy(bucket).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        bucket,
        F.coalesce(F.sum("__n").over(Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"))
    within = F.row_number().over(Window.partitionBy(bucket).orderBy(F.col(order_col)))
    return (b.join(offsets, bucket, "inner")
            .withColumn(key_name, (F.col("__offset") + within).cast("bigint"))
            .drop(bucket, "__offset"))


def sorted_keys(df: DataFrame, order: Sequence, key_name: str) -> DataFrame:
    """Add ``key_name`` = 1..N in the given order (nulls last) over the whole frame.

    Numbers the frame in one window partition, so use it only where the frame is a
    small bounded set, such as the distinct days of a calendar.
    """
    cols = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]
    return df.withColumn(key_name, F.row_number().over(Window.orderBy(*cols)).cast("bigint"))
