"""The current calendar: the latest scrape of every listing-night, kept as a keyed table.

A stored row is replaced only by a row of the same (listing_id, date) with a
later scraped_at, so merging snapshot batches in any split or order gives the
same table and re-merging a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgestar.functions import occupancy_flag, parse_date, parse_money
from lodgestar.operators import dedup_keep_first
from lodgestar.plans import sqlparts as q
from lodgestar.sinks.parts import PartedTable

CURRENT_COLUMNS = ["listing_id", "date", "available", "occupied_flag", "night_price",
                   "minimum_nights", "scraped_at"]
KEY = ["listing_id", "date"]
CURRENT_SCHEMA = ("listing_id bigint, date date, available string, occupied_flag int, night_price double, "
                  "minimum_nights int, scraped_at timestamp_ntz")


def calendar_nights(calendar: DataFrame, *more: str) -> DataFrame:
    """Calendar rows with a date, in the current-calendar shape (parsed date and price, flag), and ``more`` columns."""
    return calendar.where(F.col("date").isNotNull()).select(
        "listing_id",
        parse_date(F.col("date")).alias("date"),
        "available",
        occupancy_flag(F.col("available")).alias("occupied_flag"),
        parse_money(F.col("price")).alias("night_price"),
        "minimum_nights", "scraped_at", *more,
    )


def latest_per_night(nights: DataFrame) -> DataFrame:
    """Keep the row with the greatest scraped_at per (listing_id, date).

    The greatest (scraped_at, values) struct wins; rows sharing a key and
    scraped_at are copies, so ties are harmless. The aggregate combines rows
    map-side before the shuffle, so a listing scraped thousands of times sends
    at most one row per night per task.
    """
    values = [c for c in nights.columns if c not in KEY and c != "scraped_at"]
    latest = nights.groupBy(*KEY).agg(F.max(F.struct("scraped_at", *values)).alias("__v"))
    return latest.select(*KEY, *[F.col(f"__v.{c}").alias(c) for c in ["scraped_at", *values]]) \
        .select(*nights.columns)


def upsert_calendar_latest(calendar: DataFrame, *more: str) -> DataFrame:
    """The current calendar from a full calendar, with ``more`` of its columns."""
    return latest_per_night(calendar_nights(calendar, *more))


def merge_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a raw calendar batch into a stored current calendar.

    A stored row loses only to a strictly later scrape of its key; on equal
    scraped_at the stored row stays, which makes a re-merge a no-op.
    """
    stored = current.select(*CURRENT_COLUMNS, F.lit(0).alias("__new"))
    incoming = calendar_nights(batch).select(*CURRENT_COLUMNS, F.lit(1).alias("__new"))
    both = stored.unionByName(incoming)
    return dedup_keep_first(both, KEY, [F.col("scraped_at").desc(), F.col("__new").asc()]).select(*CURRENT_COLUMNS)


def _month(date: Column) -> Column:
    return (F.year(date) * 12 + F.month(date)).cast("int")


def stored_calendar(spark: SparkSession, table: str) -> DataFrame:
    """The current calendar kept in the folder ``table``."""
    return PartedTable(spark, table, CURRENT_SCHEMA).read()


def merge_into_calendar(table: str, batch: DataFrame) -> None:
    """Merge a raw calendar batch into the current calendar kept in the folder ``table``, made if absent.

    The table has a part for each month of nights. Only months that the batch has nights of are read and written, so
    the work follows the batch, not the years of nights behind it.
    """
    stored = PartedTable(batch.sparkSession, table, CURRENT_SCHEMA)
    nights = parse_date(F.col("date"))
    months = batch.where(F.col("date").isNotNull()).select(_month(nights).alias("month")).distinct()
    touched = [row["month"] for row in months.collect()]
    if touched:
        merged = merge_current(stored.read(touched), batch)
        stored.replace(merged.withColumn("month", _month(F.col("date"))), "month")


UPSERT_CALENDAR_LATEST_SQL = "WITH " + q.CURRENT + "\nSELECT * FROM current_calendar"
