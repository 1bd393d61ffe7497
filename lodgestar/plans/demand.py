"""Demand-side reports: how far ahead bookings happen, how minimum stays relate to occupancy, listing churn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions import month_start
from lodgestar.operators import attach_scalars
from lodgestar.plans import sqlparts as q
from lodgestar.plans.measures import ratio
from lodgestar.plans.snapshots import BOOKED_BETWEEN_SNAPSHOTS_SQL, booked_between_snapshots

# Minimum-stay bands: (label, lowest minimum_nights in the band), in ascending order.
STAY_BANDS = (("1", 1), ("2-3", 2), ("4-6", 4), ("7-29", 7), ("30+", 30))
# A listing whose last scrape is this many days before the latest scrape of all listings has left.
GONE_AFTER_DAYS = 30


def booking_lead_time_by_borough_month(calendar: DataFrame, place: DataFrame) -> DataFrame:
    """Per borough and month of the booking scrape: inferred bookings and their lead days (mean, median, max)."""
    b = booked_between_snapshots(calendar)
    p = place.withColumnRenamed("listing_id", "p_id")
    j = b.join(p, b["listing_id"].eqNullSafe(p["p_id"]), "left")
    return (j.groupBy("borough", month_start(F.to_date("booked_by")).alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("bookings"),
                 F.avg("lead_days").alias("mean_lead_days"),
                 F.median("lead_days").alias("median_lead_days"),
                 F.max("lead_days").alias("max_lead_days")))


def stay_band(min_nights) -> F.Column:
    """The minimum-stay band label of a night's minimum_nights; null stays null, below 1 is '<1'."""
    expr = F.when(min_nights.isNull(), F.lit(None).cast("string")).when(min_nights < 1, F.lit("<1"))
    for label, low in reversed(STAY_BANDS):
        expr = expr.when(min_nights >= low, F.lit(label))
    return expr


def minimum_stay_vs_occupancy(current: DataFrame) -> DataFrame:
    """Per minimum-stay band of current-calendar nights: nights, occupied nights and occupancy rate."""
    agg = current.groupBy(stay_band(F.col("minimum_nights")).alias("stay_band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("nights"),
        F.count(F.when(F.col("occupied_flag") == 1, 1)).cast("bigint").alias("occupied_nights"))
    return agg.withColumn("occupancy_rate", ratio(F.col("occupied_nights"), F.col("nights")))


def listing_lifecycle(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Per listings id: first and last scrape, snapshots, and whether it has left the market.

    has_left: its last scrape is more than 30 days before the latest scrape of
    any listing; ids without calendar rows have null scrapes and count as left.
    """
    snaps = calendar.groupBy("listing_id").agg(
        F.min("scraped_at").alias("first_scrape"), F.max("scraped_at").alias("last_scrape"),
        F.count_distinct("scraped_at").cast("bigint").alias("snapshots"))
    latest = calendar.agg(F.max("scraped_at").alias("__latest"))
    ids = listings.select(F.col("id").alias("listing_id")).distinct()
    j = attach_scalars(ids.join(snaps, "listing_id", "left"), latest)
    left = F.coalesce(F.col("last_scrape") < F.col("__latest") - F.expr(f"INTERVAL {GONE_AFTER_DAYS} DAYS"),
                      F.lit(True))
    return j.select("listing_id", "first_scrape", "last_scrape", F.coalesce("snapshots", F.lit(0)).cast("bigint")
                    .alias("snapshots"), left.alias("has_left"))


BOOKING_LEAD_TIME_BY_BOROUGH_MONTH_SQL = "WITH " + q.PLACE_CTES + ",\nbooked AS (" + BOOKED_BETWEEN_SNAPSHOTS_SQL + """)
SELECT p.borough, CAST(date_trunc('month', b.booked_by) AS DATE) AS month, count(*) AS bookings,
       avg(b.lead_days) AS mean_lead_days, median(b.lead_days) AS median_lead_days, max(b.lead_days) AS max_lead_days
FROM booked b LEFT JOIN listing_place p ON b.listing_id IS NOT DISTINCT FROM p.listing_id
GROUP BY 1, 2"""

MINIMUM_STAY_VS_OCCUPANCY_SQL = "WITH " + q.CURRENT + """
SELECT CASE WHEN minimum_nights IS NULL THEN NULL WHEN minimum_nights < 1 THEN '<1'
            WHEN minimum_nights >= 30 THEN '30+' WHEN minimum_nights >= 7 THEN '7-29'
            WHEN minimum_nights >= 4 THEN '4-6' WHEN minimum_nights >= 2 THEN '2-3' ELSE '1' END AS stay_band,
       count(*) AS nights, count(*) FILTER (WHERE occupied_flag = 1) AS occupied_nights,
       count(*) FILTER (WHERE occupied_flag = 1) / count(*) AS occupancy_rate
FROM current_calendar GROUP BY 1"""

LISTING_LIFECYCLE_SQL = """
WITH s AS (SELECT listing_id, min(scraped_at) AS first_scrape, max(scraped_at) AS last_scrape,
                  count(DISTINCT scraped_at) AS snapshots FROM calendar GROUP BY listing_id),
latest AS (SELECT max(scraped_at) AS m FROM calendar)
SELECT i.id AS listing_id, s.first_scrape, s.last_scrape, coalesce(s.snapshots, 0) AS snapshots,
       coalesce(s.last_scrape < latest.m - INTERVAL 30 DAYS, true) AS has_left
FROM (SELECT DISTINCT id FROM listings) i LEFT JOIN s ON i.id = s.listing_id, latest"""
