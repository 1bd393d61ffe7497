"""How boroughs fill up ahead of time, and how their prices move for the same listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.functions import month_start, occupancy_flag, parse_date
from lodgestar.plans import sqlparts as q
from lodgestar.plans.measures import exact_mean


def booking_pace_by_borough(calendar: DataFrame, place: DataFrame) -> DataFrame:
    """Per borough, month and whole weeks ahead: nights seen and how many of them were occupied.

    Each night counts once a week, with its latest snapshot of that week.
    """
    night = parse_date(F.col("date"))
    ahead = F.datediff(night, F.to_date("scraped_at"))
    weekly = (calendar.where(F.col("date").isNotNull() & (ahead >= 0))
              .groupBy("listing_id", night.alias("night"), F.floor(ahead / 7).cast("int").alias("weeks_ahead"))
              .agg(F.max(F.struct("scraped_at", occupancy_flag(F.col("available")).alias("taken"))).alias("last")))
    per_listing = (weekly.groupBy("listing_id", month_start(F.col("night")).alias("month"), "weeks_ahead")
                   .agg(F.count(F.lit(1)).alias("nights"), F.sum("last.taken").alias("taken")))
    return (per_listing.join(place, "listing_id", "left").groupBy("borough", "month", "weeks_ahead")
            .agg(F.sum("nights").alias("nights"), F.sum("taken").alias("occupied_nights"))
            .withColumn("occupancy_rate", F.col("occupied_nights") / F.col("nights")))


def same_listing_price_index(current: DataFrame, place: DataFrame) -> DataFrame:
    """Monthly price index per borough, linked by listings priced in both of two neighbouring months.

    The index starts at 100, and again after a month without such listings.
    """
    prices = (current.where("night_price > 0")
              .groupBy("listing_id", month_start(F.col("date")).alias("month"))
              .agg(exact_mean(F.col("night_price")).alias("price")))
    months = Window.partitionBy("listing_id").orderBy("month")
    follows = F.lag("month").over(months) == F.add_months("month", -1)
    change = prices.select("listing_id", "month",
                           F.when(follows, F.log(F.col("price") / F.lag("price").over(months))).alias("change"))
    links = (change.join(place, "listing_id", "left").groupBy("borough", "month")
             .agg(F.count("change").alias("matched_listings"), F.avg("change").alias("log_link")))
    by_month = Window.partitionBy("borough").orderBy("month")
    chains = links.withColumn("chain", F.count_if(F.col("log_link").isNull()).over(by_month))
    so_far = F.sum("log_link").over(Window.partitionBy("borough", "chain").orderBy("month"))
    return chains.select("borough", "month", "matched_listings", F.exp("log_link").alias("link"),
                         (100 * F.exp(F.coalesce(so_far, F.lit(0.0)))).alias("price_index"))


# SQL statements of the results ------------------------------------------------------

BOOKING_PACE_BY_BOROUGH_SQL = "WITH " + q.PLACE_CTES + """,
seen AS (
  SELECT DISTINCT listing_id, CAST(date AS DATE) AS d, scraped_at, available,
         (CAST(date AS DATE) - CAST(scraped_at AS DATE)) // 7 AS weeks_ahead
  FROM calendar WHERE date IS NOT NULL AND CAST(date AS DATE) >= CAST(scraped_at AS DATE)),
latest AS (
  SELECT * FROM seen QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY listing_id, d, weeks_ahead))
SELECT p.borough, CAST(date_trunc('month', d) AS DATE) AS month, CAST(weeks_ahead AS INTEGER) AS weeks_ahead,
       count(*) AS nights, count(*) FILTER (WHERE available IS DISTINCT FROM 't') AS occupied_nights,
       count(*) FILTER (WHERE available IS DISTINCT FROM 't') / count(*) AS occupancy_rate
FROM latest c LEFT JOIN listing_place p ON p.listing_id = c.listing_id GROUP BY 1, 2, 3"""

SAME_LISTING_PRICE_INDEX_SQL = "WITH RECURSIVE " + q.CURRENT + ",\n" + q.PLACE_CTES + """,
prices AS (
  SELECT c.listing_id, p.borough, CAST(date_trunc('month', date) AS DATE) AS month, avg(night_price) AS price
  FROM current_calendar c LEFT JOIN listing_place p ON p.listing_id = c.listing_id
  WHERE night_price > 0 GROUP BY 1, 2, 3),
links AS (
  SELECT a.borough, a.month, count(b.price) AS matched_listings, exp(avg(ln(a.price / b.price))) AS link
  FROM prices a LEFT JOIN prices b ON b.listing_id = a.listing_id AND b.month = a.month - INTERVAL 1 MONTH
  GROUP BY 1, 2),
chained AS (
  SELECT borough, month, matched_listings, link, CAST(100 AS DOUBLE) AS price_index FROM links WHERE link IS NULL
  UNION ALL
  SELECT l.borough, l.month, l.matched_listings, l.link, c.price_index * l.link
  FROM chained c JOIN links l ON l.borough IS NOT DISTINCT FROM c.borough AND l.month = c.month + INTERVAL 1 MONTH
  WHERE l.link IS NOT NULL)
SELECT * FROM chained"""
