"""Occupied nights and revenue by season and borough, as the star schema's fact gives them.

Revenue is money summed exactly in cents (decimal) and reported as double.
The calendar is read once and summed per (listing, season) before it meets any
other table, so a hot listing shrinks to a few rows ahead of the shuffle. As in
the fact, a listing id with several listings rows counts once for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.functions import season
from lodgestar.plans import sqlparts as q
from lodgestar.plans.star import clean_calendar, listing_location_map

SEASONS = ("Winter", "Spring", "Summer", "Fall")


def occupied_cents(price: Column, flag: Column) -> Column:
    """The night's revenue as an exact decimal: price when occupied, 0 when free, null without a price."""
    return price.cast("decimal(18,2)") * flag.cast("decimal(1,0)")


def cents_to_double(total: Column) -> Column:
    """An exact decimal total (null meaning nothing to sum) as a double, 0 for none."""
    return F.coalesce(total, F.lit(0).cast("decimal(18,2)")).cast("double")


def _season_by_listing(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """listing_id, season, occupied nights and cents."""
    nights = clean_calendar(calendar)
    per_listing = (nights.groupBy("listing_id", season(F.month("date")).alias("season"))
                   .agg(F.sum("occupied_flag").alias("occ"),
                        F.sum(occupied_cents(F.col("daily_price"), F.col("occupied_flag"))).alias("cents")))
    rows = listings.groupBy(F.col("id").alias("l_id")).agg(F.count(F.lit(1)).alias("rows"))
    times = F.coalesce("rows", F.lit(1))
    return (per_listing.join(rows, F.col("listing_id").eqNullSafe(F.col("l_id")), "left")
            .select("listing_id", "season", (F.col("occ") * times).alias("occ"),
                    (F.col("cents") * times.cast("decimal(10,0)")).cast("decimal(38,2)").alias("cents")))


def occupancy_revenue_by_season(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Occupied nights and revenue per season over every calendar row."""
    return (_season_by_listing(calendar, listings).groupBy("season")
            .agg(F.sum("occ").alias("occupied_nights"), cents_to_double(F.sum("cents")).alias("revenue")))


def _season_by_borough(calendar: DataFrame, listings: DataFrame, dim_location: DataFrame) -> DataFrame:
    """The sums per listing and season with the borough at the listing's coordinates, null matching null."""
    points = listing_location_map(listings).select(F.col("listing_id").alias("m_id"), "latitude", "longitude")
    boroughs = dim_location.select(F.col("latitude").alias("l_lat"), F.col("longitude").alias("l_lon"), "borough")
    return (_season_by_listing(calendar, listings)
            .join(points, F.col("listing_id").eqNullSafe(F.col("m_id")), "left")
            .join(boroughs, F.col("latitude").eqNullSafe(F.col("l_lat"))
                  & F.col("longitude").eqNullSafe(F.col("l_lon")), "left"))


def occupancy_revenue_by_borough_season(calendar: DataFrame, listings: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Occupied nights and revenue per (borough, season)."""
    return (_season_by_borough(calendar, listings, dim_location).groupBy("borough", "season")
            .agg(F.sum("occ").alias("occupied_nights"), cents_to_double(F.sum("cents")).alias("revenue")))


def season_pivot_by_borough(calendar: DataFrame, listings: DataFrame, dim_location: DataFrame) -> DataFrame:
    """One row per borough with a revenue column per season and their total."""
    cols = [cents_to_double(F.sum(F.when(F.col("season") == s, F.col("cents")))).alias(s.lower()) for s in SEASONS]
    return (_season_by_borough(calendar, listings, dim_location).groupBy("borough")
            .agg(*cols, cents_to_double(F.sum("cents")).alias("total")))


_STAR = "WITH " + q.STAR_CTES

OCCUPANCY_REVENUE_BY_SEASON_SQL = _STAR + f"""
SELECT d.season, CAST(sum(f.occupied_flag) AS BIGINT) AS occupied_nights,
       {q.cents_sum('f.daily_price * f.occupied_flag')} AS revenue
FROM fact f LEFT JOIN dim_date d ON f.date_id IS NOT DISTINCT FROM d.date_id
GROUP BY d.season"""

OCCUPANCY_REVENUE_BY_BOROUGH_SEASON_SQL = _STAR + f"""
SELECT loc.borough, d.season, CAST(sum(f.occupied_flag) AS BIGINT) AS occupied_nights,
       {q.cents_sum('f.daily_price * f.occupied_flag')} AS revenue
FROM fact f LEFT JOIN dim_date d ON f.date_id IS NOT DISTINCT FROM d.date_id
LEFT JOIN dim_location loc ON f.latitude IS NOT DISTINCT FROM loc.latitude
                          AND f.longitude IS NOT DISTINCT FROM loc.longitude
GROUP BY loc.borough, d.season"""

SEASON_PIVOT_BY_BOROUGH_SQL = _STAR + f""",
by_bs AS (
  SELECT loc.borough, d.season, sum(CAST(f.daily_price AS DECIMAL(18,2)) * f.occupied_flag) AS cents
  FROM fact f LEFT JOIN dim_date d ON f.date_id IS NOT DISTINCT FROM d.date_id
  LEFT JOIN dim_location loc ON f.latitude IS NOT DISTINCT FROM loc.latitude
                            AND f.longitude IS NOT DISTINCT FROM loc.longitude
  GROUP BY loc.borough, d.season)
SELECT borough,
  CAST(coalesce(sum(cents) FILTER (WHERE season = 'Winter'), 0) AS DOUBLE) AS winter,
  CAST(coalesce(sum(cents) FILTER (WHERE season = 'Spring'), 0) AS DOUBLE) AS spring,
  CAST(coalesce(sum(cents) FILTER (WHERE season = 'Summer'), 0) AS DOUBLE) AS summer,
  CAST(coalesce(sum(cents) FILTER (WHERE season = 'Fall'), 0) AS DOUBLE) AS fall,
  CAST(coalesce(sum(cents), 0) AS DOUBLE) AS total
FROM by_bs GROUP BY borough"""
