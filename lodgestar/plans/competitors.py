"""How listings perform against their direct competitors: the nearest listings of the same kind and capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.operators.nearest import nearest_in_groups
from lodgestar.plans import sqlparts as q
from lodgestar.plans.current import upsert_calendar_latest
from lodgestar.plans.measures import exact_mean, ratio
from lodgestar.plans.star import first_detail_rows, first_listing_rows

SET_SIZE = 10


def listing_performance(calendar: DataFrame) -> DataFrame:
    """occupancy_rate and adr (mean price of occupied nights) of each listing over its current calendar."""
    occupied = F.col("occupied_flag") == 1
    return upsert_calendar_latest(calendar).groupBy("listing_id").agg(
        ratio(F.count(F.when(occupied, 1)), F.count(F.lit(1))).alias("occupancy_rate"),
        exact_mean(F.when(occupied, F.col("night_price"))).alias("adr"))


def competitor_set_benchmark(listings: DataFrame, details: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each listing's occupancy and daily rate beside the means of its ten nearest comparable listings.

    Comparable listings have the same room type and take the same number of guests, unknown equal to unknown.
    """
    guests = first_detail_rows(details).select(F.col("id").alias("d_id"), "accommodates")
    first = first_listing_rows(listings).select("id", "room_type", "latitude", "longitude")
    points = first.join(guests, F.col("id") == F.col("d_id"), "left").select(
        "id", F.struct("room_type", "accommodates").alias("group"), "latitude", "longitude")
    measured = listing_performance(calendar).checkpoint()  # one row a listing, used on both sides
    sets = (nearest_in_groups(points, SET_SIZE)
            .join(measured, F.col("neighbour_id") == F.col("listing_id"), "left").groupBy("id")
            .agg(F.count(F.lit(1)).cast("int").alias("set_size"), F.avg("occupancy_rate").alias("set_occupancy_rate"),
                 F.avg("adr").alias("set_adr")))
    own = first.select(F.col("id").alias("listing_id")).join(measured, "listing_id", "left")
    return own.join(sets, F.col("listing_id") == F.col("id"), "left").select(
        "listing_id", F.coalesce("set_size", F.lit(0)).alias("set_size"), "occupancy_rate", "adr",
        "set_occupancy_rate", "set_adr")


COMPETITOR_SET_BENCHMARK_SQL = "WITH " + ",\n".join([q.FIRST_LISTING, q.FIRST_DETAIL, q.CURRENT]) + f""",
points AS (SELECT l.id, l.room_type, d.accommodates, radians(l.latitude) AS lat, radians(l.longitude) AS lon
           FROM first_listing l LEFT JOIN first_detail d ON l.id = d.id),
near AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, other) AS rank FROM (
    SELECT a.id, b.id AS other, 2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin((b.lat - a.lat) / 2), 2)
             + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS distance
    FROM points a JOIN points b ON a.id <> b.id AND a.room_type IS NOT DISTINCT FROM b.room_type
      AND a.accommodates IS NOT DISTINCT FROM b.accommodates)),
measured AS (
  SELECT listing_id, avg(occupied_flag) AS occupancy_rate, avg(night_price) FILTER (WHERE occupied_flag = 1) AS adr
  FROM current_calendar GROUP BY listing_id)
SELECT p.id AS listing_id, CAST(count(n.other) AS INTEGER) AS set_size, any_value(m.occupancy_rate) AS occupancy_rate,
       any_value(m.adr) AS adr, avg(o.occupancy_rate) AS set_occupancy_rate, avg(o.adr) AS set_adr
FROM points p LEFT JOIN near n ON n.id = p.id AND n.rank <= {SET_SIZE}
LEFT JOIN measured m ON m.listing_id = p.id LEFT JOIN measured o ON o.listing_id = n.other
GROUP BY p.id"""
