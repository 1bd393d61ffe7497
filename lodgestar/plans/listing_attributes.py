"""Reports over listing attributes: amenities, price density on a grid, shared buildings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions import normalize_name
from lodgestar.operators import attach_scalars
from lodgestar.plans import sqlparts as q
from lodgestar.plans.measures import ratio
from lodgestar.plans.star import first_detail_rows


def listing_amenities(details: DataFrame) -> DataFrame:
    """Distinct (listing_id, amenity) of each id's first detail row, names stripped and lower-cased."""
    first = first_detail_rows(details).select(F.col("id").alias("listing_id"),
                                              F.explode("amenities").alias("raw"))
    return first.select("listing_id", normalize_name(F.col("raw")).alias("amenity")) \
        .where(F.col("amenity").isNotNull()).distinct()


def _one_row_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach a one-row frame of global totals to every row (a broadcast of a single row)."""
    return attach_scalars(df, totals)


def amenity_frequency(details: DataFrame) -> DataFrame:
    """Per amenity: listings offering it and their share of all ids in the detail export."""
    per = listing_amenities(details).groupBy("amenity").agg(F.count(F.lit(1)).cast("bigint").alias("listings"))
    ids = details.agg(F.count_distinct("id").alias("__ids"))
    return _one_row_totals(per, ids).select("amenity", "listings",
                                            (F.col("listings") / F.col("__ids")).alias("share"))


def amenity_price_lift(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Per amenity: mean default price of listings offering it, of those not offering it, and their ratio.

    The without-side is the population total minus the with-side, so no
    listing-by-amenity complement is ever built.
    """
    pop = listings.where(F.col("price").isNotNull()).select(F.col("id").alias("listing_id"), "price") \
        .join(details.select(F.col("id").alias("listing_id")).distinct(), "listing_id", "left_semi")
    offers = listing_amenities(details).join(pop, "listing_id")
    per = offers.groupBy("amenity").agg(F.sum("price").alias("ws"), F.count(F.lit(1)).alias("wn"))
    tot = pop.agg(F.sum("price").alias("ts"), F.count(F.lit(1)).alias("tn"))
    j = _one_row_totals(per, tot)
    with_avg = ratio(F.col("ws"), F.col("wn"))
    without_avg = ratio(F.col("ts") - F.col("ws"), F.col("tn") - F.col("wn"))
    return j.select("amenity", with_avg.alias("with_avg"), without_avg.alias("without_avg")) \
        .withColumn("lift", ratio(F.col("with_avg"), F.col("without_avg")))


def geo_grid_density(listings: DataFrame) -> DataFrame:
    """Listings and exact median default price per cell of one hundredth of a degree."""
    cells = listings.select(F.floor(F.col("latitude") * 100).cast("bigint").alias("cell_lat"),
                            F.floor(F.col("longitude") * 100).cast("bigint").alias("cell_lon"), "price")
    return cells.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).cast("bigint").alias("listings"),
                                                     F.median("price").alias("median_price"))


def shared_building_listings(listings: DataFrame) -> DataFrame:
    """Exact coordinate pairs held by two or more listings rows, with their hosts and sorted ids."""
    return (listings.groupBy("latitude", "longitude")
            .agg(F.count(F.lit(1)).cast("bigint").alias("listings"),
                 F.count_distinct("host_id").cast("bigint").alias("hosts"),
                 F.sort_array(F.collect_list("id")).alias("listing_ids"))
            .where(F.col("listings") >= 2))


_AMENITIES = "WITH " + q.FIRST_DETAIL + f""",
la AS (SELECT DISTINCT id AS listing_id, {q.norm('a')} AS amenity
       FROM (SELECT id, unnest(amenities) AS a FROM first_detail) WHERE {q.norm('a')} IS NOT NULL)"""

AMENITY_FREQUENCY_SQL = _AMENITIES + """
SELECT amenity, count(*) AS listings, count(*) / (SELECT count(DISTINCT id) FROM listings_details) AS share
FROM la GROUP BY amenity"""

AMENITY_PRICE_LIFT_SQL = _AMENITIES + """,
pop AS (SELECT id AS listing_id, price FROM listings
        WHERE price IS NOT NULL AND id IN (SELECT id FROM listings_details)),
per AS (SELECT a.amenity,
          sum(p.price) FILTER (WHERE a.listing_id IS NOT NULL) AS ws,
          count(*) AS wn
        FROM la a JOIN pop p ON a.listing_id = p.listing_id GROUP BY a.amenity),
tot AS (SELECT sum(price) AS ts, count(*) AS tn FROM pop),
r AS (SELECT amenity, CASE WHEN wn <> 0 THEN ws / wn END AS with_avg,
             CASE WHEN tn - wn <> 0 THEN (ts - ws) / (tn - wn) END AS without_avg FROM per, tot)
SELECT amenity, with_avg, without_avg, CASE WHEN without_avg <> 0 THEN with_avg / without_avg END AS lift FROM r"""

GEO_GRID_DENSITY_SQL = """
SELECT CAST(floor(latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(longitude * 100) AS BIGINT) AS cell_lon,
       count(*) AS listings, median(price) AS median_price
FROM listings GROUP BY 1, 2"""

SHARED_BUILDING_LISTINGS_SQL = """
SELECT latitude, longitude, count(*) AS listings, count(DISTINCT host_id) AS hosts, list_sort(list(id)) AS listing_ids
FROM listings GROUP BY latitude, longitude HAVING count(*) >= 2"""
