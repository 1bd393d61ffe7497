"""Add deliveries of listings and calendar snapshots to a warehouse without rebuilding it.

The warehouse is a folder. Each delivery writes folders of its own in it, with the
dimensions as they are after it and the facts that it adds; a last small file
lists it as loaded. A load that stops earlier leaves nothing behind that counts,
and a delivery already listed is not loaded again.

Keys never change: new listings, places and dates are added behind the known
ones. Calendar rows of listings not known yet wait in a part of their own, which
each delivery reads again; all other facts are written once and never touched.
One delivery is loaded at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lodgestar.operators import attach_scalars, gapless_keys, sorted_keys
from lodgestar.operators.skew import skew_safe_left_join
from lodgestar.plans.star import (FACT_COLUMNS, StarSchema, clean_calendar, dim_date, dim_listing, dim_location,
                                  first_listing_rows)
from lodgestar.sources import Sources

FACTS = ("daily_price double, occupied_flag int, default_price bigint, listing_id bigint, latitude double, "
         "longitude double, date_id bigint, source_id bigint, load string, waiting int")


def loaded_deliveries(spark: SparkSession, warehouse: str) -> list[Row]:
    """number, delivery and load (the name of its folders) of every loaded delivery, in order."""
    try:
        return spark.read.parquet(f"{warehouse}/deliveries").orderBy("number").collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def _table(spark: SparkSession, warehouse: str, loads: list[Row], name: str) -> DataFrame:
    """A table as it is after the last delivery."""
    return spark.read.parquet(f"{warehouse}/{name}/load={loads[-1]['load']}")


def _facts(spark: SparkSession, warehouse: str, loads: list[Row]) -> DataFrame:
    """The facts that these deliveries wrote."""
    return (spark.read.schema(FACTS).option("basePath", f"{warehouse}/facts")
            .parquet(*(f"{warehouse}/facts/load={row['load']}" for row in loads)))


def _not_in(new: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key is not known; null is a key like any other."""
    same = [new[k].eqNullSafe(known[k]) for k in keys]
    return new.join(known, same, "left_anti")


def _numbered_on(new: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """New rows with their keys moved behind the largest known one."""
    top = known.agg(F.coalesce(F.max(key), F.lit(0)).alias("__top"))
    return attach_scalars(new, top).withColumn(key, F.col(key) + F.col("__top")).drop("__top")


def _stage(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def load_delivery(spark: SparkSession, warehouse: str, delivery: str, src: Sources) -> None:
    """Add one delivery; one with a name that is already loaded changes nothing.

    Of repeated ids and coordinates the first row counts, by delivery and ``line_no``. Facts that waited for a listing
    of this delivery take its key, default price and coordinates.
    """
    loads = loaded_deliveries(spark, warehouse)
    if delivery in {row["delivery"] for row in loads}:
        return
    load = uuid.uuid4().hex

    listings = src.listings
    if loads:
        listings = _not_in(listings, _table(spark, warehouse, loads, "known_listings").select("id"), ["id"])
    first = first_listing_rows(listings).select("id", "line_no", "price", "latitude", "longitude")
    known = gapless_keys(first, "line_no", "listing_id_surrogate").drop("line_no")
    tables = {
        "known_listings": known.withColumnRenamed("price", "default_price"),
        "dim_listing": dim_listing(listings, src.listings_details),  # numbered in the same order
        "dim_location": dim_location(src.listings, src.listings_details, src.neighbourhoods),
        "dim_date": dim_date(src.calendar),
    }
    if loads:
        old = {name: _table(spark, warehouse, loads, name) for name in tables}
        for name in ("known_listings", "dim_listing"):
            tables[name] = old[name].unionByName(_numbered_on(tables[name], "listing_id_surrogate", old[name]))
        places = _not_in(tables["dim_location"], old["dim_location"], ["latitude", "longitude"])
        tables["dim_location"] = old["dim_location"].unionByName(places)
        days = sorted_keys(_not_in(tables["dim_date"].drop("date_id"), old["dim_date"], ["full_date"]),
                           ["full_date"], "date_id")
        tables["dim_date"] = old["dim_date"].unionByName(_numbered_on(days, "date_id", old["dim_date"]))
    tables = {name: _stage(df, f"{warehouse}/{name}/load={load}") for name, df in tables.items()}

    days = tables["dim_date"].select("date_id", "full_date")
    rows = clean_calendar(src.calendar).join(days, F.col("date").eqNullSafe(F.col("full_date")), "left").select(
        F.col("listing_id").alias("source_id"), "date_id", "daily_price", "occupied_flag")
    if loads:
        rows = rows.unionByName(_facts(spark, warehouse, loads[-1:]).where("waiting = 1").select(rows.columns))
    known = tables["known_listings"]
    facts = (skew_safe_left_join(rows, known, "source_id", "id", small_rows=known.count())
             .withColumnRenamed("listing_id_surrogate", "listing_id")
             .withColumn("waiting", F.col("listing_id").isNull().cast("int")))
    (facts.select(*FACT_COLUMNS, "source_id", "waiting")
     .write.partitionBy("waiting").parquet(f"{warehouse}/facts/load={load}"))
    (spark.createDataFrame([(len(loads) + 1, delivery, load)], "number int, delivery string, load string")
     .coalesce(1).write.mode("append").parquet(f"{warehouse}/deliveries"))


def loaded_star(spark: SparkSession, warehouse: str) -> StarSchema:
    """The star tables after all loaded deliveries."""
    loads = loaded_deliveries(spark, warehouse)
    facts = _facts(spark, warehouse, loads).where((F.col("waiting") == 0) | (F.col("load") == loads[-1]["load"]))
    return StarSchema(*(_table(spark, warehouse, loads, name) for name in ("dim_listing", "dim_location", "dim_date")),
                      fact_daily_revenue=facts.select(FACT_COLUMNS))


def revenue_with_names(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every loaded fact with the listing id, date and borough that its keys point to."""
    star = loaded_star(spark, warehouse)
    known = _table(spark, warehouse, loaded_deliveries(spark, warehouse), "known_listings").drop("default_price")
    place = star.dim_location.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "borough")
    named = (known.join(place, F.col("latitude").eqNullSafe(F.col("lat")) & F.col("longitude").eqNullSafe(F.col("lon")),
                        "left")
             .select(F.col("listing_id_surrogate").alias("key"), F.col("id").alias("ListingID_BK"), "borough"))
    facts = skew_safe_left_join(star.fact_daily_revenue, named, "listing_id", "key", small_rows=known.count())
    return facts.join(star.dim_date.select("date_id", "full_date"), "date_id", "left").select(
        "listing_id", "ListingID_BK", "date_id", "full_date", "daily_price", "occupied_flag", "default_price",
        "latitude", "longitude", "borough")
