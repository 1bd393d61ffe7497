"""Listing history: type-2 validity intervals, as-of lookups and key-preserving incremental loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgestar.functions import parse_date, parse_money
from lodgestar.operators import attach_scalars, gapless_keys
from lodgestar.plans import sqlparts as q
from lodgestar.plans.star import DIM_LISTING_COLUMNS, dim_listing, first_listing_rows
from lodgestar.sinks.parts import PartedTable

TRACKED = ["name", "property_type", "room_type", "price", "description"]
VERSION_SCHEMA = ("listing_id bigint, line_no bigint, opens boolean, version int, valid_from timestamp_ntz, "
                  "valid_to timestamp_ntz, name string, property_type string, room_type string, price string, "
                  "description string")
# Parts of the stored history; a correction of a few listings rewrites their parts only.
HISTORY_PARTS = 32


def dim_listing_history(details: DataFrame) -> DataFrame:
    """One row per validity interval of each listing's tracked detail attributes.

    Versions are detail rows ordered by (last_scraped, line_no); a version opens
    an interval only when a tracked attribute differs (null equal to null) from
    the previous version. An id has a handful of versions, so the per-id window
    stays small.
    """
    w = Window.partitionBy("id").orderBy("last_scraped", "line_no")
    attrs = F.struct(*[F.col(c) for c in TRACKED])
    v = details.select("id", "line_no", "last_scraped", *TRACKED).withColumn("__prev", F.lag(attrs).over(w))
    opens = v.where(F.col("__prev").isNull() | ~attrs.eqNullSafe(F.col("__prev")))
    wi = Window.partitionBy("id").orderBy("last_scraped", "line_no")
    out = (opens.withColumn("version", F.row_number().over(wi).cast("int"))
           .withColumn("valid_to", F.lead("last_scraped").over(wi)))
    return out.select(F.col("id").alias("listing_id"), "version", F.col("last_scraped").alias("valid_from"),
                      "valid_to", F.col("valid_to").isNull().alias("is_current"), *TRACKED)


def listing_versions(details: DataFrame) -> DataFrame:
    """Every version of each listing: those that open an interval with it, repeats with their time alone.

    Repeats say when an attribute set was seen again. A late version can then cut an interval in two, as a rebuild
    from all exports would. Null attributes of a repeat stand for those of the interval that it falls in.
    """
    w = Window.partitionBy("id").orderBy("last_scraped", "line_no")
    attrs = F.struct(*TRACKED)
    v = details.select("id", "line_no", "last_scraped", *TRACKED).distinct().withColumn("__prev", F.lag(attrs).over(w))
    v = v.withColumn("opens", F.col("__prev").isNull() | ~attrs.eqNullSafe(F.col("__prev")))
    later = Window.partitionBy("id").orderBy(F.desc("last_scraped"), F.desc("line_no")).rowsBetween(
        Window.unboundedPreceding, -1)
    v = (v.withColumn("version", F.sum(F.col("opens").cast("int")).over(w).cast("int"))
         .withColumn("__next", F.last(F.when(F.col("opens"), F.struct("last_scraped")), ignorenulls=True).over(later)))
    return v.select(F.col("id").alias("listing_id"), "line_no", "opens", "version",
                    F.col("last_scraped").alias("valid_from"),
                    F.when(F.col("opens"), F.col("__next.last_scraped")).alias("valid_to"),
                    *[F.when(F.col("opens"), F.col(c)).alias(c) for c in TRACKED])


def merge_versions(stored: DataFrame, details: DataFrame) -> DataFrame:
    """The versions of :func:`listing_versions` after more detail rows, whatever their age.

    Rows merged before change nothing.
    """
    interval = Window.partitionBy("listing_id", "version").orderBy(F.desc("opens"))
    opening = F.first(F.struct(*TRACKED)).over(interval)
    known = stored.withColumn("__attrs", opening).select(
        F.col("listing_id").alias("id"), "line_no", F.col("valid_from").alias("last_scraped"),
        *[F.col(f"__attrs.{c}").alias(c) for c in TRACKED])
    return listing_versions(known.unionByName(details.select(known.columns)))


def intervals(versions: DataFrame) -> DataFrame:
    """The validity intervals among stored versions, in the columns of :func:`dim_listing_history`."""
    return versions.where("opens").select("listing_id", "version", "valid_from", "valid_to",
                                          F.col("valid_to").isNull().alias("is_current"), *TRACKED)


def _part(listing_id: Column) -> Column:
    return F.pmod(F.xxhash64(listing_id), F.lit(HISTORY_PARTS)).cast("int")


def stored_history(spark: SparkSession, table: str) -> DataFrame:
    """The listing history kept in the folder ``table``."""
    return intervals(PartedTable(spark, table, VERSION_SCHEMA).read())


def merge_into_history(table: str, details: DataFrame) -> None:
    """Merge a detail export into the listing history kept in the folder ``table``, made if absent.

    Exports may come in any order and more than once. Only parts that hold listings of the export are rewritten.
    """
    stored = PartedTable(details.sparkSession, table, VERSION_SCHEMA)
    touched = [row["part"] for row in details.select(_part(F.col("id")).alias("part")).distinct().collect()]
    if touched:
        merged = merge_versions(stored.read(touched), details)
        stored.replace(merged.withColumn("part", _part(F.col("listing_id"))), "part")


def calendar_with_listing_version(calendar: DataFrame, history: DataFrame) -> DataFrame:
    """Each dated calendar row with the listing version valid at its scrape time (an as-of join).

    An equi-join on the listing with the validity range as a join condition:
    each listing contributes only its few intervals, and the calendar side is
    never expanded.
    """
    cal = calendar.where(F.col("date").isNotNull()).select(
        "listing_id", parse_date(F.col("date")).alias("date"), "scraped_at",
        parse_money(F.col("price")).alias("night_price"))
    h = history.select(F.col("listing_id").alias("h_id"), "version", "valid_from", "valid_to", "property_type")
    cond = ((cal["listing_id"] == h["h_id"]) & (h["valid_from"] <= cal["scraped_at"])
            & (h["valid_to"].isNull() | (cal["scraped_at"] < h["valid_to"])))
    return cal.join(h, cond, "left").select("listing_id", "date", "scraped_at", "version", "property_type",
                                            "night_price")


def merge_dim_listing(existing: DataFrame, listings: DataFrame, details: DataFrame) -> DataFrame:
    """Merge a new load into a listing dimension without changing any existing key.

    Ids already present keep their surrogate and take the attributes of their
    first merged row in this load; new ids get keys after the current maximum,
    in line_no order of their first listings row. Rerunning the same load is a
    no-op on keys.
    """
    fresh = dim_listing(listings, details).drop("listing_id_surrogate")
    old_keys = existing.select("ListingID_BK", F.col("listing_id_surrogate").alias("old_key"))
    j = fresh.join(old_keys, fresh["ListingID_BK"].eqNullSafe(old_keys["ListingID_BK"]), "left") \
        .drop(old_keys["ListingID_BK"])
    kept = j.where(F.col("old_key").isNotNull()).withColumnRenamed("old_key", "listing_id_surrogate")
    firsts = first_listing_rows(listings).select(F.col("id").alias("f_id"), "line_no")
    new = j.where(F.col("old_key").isNull()).drop("old_key")
    new = new.join(firsts, new["ListingID_BK"].eqNullSafe(firsts["f_id"]), "left").drop("f_id")
    top = existing.agg(F.coalesce(F.max("listing_id_surrogate"), F.lit(0)).alias("__max"))
    numbered = attach_scalars(gapless_keys(new, "line_no", "__k"), top) \
        .withColumn("listing_id_surrogate", (F.col("__k") + F.col("__max")).cast("bigint"))
    untouched = existing.join(fresh.select("ListingID_BK"), "ListingID_BK", "left_anti")
    return (kept.select(*DIM_LISTING_COLUMNS).unionByName(numbered.select(*DIM_LISTING_COLUMNS))
            .unionByName(untouched.select(*DIM_LISTING_COLUMNS)))


# SQL statements of the results ------------------------------------------------------

_HISTORY = """history AS (
  SELECT id AS listing_id, CAST(row_number() OVER w2 AS INTEGER) AS version, last_scraped AS valid_from,
         lead(last_scraped) OVER w2 AS valid_to, lead(last_scraped) OVER w2 IS NULL AS is_current,
         name, property_type, room_type, price, description
  FROM (SELECT *, lag({'n': name, 'p': property_type, 'r': room_type, 'x': price, 'd': description}) OVER w
                    AS prev,
               row_number() OVER w AS pos
        FROM listings_details WINDOW w AS (PARTITION BY id ORDER BY last_scraped, line_no))
  WHERE pos = 1 OR prev IS DISTINCT FROM {'n': name, 'p': property_type, 'r': room_type, 'x': price,
                                          'd': description}
  WINDOW w2 AS (PARTITION BY id ORDER BY last_scraped, line_no))"""

DIM_LISTING_HISTORY_SQL = "WITH " + _HISTORY + "\nSELECT * FROM history"

CALENDAR_WITH_LISTING_VERSION_SQL = "WITH " + _HISTORY + f"""
SELECT c.listing_id, CAST(c.date AS DATE) AS date, c.scraped_at, h.version, h.property_type,
       {q.money('c.price')} AS night_price
FROM calendar c LEFT JOIN history h ON c.listing_id = h.listing_id AND h.valid_from <= c.scraped_at
  AND (h.valid_to IS NULL OR c.scraped_at < h.valid_to)
WHERE c.date IS NOT NULL"""
