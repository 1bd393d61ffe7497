"""The star schema: listing, location and date dimensions around a daily fact.

Order-dependent rules ("the first row") follow the ``line_no`` position each
export carries; Spark does not keep file order, so it is never relied on.
Merged listing rows are each listings row followed by the detail rows of the
same id; the first merged row of an id is therefore its first listings row
joined with its first detail row, which lets every dimension be built from
per-id first rows (one row per id) instead of the full many-to-many merge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions import (date_parts, normalize_name, occupancy_flag, parse_date,
                                 parse_money)
from lodgestar.operators import dedup_keep_first, gapless_keys, sorted_keys
from lodgestar.operators.sizing import broadcast_if_small
from lodgestar.operators.skew import skew_safe_left_join
from lodgestar.plans import sqlparts as q
from lodgestar.sources import Sources

DIM_LISTING_COLUMNS = ["listing_id_surrogate", "ListingID_BK", "listing_name", "property_type",
                       "room_type", "host", "description"]
DIM_LOCATION_COLUMNS = ["neighborhood", "city", "latitude", "longitude", "borough"]
DIM_DATE_COLUMNS = ["date_id", "full_date", "day", "month", "quarter", "year", "week", "season"]
FACT_COLUMNS = ["daily_price", "occupied_flag", "default_price", "listing_id", "latitude",
                "longitude", "date_id"]

# The borough lookup is a fixed, hand-kept file; above this many rows it is joined
# like any other table instead of being broadcast.
LOOKUP_BROADCAST_ROWS = 100_000


def clean_calendar(calendar: DataFrame) -> DataFrame:
    """Parse dates and prices and derive the occupied flag, keeping every row.

    Bad date or price text raises when the row is evaluated.
    """
    return calendar.select(
        "listing_id",
        parse_date(F.col("date")).alias("date"),
        "available",
        parse_money(F.col("price")).alias("daily_price"),
        "adjusted_price", "minimum_nights", "maximum_nights", "scraped_at",
        occupancy_flag(F.col("available")).alias("occupied_flag"),
    )


def first_listing_rows(listings: DataFrame) -> DataFrame:
    """The first listings row (smallest line_no) of each id."""
    return dedup_keep_first(listings, ["id"], ["line_no"])


def first_detail_rows(details: DataFrame) -> DataFrame:
    """The first listings_details row (smallest line_no) of each id."""
    return dedup_keep_first(details, ["id"], ["line_no"])


def keyed_listings(listings: DataFrame) -> DataFrame:
    """id, line_no, coordinates and the gapless surrogate of each id's first listings row."""
    first = first_listing_rows(listings).select("id", "line_no", "latitude", "longitude")
    return gapless_keys(first, "line_no", "listing_id_surrogate")


def dim_listing(listings: DataFrame, details: DataFrame) -> DataFrame:
    """One row per listing id, keyed 1..N in order of first appearance.

    Name, room type and host come from the summary row; property type and
    description from the id's first detail row (null without one).
    """
    first = first_listing_rows(listings).select("id", "line_no", "name", "room_type", "host_name")
    det = first_detail_rows(details).select(F.col("id").alias("d_id"), "property_type", "description")
    merged = first.join(det, first["id"].eqNullSafe(det["d_id"]), "left")
    keyed = gapless_keys(merged, "line_no", "listing_id_surrogate")
    return keyed.select(
        "listing_id_surrogate",
        F.col("id").alias("ListingID_BK"),
        F.col("name").alias("listing_name"),
        "property_type", "room_type",
        F.col("host_name").alias("host"),
        "description",
    )


def borough_lookup(neighbourhoods: DataFrame) -> DataFrame:
    """Normalised neighbourhood name -> borough of the first lookup row with that name."""
    norm = neighbourhoods.select("line_no", normalize_name(F.col("neighbourhood")).alias("lookup_name"),
                                 "neighbourhood_group")
    first = dedup_keep_first(norm, ["lookup_name"], ["line_no"])
    return first.select("lookup_name", F.col("neighbourhood_group").alias("borough"))


def dim_location(listings: DataFrame, details: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """One row per exact coordinate pair, from the first merged row at that point.

    neighborhood is the detail row's neighbourhood_cleansed, stripped and
    lower-cased; borough comes from the lookup, a null name matching a null
    lookup name.
    """
    at_point = dedup_keep_first(listings.select("id", "line_no", "latitude", "longitude"),
                                ["latitude", "longitude"], ["line_no"])
    det = first_detail_rows(details).select(
        F.col("id").alias("d_id"),
        normalize_name(F.col("neighbourhood_cleansed")).alias("neighborhood"), "city")
    located = at_point.join(det, at_point["id"].eqNullSafe(det["d_id"]), "left")
    lookup = broadcast_if_small(borough_lookup(neighbourhoods), LOOKUP_BROADCAST_ROWS)
    with_borough = located.join(lookup, located["neighborhood"].eqNullSafe(lookup["lookup_name"]), "left")
    return with_borough.select(*DIM_LOCATION_COLUMNS)


def listing_location_map(listings: DataFrame) -> DataFrame:
    """listing id -> coordinates of its first listings row."""
    return first_listing_rows(listings).select(F.col("id").alias("listing_id"), "latitude", "longitude")


def dim_date(calendar: DataFrame) -> DataFrame:
    """Distinct calendar dates (null included) with parts, season and a chronological key.

    Distinct dates are taken first (a partial aggregate per task), so the parts
    are computed once per day, and the numbering runs on that small set.
    """
    days = calendar.select(parse_date(F.col("date")).alias("full_date")).distinct()
    keyed = sorted_keys(days, ["full_date"], "date_id")
    parts = date_parts(F.col("full_date"))
    return keyed.select("date_id", "full_date", *[v.alias(k) for k, v in parts.items()])


def listing_lookup(listings: DataFrame) -> DataFrame:
    """Per-id lookup of the fact: default price of every listings row with the id, surrogate and coordinates.

    A repeated listings id contributes one row per listings row, so the fact
    fans out exactly as a join to the raw listings would.
    """
    keyed = keyed_listings(listings).select(
        F.col("id").alias("k_id"), "listing_id_surrogate", "latitude", "longitude")
    prices = listings.select(F.col("id").alias("p_id"), F.col("price").alias("default_price"))
    return prices.join(keyed, prices["p_id"].eqNullSafe(keyed["k_id"]), "inner").drop("k_id")


def attach_fact_keys(calendar: DataFrame, lookup: DataFrame, dates: DataFrame, streaming: bool = False,
                     lookup_rows: int | None = None) -> DataFrame:
    """Fact rows for raw calendar rows (batch or stream) from the per-id lookup and the date dimension.

    In batch, the per-id lookup is broadcast when counted small; beyond that,
    hot listings are salted across tasks (:func:`skew_safe_left_join`). A
    stream joins the fixed lookup as a stream-static join.
    """
    cal = clean_calendar(calendar).select("listing_id", "date", "daily_price", "occupied_flag")
    d = dates.select("date_id", F.col("full_date").alias("d_date"))
    if streaming:
        with_ids = cal.join(lookup, cal["listing_id"].eqNullSafe(lookup["p_id"]), "left")
    else:
        with_ids = skew_safe_left_join(cal, lookup, "listing_id", "p_id", small_rows=lookup_rows)
    joined = with_ids.join(d, F.col("date").eqNullSafe(d["d_date"]), "left")
    return joined.select(
        "daily_price", "occupied_flag", "default_price",
        F.col("listing_id_surrogate").alias("listing_id"),
        "latitude", "longitude", "date_id",
    )


def fact_daily_revenue(calendar: DataFrame, listings: DataFrame,
                       dates: DataFrame | None = None) -> DataFrame:
    """One row per calendar row with price, flag, default price and the three keys.

    All per-listing lookups are combined into one table keyed by listing id
    (:func:`listing_lookup`), so the calendar is shuffled at most once, for one
    join; while that table is small the planner broadcasts it instead. The date
    dimension is bounded by the number of days and is broadcast once its
    measured size is known. Orphan rows are kept with null keys.
    """
    dates = dates if dates is not None else dim_date(calendar)
    # The lookup has exactly one row per listings row, so the listings count (read from Parquet
    # metadata for a table scan) bounds it without computing it.
    return attach_fact_keys(calendar, listing_lookup(listings), dates, lookup_rows=listings.count())


@dataclass(frozen=True)
class StarSchema:
    """The four published tables of one refresh."""

    dim_listing: DataFrame
    dim_location: DataFrame
    dim_date: DataFrame
    fact_daily_revenue: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_listing": self.dim_listing, "dim_location": self.dim_location,
                "dim_date": self.dim_date, "fact_daily_revenue": self.fact_daily_revenue}


def build_star_schema(src: Sources) -> StarSchema:
    """All four tables from one input snapshot, so their keys agree."""
    dates = dim_date(src.calendar)
    return StarSchema(
        dim_listing=dim_listing(src.listings, src.listings_details),
        dim_location=dim_location(src.listings, src.listings_details, src.neighbourhoods),
        dim_date=dates,
        fact_daily_revenue=fact_daily_revenue(src.calendar, src.listings, dates),
    )


def star_schema_counts(star: StarSchema) -> DataFrame:
    """One row per table: table_name and row_count."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in star.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# SQL statements (DuckDB, raw tables as views) stating what each table holds.
CLEAN_CALENDAR_SQL = "WITH " + q.CLEAN_CALENDAR + "\nSELECT * FROM clean_calendar"
DIM_LISTING_SQL = "WITH " + ",\n".join([q.FIRST_LISTING, q.FIRST_DETAIL, q.DIM_LISTING]) + \
    "\nSELECT * FROM dim_listing"
DIM_LOCATION_SQL = "WITH " + ",\n".join([q.FIRST_DETAIL, q.LOOKUP, q.DIM_LOCATION]) + \
    "\nSELECT * FROM dim_location"
LISTING_LOCATION_MAP_SQL = "WITH " + ",\n".join([q.FIRST_LISTING, q.LOCATION_MAP]) + \
    "\nSELECT * FROM location_map"
DIM_DATE_SQL = "WITH " + q.DIM_DATE + "\nSELECT * FROM dim_date"
FACT_DAILY_REVENUE_SQL = "WITH " + q.STAR_CTES + "\nSELECT * FROM fact"
STAR_SCHEMA_COUNTS_SQL = "WITH " + q.STAR_CTES + """
SELECT 'dim_listing' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_listing
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_daily_revenue', count(*) FROM fact"""
