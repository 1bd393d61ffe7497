"""Each building-block operator applied on its own to the raw tables.

These jobs expose one operator at a time on real rows (parsing, projection,
renaming, joins with their null rules, key assignment, sorting, set
difference), so each can be inspected and checked separately from the star
schema that composes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions import (date_parts, iso_week, normalize_name, occupancy_flag, parse_date,
                                 parse_money, season)
from lodgestar.operators import (dedup_keep_first, distinct_rows, drop_columns, filter_mismatch,
                                 first_non_null, gapless_keys, left_join_suffix, missing_keys,
                                 normalize_headers, null_safe_join, project_columns, rename_columns,
                                 row_count, sorted_keys)
from lodgestar.operators.relational import sort_rows
from lodgestar.plans import sqlparts as q
from lodgestar.plans.star import (borough_lookup, clean_calendar, dim_date, dim_listing, first_detail_rows,
                                  listing_location_map)
from lodgestar.sinks.warehouse import empty_like
from lodgestar.sources.tables import SOURCE_SCHEMAS


def project_columns_job(listings: DataFrame) -> DataFrame:
    """Listing columns selected, reordered and one copied under a second name."""
    return project_columns(listings, ["room_type", "id", "name", F.col("id").alias("listing_id")])


def rename_columns_job(listings: DataFrame) -> DataFrame:
    """Listings with id, name and host_name renamed; a name absent from the frame is ignored."""
    return rename_columns(listings, {"id": "listing_id", "name": "listing_name", "host_name": "host",
                                     "no_such_column": "ignored"})


def drop_columns_job(listings: DataFrame) -> DataFrame:
    """Listings without their helper columns line_no and license."""
    return drop_columns(listings, ["line_no", "license"])


def normalize_headers_job(details: DataFrame) -> DataFrame:
    """The detail export with stripped, lower-cased column names."""
    return normalize_headers(details)


def filter_mismatch_job(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Listings whose name or room type differs from their first detail row (null counts as different)."""
    det = first_detail_rows(details).select(F.col("id").alias("d_id"), F.col("name").alias("name_det"),
                                            F.col("room_type").alias("room_type_det"))
    j = listings.select("id", "name", "room_type").join(det, F.col("id") == F.col("d_id"), "inner")
    return filter_mismatch(j, [("name", "name_det"), ("room_type", "room_type_det")]).drop("d_id")


def parse_date_job(calendar: DataFrame) -> DataFrame:
    """Each distinct date text with its parsed date."""
    return calendar.select("date").distinct().select("date", parse_date(F.col("date")).alias("parsed"))


def occupancy_flag_job(calendar: DataFrame) -> DataFrame:
    """Each distinct availability text with its occupied flag."""
    return calendar.select("available").distinct().select("available", occupancy_flag(F.col("available"))
                                                          .alias("occupied_flag"))


def parse_money_job(calendar: DataFrame) -> DataFrame:
    """Each distinct calendar price text with its parsed value."""
    return calendar.select("price").distinct().select("price", parse_money(F.col("price")).alias("parsed"))


def normalize_text_job(details: DataFrame) -> DataFrame:
    """Each distinct detail neighbourhood text with its normalised form."""
    return details.select("neighbourhood_cleansed").distinct().select(
        "neighbourhood_cleansed", normalize_name(F.col("neighbourhood_cleansed")).alias("normalized"))


def date_parts_job(calendar: DataFrame) -> DataFrame:
    """Each distinct parsed calendar date with day, month, quarter and year."""
    d = calendar.select(parse_date(F.col("date")).alias("d")).distinct()
    p = date_parts(F.col("d"))
    return d.select("d", p["day"].alias("day"), p["month"].alias("month"), p["quarter"].alias("quarter"),
                    p["year"].alias("year"))


def iso_week_job(calendar: DataFrame) -> DataFrame:
    """Each distinct parsed calendar date with its ISO week and calendar year."""
    d = calendar.select(parse_date(F.col("date")).alias("d")).distinct()
    return d.select("d", iso_week(F.col("d")).alias("week"), F.year("d").alias("year"))


def season_job(calendar: DataFrame) -> DataFrame:
    """Each distinct month of the parsed calendar dates (null included) with its season."""
    m = calendar.select(F.month(parse_date(F.col("date"))).alias("month")).distinct()
    return m.select("month", season(F.col("month")).alias("season"))


def join_left_suffix_job(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Every merged row: each listings row with every detail row of its id; clashing detail names get _det."""
    return left_join_suffix(listings, details, "id")


def join_normalized_lookup_job(details: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Each detail row's normalised neighbourhood with the borough of the first matching lookup row."""
    d = details.select("line_no", "id", normalize_name(F.col("neighbourhood_cleansed")).alias("neighborhood"))
    lk = borough_lookup(neighbourhoods)
    return null_safe_join(d, lk, ["neighborhood"], ["lookup_name"]).select("line_no", "id", "neighborhood", "borough")


def join_default_price_job(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Calendar rows with the unparsed price of every listings row of their listing (fan-out kept)."""
    c = calendar.select("listing_id", "date", "scraped_at")
    p = listings.select(F.col("id").alias("p_id"), F.col("price").alias("default_price"))
    return null_safe_join(c, p, ["listing_id"], ["p_id"]).drop("p_id")


def join_surrogate_key_job(calendar: DataFrame, listings: DataFrame, details: DataFrame) -> DataFrame:
    """Calendar rows with the listing dimension's surrogate key (null for an orphan)."""
    c = calendar.select("listing_id", "date", "scraped_at")
    d = dim_listing(listings, details).select("ListingID_BK", "listing_id_surrogate")
    return null_safe_join(c, d, ["listing_id"], ["ListingID_BK"]).drop("ListingID_BK")


def join_coordinates_job(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Calendar rows with the coordinates of their listing's first listings row."""
    c = calendar.select("listing_id", "date", "scraped_at")
    m = listing_location_map(listings).withColumnRenamed("listing_id", "m_id")
    return null_safe_join(c, m, ["listing_id"], ["m_id"]).drop("m_id")


def join_date_key_job(calendar: DataFrame) -> DataFrame:
    """Calendar rows with the date dimension's key (the null date has its own key)."""
    c = clean_calendar(calendar).select("listing_id", "date", "scraped_at")
    d = dim_date(calendar).select("date_id", F.col("full_date"))
    return null_safe_join(c, d, ["date"], ["full_date"]).drop("full_date")


def dedup_keep_first_job(details: DataFrame) -> DataFrame:
    """The first detail row (smallest line_no) of each id, whole."""
    return dedup_keep_first(details, ["id"], ["line_no"])


def first_non_null_job(listings: DataFrame) -> DataFrame:
    """Per listing id: first non-null latitude and first non-null longitude by line_no."""
    return first_non_null(listings, "id", ["latitude", "longitude"], "line_no")


def distinct_rows_job(calendar: DataFrame) -> DataFrame:
    """Distinct calendar rows, nulls equal."""
    return distinct_rows(calendar)


def row_count_job(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each source table."""
    out = None
    for name, df in tables.items():
        part = row_count(df).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def surrogate_key_arrival_job(listings: DataFrame) -> DataFrame:
    """Listings rows numbered 1..N in line_no order without a single-partition window."""
    return gapless_keys(listings.select("line_no", "id"), "line_no", "key")


def surrogate_key_sorted_job(calendar: DataFrame) -> DataFrame:
    """Distinct calendar date texts numbered 1..N ascending, null last."""
    return sorted_keys(calendar.select("date").distinct(), ["date"], "key")


def sort_rows_job(calendar: DataFrame) -> DataFrame:
    """Distinct calendar date texts sorted ascending with nulls last, with their position."""
    return sort_rows(calendar.select("date").distinct(), ["date"], position="position")


def empty_like_job(calendar: DataFrame) -> DataFrame:
    """Zero rows with the calendar's schema (how a target table's shape is created or reset)."""
    return empty_like(calendar)


def missing_keys_job(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct detail ids absent from the listing summary."""
    return missing_keys(details.select("id"), listings, ["id"])


# SQL statements of the results ------------------------------------------------------

PROJECT_COLUMNS_SQL = "SELECT room_type, id, name, id AS listing_id FROM listings"
RENAME_COLUMNS_SQL = ("SELECT line_no, id AS listing_id, name AS listing_name, host_id, host_name AS host, "
                      "neighbourhood, latitude, longitude, room_type, price, minimum_nights, number_of_reviews, "
                      "last_review, reviews_per_month, license, last_scraped FROM listings")
DROP_COLUMNS_SQL = "SELECT * EXCLUDE (line_no, license) FROM listings"
NORMALIZE_HEADERS_SQL = "SELECT * FROM listings_details"
FILTER_MISMATCH_SQL = "WITH " + q.FIRST_DETAIL + """
SELECT l.id, l.name, l.room_type, d.name AS name_det, d.room_type AS room_type_det
FROM listings l JOIN first_detail d ON l.id = d.id
WHERE coalesce(l.name <> d.name, true) OR coalesce(l.room_type <> d.room_type, true)"""
PARSE_DATE_SQL = "SELECT DISTINCT date, CAST(date AS DATE) AS parsed FROM calendar"
OCCUPANCY_FLAG_SQL = ("SELECT DISTINCT available, CASE WHEN available = 't' THEN 0 ELSE 1 END AS occupied_flag "
                      "FROM calendar")
PARSE_MONEY_SQL = f"SELECT DISTINCT price, {q.money('price')} AS parsed FROM calendar"
NORMALIZE_TEXT_SQL = (f"SELECT DISTINCT neighbourhood_cleansed, {q.norm('neighbourhood_cleansed')} AS normalized "
                      "FROM listings_details")
DATE_PARTS_SQL = """SELECT d, day(d) AS day, month(d) AS month, quarter(d) AS quarter, year(d) AS year
FROM (SELECT DISTINCT CAST(date AS DATE) AS d FROM calendar)"""
ISO_WEEK_SQL = "SELECT d, weekofyear(d) AS week, year(d) AS year FROM (SELECT DISTINCT CAST(date AS DATE) AS d FROM calendar)"
SEASON_SQL = f"SELECT month, {q.season('month')} AS season FROM (SELECT DISTINCT month(CAST(date AS DATE)) AS month FROM calendar)"


def _suffix_join_sql() -> str:
    left = [c for c, _ in SOURCE_SCHEMAS["listings"]]
    right = [c for c, _ in SOURCE_SCHEMAS["listings_details"] if c != "id"]
    cols = [f"l.{c}" for c in left] + [f"d.{c} AS {c}_det" if c in left else f"d.{c}" for c in right]
    return f"SELECT {', '.join(cols)} FROM listings l LEFT JOIN listings_details d ON l.id IS NOT DISTINCT FROM d.id"


JOIN_LEFT_SUFFIX_SQL = _suffix_join_sql()
JOIN_NORMALIZED_LOOKUP_SQL = "WITH " + q.LOOKUP + f"""
SELECT d.line_no, d.id, {q.norm('d.neighbourhood_cleansed')} AS neighborhood, k.neighbourhood_group AS borough
FROM listings_details d LEFT JOIN lookup k ON {q.norm('d.neighbourhood_cleansed')} IS NOT DISTINCT FROM k.nname"""
JOIN_DEFAULT_PRICE_SQL = """SELECT c.listing_id, c.date, c.scraped_at, l.price AS default_price
FROM calendar c LEFT JOIN listings l ON c.listing_id IS NOT DISTINCT FROM l.id"""
JOIN_SURROGATE_KEY_SQL = "WITH " + ",\n".join([q.FIRST_LISTING, q.FIRST_DETAIL, q.DIM_LISTING]) + """
SELECT c.listing_id, c.date, c.scraped_at, d.listing_id_surrogate
FROM calendar c LEFT JOIN dim_listing d ON c.listing_id IS NOT DISTINCT FROM d.ListingID_BK"""
JOIN_COORDINATES_SQL = "WITH " + ",\n".join([q.FIRST_LISTING, q.LOCATION_MAP]) + """
SELECT c.listing_id, c.date, c.scraped_at, m.latitude, m.longitude
FROM calendar c LEFT JOIN location_map m ON c.listing_id IS NOT DISTINCT FROM m.listing_id"""
JOIN_DATE_KEY_SQL = "WITH " + q.DIM_DATE + """
SELECT c.listing_id, CAST(c.date AS DATE) AS date, c.scraped_at, d.date_id
FROM calendar c LEFT JOIN dim_date d ON CAST(c.date AS DATE) IS NOT DISTINCT FROM d.full_date"""
DEDUP_KEEP_FIRST_SQL = "WITH " + q.FIRST_DETAIL + "\nSELECT * FROM first_detail"
FIRST_NON_NULL_SQL = """SELECT id, arg_min(latitude, line_no) FILTER (WHERE latitude IS NOT NULL) AS latitude,
       arg_min(longitude, line_no) FILTER (WHERE longitude IS NOT NULL) AS longitude
FROM listings WHERE id IS NOT NULL GROUP BY id"""
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM calendar"
ROW_COUNT_SQL = "\nUNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
                                    for t in SOURCE_SCHEMAS)
SURROGATE_KEY_ARRIVAL_SQL = "SELECT line_no, id, row_number() OVER (ORDER BY line_no) AS key FROM listings"
SURROGATE_KEY_SORTED_SQL = ("SELECT date, row_number() OVER (ORDER BY date ASC NULLS LAST) AS key "
                            "FROM (SELECT DISTINCT date FROM calendar)")
SORT_ROWS_SQL = ("SELECT date, row_number() OVER (ORDER BY date ASC NULLS LAST) AS position "
                 "FROM (SELECT DISTINCT date FROM calendar)")
EMPTY_LIKE_SQL = "SELECT * FROM calendar LIMIT 0"
MISSING_KEYS_SQL = "SELECT DISTINCT id FROM listings_details d WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.id = d.id)"
