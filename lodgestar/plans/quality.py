"""Source-quality audits run before and between refreshes.

Every audit aggregates map-side first (counts per key, per row value or per
name), so repeated rows, a hot listing or a hot host shrink to one partial row
per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgestar.functions import money_form, normalize_name, valid_date_text
from lodgestar.functions.money import is_plain_money
from lodgestar.functions.text import EDGE_WHITESPACE
from lodgestar.operators import dedup_keep_first
from lodgestar.plans import sqlparts as q
from lodgestar.sources.tables import SOURCE_SCHEMAS

CALENDAR_COLUMNS = [c for c, _ in SOURCE_SCHEMAS["calendar"]]
_BLANK = f"^{EDGE_WHITESPACE}*$"


def _value_text(c: Column, typ: T.DataType) -> Column:
    """Text that is equal exactly where the values are."""
    if isinstance(typ, T.StringType):
        return c
    if isinstance(typ, (T.FloatType, T.DoubleType)):
        return (c + F.lit(0.0)).cast("string")  # -0.0 equals 0.0
    return F.to_json(c) if isinstance(typ, T.ArrayType) else c.cast("string")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, nulls, distinct non-null values and blank strings.

    Rows become (column, value) pairs, counted per distinct value and then per column. So a common value leaves each
    task once, and no row is copied whole for each of its columns.
    """
    out = None
    for name, df in tables.items():
        fields = df.schema.fields
        pairs = [F.struct(F.lit(i).alias("place"), _value_text(F.col(f"`{f.name}`"), f.dataType).alias("value"))
                 for i, f in enumerate(fields)]
        values = (df.select(F.inline(F.array(*pairs))).groupBy("place", "value")
                  .agg(F.count(F.lit(1)).alias("rows")))
        texts = [i for i, f in enumerate(fields) if isinstance(f.dataType, T.StringType)]
        blank = F.col("place").isin(texts) & F.col("value").rlike(_BLANK)
        counts = values.groupBy("place").agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
            F.sum(F.when(blank, F.col("rows")).otherwise(0)).alias("blank_values"))
        # A table without rows has no pairs, but its columns are listed.
        columns = df.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(fields)],
                                                  "place int, column_name string")
        part = columns.join(counts, "place", "left").select(
            F.lit(name).alias("table_name"), "column_name",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("row_count", "nulls", "distinct_values", "blank_values")])
        out = part if out is None else out.unionByName(part)
    return out


def calendar_duplicate_rows(calendar: DataFrame) -> DataFrame:
    """Distinct calendar rows occurring more than once, with their number of copies."""
    return (calendar.groupBy(*CALENDAR_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select(*CALENDAR_COLUMNS, F.col("copies").cast("bigint")))


def superseded_calendar_rows(calendar: DataFrame) -> DataFrame:
    """Per listing: rows replaced by a later snapshot of the same night, and the nights affected."""
    snaps = (calendar.where(F.col("date").isNotNull())
             .groupBy("listing_id", "date", "scraped_at").agg(F.count(F.lit(1)).alias("n")))
    nights = snaps.groupBy("listing_id", "date").agg((F.sum("n") - F.max_by("n", "scraped_at")).alias("replaced"))
    return (nights.where("replaced > 0").groupBy("listing_id")
            .agg(F.sum("replaced").alias("superseded_rows"), F.count(F.lit(1)).alias("nights_affected")))


def orphan_calendar_rows(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Calendar listing ids with no listings row, with their calendar row counts."""
    per = calendar.groupBy("listing_id").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    ids = listings.select(F.col("id").alias("listing_id")).distinct()
    return per.join(ids, "listing_id", "left_anti")


def details_coverage(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Ids not matched one to one between the summary and the detail export."""
    ids = listings.select(F.col("id").alias("listing_id")).distinct().withColumn("in_listings", F.lit(True))
    det = details.groupBy(F.col("id").alias("listing_id")).agg(F.count(F.lit(1)).alias("detail_rows"))
    j = ids.join(det, ids["listing_id"].eqNullSafe(det["listing_id"]), "full_outer").select(
        F.coalesce(ids["listing_id"], det["listing_id"]).alias("listing_id"),
        F.col("in_listings"), F.coalesce(F.col("detail_rows"), F.lit(0)).cast("bigint").alias("detail_rows"))
    status = (F.when(F.col("in_listings").isNotNull() & (F.col("detail_rows") == 0), "no_details")
              .when(F.col("in_listings").isNull(), "no_listing")
              .when(F.col("detail_rows") > 1, "repeated_details"))
    return j.select("listing_id", status.alias("status"), "detail_rows").where(F.col("status").isNotNull())


def unmatched_neighbourhoods(details: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Normalised detail neighbourhood names with no lookup row, with rows and listings affected."""
    names = details.select(normalize_name(F.col("neighbourhood_cleansed")).alias("neighborhood"), "id") \
        .where(F.col("neighborhood").isNotNull())
    per = names.groupBy("neighborhood").agg(F.count(F.lit(1)).cast("bigint").alias("detail_rows"),
                                            F.count_distinct("id").cast("bigint").alias("listings"))
    lookup = neighbourhoods.select(normalize_name(F.col("neighbourhood")).alias("neighborhood")) \
        .where(F.col("neighborhood").isNotNull()).distinct()
    return per.join(lookup, "neighborhood", "left_anti")


def host_name_variants(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Hosts with more than one distinct display name across both exports."""
    pairs = (listings.select("host_id", "host_name").unionByName(details.select("host_id", "host_name"))
             .where(F.col("host_name").isNotNull()).distinct())
    return (pairs.groupBy("host_id").agg(F.sort_array(F.collect_list("host_name")).alias("names"))
            .withColumn("name_count", F.size("names").cast("int")).where(F.col("name_count") > 1))


def lookup_conflicts(neighbourhoods: DataFrame) -> DataFrame:
    """Normalised lookup names with several rows: their boroughs and the first row's borough."""
    n = neighbourhoods.select("line_no", normalize_name(F.col("neighbourhood")).alias("neighborhood"),
                              "neighbourhood_group")
    agg = n.groupBy("neighborhood").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.sort_array(F.collect_set("neighbourhood_group")).alias("boroughs"),
        F.min_by(F.struct("neighbourhood_group"), F.col("line_no"))["neighbourhood_group"].alias("winner"))
    return agg.where(F.col("row_count") > 1)


def listing_profile_completeness(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Per listing id: descriptive fields missing across its summary row and first detail row."""
    first = dedup_keep_first(listings.select("id", "line_no", "name", "host_name", "price"), ["id"], ["line_no"])
    det = dedup_keep_first(details.select("id", "line_no", "description", "property_type",
                                          "neighbourhood_cleansed", "city", "bedrooms", "review_scores_rating"),
                           ["id"], ["line_no"]).withColumnRenamed("id", "d_id").withColumnRenamed("line_no", "d_line")
    j = first.join(det, first["id"].eqNullSafe(det["d_id"]), "left")
    fields = ["name", "host_name", "price", "description", "property_type", "neighbourhood_cleansed", "city",
              "bedrooms", "review_scores_rating"]
    missing = sum((F.col(f).isNull().cast("int") for f in fields), F.lit(0))
    return j.select(F.col("id").alias("listing_id"), missing.cast("int").alias("missing_fields"),
                    F.col("d_line").isNotNull().alias("has_details"))


def money_text_forms(calendar: DataFrame, details: DataFrame) -> DataFrame:
    """Counts of null, plain, separator-carrying and unparsable money text per audited column."""
    cal = calendar.select(F.explode(F.array(
        F.struct(F.lit("calendar.price").alias("column_name"), money_form(F.col("price")).alias("form")),
        F.struct(F.lit("calendar.adjusted_price").alias("column_name"),
                 money_form(F.col("adjusted_price")).alias("form")))).alias("p")).select("p.*")
    det = details.select(F.lit("listings_details.price").alias("column_name"), money_form(F.col("price")).alias("form"))
    return cal.unionByName(det).groupBy("column_name", "form").agg(F.count(F.lit(1)).cast("bigint").alias("value_count"))


def calendar_reject_reason(calendar: DataFrame) -> DataFrame:
    """Calendar rows with ``reason``: 'bad_date', 'bad_price' or null for a clean row."""
    bad_date = F.col("date").isNotNull() & ~valid_date_text(F.col("date"))
    bad_price = F.col("price").isNotNull() & ~is_plain_money(F.col("price"))
    return calendar.withColumn("reason", F.when(bad_date, "bad_date").when(bad_price, "bad_price"))


def write_validated_calendar(calendar: DataFrame, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the calendar to the new folder ``path``, parted into clean rows and rows per reason.

    The calendar is read and written once. Returns the clean rows, the
    quarantined rows with their reason, and the row count per reason, all read
    from what was written.
    """
    reason = F.coalesce("reason", F.lit("clean"))
    calendar_reject_reason(calendar).withColumn("reason", reason).write.partitionBy("reason").parquet(path)
    schema = T.StructType([*calendar.schema.fields, T.StructField("reason", T.StringType())])
    written = calendar.sparkSession.read.schema(schema).parquet(path)
    clean = written.where("reason = 'clean'").drop("reason")
    bad = written.where("reason != 'clean'").select("listing_id", "date", "price", "scraped_at", "reason")
    return clean, bad, written.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


# SQL statements of the results ------------------------------------------------------

_RE_WS = "[\\p{Z}\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x85]"


def _profile_sql() -> str:
    parts = []
    for table, cols in SOURCE_SCHEMAS.items():
        for col, typ in cols:
            blank = (f"count(*) FILTER (WHERE regexp_full_match(\"{col}\", '{_RE_WS}*'))"
                     if typ == "string" else "0")
            parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS row_count, "
                         f"count(*) - count(\"{col}\") AS nulls, count(DISTINCT \"{col}\") AS distinct_values, "
                         f"CAST({blank} AS BIGINT) AS blank_values FROM {table}")
    return "\nUNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()

CALENDAR_DUPLICATE_ROWS_SQL = """
SELECT listing_id, date, available, price, adjusted_price, minimum_nights, maximum_nights, scraped_at,
       count(*) AS copies
FROM calendar GROUP BY ALL HAVING count(*) > 1"""

SUPERSEDED_CALENDAR_ROWS_SQL = """
SELECT listing_id, count(*) AS superseded_rows, count(DISTINCT date) AS nights_affected
FROM (SELECT *, max(scraped_at) OVER (PARTITION BY listing_id, date) AS latest FROM calendar WHERE date IS NOT NULL)
WHERE scraped_at < latest GROUP BY listing_id"""

ORPHAN_CALENDAR_ROWS_SQL = """
SELECT listing_id, count(*) AS row_count FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.id = c.listing_id) GROUP BY listing_id"""

DETAILS_COVERAGE_SQL = """
WITH ids AS (SELECT DISTINCT id FROM listings),
det AS (SELECT id, count(*) AS n FROM listings_details GROUP BY id),
j AS (SELECT coalesce(ids.id, det.id) AS listing_id, ids.id IS NOT NULL AS in_listings, coalesce(det.n, 0) AS n
      FROM ids FULL OUTER JOIN det ON ids.id IS NOT DISTINCT FROM det.id)
SELECT listing_id, CASE WHEN in_listings AND n = 0 THEN 'no_details' WHEN NOT in_listings THEN 'no_listing'
                        ELSE 'repeated_details' END AS status, CAST(n AS BIGINT) AS detail_rows
FROM j WHERE (in_listings AND n = 0) OR NOT in_listings OR n > 1"""

UNMATCHED_NEIGHBOURHOODS_SQL = f"""
SELECT {q.norm('neighbourhood_cleansed')} AS neighborhood, count(*) AS detail_rows, count(DISTINCT id) AS listings
FROM listings_details WHERE {q.norm('neighbourhood_cleansed')} IS NOT NULL
  AND {q.norm('neighbourhood_cleansed')} NOT IN (SELECT {q.norm('neighbourhood')} FROM neighbourhoods
                                                WHERE neighbourhood IS NOT NULL)
GROUP BY 1"""

HOST_NAME_VARIANTS_SQL = """
SELECT host_id, list_sort(list(DISTINCT host_name)) AS names, CAST(count(DISTINCT host_name) AS INTEGER) AS name_count
FROM (SELECT host_id, host_name FROM listings UNION ALL SELECT host_id, host_name FROM listings_details)
WHERE host_name IS NOT NULL GROUP BY host_id HAVING count(DISTINCT host_name) > 1"""

LOOKUP_CONFLICTS_SQL = f"""
WITH n AS (SELECT line_no, {q.norm('neighbourhood')} AS neighborhood, neighbourhood_group FROM neighbourhoods)
SELECT neighborhood, count(*) AS row_count,
       list_sort(list(DISTINCT neighbourhood_group) FILTER (WHERE neighbourhood_group IS NOT NULL)) AS boroughs,
       (SELECT n2.neighbourhood_group FROM n n2 WHERE n2.neighborhood IS NOT DISTINCT FROM n.neighborhood
        ORDER BY n2.line_no LIMIT 1) AS winner
FROM n GROUP BY neighborhood HAVING count(*) > 1"""

LISTING_PROFILE_COMPLETENESS_SQL = "WITH " + q.FIRST_LISTING + ",\n" + q.FIRST_DETAIL + """
SELECT l.id AS listing_id,
  CAST((l.name IS NULL)::INT + (l.host_name IS NULL)::INT + (l.price IS NULL)::INT + (d.description IS NULL)::INT
     + (d.property_type IS NULL)::INT + (d.neighbourhood_cleansed IS NULL)::INT + (d.city IS NULL)::INT
     + (d.bedrooms IS NULL)::INT + (d.review_scores_rating IS NULL)::INT AS INTEGER) AS missing_fields,
  d.line_no IS NOT NULL AS has_details
FROM first_listing l LEFT JOIN first_detail d ON l.id IS NOT DISTINCT FROM d.id"""


def _form_sql(expr: str) -> str:
    return (f"CASE WHEN {expr} IS NULL THEN 'null' "
            f"WHEN NOT regexp_full_match(replace(replace({expr}, '$', ''), ',', ''), '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN 'bad' WHEN contains({expr}, ',') THEN 'separators' ELSE 'plain' END")


MONEY_TEXT_FORMS_SQL = f"""
SELECT column_name, form, count(*) AS value_count FROM (
  SELECT 'calendar.price' AS column_name, {_form_sql('price')} AS form FROM calendar
  UNION ALL SELECT 'calendar.adjusted_price', {_form_sql('adjusted_price')} FROM calendar
  UNION ALL SELECT 'listings_details.price', {_form_sql('price')} FROM listings_details)
GROUP BY 1, 2"""

VALIDATE_CALENDAR_SQL = """
SELECT listing_id, date, price, scraped_at, reason FROM (
  SELECT *, CASE
    WHEN date IS NOT NULL AND NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                   AND try_strptime(date, '%Y-%m-%d') IS NOT NULL) THEN 'bad_date'
    WHEN price IS NOT NULL AND NOT regexp_full_match(replace(replace(price, '$', ''), ',', ''),
                                                      '-?[0-9]+(\\.[0-9]+)?') THEN 'bad_price' END AS reason
  FROM calendar) WHERE reason IS NOT NULL"""
