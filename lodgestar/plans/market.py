"""Market reports over the current calendar (latest snapshot of each listing-night).

Per-listing attributes (neighbourhood, borough, room type, host) are joined
after the nights are aggregated per listing, or per listing and month, so the
large calendar side is reduced map-side before it meets any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.functions import month_start
from lodgestar.operators import dedup_keep_first
from lodgestar.operators.ranking import rank_within
from lodgestar.plans import sqlparts as q
from lodgestar.plans.measures import MONEY, exact_mean, money_sum, money_total, ratio
from lodgestar.plans.star import dim_location, first_detail_rows, first_listing_rows, listing_location_map


def listing_place(listings: DataFrame, details: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """listing_id -> neighborhood and borough of the location row at its first coordinates."""
    m = listing_location_map(listings)
    loc = dim_location(listings, details, neighbourhoods).select(
        F.col("latitude").alias("l_lat"), F.col("longitude").alias("l_lon"), "neighborhood", "borough")
    return (m.join(loc, m["latitude"].eqNullSafe(loc["l_lat"]) & m["longitude"].eqNullSafe(loc["l_lon"]), "left")
            .select("listing_id", "neighborhood", "borough"))


def _with_place(per_listing: DataFrame, place: DataFrame) -> DataFrame:
    p = place.withColumnRenamed("listing_id", "p_id")
    return per_listing.join(p, per_listing["listing_id"].eqNullSafe(p["p_id"]), "left").drop("p_id")


def _monthly(current: DataFrame, *extra) -> DataFrame:
    """Per (listing_id, month): nights, occupied nights, occupied revenue (decimal) and priced occupied nights."""
    occ = F.col("occupied_flag") == 1
    return (current.withColumn("month", month_start(F.col("date")))
            .groupBy("listing_id", "month", *extra)
            .agg(F.count(F.lit(1)).alias("nights"),
                 F.count(F.when(occ, 1)).alias("occupied_nights"),
                 money_sum(F.when(occ, F.col("night_price"))).alias("revenue_dec"),
                 F.count(F.when(occ, F.col("night_price"))).alias("occupied_priced")))


def monthly_listing_revenue(current: DataFrame) -> DataFrame:
    """Per listing and month: nights, occupied nights, revenue and average occupied price."""
    m = _monthly(current)
    return m.select(
        "listing_id", "month", F.col("nights").cast("bigint"), F.col("occupied_nights").cast("bigint"),
        F.coalesce(F.col("revenue_dec"), F.lit(0).cast(MONEY)).cast("double").alias("revenue"),
        ratio(F.col("revenue_dec").cast("double"), F.col("occupied_priced")).alias("avg_occupied_price"))


def neighbourhood_occupancy_rate(current: DataFrame, place: DataFrame) -> DataFrame:
    """Per neighbourhood and month: listings, nights, occupied nights and occupancy rate."""
    m = _with_place(_monthly(current), place)
    return (m.groupBy("neighborhood", "month")
            .agg(F.count_distinct("listing_id").alias("listings"), F.sum("nights").alias("nights"),
                 F.sum("occupied_nights").alias("occupied_nights"))
            .select("neighborhood", "month", F.col("listings").cast("bigint"), F.col("nights").cast("bigint"),
                    F.col("occupied_nights").cast("bigint"),
                    ratio(F.col("occupied_nights"), F.col("nights")).alias("occupancy_rate")))


def average_daily_rate_by_room_type(current: DataFrame, listings: DataFrame) -> DataFrame:
    """Per room type and month: occupied priced nights and their mean price (ADR)."""
    sold = current.where((F.col("occupied_flag") == 1) & F.col("night_price").isNotNull())
    per = (sold.withColumn("month", month_start(F.col("date"))).groupBy("listing_id", "month")
           .agg(F.count(F.lit(1)).alias("n"), money_sum(F.col("night_price")).alias("s")))
    rooms = first_listing_rows(listings).select(F.col("id").alias("r_id"), "room_type")
    j = per.join(rooms, per["listing_id"].eqNullSafe(rooms["r_id"]), "left")
    return (j.groupBy("room_type", "month")
            .agg(F.sum("n").cast("bigint").alias("occupied_priced_nights"), F.sum("s").alias("s"))
            .select("room_type", "month", "occupied_priced_nights",
                    (F.col("s").cast("double") / F.col("occupied_priced_nights")).alias("adr")))


def revpar_by_borough_month(current: DataFrame, place: DataFrame) -> DataFrame:
    """Per borough and month: nights, occupied revenue and revenue per available night."""
    m = _with_place(_monthly(current), place)
    return (m.groupBy("borough", "month")
            .agg(F.sum("nights").cast("bigint").alias("nights"), F.sum("revenue_dec").alias("r"))
            .select("borough", "month", "nights",
                    F.coalesce(F.col("r"), F.lit(0).cast(MONEY)).cast("double").alias("revenue"))
            .withColumn("revpar", ratio(F.col("revenue"), F.col("nights"))))


def listing_revenue(current: DataFrame) -> DataFrame:
    """Per listing with at least one night: occupied revenue (exact, 0 when none), nights, occupied nights."""
    occ = F.col("occupied_flag") == 1
    return current.groupBy("listing_id").agg(
        money_total(F.when(occ, F.col("night_price"))).alias("revenue"),
        F.count(F.lit(1)).alias("nights"), F.count(F.when(occ, 1)).alias("occupied_nights"))


def top_listings_by_revenue(current: DataFrame, place: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue listings per borough, ties to the smaller id, ranked 1..n.

    ``row_number() <= n`` is cut to n rows per borough in every task before the
    shuffle, so a borough holding most listings never reaches one task whole.
    """
    r = _with_place(listing_revenue(current), place)
    w = Window.partitionBy("borough").orderBy(F.col("revenue").desc(), F.col("listing_id").asc())
    return (r.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("borough", F.col("rank").cast("int"), "listing_id", "revenue"))


def host_portfolio_summary(current: DataFrame, listings: DataFrame) -> DataFrame:
    """Per host: first-row host name, listings, nights, occupied nights, revenue and occupancy."""
    names = dedup_keep_first(listings.select("host_id", "line_no", "host_name"), ["host_id"], ["line_no"]) \
        .select("host_id", "host_name")
    pairs = listings.select("host_id", F.col("id").alias("listing_id")).distinct()
    per = current.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("nights"), F.count(F.when(F.col("occupied_flag") == 1, 1)).alias("occ"),
        money_sum(F.when(F.col("occupied_flag") == 1, F.col("night_price"))).alias("rev"))
    j = pairs.join(per, pairs["listing_id"].eqNullSafe(per["listing_id"]), "left").drop(per["listing_id"])
    agg = j.groupBy("host_id").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.coalesce(F.sum("nights"), F.lit(0)).cast("bigint").alias("nights"),
        F.coalesce(F.sum("occ"), F.lit(0)).cast("bigint").alias("occupied_nights"),
        F.coalesce(F.sum("rev"), F.lit(0).cast(MONEY)).cast("double").alias("revenue"))
    out = agg.join(names, agg["host_id"].eqNullSafe(names["host_id"]), "left").drop(names["host_id"])
    return out.select("host_id", "host_name", F.col("listings").cast("bigint"), "nights", "occupied_nights",
                      "revenue", ratio(F.col("occupied_nights"), F.col("nights")).alias("occupancy_rate"))


def revenue_cube_borough_room_month(current: DataFrame, place: DataFrame, listings: DataFrame) -> DataFrame:
    """Occupied nights and revenue for all subsets of (borough, room_type, month), with grouping_id."""
    occ = current.where(F.col("occupied_flag") == 1)
    per = (occ.withColumn("month", month_start(F.col("date"))).groupBy("listing_id", "month")
           .agg(F.count(F.lit(1)).alias("n"), money_sum(F.col("night_price")).alias("s")))
    rooms = listings.select(F.col("id").alias("r_id"), "room_type")
    j = _with_place(per, place).join(rooms, F.col("listing_id").eqNullSafe(rooms["r_id"]), "left")
    return (j.cube("borough", "room_type", "month")
            .agg(F.grouping_id().cast("int").alias("grouping_id"),
                 F.sum("n").cast("bigint").alias("occupied_nights"),
                 F.sum("s").cast("double").alias("revenue"))
            .select("borough", "room_type", "month", "grouping_id", "occupied_nights", "revenue"))


def weekend_premium(current: DataFrame, place: DataFrame) -> DataFrame:
    """Per neighbourhood: mean Friday/Saturday price, mean other-night price and their ratio."""
    priced = current.where(F.col("night_price").isNotNull())
    wk = F.dayofweek(F.col("date")).isin(6, 7)
    per = priced.groupBy("listing_id").agg(
        F.count(F.when(wk, 1)).alias("wn"), money_sum(F.when(wk, F.col("night_price"))).alias("ws"),
        F.count(F.when(~wk, 1)).alias("dn"), money_sum(F.when(~wk, F.col("night_price"))).alias("ds"))
    agg = (_with_place(per, place).groupBy("neighborhood")
           .agg(F.sum("wn").alias("wn"), F.sum("ws").alias("ws"), F.sum("dn").alias("dn"), F.sum("ds").alias("ds")))
    we = ratio(F.col("ws").cast("double"), F.col("wn"))
    wd = ratio(F.col("ds").cast("double"), F.col("dn"))
    return agg.select("neighborhood", we.alias("weekend_avg"), wd.alias("weekday_avg")) \
        .withColumn("premium", ratio(F.col("weekend_avg"), F.col("weekday_avg")))


def price_vs_default_gap(current: DataFrame, listings: DataFrame) -> DataFrame:
    """Per listing: default price, priced nights, their mean and the ratio to the default."""
    per = current.where(F.col("night_price").isNotNull()).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("nights"), money_sum(F.col("night_price")).alias("s"))
    dp = first_listing_rows(listings.where(F.col("price").isNotNull())) \
        .select(F.col("id").alias("d_id"), F.col("price").alias("default_price"))
    j = dp.join(per, dp["d_id"] == per["listing_id"], "inner")
    avg = F.col("s").cast("double") / F.col("nights")
    return j.select("listing_id", "default_price", F.col("nights").cast("bigint"), avg.alias("avg_night_price"),
                    ratio(avg, F.col("default_price")).alias("gap_ratio"))


def listing_rank_in_neighbourhood(current: DataFrame, place: DataFrame) -> DataFrame:
    """Revenue rank of each listing within its neighbourhood: dense rank and percent rank.

    Ranks come from :func:`rank_within`, so a neighbourhood holding most
    listings is never sorted in one task.
    """
    r = _with_place(listing_revenue(current), place).select("listing_id", "neighborhood", "revenue")
    ranked = rank_within(r, ["neighborhood"], "revenue")
    pct = F.when(F.col("group_size") > 1, (F.col("rank") - 1) / (F.col("group_size") - 1)).otherwise(F.lit(0.0))
    return ranked.select("listing_id", "neighborhood", "revenue", "dense_rank", pct.alias("percent_rank"))


def price_outlier_nights(current: DataFrame, factor: float = 3.0) -> DataFrame:
    """Nights priced above ``factor`` times their listing's median night price."""
    priced = current.where(F.col("night_price").isNotNull())
    med = priced.groupBy("listing_id").agg(F.median("night_price").alias("median_price"))
    med = med.withColumnRenamed("listing_id", "m_id")
    j = priced.join(med, priced["listing_id"] == med["m_id"], "inner")
    return (j.where(F.col("night_price") > F.lit(factor) * F.col("median_price"))
            .select("listing_id", "date", "night_price", "median_price",
                    (F.col("night_price") / F.col("median_price")).alias("ratio")))


def superhost_performance(current: DataFrame, details: DataFrame) -> DataFrame:
    """Per superhost flag of the listing's first detail row: listings, nights, occupancy and mean price."""
    flags = first_detail_rows(details).select(F.col("id").alias("f_id"), "host_is_superhost")
    per = current.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("nights"), F.count(F.when(F.col("occupied_flag") == 1, 1)).alias("occ"),
        money_sum(F.col("night_price")).alias("s"), F.count("night_price").alias("priced"))
    j = per.join(flags, per["listing_id"].eqNullSafe(flags["f_id"]), "left")
    agg = j.groupBy("host_is_superhost").agg(
        F.count_distinct("listing_id").alias("listings"), F.sum("nights").alias("nights"),
        F.sum("occ").alias("occ"), F.sum("s").alias("s"), F.sum("priced").alias("priced"))
    return agg.select("host_is_superhost", F.col("listings").cast("bigint"), F.col("nights").cast("bigint"),
                      ratio(F.col("occ"), F.col("nights")).alias("occupancy_rate"),
                      ratio(F.col("s").cast("double"), F.col("priced")).alias("avg_night_price"))


def exact_price_quantiles(current: DataFrame, place: DataFrame) -> DataFrame:
    """Per neighbourhood: n and the 0.5, 0.9 and 0.99 inverse-distribution quantiles of night prices.

    ``percentile_disc`` keeps a value-to-count map per group and merges maps
    across tasks, so a neighbourhood's rows are never gathered in one place.
    """
    v = _with_place(current.where(F.col("night_price").isNotNull()).select("listing_id", "night_price"), place)
    return v.groupBy("neighborhood").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        *[F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY night_price)").alias(name)
          for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))])


def approx_price_quantiles(current: DataFrame, place: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per neighbourhood: n exactly and sketch-based 0.5, 0.9 and 0.99 quantiles (rank error 1/accuracy)."""
    v = _with_place(current.where(F.col("night_price").isNotNull()).select("listing_id", "night_price"), place)
    qs = F.percentile_approx("night_price", [0.5, 0.9, 0.99], accuracy)
    return (v.groupBy("neighborhood").agg(F.count(F.lit(1)).cast("bigint").alias("n"), qs.alias("qs"))
            .select("neighborhood", "n", F.col("qs")[0].alias("p50"), F.col("qs")[1].alias("p90"),
                    F.col("qs")[2].alias("p99")))


# SQL statements of the results ------------------------------------------------------

_CUR = "WITH " + q.CURRENT
_PLACE = "WITH " + q.CURRENT + ",\n" + q.PLACE_CTES
_MONTH = "CAST(date_trunc('month', c.date) AS DATE)"

MONTHLY_LISTING_REVENUE_SQL = _CUR + f"""
SELECT listing_id, {_MONTH} AS month, count(*) AS nights,
       count(*) FILTER (WHERE occupied_flag = 1) AS occupied_nights,
       {q.cents_sum('CASE WHEN occupied_flag = 1 THEN night_price END')} AS revenue,
       CAST(sum(CAST(night_price AS DECIMAL(18,2))) FILTER (WHERE occupied_flag = 1) AS DOUBLE)
         / nullif(count(night_price) FILTER (WHERE occupied_flag = 1), 0) AS avg_occupied_price
FROM current_calendar c GROUP BY 1, 2"""

NEIGHBOURHOOD_OCCUPANCY_RATE_SQL = _PLACE + f"""
SELECT p.neighborhood, {_MONTH} AS month, count(DISTINCT c.listing_id) AS listings, count(*) AS nights,
       count(*) FILTER (WHERE occupied_flag = 1) AS occupied_nights,
       count(*) FILTER (WHERE occupied_flag = 1) / count(*) AS occupancy_rate
FROM current_calendar c LEFT JOIN listing_place p ON c.listing_id IS NOT DISTINCT FROM p.listing_id
GROUP BY 1, 2"""

AVERAGE_DAILY_RATE_BY_ROOM_TYPE_SQL = _CUR + ",\n" + q.FIRST_LISTING + f"""
SELECT l.room_type, {_MONTH} AS month, count(*) AS occupied_priced_nights,
       CAST(sum(CAST(c.night_price AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS adr
FROM current_calendar c LEFT JOIN first_listing l ON c.listing_id IS NOT DISTINCT FROM l.id
WHERE c.occupied_flag = 1 AND c.night_price IS NOT NULL
GROUP BY 1, 2"""

REVPAR_BY_BOROUGH_MONTH_SQL = _PLACE + f"""
SELECT p.borough, {_MONTH} AS month, count(*) AS nights,
       {q.cents_sum('CASE WHEN occupied_flag = 1 THEN night_price END')} AS revenue,
       {q.cents_sum('CASE WHEN occupied_flag = 1 THEN night_price END')} / count(*) AS revpar
FROM current_calendar c LEFT JOIN listing_place p ON c.listing_id IS NOT DISTINCT FROM p.listing_id
GROUP BY 1, 2"""

_LISTING_REVENUE = f""",
listing_revenue AS (
  SELECT listing_id, {q.cents_sum('CASE WHEN occupied_flag = 1 THEN night_price END')} AS revenue
  FROM current_calendar GROUP BY listing_id)"""

TOP_LISTINGS_BY_REVENUE_SQL = _PLACE + _LISTING_REVENUE + """
SELECT borough, CAST(rank AS INTEGER) AS rank, listing_id, revenue FROM (
  SELECT p.borough, r.listing_id, r.revenue,
         row_number() OVER (PARTITION BY p.borough ORDER BY r.revenue DESC, r.listing_id) AS rank
  FROM listing_revenue r LEFT JOIN listing_place p ON r.listing_id IS NOT DISTINCT FROM p.listing_id)
WHERE rank <= 10"""

HOST_PORTFOLIO_SUMMARY_SQL = _CUR + f""",
names AS (SELECT host_id, host_name FROM (
  SELECT host_id, host_name, row_number() OVER (PARTITION BY host_id ORDER BY line_no) AS rn FROM listings)
  WHERE rn = 1),
pairs AS (SELECT DISTINCT host_id, id FROM listings),
per AS (SELECT listing_id, count(*) AS nights, count(*) FILTER (WHERE occupied_flag = 1) AS occ,
               sum(CAST(night_price AS DECIMAL(18,2))) FILTER (WHERE occupied_flag = 1) AS rev
        FROM current_calendar GROUP BY listing_id)
SELECT p.host_id, n.host_name, count(DISTINCT p.id) AS listings,
       CAST(coalesce(sum(per.nights), 0) AS BIGINT) AS nights,
       CAST(coalesce(sum(per.occ), 0) AS BIGINT) AS occupied_nights,
       CAST(coalesce(sum(per.rev), 0) AS DOUBLE) AS revenue,
       CASE WHEN coalesce(sum(per.nights), 0) = 0 THEN NULL ELSE sum(per.occ) / sum(per.nights) END AS occupancy_rate
FROM pairs p LEFT JOIN per ON p.id IS NOT DISTINCT FROM per.listing_id
LEFT JOIN names n ON p.host_id IS NOT DISTINCT FROM n.host_id
GROUP BY p.host_id, n.host_name"""

REVENUE_CUBE_BOROUGH_ROOM_MONTH_SQL = _PLACE + f"""
SELECT p.borough, l.room_type, {_MONTH} AS month,
       CAST(grouping(p.borough, l.room_type, {_MONTH}) AS INTEGER) AS grouping_id,
       count(*) AS occupied_nights, CAST(sum(CAST(c.night_price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM current_calendar c LEFT JOIN listing_place p ON c.listing_id IS NOT DISTINCT FROM p.listing_id
LEFT JOIN listings l ON c.listing_id IS NOT DISTINCT FROM l.id
WHERE c.occupied_flag = 1
GROUP BY CUBE (p.borough, l.room_type, {_MONTH})"""

WEEKEND_PREMIUM_SQL = _PLACE + """,
v AS (SELECT p.neighborhood, c.night_price, dayofweek(c.date) IN (5, 6) AS weekend
      FROM current_calendar c LEFT JOIN listing_place p ON c.listing_id IS NOT DISTINCT FROM p.listing_id
      WHERE c.night_price IS NOT NULL),
a AS (SELECT neighborhood,
        CAST(sum(CAST(night_price AS DECIMAL(18,2))) FILTER (WHERE weekend) AS DOUBLE)
          / nullif(count(*) FILTER (WHERE weekend), 0) AS weekend_avg,
        CAST(sum(CAST(night_price AS DECIMAL(18,2))) FILTER (WHERE NOT weekend) AS DOUBLE)
          / nullif(count(*) FILTER (WHERE NOT weekend), 0) AS weekday_avg
      FROM v GROUP BY neighborhood)
SELECT neighborhood, weekend_avg, weekday_avg,
       CASE WHEN weekday_avg <> 0 THEN weekend_avg / weekday_avg END AS premium FROM a"""

PRICE_VS_DEFAULT_GAP_SQL = _CUR + """
SELECT l.id AS listing_id, l.price AS default_price, count(*) AS nights,
       CAST(sum(CAST(c.night_price AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_night_price,
       CASE WHEN l.price <> 0 THEN (CAST(sum(CAST(c.night_price AS DECIMAL(18,2))) AS DOUBLE) / count(*)) / l.price END
         AS gap_ratio
FROM (SELECT id, arg_min(price, line_no) AS price FROM listings WHERE price IS NOT NULL GROUP BY id) l
JOIN current_calendar c ON c.listing_id = l.id
WHERE c.night_price IS NOT NULL
GROUP BY l.id, l.price"""

LISTING_RANK_IN_NEIGHBOURHOOD_SQL = _PLACE + _LISTING_REVENUE + """
SELECT r.listing_id, p.neighborhood, r.revenue,
       CAST(dense_rank() OVER w AS INTEGER) AS dense_rank, percent_rank() OVER w AS percent_rank
FROM listing_revenue r LEFT JOIN listing_place p ON r.listing_id IS NOT DISTINCT FROM p.listing_id
WINDOW w AS (PARTITION BY p.neighborhood ORDER BY r.revenue DESC)"""

PRICE_OUTLIER_NIGHTS_SQL = _CUR + """,
med AS (SELECT listing_id, median(night_price) AS median_price FROM current_calendar
        WHERE night_price IS NOT NULL GROUP BY listing_id)
SELECT c.listing_id, c.date, c.night_price, m.median_price, c.night_price / m.median_price AS ratio
FROM current_calendar c JOIN med m ON c.listing_id = m.listing_id
WHERE c.night_price IS NOT NULL AND c.night_price > 3 * m.median_price"""

SUPERHOST_PERFORMANCE_SQL = _CUR + ",\n" + q.FIRST_DETAIL + """
SELECT d.host_is_superhost, count(DISTINCT c.listing_id) AS listings, count(*) AS nights,
       count(*) FILTER (WHERE c.occupied_flag = 1) / count(*) AS occupancy_rate,
       CAST(sum(CAST(c.night_price AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(c.night_price), 0) AS avg_night_price
FROM current_calendar c LEFT JOIN first_detail d ON c.listing_id IS NOT DISTINCT FROM d.id
GROUP BY d.host_is_superhost"""

# The q-quantile is the smallest value v with #(values <= v) >= q * n, compared in integers.
EXACT_PRICE_QUANTILES_SQL = _PLACE + """,
v AS (SELECT p.neighborhood, c.night_price AS x
      FROM current_calendar c LEFT JOIN listing_place p ON c.listing_id IS NOT DISTINCT FROM p.listing_id
      WHERE c.night_price IS NOT NULL),
cnt AS (SELECT neighborhood, x, count(*) AS k FROM v GROUP BY neighborhood, x),
cum AS (SELECT neighborhood, x, sum(k) OVER (PARTITION BY neighborhood ORDER BY x) AS le,
               sum(k) OVER (PARTITION BY neighborhood) AS n FROM cnt)
SELECT neighborhood, CAST(max(n) AS BIGINT) AS n,
       min(x) FILTER (WHERE le * 100 >= 50 * n) AS p50,
       min(x) FILTER (WHERE le * 100 >= 90 * n) AS p90,
       min(x) FILTER (WHERE le * 100 >= 99 * n) AS p99
FROM cum GROUP BY neighborhood"""
