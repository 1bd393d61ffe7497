"""What weekly snapshots of a watch list tell about cancellations and pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.functions import month_start, parse_date, parse_money
from lodgestar.plans import sqlparts as q
from lodgestar.plans.snapshots import consecutive_snapshots
from lodgestar.plans.star import first_listing_rows


def cancellation_signals(watch: DataFrame) -> DataFrame:
    """Per listing and month: nights taken in one snapshot and free in the next.

    A released night that was on offer before it was taken counts as cancelled,
    any other as unblocked. Repeated rows do not matter: only the last copy of a
    snapshot is followed by another one.
    """
    rows = watch.where(F.col("date").isNotNull()).select("listing_id", "date", "scraped_at", "available")
    night = Window.partitionBy("listing_id", "date").orderBy("scraped_at")
    offered = F.max(F.coalesce(F.col("available") == "t", F.lit(False))) \
        .over(night.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    released = rows.select(
        "*", F.lead("scraped_at").over(night).alias("next_scraped_at"),
        F.lead("available").over(night).alias("next_available"), offered.alias("offered")) \
        .where("available = 'f' AND next_available = 't'")
    return (released.join(consecutive_snapshots(rows), ["listing_id", "scraped_at", "next_scraped_at"])
            .groupBy("listing_id", month_start(parse_date(F.col("date"))).alias("month"))
            .agg(F.count(F.lit(1)).alias("released_nights"), F.count_if("offered").alias("cancelled_nights"),
                 F.count_if(~F.col("offered")).alias("unblocked_nights")))


def _portfolio_sizes(listings: DataFrame) -> DataFrame:
    """listing_id and the number of listings of its host."""
    first = first_listing_rows(listings).select(F.col("id").alias("listing_id"), "host_id")
    sizes = first.groupBy(F.col("host_id").alias("_host")).agg(F.count(F.lit(1)).alias("portfolio_size"))
    return first.join(sizes, F.col("host_id").eqNullSafe(F.col("_host"))).select("listing_id", "portfolio_size")


def host_pricing_response(watch: DataFrame, listings: DataFrame) -> DataFrame:
    """How prices of coming nights change after a run of unbooked nights, per portfolio size and length of the run.

    The run ends the day before the later of two consecutive snapshots; the
    compared nights start on its day and are free and priced in both.
    """
    rows = (watch.where(F.col("date").isNotNull()).dropDuplicates(["listing_id", "date", "scraped_at"])
            .select("listing_id", parse_date(F.col("date")).alias("date"), "scraped_at", "available",
                    parse_money(F.col("price")).alias("price")))
    night = Window.partitionBy("listing_id", "date").orderBy("scraped_at")
    followed = rows.select(
        "listing_id", "date", "scraped_at", "available", "price", F.lead("scraped_at").over(night).alias("later_at"),
        F.lead("available").over(night).alias("later_available"), F.lead("price").over(night).alias("later_price"))
    free = (followed.where("available = 't'").join(consecutive_snapshots(rows), ["listing_id", "scraped_at"])
            .withColumn("days_before", F.datediff(F.to_date("next_scraped_at"), "date")))
    # Counted back from the later snapshot, the n-th free night lies n days before it exactly while none is missing.
    back = Window.partitionBy("listing_id", "scraped_at", F.col("days_before") > 0).orderBy("days_before")
    in_run = (F.col("days_before") > 0) & (F.col("days_before") == F.row_number().over(back))
    compared = ((F.col("days_before") <= 0) & (F.col("later_at") == F.col("next_scraped_at"))
                & (F.col("later_available") == "t") & (F.col("price") > 0) & F.col("later_price").isNotNull())
    pairs = (free.select("*", in_run.alias("in_run"), compared.alias("compared"))
             .groupBy("listing_id", "scraped_at")
             .agg(F.count_if("in_run").cast("int").alias("unbooked_nights"), F.count_if("compared").alias("nights"),
                  F.count_if(F.col("compared") & (F.col("later_price") < F.col("price"))).alias("lowered"),
                  F.count_if(F.col("compared") & (F.col("later_price") > F.col("price"))).alias("raised"),
                  F.sum(F.when(F.col("compared"), (F.col("later_price") - F.col("price")) / F.col("price") * 100))
                  .alias("change")).where("nights > 0"))
    return (pairs.join(_portfolio_sizes(listings), "listing_id", "left")
            .groupBy("portfolio_size", "unbooked_nights")
            .agg(F.count(F.lit(1)).alias("snapshot_pairs"), F.sum("nights").alias("nights"),
                 F.sum("lowered").alias("lowered_nights"), F.sum("raised").alias("raised_nights"),
                 (F.sum("change") / F.sum("nights")).alias("avg_change_pct")))


# SQL statements of the results ------------------------------------------------------

_WATCH = f"""WITH seen AS (
  SELECT DISTINCT listing_id, CAST(date AS DATE) AS d, scraped_at, available, {q.money('price')} AS p
  FROM calendar_watch WHERE date IS NOT NULL),
pairs AS (
  SELECT listing_id, scraped_at AS a, lead(scraped_at) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS b
  FROM (SELECT DISTINCT listing_id, scraped_at FROM seen)),
both_free_or_taken AS (
  SELECT p.listing_id, p.a, p.b, x.d, x.available AS was, y.available AS now, x.p AS p1, y.p AS p2
  FROM pairs p JOIN seen x ON x.listing_id = p.listing_id AND x.scraped_at = p.a
  JOIN seen y ON y.listing_id = p.listing_id AND y.scraped_at = p.b AND y.d = x.d)"""

CANCELLATION_SIGNALS_SQL = _WATCH + """,
released AS (
  SELECT listing_id, CAST(date_trunc('month', d) AS DATE) AS month,
         EXISTS (SELECT 1 FROM seen s WHERE s.listing_id = r.listing_id AND s.d = r.d AND s.scraped_at < r.a
                 AND s.available = 't') AS offered
  FROM both_free_or_taken r WHERE was = 'f' AND now = 't')
SELECT listing_id, month, count(*) AS released_nights, count(*) FILTER (WHERE offered) AS cancelled_nights,
       count(*) FILTER (WHERE NOT offered) AS unblocked_nights
FROM released GROUP BY 1, 2"""

HOST_PRICING_RESPONSE_SQL = _WATCH + ",\n" + q.FIRST_LISTING + """,
portfolio AS (SELECT id, count(*) OVER (PARTITION BY host_id) AS portfolio_size FROM first_listing),
last_gap AS (
  SELECT p.listing_id, p.a, min(g.n) AS unbooked
  FROM pairs p, range(0, 1000) g(n)
  WHERE p.b IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM seen s WHERE s.listing_id = p.listing_id AND s.scraped_at = p.a AND s.available = 't'
    AND s.d = CAST(p.b AS DATE) - 1 - CAST(g.n AS INTEGER))
  GROUP BY 1, 2)
SELECT f.portfolio_size, CAST(g.unbooked AS INTEGER) AS unbooked_nights,
       count(DISTINCT (c.listing_id, c.a)) AS snapshot_pairs, count(*) AS nights,
       count(*) FILTER (WHERE p2 < p1) AS lowered_nights, count(*) FILTER (WHERE p2 > p1) AS raised_nights,
       avg((p2 - p1) / p1 * 100) AS avg_change_pct
FROM both_free_or_taken c JOIN last_gap g ON g.listing_id = c.listing_id AND g.a = c.a
LEFT JOIN portfolio f ON f.id = c.listing_id
WHERE was = 't' AND now = 't' AND c.d >= CAST(c.b AS DATE) AND p1 > 0 AND p2 IS NOT NULL
GROUP BY 1, 2"""
