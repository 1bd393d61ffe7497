"""Questions answered by comparing snapshots of the same listing.

Each night of a listing is followed through its snapshots in one window, so the
calendar is shuffled once. Repeated rows are harmless there: copies show no
change, and only the last of them is followed by a later snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.functions import parse_date, parse_money
from lodgestar.plans import sqlparts as q

HORIZONS = (30, 60, 90, 365)


def forward_availability(calendar: DataFrame) -> DataFrame:
    """Per (listing, snapshot): free nights in the next 30, 60, 90 and 365 days from the scrape day."""
    nights = (calendar.groupBy("listing_id", "scraped_at", "date")
              .agg(F.max((F.col("available") == "t").cast("int")).alias("free")))
    ahead = F.datediff(parse_date(F.col("date")), F.to_date(F.col("scraped_at")))
    aggs = [F.sum(F.when(F.col("date").isNotNull() & (F.col("free") == 1) & (ahead >= 0) & (ahead < n), 1)
                  .otherwise(0)).cast("int").alias(f"availability_{n}") for n in HORIZONS]
    return nights.groupBy("listing_id", "scraped_at").agg(*aggs)


def consecutive_snapshots(rows: DataFrame) -> DataFrame:
    """listing_id, scraped_at and next_scraped_at for each snapshot of a listing that another one follows."""
    by_time = Window.partitionBy("listing_id").orderBy("scraped_at")
    return (rows.select("listing_id", "scraped_at").distinct()
            .withColumn("next_scraped_at", F.lead("scraped_at").over(by_time))
            .where(F.col("next_scraped_at").isNotNull()))


def booked_between_snapshots(calendar: DataFrame) -> DataFrame:
    """Nights free in a snapshot and taken in the listing's next snapshot, with the lead time in days."""
    rows = calendar.where(F.col("date").isNotNull()).select("listing_id", "date", "scraped_at", "available")
    night_seen = Window.partitionBy("listing_id", "date").orderBy("scraped_at")
    turned = rows.select("*", F.lead("scraped_at").over(night_seen).alias("next_scraped_at"),
                         F.lead("available").over(night_seen).alias("next_available")) \
        .where("available = 't' AND next_available = 'f'")
    night = parse_date(F.col("date"))
    return (turned.join(consecutive_snapshots(rows), ["listing_id", "scraped_at", "next_scraped_at"])
            .select("listing_id", night.alias("date"), F.col("scraped_at").alias("previous_scrape"),
                    F.col("next_scraped_at").alias("booked_by"),
                    F.datediff(night, F.to_date("next_scraped_at")).cast("int").alias("lead_days")))


def price_changes_between_snapshots(calendar: DataFrame) -> DataFrame:
    """Night price changes between consecutive snapshots of the same listing and night."""
    night_seen = Window.partitionBy("listing_id", "date").orderBy("scraped_at")
    old, new = F.col("old_price"), F.col("new_price")
    return (calendar.where(F.col("date").isNotNull())
            .select("listing_id", "date", "scraped_at", parse_money(F.col("price")).alias("old_price"))
            .select("listing_id", "date", F.lead("scraped_at").over(night_seen).alias("changed_at"), "old_price",
                    F.lead("old_price").over(night_seen).alias("new_price"))
            .where(F.col("changed_at").isNotNull() & ~old.eqNullSafe(new))
            .select("listing_id", parse_date(F.col("date")).alias("date"), "changed_at", "old_price", "new_price",
                    F.when(old != 0, (new - old) / old * 100).alias("change_pct")))


def occupied_runs(current: DataFrame) -> DataFrame:
    """Maximal runs of consecutive occupied nights per listing in the current calendar.

    Gaps and islands: among occupied nights in date order, day number minus row
    number is constant exactly within a run. A listing has at most one row per
    night, so each window partition is bounded by the calendar's span in days.
    """
    occ = current.where(F.col("occupied_flag") == 1).select("listing_id", "date")
    rn = F.row_number().over(Window.partitionBy("listing_id").orderBy("date"))
    g = occ.withColumn("__island", F.date_sub(F.col("date"), rn))
    return (g.groupBy("listing_id", "__island")
            .agg(F.min("date").alias("run_start"), F.max("date").alias("run_end"))
            .select("listing_id", "run_start", "run_end",
                    (F.datediff("run_end", "run_start") + 1).cast("int").alias("nights")))


def rolling_7_night_occupancy(current: DataFrame) -> DataFrame:
    """Per listing and night: rows and occupied rows dated within the trailing seven nights."""
    w = Window.partitionBy("listing_id").orderBy(F.unix_date(F.col("date"))).rangeBetween(-6, 0)
    return current.select("listing_id", "date", F.count(F.lit(1)).over(w).cast("int").alias("nights_7"),
                          F.sum("occupied_flag").over(w).cast("int").alias("occupied_7"))


def listing_calendar_coverage(calendar: DataFrame) -> DataFrame:
    """Per listing: first and last night, distinct nights, nights missing inside the span, snapshots."""
    rows = calendar.where(F.col("date").isNotNull()).select("listing_id", parse_date(F.col("date")).alias("d"),
                                                            "scraped_at")
    nights = rows.groupBy("listing_id", "d").agg(F.lit(1).alias("x")).groupBy("listing_id").agg(
        F.min("d").alias("first_night"), F.max("d").alias("last_night"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_nights"))
    snaps = rows.groupBy("listing_id", "scraped_at").agg(F.lit(1).alias("x")).groupBy("listing_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("snapshots"))
    return nights.join(snaps, "listing_id").select(
        "listing_id", "first_night", "last_night", "distinct_nights",
        (F.datediff("last_night", "first_night") + 1 - F.col("distinct_nights")).cast("bigint")
        .alias("missing_nights"), "snapshots")


# SQL statements of the results ------------------------------------------------------

FORWARD_AVAILABILITY_SQL = """
SELECT listing_id, scraped_at,
""" + ",\n".join(
    f"  CAST(count(DISTINCT date) FILTER (WHERE available = 't' AND date IS NOT NULL AND "
    f"CAST(date AS DATE) >= CAST(scraped_at AS DATE) AND CAST(date AS DATE) < CAST(scraped_at AS DATE) + {n})"
    f" AS INTEGER) AS availability_{n}" for n in HORIZONS) + """
FROM calendar GROUP BY listing_id, scraped_at"""

BOOKED_BETWEEN_SNAPSHOTS_SQL = """
WITH snaps AS (SELECT DISTINCT listing_id, scraped_at FROM calendar WHERE date IS NOT NULL),
pairs AS (SELECT listing_id, scraped_at AS a,
                 lead(scraped_at) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS b FROM snaps),
rows AS (SELECT DISTINCT listing_id, date, scraped_at, available FROM calendar WHERE date IS NOT NULL)
SELECT DISTINCT p.listing_id, CAST(ra.date AS DATE) AS date, p.a AS previous_scrape, p.b AS booked_by,
       CAST(CAST(ra.date AS DATE) - CAST(p.b AS DATE) AS INTEGER) AS lead_days
FROM pairs p JOIN rows ra ON ra.listing_id = p.listing_id AND ra.scraped_at = p.a AND ra.available = 't'
JOIN rows rb ON rb.listing_id = p.listing_id AND rb.scraped_at = p.b AND rb.date = ra.date AND rb.available = 'f'"""

PRICE_CHANGES_BETWEEN_SNAPSHOTS_SQL = f"""
WITH rows AS (SELECT DISTINCT listing_id, date, scraped_at, {q.money('price')} AS p FROM calendar
              WHERE date IS NOT NULL),
seq AS (SELECT *, lead(scraped_at) OVER w AS nxt_at, lead(p) OVER w AS nxt_p FROM rows
        WINDOW w AS (PARTITION BY listing_id, date ORDER BY scraped_at))
SELECT listing_id, CAST(date AS DATE) AS date, nxt_at AS changed_at, p AS old_price, nxt_p AS new_price,
       CASE WHEN p <> 0 THEN (nxt_p - p) / p * 100 END AS change_pct
FROM seq WHERE nxt_at IS NOT NULL AND p IS DISTINCT FROM nxt_p"""

OCCUPIED_RUNS_SQL = "WITH " + q.CURRENT + """
SELECT listing_id, min(date) AS run_start, max(date) AS run_end,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS nights
FROM (SELECT listing_id, date,
             date - CAST(row_number() OVER (PARTITION BY listing_id ORDER BY date) AS INTEGER) AS island
      FROM current_calendar WHERE occupied_flag = 1)
GROUP BY listing_id, island"""

ROLLING_7_NIGHT_OCCUPANCY_SQL = "WITH " + q.CURRENT + """
SELECT listing_id, date, CAST(count(*) OVER w AS INTEGER) AS nights_7, CAST(sum(occupied_flag) OVER w AS INTEGER) AS occupied_7
FROM current_calendar
WINDOW w AS (PARTITION BY listing_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

LISTING_CALENDAR_COVERAGE_SQL = """
SELECT listing_id, min(d) AS first_night, max(d) AS last_night, count(DISTINCT d) AS distinct_nights,
       CAST(max(d) - min(d) + 1 - count(DISTINCT d) AS BIGINT) AS missing_nights,
       count(DISTINCT scraped_at) AS snapshots
FROM (SELECT listing_id, CAST(date AS DATE) AS d, scraped_at FROM calendar WHERE date IS NOT NULL)
GROUP BY listing_id"""
