"""Plans stay JVM-side and reduce hot keys before they move."""

import datetime as dt

import pytest

from lodgestar import jobs
from lodgestar.plans.current import upsert_calendar_latest
from lodgestar.plans.star import dim_listing, fact_daily_revenue

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fact_daily_revenue", "occupancy_revenue_by_borough_season", "check_all",
                                  "upsert_calendar_latest", "booked_between_snapshots", "borough_by_shape",
                                  "near_duplicate_descriptions", "column_profile", "dim_listing"])
def test_no_python_in_job_plans(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_keep_first_is_cut_before_the_shuffle(spark, small):
    from lodgestar.sources import read_table
    plan = _plan(dim_listing(read_table(spark, small, "listings"), read_table(spark, small, "listings_details")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hot_listing_gives_the_same_answer_at_any_partitioning(spark):
    ddl = ("listing_id bigint, date string, available string, price string, adjusted_price string, "
           "minimum_nights int, maximum_nights int, scraped_at timestamp_ntz")
    rows = []
    # Made-up calendar: listing 7 holds a third of all rows through many scrapes of the same nights.
    for s in range(60):
        ts = dt.datetime(2025, 1, 1) + dt.timedelta(hours=s)
        for d in range(10):
            rows.append((7, f"2025-02-{d + 1:02d}", "t" if (s + d) % 3 else "f", f"${100 + s}.00", None, 1, 9, ts))
    for listing in range(100, 160):
        for d in range(20):
            rows.append((listing, f"2025-02-{d + 1:02d}", "t", "$50.00", None, 1, 9, dt.datetime(2025, 1, 1)))
    cal = spark.createDataFrame(rows, ddl)
    listings = spark.createDataFrame([(i + 1, lid, 50, 1.0 * i, 2.0) for i, lid in enumerate([7] + list(range(100, 160)))],
                                     "line_no bigint, id bigint, price bigint, latitude double, longitude double")
    a = sorted(tuple(r) for r in upsert_calendar_latest(cal.repartition(1)).collect())
    b = sorted(tuple(r) for r in upsert_calendar_latest(cal.repartition(13, "listing_id")).collect())
    assert a == b and len(a) == 10 + 60 * 20
    hot = [r for r in a if r[0] == 7]
    assert all(r[6] == dt.datetime(2025, 1, 1) + dt.timedelta(hours=59) for r in hot)
    fa = sorted(map(tuple, fact_daily_revenue(cal.repartition(1), listings).collect()), key=str)
    fb = sorted(map(tuple, fact_daily_revenue(cal.repartition(17), listings.repartition(3)).collect()), key=str)
    assert fa == fb and len(fa) == len(rows)


def test_salted_join_equals_the_plain_join(spark):
    from pyspark.sql import functions as F

    from lodgestar.operators.skew import skew_safe_left_join
    # Made-up rows: key 1 holds most of the large side; key 3 has two lookup rows (fan-out); key 9 none.
    big = spark.range(0, 5000).select(F.when(F.col("id") % 10 < 8, 1).otherwise(F.col("id") % 5).alias("k"),
                                      F.col("id").alias("v"))
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "d"), (None, "n")], "sk long, name string")
    plain = sorted(tuple(r) for r in big.join(small, big["k"].eqNullSafe(small["sk"]), "left")
                   .select("k", "v", "sk", "name").collect())
    salted = skew_safe_left_join(big, small, "k", "sk", broadcast_rows=0, share=0.1, salts=8)
    assert sorted(tuple(r) for r in salted.select("k", "v", "sk", "name").collect()) == plain


@pytest.mark.parametrize("name", ["occupancy_revenue_by_season", "occupancy_revenue_by_borough_season",
                                  "season_pivot_by_borough", "price_changes_between_snapshots",
                                  "superseded_calendar_rows"])
def test_calendar_is_scanned_once(spark, small, name):
    plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("scraped_at" in line or "available" in line for line in plan.splitlines() if "Relation" in line) == 1


def test_validated_calendar_is_written_as_clean_and_quarantined_rows(spark, tmp_path):
    from lodgestar.plans.quality import CALENDAR_COLUMNS, write_validated_calendar
    when = dt.datetime(2025, 1, 1)
    # Made-up rows: one clean, repeated; one bad date; one bad price.
    rows = [(1, "2025-01-01", "t", "$5.00", None, 1, 9, when)] * 2 + [
        (1, "2025-02-30", "t", "$5.00", None, 1, 9, when), (2, None, "t", "five", None, 1, 9, when)]
    calendar = spark.createDataFrame(rows, "listing_id bigint, date string, available string, price string, "
                                     "adjusted_price string, minimum_nights int, maximum_nights int, "
                                     "scraped_at timestamp_ntz")
    clean, bad, counts = write_validated_calendar(calendar, str(tmp_path / "validated"))
    assert clean.columns == CALENDAR_COLUMNS and [tuple(r) for r in clean.collect()] == rows[:2]
    assert sorted((r["listing_id"], r["reason"]) for r in bad.collect()) == [(1, "bad_date"), (2, "bad_price")]
    assert {r["reason"]: r["rows"] for r in counts.collect()} == {"clean": 2, "bad_date": 1, "bad_price": 1}
