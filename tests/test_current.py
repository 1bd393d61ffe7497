"""The current calendar is the same however the snapshots are split into batches and merged."""

from pyspark.sql import functions as F

from lodgestar.plans.current import merge_current, merge_into_calendar, stored_calendar, upsert_calendar_latest
from lodgestar.sources import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merging_batches_in_any_order_equals_the_full_upsert(spark, small):
    cal = read_table(spark, small, "calendar")
    full = _rows(upsert_calendar_latest(cal))
    part = F.pmod(F.xxhash64("listing_id", "scraped_at"), F.lit(3))
    batches = [cal.where(part == i) for i in range(3)]
    for order in ([0, 1, 2], [2, 0, 1]):
        state = upsert_calendar_latest(batches[order[0]]).checkpoint()
        for i in order[1:]:
            state = merge_current(state, batches[i]).checkpoint()
        assert _rows(state) == full
    again = merge_current(state, batches[1]).checkpoint()
    assert _rows(again) == full


def test_late_older_row_never_replaces_a_newer_one(spark):
    import datetime as dt
    ddl = ("listing_id bigint, date string, available string, price string, adjusted_price string, "
           "minimum_nights int, maximum_nights int, scraped_at timestamp_ntz")
    new = spark.createDataFrame([(1, "2025-03-01", "f", "$10.00", None, 1, 9, dt.datetime(2025, 2, 2))], ddl)
    old = spark.createDataFrame([(1, "2025-03-01", "t", "$12.00", None, 1, 9, dt.datetime(2025, 2, 1))], ddl)
    state = merge_current(upsert_calendar_latest(new), old)
    row = state.first()
    assert (row["available"], row["night_price"], row["occupied_flag"]) == ("f", 10.0, 1)


def test_a_stored_calendar_takes_batches_in_any_order_and_rewrites_only_their_months(spark, small, tmp_path):
    cal = read_table(spark, small, "calendar")
    full = _rows(upsert_calendar_latest(cal))
    early = F.col("scraped_at") < F.lit("2025-01-01").cast("timestamp_ntz")
    table = str(tmp_path / "calendar")
    for batch in (cal.where(~early), cal.where(early), cal.where(~early), cal.limit(0)):
        merge_into_calendar(table, batch)
    assert _rows(stored_calendar(spark, table)) == full
    before = {p.name for p in (tmp_path / "calendar" / "rows").iterdir()}
    merge_into_calendar(table, cal.where(F.col("date").startswith("2025-03")))
    (update,) = [p for p in (tmp_path / "calendar" / "rows").iterdir() if p.name not in before]
    assert [p.name for p in update.glob("part=*")] == [f"part={2025 * 12 + 3}"]
    assert _rows(stored_calendar(spark, table)) == full
