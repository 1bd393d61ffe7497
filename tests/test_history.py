"""Listing history merges exports into stored intervals exactly as a rebuild would."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from lodgestar.plans.history import (VERSION_SCHEMA, dim_listing_history, intervals, listing_versions,
                                     merge_into_history, merge_versions, stored_history)
from lodgestar.sources import read_table


DETAILS = ("line_no bigint, id bigint, last_scraped timestamp_ntz, name string, property_type string, "
           "room_type string, price string, description string")


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_merging_exports_in_any_order_equals_a_rebuild(spark, small, tmp_path):
    details = read_table(spark, small, "listings_details")
    cut = details.agg(F.percentile_approx("last_scraped", 0.6)).first()[0]
    first, later = details.where(F.col("last_scraped") <= cut), details.where(F.col("last_scraped") > cut)
    rebuilt = _rows(dim_listing_history(details))
    for name, order in (("in order", [first, later]), ("late, one repeated", [later, first, later])):
        for export in order:
            merge_into_history(str(tmp_path / name), export)
        assert _rows(stored_history(spark, str(tmp_path / name))) == rebuilt


def test_a_changed_attribute_closes_the_previous_interval(spark):
    t = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    # Made-up versions: the second repeats the first, the third changes the price.
    old = spark.createDataFrame([(1, 5, t[0], "A", "Loft", "Entire home/apt", "$10.00", "x"),
                                 (2, 5, t[1], "A", "Loft", "Entire home/apt", "$10.00", "x")], DETAILS)
    new = spark.createDataFrame([(3, 5, t[2], "A", "Loft", "Entire home/apt", "$12.00", "x")], DETAILS)
    rows = sorted(intervals(merge_versions(listing_versions(old), new)).collect(), key=lambda r: r["version"])
    assert [(r["version"], r["valid_from"], r["valid_to"], r["is_current"], r["price"]) for r in rows] == [
        (1, t[0], t[2], False, "$10.00"), (2, t[2], None, True, "$12.00")]


def test_late_versions_cut_intervals_in_every_order(spark):
    # Made-up versions of one listing, with null attributes, and of one without an id: the price goes up and back.
    rows = [(i, 5, dt.datetime(2025, 1, i), None, "Loft", "Entire home/apt", price, "x")
            for i, price in enumerate(["$1", "$2", "$1", None], start=1)]
    rows += [(9, None, dt.datetime(2025, 1, 1), "B", None, None, "$3", None)]
    rebuilt = _rows(dim_listing_history(spark.createDataFrame(rows, DETAILS)))
    for order in list(itertools.permutations(rows[:4]))[::6]:
        state = spark.createDataFrame([], VERSION_SCHEMA)
        for part in (order[:2], order[1:3], [*order[3:], rows[4]]):
            state = merge_versions(state, spark.createDataFrame(part, DETAILS)).checkpoint()
        assert _rows(intervals(state)) == rebuilt


def test_an_export_rewrites_only_the_parts_of_its_listings(spark, tmp_path):
    rows = [(i, i, dt.datetime(2025, 1, 1), "A", "Loft", "Shared room", "$1", "x") for i in range(50)]
    merge_into_history(str(tmp_path), spark.createDataFrame(rows, DETAILS))
    merge_into_history(str(tmp_path), spark.createDataFrame([], DETAILS))
    before = {p.name for p in (tmp_path / "rows").iterdir()}
    merge_into_history(str(tmp_path), spark.createDataFrame([(60, 7, dt.datetime(2025, 1, 2), *rows[0][3:])], DETAILS))
    (update,) = [p for p in (tmp_path / "rows").iterdir() if p.name not in before]
    assert len(list(update.glob("part=*"))) == 1
    assert stored_history(spark, str(tmp_path)).count() == 50
