"""A warehouse that grows by deliveries. All rows are made up for the tests."""

import pytest

from lodgestar.plans import deliveries
from lodgestar.session import scratch_path
from tests.fixtures import CALENDAR, LISTINGS, make_sources


def named(spark, warehouse):
    return sorted((tuple(r) for r in deliveries.revenue_with_names(spark, warehouse).collect()), key=str)


def test_keys_stay_and_waiting_facts_are_completed(spark):
    warehouse = scratch_path(spark, "deliveries-test")
    late = [(9, "1999-01-01", "f", "$5.00")]  # of a listing that never arrives
    first = make_sources(spark, listings=LISTINGS[:2], calendar=CALENDAR[:4] + late)
    deliveries.load_delivery(spark, warehouse, "first", first)
    before = deliveries.loaded_star(spark, warehouse)
    keys = {r.ListingID_BK: r.listing_id_surrogate for r in before.dim_listing.collect()}
    assert keys == {30: 1, 10: 2}
    assert before.fact_daily_revenue.where("listing_id is null").count() == 2

    # Listing 30 comes again with another price and place, which must lose.
    again = (1, 30, "New name", "Ana", "Entire home/apt", 1.0, 1.0, 999)
    second = make_sources(spark, listings=[again, *LISTINGS[2:]], calendar=CALENDAR[4:])
    deliveries.load_delivery(spark, warehouse, "second", second)
    once = named(spark, warehouse)
    after = deliveries.loaded_star(spark, warehouse)
    assert {r.ListingID_BK: r.listing_id_surrogate for r in after.dim_listing.collect()} == keys | {20: 3, 40: 4}
    assert [r.full_date.isoformat() for r in after.dim_date.orderBy("date_id").collect()] == [
        "1999-01-01", "2018-12-31", "2019-01-01", "2019-03-01", "2019-06-01", "2019-09-01", "2021-01-01"]
    assert after.dim_location.count() == 4
    rows = {(r[1], str(r[3])): r for r in once}
    assert rows[20, "2019-06-01"][0] == 3 and rows[20, "2019-06-01"][6:9] == (95, 52.35, 4.91)
    assert rows[30, "2021-01-01"][6] == 150
    assert rows[None, "1999-01-01"][:2] == (None, None) and len(once) == len(CALENDAR) + 1

    for name, src in (("second", second), ("first", first)):
        deliveries.load_delivery(spark, warehouse, name, src)
    assert named(spark, warehouse) == once


def test_a_load_that_stops_leaves_the_warehouse_as_it_was(spark):
    warehouse = scratch_path(spark, "deliveries-test")
    deliveries.load_delivery(spark, warehouse, "first", make_sources(spark))
    before = named(spark, warehouse)
    with pytest.raises(Exception, match="soon|CAST_INVALID_INPUT"):
        deliveries.load_delivery(spark, warehouse, "bad", make_sources(spark, calendar=[(10, "2019-01-01", "t", "soon")]))
    assert named(spark, warehouse) == before
    assert [r.delivery for r in deliveries.loaded_deliveries(spark, warehouse)] == ["first"]


def test_empty_deliveries(spark):
    warehouse = scratch_path(spark, "deliveries-test")
    nothing = make_sources(spark, listings=[], calendar=[])
    deliveries.load_delivery(spark, warehouse, "empty", nothing)
    assert named(spark, warehouse) == []
    deliveries.load_delivery(spark, warehouse, "full", make_sources(spark))
    full = named(spark, warehouse)
    deliveries.load_delivery(spark, warehouse, "empty again", nothing)
    assert named(spark, warehouse) == full and len(full) == len(CALENDAR)
