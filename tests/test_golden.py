"""The star tables of a small hand-made refresh, worked out by hand."""

import datetime as dt

from lodgestar.plans.star import build_star_schema
from tests.fixtures import make_sources

D = dt.date


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_dim_listing_keys_follow_first_appearance(spark):
    star = build_star_schema(make_sources(spark))
    assert rows(star.dim_listing, ["listing_id_surrogate"]) == [
        (1, 30, "Canal loft", "Loft", "Entire home/apt", "Ana", 'Bright, "quiet"\ntwo floors'),
        (2, 10, "Garden room", "House", "Private room", None, "Near the park"),
        (3, 20, "Studio", None, "Entire home/apt", "Bo", None),
        (4, 40, "Boat", "Boat", "Private room", "Cy", "Afloat"),
    ]


def test_dim_location_first_row_per_point_wins(spark):
    star = build_star_schema(make_sources(spark))
    assert rows(star.dim_location, ["latitude", "longitude"]) == [
        (None, None, 52.35, 4.91, None),
        ("harbour-west", "Saltmere Bay", 52.37, 4.89, "Harbourside"),
        ("atlantis", "Saltmere Bay", 52.4, 4.93, None),
    ]


def test_dim_date_iso_week_crosses_the_year(spark):
    star = build_star_schema(make_sources(spark))
    assert rows(star.dim_date, ["date_id"]) == [
        (1, D(2018, 12, 31), 31, 12, 4, 2018, 1, "Winter"),
        (2, D(2019, 1, 1), 1, 1, 1, 2019, 1, "Winter"),
        (3, D(2019, 3, 1), 1, 3, 1, 2019, 9, "Spring"),
        (4, D(2019, 6, 1), 1, 6, 2, 2019, 22, "Summer"),
        (5, D(2019, 9, 1), 1, 9, 3, 2019, 35, "Fall"),
        (6, D(2021, 1, 1), 1, 1, 1, 2021, 53, "Winter"),
    ]


def test_fact_rows(spark):
    star = build_star_schema(make_sources(spark))
    assert sorted(rows(star.fact_daily_revenue, ["date_id"]), key=lambda r: r[-1]) == [
        (None, 1, 150, 1, 52.37, 4.89, 1),
        (1250.0, 0, 150, 1, 52.37, 4.89, 2),
        (60.0, 1, 60, 2, 52.37, 4.89, 3),
        (95.5, 1, 95, 3, 52.35, 4.91, 4),
        (95.5, 0, 95, 3, 52.35, 4.91, 5),
        (200.0, 1, 150, 1, 52.37, 4.89, 6),
    ]
    assert star.fact_daily_revenue.columns == ["daily_price", "occupied_flag", "default_price", "listing_id",
                                               "latitude", "longitude", "date_id"]


def test_null_date_gets_the_last_key_and_fall(spark):
    from tests.fixtures import CALENDAR
    star = build_star_schema(make_sources(spark, calendar=CALENDAR + [(30, None, "t", "$10.00")]))
    last = star.dim_date.orderBy("date_id").collect()[-1]
    assert (last["date_id"], last["full_date"], last["season"]) == (7, None, "Fall")
    assert star.fact_daily_revenue.where("date_id = 7").count() == 1


def test_null_lookup_name_matches_listings_without_details(spark):
    from tests.fixtures import LOOKUP
    star = build_star_schema(make_sources(spark, lookup=LOOKUP + [(4, "Unknown", None)]))
    row = star.dim_location.where("latitude = 52.35").first()
    assert row["borough"] == "Unknown"


def test_keys_do_not_depend_on_partitioning(spark):
    src = make_sources(spark)
    base = rows(build_star_schema(src).dim_listing, ["listing_id_surrogate"])
    from lodgestar.sources import Sources
    spread = Sources(listings=src.listings.repartition(7), listings_details=src.listings_details.repartition(3),
                     calendar=src.calendar.repartition(5), neighbourhoods=src.neighbourhoods)
    assert rows(build_star_schema(spread).dim_listing, ["listing_id_surrogate"]) == base
