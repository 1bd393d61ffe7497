"""A small refresh made up for the tests: four listings, five detail rows, a three-row lookup, six calendar rows."""

from __future__ import annotations

from lodgestar.sources import Sources

LISTINGS = [
    # line_no, id, name, host_name, room_type, latitude, longitude, price
    (1, 30, "Canal loft", "Ana", "Entire home/apt", 52.37, 4.89, 150),
    (2, 10, "Garden room", None, "Private room", 52.37, 4.89, 60),
    (3, 20, "Studio", "Bo", "Entire home/apt", 52.35, 4.91, 95),
    (4, 40, "Boat", "Cy", "Private room", 52.4, 4.93, 80),
]
LISTINGS_DDL = ("line_no bigint, id bigint, name string, host_name string, room_type string, "
                "latitude double, longitude double, price bigint")

DETAILS = [
    # line_no, id, name, price, property_type, description, neighbourhood_cleansed, city
    (1, 10, "Other name", "$60.00", "House", "Near the park", "Southgate", "Saltmere Bay"),
    (2, 10, "Late copy", "$61.00", "Villa", "Must lose", "Westfold", "Saltmere Bay"),
    (3, 30, "Other name", "$150.00", "Loft", 'Bright, "quiet"\ntwo floors', "  HARBOUR-West ", "Saltmere Bay"),
    (4, 40, "Other name", "$80.00", "Boat", "Afloat", "Atlantis", "Saltmere Bay"),
    (5, 99, "Details only", "$1.00", "Tent", "Never joins", "Southgate", "Saltmere Bay"),
]
DETAILS_DDL = ("line_no bigint, id bigint, name string, price string, property_type string, description string, "
               "neighbourhood_cleansed string, city string")

LOOKUP = [(1, "Harbourside", "Harbour-West"), (2, "Southgate", "Southgate"), (3, "Uplands", "Westfold")]
LOOKUP_DDL = "line_no bigint, neighbourhood_group string, neighbourhood string"

CALENDAR = [
    (30, "2019-01-01", "t", "$1,250.00"),
    (30, "2018-12-31", "f", None),
    (10, "2019-03-01", None, "$60.00"),
    (20, "2019-06-01", "T", "$95.50"),
    (20, "2019-09-01", "t", "$95.50"),
    (30, "2021-01-01", "f", "$200.00"),
]
CALENDAR_DDL = ("listing_id bigint, date string, available string, price string, adjusted_price string, "
                "minimum_nights int, maximum_nights int, scraped_at timestamp_ntz")


def calendar_rows(rows):
    import datetime as dt
    return [(a, b, c, d, None, 1, 30, dt.datetime(2019, 1, 1)) for a, b, c, d in rows]


def make_sources(spark, listings=LISTINGS, details=DETAILS, lookup=LOOKUP, calendar=CALENDAR) -> Sources:
    return Sources(
        listings=spark.createDataFrame(listings, LISTINGS_DDL),
        listings_details=spark.createDataFrame(details, DETAILS_DDL),
        calendar=spark.createDataFrame(calendar_rows(calendar), CALENDAR_DDL),
        neighbourhoods=spark.createDataFrame(lookup, LOOKUP_DDL),
    )
