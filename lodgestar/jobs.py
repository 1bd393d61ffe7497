"""Entry points taking ``(spark, folder)``: read the raw tables in ``folder`` and run one job.

``folder`` holds the sources as ``<name>.parquet``. Each function returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgestar.plans import acceptance, competitors, star
from lodgestar.plans.refresh import stage_star_schema
from lodgestar.session import scratch_path
from lodgestar.sources import read_sources, read_table


# --- star schema -----------------------------------------------------------------

def clean_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows with parsed date and price and the occupied flag."""
    return star.clean_calendar(read_table(spark, folder, "calendar"))


def dim_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Listing dimension with gapless surrogate keys in order of first appearance."""
    return star.dim_listing(read_table(spark, folder, "listings"), read_table(spark, folder, "listings_details"))


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Location dimension, one row per exact coordinate pair, with borough."""
    return star.dim_location(read_table(spark, folder, "listings"), read_table(spark, folder, "listings_details"),
                             read_table(spark, folder, "neighbourhoods"))


def listing_location_map(spark: SparkSession, folder: str) -> DataFrame:
    """Listing id to the coordinates of its first listings row."""
    return star.listing_location_map(read_table(spark, folder, "listings"))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension over the distinct calendar dates."""
    return star.dim_date(read_table(spark, folder, "calendar"))


def fact_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily fact: one row per calendar row with its keys."""
    return star.fact_daily_revenue(read_table(spark, folder, "calendar"), read_table(spark, folder, "listings"))


def star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the four star tables, built from one snapshot and written to the scratch folder as a set."""
    src = read_sources(spark, folder, with_shapes=False)
    return star.star_schema_counts(stage_star_schema(spark, src, scratch_path(spark, "star-schema")))


# --- acceptance reports -----------------------------------------------------------

def occupancy_revenue_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied nights and revenue per season."""
    return acceptance.occupancy_revenue_by_season(read_table(spark, folder, "calendar"),
                                                  read_table(spark, folder, "listings"))


def occupancy_revenue_by_borough_season(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied nights and revenue per borough and season (the flagship report)."""
    return acceptance.occupancy_revenue_by_borough_season(
        read_table(spark, folder, "calendar"), read_table(spark, folder, "listings"), dim_location(spark, folder))


def season_pivot_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Borough-by-season revenue matrix."""
    return acceptance.season_pivot_by_borough(
        read_table(spark, folder, "calendar"), read_table(spark, folder, "listings"), dim_location(spark, folder))


# --- reconciliation checks -------------------------------------------------------

def _checked(spark: SparkSession, folder: str):
    from lodgestar.plans import checks
    src = read_sources(spark, folder, with_shapes=False)
    s = star.build_star_schema(src)
    return checks, src, s


def check_listing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every source listing id is a business key of the listing dimension."""
    checks, src, s = _checked(spark, folder)
    return checks.check_listing_ids(src.listings, s.dim_listing)


def check_location_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every source coordinate pair is in the location dimension."""
    checks, src, s = _checked(spark, folder)
    return checks.check_location_pairs(src.listings, s.dim_location)


def check_fact_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Fact coordinates equal the listing's source coordinates."""
    checks, src, s = _checked(spark, folder)
    return checks.check_fact_coordinates(src.listings, s.dim_listing, s.fact_daily_revenue)


def check_fact_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """The fact has as many rows as the calendar."""
    checks, src, s = _checked(spark, folder)
    return checks.check_fact_row_count(src.calendar, s.fact_daily_revenue)


def check_all(spark: SparkSession, folder: str) -> DataFrame:
    """The four check rows in order; raises on the first failing check (the load gate)."""
    checks, src, s = _checked(spark, folder)
    return checks.gated_check_all(src.listings, src.calendar, s.dim_listing, s.dim_location, s.fact_daily_revenue)


# --- current calendar and market reports -------------------------------------------

def _current(spark: SparkSession, folder: str) -> DataFrame:
    from lodgestar.plans import current
    return current.upsert_calendar_latest(read_table(spark, folder, "calendar"))


def _place(spark: SparkSession, folder: str) -> DataFrame:
    from lodgestar.plans import market
    return market.listing_place(read_table(spark, folder, "listings"), read_table(spark, folder, "listings_details"),
                                read_table(spark, folder, "neighbourhoods"))


def upsert_calendar_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current calendar: latest scrape of each listing-night."""
    return _current(spark, folder)


def monthly_listing_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing and month: nights, occupied nights, revenue."""
    from lodgestar.plans import market
    return market.monthly_listing_revenue(_current(spark, folder))


def neighbourhood_occupancy_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy rate per neighbourhood and month."""
    from lodgestar.plans import market
    return market.neighbourhood_occupancy_rate(_current(spark, folder), _place(spark, folder))


def average_daily_rate_by_room_type(spark: SparkSession, folder: str) -> DataFrame:
    """ADR by room type and month."""
    from lodgestar.plans import market
    return market.average_daily_rate_by_room_type(_current(spark, folder), read_table(spark, folder, "listings"))


def revpar_by_borough_month(spark: SparkSession, folder: str) -> DataFrame:
    """RevPAR by borough and month."""
    from lodgestar.plans import market
    return market.revpar_by_borough_month(_current(spark, folder), _place(spark, folder))


def top_listings_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Ten highest-revenue listings per borough."""
    from lodgestar.plans import market
    return market.top_listings_by_revenue(_current(spark, folder), _place(spark, folder))


def host_portfolio_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per host: listings, nights, occupancy and revenue."""
    from lodgestar.plans import market
    return market.host_portfolio_summary(_current(spark, folder), read_table(spark, folder, "listings"))


def revenue_cube_borough_room_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue cube over borough, room type and month."""
    from lodgestar.plans import market
    return market.revenue_cube_borough_room_month(_current(spark, folder), _place(spark, folder),
                                                  read_table(spark, folder, "listings"))


def weekend_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend versus weekday price per neighbourhood."""
    from lodgestar.plans import market
    return market.weekend_premium(_current(spark, folder), _place(spark, folder))


def price_vs_default_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly prices against the listing's default price."""
    from lodgestar.plans import market
    return market.price_vs_default_gap(_current(spark, folder), read_table(spark, folder, "listings"))


def listing_rank_in_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue rank of each listing in its neighbourhood."""
    from lodgestar.plans import market
    return market.listing_rank_in_neighbourhood(_current(spark, folder), _place(spark, folder))


def price_outlier_nights(spark: SparkSession, folder: str) -> DataFrame:
    """Nights priced above three times the listing median."""
    from lodgestar.plans import market
    return market.price_outlier_nights(_current(spark, folder))


def superhost_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy and price by superhost flag."""
    from lodgestar.plans import market
    return market.superhost_performance(_current(spark, folder), read_table(spark, folder, "listings_details"))


def exact_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact night-price quantiles per neighbourhood."""
    from lodgestar.plans import market
    return market.exact_price_quantiles(_current(spark, folder), _place(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based night-price quantiles per neighbourhood."""
    from lodgestar.plans import market
    return market.approx_price_quantiles(_current(spark, folder), _place(spark, folder))


# --- source quality ------------------------------------------------------------------

def _q():
    from lodgestar.plans import quality
    return quality


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls, distinct values and blanks per column of the five sources."""
    from lodgestar.sources import SOURCE_TABLES
    return _q().column_profile({t: read_table(spark, folder, t) for t in SOURCE_TABLES})


def calendar_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated calendar rows and their copies."""
    return _q().calendar_duplicate_rows(read_table(spark, folder, "calendar"))


def superseded_calendar_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing: rows replaced by later snapshots."""
    return _q().superseded_calendar_rows(read_table(spark, folder, "calendar"))


def orphan_calendar_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar listing ids without a listings row."""
    return _q().orphan_calendar_rows(read_table(spark, folder, "calendar"), read_table(spark, folder, "listings"))


def details_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Ids not matched one to one between listings and details."""
    return _q().details_coverage(read_table(spark, folder, "listings"), read_table(spark, folder, "listings_details"))


def unmatched_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Detail neighbourhood names missing from the lookup."""
    return _q().unmatched_neighbourhoods(read_table(spark, folder, "listings_details"),
                                         read_table(spark, folder, "neighbourhoods"))


def host_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts spelled differently across rows."""
    return _q().host_name_variants(read_table(spark, folder, "listings"), read_table(spark, folder, "listings_details"))


def lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup names occurring more than once after normalisation."""
    return _q().lookup_conflicts(read_table(spark, folder, "neighbourhoods"))


def listing_profile_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Missing descriptive fields per listing."""
    return _q().listing_profile_completeness(read_table(spark, folder, "listings"),
                                             read_table(spark, folder, "listings_details"))


def money_text_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Forms of money text in calendar and details."""
    return _q().money_text_forms(read_table(spark, folder, "calendar"), read_table(spark, folder, "listings_details"))


def validate_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined calendar rows with their reason, read from the validated calendar in the scratch folder."""
    return _q().write_validated_calendar(read_table(spark, folder, "calendar"),
                                         scratch_path(spark, "validated-calendar"))[1]


# --- snapshot comparisons ------------------------------------------------------------

def _s():
    from lodgestar.plans import snapshots
    return snapshots


def forward_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Free nights ahead of each snapshot."""
    return _s().forward_availability(read_table(spark, folder, "calendar"))


def booked_between_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Nights booked between consecutive snapshots."""
    return _s().booked_between_snapshots(read_table(spark, folder, "calendar"))


def price_changes_between_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Night price changes between consecutive snapshots."""
    return _s().price_changes_between_snapshots(read_table(spark, folder, "calendar"))


def occupied_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive occupied nights in the current calendar."""
    return _s().occupied_runs(_current(spark, folder))


def rolling_7_night_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-night occupancy per listing and night."""
    return _s().rolling_7_night_occupancy(_current(spark, folder))


def listing_calendar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing: span of nights, missing nights and snapshots."""
    return _s().listing_calendar_coverage(read_table(spark, folder, "calendar"))


# --- sketches, skew and sampling -----------------------------------------------------

def approx_distinct_listings_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listings per month."""
    from lodgestar.plans import stats
    return stats.approx_distinct_listings_by_month(read_table(spark, folder, "calendar"))


def heavy_hitter_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings holding at least one per cent of calendar rows."""
    from lodgestar.plans import stats
    return stats.heavy_hitter_listings(read_table(spark, folder, "calendar"))


def stratified_listing_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Ten per cent listings sample per room type (seed 42)."""
    from lodgestar.plans import stats
    return stats.stratified_listing_sample(read_table(spark, folder, "listings"))


# --- sources, sinks and the refresh -----------------------------------------------------

def geojson_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Boundary features with polygons at MultiPolygon depth."""
    from lodgestar.sources.geojson import geojson_scan as scan
    return scan(read_table(spark, folder, "neighbourhood_shapes"))


def extract_sources(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read the five source files by declared schema; rows read per source."""
    from lodgestar.sources.extract import extract_sources as extract, rows_read
    return rows_read(extract(spark, paths))


def csv_export(spark: SparkSession, folder: str, target_folder: str) -> DataFrame:
    """Write the fact as headerless CSV into ``target_folder``; return the files read back."""
    from lodgestar.sinks import csv_export as export, read_csv_export
    fact = fact_daily_revenue(spark, folder)
    export(fact, target_folder)
    return read_csv_export(spark, target_folder, fact.schema)


def bulk_load(spark: SparkSession, folder: str, database: str, table: str = "fact_daily_revenue") -> DataFrame:
    """Replace the fact table in ``database`` through parallel writes; rows loaded."""
    from lodgestar.sinks import bulk_load as load
    return load(fact_daily_revenue(spark, folder), database, table)


def publish_star_schema(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Build the star tables and replace them in ``database``; rows written per table."""
    from lodgestar.sinks import publish_star_schema as publish
    src = read_sources(spark, folder, with_shapes=False)
    return publish(spark, stage_star_schema(spark, src, scratch_path(spark, "publish-staging")).tables(), database)


def run_etl(spark: SparkSession, paths: dict[str, str], database: str) -> DataFrame:
    """Full refresh from source files: extract, build, stage, check, publish."""
    from lodgestar.plans.refresh import run_refresh
    from lodgestar.sources.extract import extract_sources as extract
    return run_refresh(spark, extract(spark, paths), database)


def run_etl_from_tables(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Full refresh from a folder of Parquet source tables."""
    from lodgestar.plans.refresh import run_refresh
    return run_refresh(spark, read_sources(spark, folder), database)


# --- listing history ---------------------------------------------------------------------

def dim_listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of listing detail attributes."""
    from lodgestar.plans import history
    return history.dim_listing_history(read_table(spark, folder, "listings_details"))


def calendar_with_listing_version(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows with the listing version valid at scrape time."""
    from lodgestar.plans import history
    return history.calendar_with_listing_version(
        read_table(spark, folder, "calendar"),
        history.dim_listing_history(read_table(spark, folder, "listings_details")))


# --- listing attributes -------------------------------------------------------------------

def amenity_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Listings offering each amenity."""
    from lodgestar.plans import listing_attributes as la
    return la.amenity_frequency(read_table(spark, folder, "listings_details"))


def amenity_price_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Mean default price with and without each amenity."""
    from lodgestar.plans import listing_attributes as la
    return la.amenity_price_lift(read_table(spark, folder, "listings"), read_table(spark, folder, "listings_details"))


def geo_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Listings and median price per grid cell."""
    from lodgestar.plans import listing_attributes as la
    return la.geo_grid_density(read_table(spark, folder, "listings"))


def shared_building_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates shared by several listings."""
    from lodgestar.plans import listing_attributes as la
    return la.shared_building_listings(read_table(spark, folder, "listings"))


# --- spatial -----------------------------------------------------------------------------------

def borough_by_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhood and borough of each listing by the polygon containing it."""
    from lodgestar.plans import spatial
    return spatial.borough_by_shape(read_table(spark, folder, "listings"),
                                    read_table(spark, folder, "neighbourhood_shapes"),
                                    read_table(spark, folder, "neighbourhoods"))


def neighbourhood_name_vs_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose stated neighbourhood differs from their polygon."""
    from lodgestar.plans import spatial
    return spatial.neighbourhood_name_vs_shape(read_table(spark, folder, "listings"),
                                               read_table(spark, folder, "neighbourhood_shapes"),
                                               read_table(spark, folder, "neighbourhoods"))


def listings_within_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Other listings within 500 metres of each listing."""
    from lodgestar.plans import spatial
    return spatial.listings_within_radius(read_table(spark, folder, "listings"))


def nearest_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other listings of each listing."""
    from lodgestar.plans import spatial
    return spatial.nearest_listings(read_table(spark, folder, "listings"))


# --- text similarity and graph -------------------------------------------------------------------

def near_duplicate_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Listing pairs with nearly identical descriptions."""
    from lodgestar.plans import similarity
    return similarity.near_duplicate_descriptions(read_table(spark, folder, "listings_details"))


def host_location_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of listings linked by host or coordinates."""
    from lodgestar.plans import graph
    return graph.host_location_components(read_table(spark, folder, "listings"))


# --- building-block operators on their own ----------------------------------------------------

def _bb():
    from lodgestar.plans import building_blocks
    return building_blocks


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Listing columns selected, reordered and copied."""
    return _bb().project_columns_job(*_t(spark, folder, "listings"))


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with renamed columns."""
    return _bb().rename_columns_job(*_t(spark, folder, "listings"))


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Listings without helper columns."""
    return _bb().drop_columns_job(*_t(spark, folder, "listings"))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The detail export with normalised column names."""
    return _bb().normalize_headers_job(*_t(spark, folder, "listings_details"))


def filter_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose name or room type differs from the detail export."""
    return _bb().filter_mismatch_job(*_t(spark, folder, "listings", "listings_details"))


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct date texts and their dates."""
    return _bb().parse_date_job(*_t(spark, folder, "calendar"))


def occupancy_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct availability texts and their flags."""
    return _bb().occupancy_flag_job(*_t(spark, folder, "calendar"))


def parse_money(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct price texts and their values."""
    return _bb().parse_money_job(*_t(spark, folder, "calendar"))


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct neighbourhood texts and their normalised forms."""
    return _bb().normalize_text_job(*_t(spark, folder, "listings_details"))


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dates and their calendar parts."""
    return _bb().date_parts_job(*_t(spark, folder, "calendar"))


def iso_week(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dates and their ISO weeks."""
    return _bb().iso_week_job(*_t(spark, folder, "calendar"))


def season(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct months and their seasons."""
    return _bb().season_job(*_t(spark, folder, "calendar"))


def join_left_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """All merged listing rows with suffixed detail columns."""
    return _bb().join_left_suffix_job(*_t(spark, folder, "listings", "listings_details"))


def join_normalized_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Detail rows with their borough by normalised name."""
    return _bb().join_normalized_lookup_job(*_t(spark, folder, "listings_details", "neighbourhoods"))


def join_default_price(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows with default prices."""
    return _bb().join_default_price_job(*_t(spark, folder, "calendar", "listings"))


def join_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows with surrogate listing keys."""
    return _bb().join_surrogate_key_job(*_t(spark, folder, "calendar", "listings", "listings_details"))


def join_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows with listing coordinates."""
    return _bb().join_coordinates_job(*_t(spark, folder, "calendar", "listings"))


def join_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows with date keys."""
    return _bb().join_date_key_job(*_t(spark, folder, "calendar"))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """First detail row per id."""
    return _bb().dedup_keep_first_job(*_t(spark, folder, "listings_details"))


def first_non_null(spark: SparkSession, folder: str) -> DataFrame:
    """First non-null coordinates per listing id."""
    return _bb().first_non_null_job(*_t(spark, folder, "listings"))


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct calendar rows."""
    return _bb().distinct_rows_job(*_t(spark, folder, "calendar"))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Row count per source table."""
    from lodgestar.sources import SOURCE_TABLES
    return _bb().row_count_job({n: read_table(spark, folder, n) for n in SOURCE_TABLES})


def surrogate_key_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Listings rows numbered in line_no order."""
    return _bb().surrogate_key_arrival_job(*_t(spark, folder, "listings"))


def surrogate_key_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct date texts numbered in value order."""
    return _bb().surrogate_key_sorted_job(*_t(spark, folder, "calendar"))


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct date texts sorted with positions."""
    return _bb().sort_rows_job(*_t(spark, folder, "calendar"))


def empty_like(spark: SparkSession, folder: str) -> DataFrame:
    """Zero calendar rows with the calendar's schema."""
    return _bb().empty_like_job(*_t(spark, folder, "calendar"))


def missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Detail ids missing from the listing summary."""
    return _bb().missing_keys_job(*_t(spark, folder, "listings", "listings_details"))


# --- models ---------------------------------------------------------------------------------------

def location_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Market areas by k-means over listing locations."""
    from lodgestar.plans import models
    return models.location_clusters(read_table(spark, folder, "listings"))


def nightly_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested prices for all nights of the current calendar."""
    from lodgestar.plans import models
    return models.nightly_price_model(_current(spark, folder), read_table(spark, folder, "listings"),
                                      read_table(spark, folder, "listings_details"))


def occupancy_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Booking probability of each free future night."""
    from lodgestar.plans import models
    return models.occupancy_forecast(read_table(spark, folder, "calendar"), read_table(spark, folder, "listings"))


def room_type_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Room type predicted from listing text, with flags."""
    from lodgestar.plans import models
    return models.room_type_from_text(read_table(spark, folder, "listings_details"))


def join_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Fact coordinates beside the source coordinates they must equal."""
    checks, src, s = _checked(spark, folder)
    return checks.reconcile_coordinates(src.listings, s.dim_listing, s.fact_daily_revenue)


# --- demand ----------------------------------------------------------------------------------------

def booking_lead_time_by_borough_month(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred bookings and their lead days per borough and month."""
    from lodgestar.plans import demand
    return demand.booking_lead_time_by_borough_month(read_table(spark, folder, "calendar"), _place(spark, folder))


def minimum_stay_vs_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy of current nights per minimum-stay band."""
    from lodgestar.plans import demand
    return demand.minimum_stay_vs_occupancy(_current(spark, folder))


def listing_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """First and last scrape per listing and whether it has left."""
    from lodgestar.plans import demand
    return demand.listing_lifecycle(read_table(spark, folder, "calendar"), read_table(spark, folder, "listings"))


def booking_pace_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """How full each borough's months were at each number of weeks ahead."""
    from lodgestar.plans import trends
    return trends.booking_pace_by_borough(read_table(spark, folder, "calendar"), _place(spark, folder))


def same_listing_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price index per borough over the same listings."""
    from lodgestar.plans import trends
    return trends.same_listing_price_index(_current(spark, folder), _place(spark, folder))


def cancellation_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Nights of watched listings that were taken and became free again."""
    from lodgestar.plans import watch
    return watch.cancellation_signals(read_table(spark, folder, "calendar_watch"))


def host_pricing_response(spark: SparkSession, folder: str) -> DataFrame:
    """Price changes of watched listings after unbooked nights."""
    from lodgestar.plans import watch
    return watch.host_pricing_response(read_table(spark, folder, "calendar_watch"),
                                       read_table(spark, folder, "listings"))


# --- stays -----------------------------------------------------------------------------------------

def unsellable_gap_nights(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between bookings that are shorter than the minimum stay."""
    from lodgestar.plans import stays
    return stays.unsellable_gap_nights(_current(spark, folder))


def weekly_stay_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Offers and totals of seven-night stays per neighbourhood and arrival day."""
    from lodgestar.plans import current, stays
    nights = current.upsert_calendar_latest(read_table(spark, folder, "calendar"), "maximum_nights")
    return stays.weekly_stay_offers(nights, _place(spark, folder))


def registration_night_use(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied nights per registered home and year."""
    from lodgestar.plans import stays
    return stays.registration_night_use(_current(spark, folder), read_table(spark, folder, "listings"))


# --- competitors ---------------------------------------------------------------------

def competitor_set_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy and daily rate of each listing beside its ten nearest comparable listings."""
    return competitors.competitor_set_benchmark(*(read_table(spark, folder, name) for name in
                                                  ("listings", "listings_details", "calendar")))
