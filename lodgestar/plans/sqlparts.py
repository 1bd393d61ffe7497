"""Shared pieces of the SQL statements that state what each job returns.

The statements are plain SQL over the raw tables registered as views under their
own names (DuckDB dialect); the tests run them and compare with the Spark jobs.
"""

# Outer-whitespace class of lodgestar.functions.text.EDGE_WHITESPACE, in RE2 syntax.
_WS = "[\\p{Z}\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x85]"


def norm(expr: str) -> str:
    """SQL for strip-outer-whitespace-then-lower-case of ``expr``."""
    return f"lower(regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g'))"


def money(expr: str) -> str:
    """SQL for money text to double."""
    return f"CAST(replace(replace({expr}, '$', ''), ',', '') AS DOUBLE)"


def season(month_expr: str) -> str:
    return (f"CASE WHEN {month_expr} IN (12, 1, 2) THEN 'Winter' WHEN {month_expr} IN (3, 4, 5) THEN 'Spring' "
            f"WHEN {month_expr} IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END")


FIRST_LISTING = """first_listing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn FROM listings) WHERE rn = 1)"""

FIRST_DETAIL = """first_detail AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn FROM listings_details) WHERE rn = 1)"""

DIM_LISTING = """dim_listing AS (
  SELECT row_number() OVER (ORDER BY l.line_no) AS listing_id_surrogate, l.id AS ListingID_BK,
         l.name AS listing_name, d.property_type, l.room_type, l.host_name AS host, d.description
  FROM first_listing l LEFT JOIN first_detail d ON l.id IS NOT DISTINCT FROM d.id)"""

LOOKUP = f"""lookup AS (
  SELECT nname, neighbourhood_group FROM (
    SELECT {norm('neighbourhood')} AS nname, neighbourhood_group,
           row_number() OVER (PARTITION BY {norm('neighbourhood')} ORDER BY line_no) AS rn
    FROM neighbourhoods) WHERE rn = 1)"""

DIM_LOCATION = f"""first_at_point AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY line_no) AS rn FROM listings)
  WHERE rn = 1),
dim_location AS (
  SELECT {norm('d.neighbourhood_cleansed')} AS neighborhood, d.city, p.latitude, p.longitude,
         k.neighbourhood_group AS borough
  FROM first_at_point p
  LEFT JOIN first_detail d ON p.id IS NOT DISTINCT FROM d.id
  LEFT JOIN lookup k ON {norm('d.neighbourhood_cleansed')} IS NOT DISTINCT FROM k.nname)"""

LOCATION_MAP = """location_map AS (
  SELECT id AS listing_id, latitude, longitude FROM first_listing)"""

CLEAN_CALENDAR = f"""clean_calendar AS (
  SELECT listing_id, CAST(date AS DATE) AS date, available, {money('price')} AS daily_price,
         adjusted_price, minimum_nights, maximum_nights, scraped_at,
         CASE WHEN available = 't' THEN 0 ELSE 1 END AS occupied_flag
  FROM calendar)"""

DIM_DATE = f"""dim_date AS (
  SELECT row_number() OVER (ORDER BY d ASC NULLS LAST) AS date_id, d AS full_date,
         day(d) AS day, month(d) AS month, quarter(d) AS quarter, year(d) AS year,
         weekofyear(d) AS week, {season('month(d)')} AS season
  FROM (SELECT DISTINCT CAST(date AS DATE) AS d FROM calendar))"""

FACT = """fact AS (
  SELECT c.daily_price, c.occupied_flag, l.price AS default_price, dl.listing_id_surrogate AS listing_id,
         m.latitude, m.longitude, dd.date_id
  FROM clean_calendar c
  LEFT JOIN listings l ON c.listing_id IS NOT DISTINCT FROM l.id
  LEFT JOIN dim_listing dl ON c.listing_id IS NOT DISTINCT FROM dl.ListingID_BK
  LEFT JOIN location_map m ON c.listing_id IS NOT DISTINCT FROM m.listing_id
  LEFT JOIN dim_date dd ON c.date IS NOT DISTINCT FROM dd.full_date)"""

STAR_CTES = ",\n".join([FIRST_LISTING, FIRST_DETAIL, DIM_LISTING, LOOKUP, DIM_LOCATION, LOCATION_MAP,
                        CLEAN_CALENDAR, DIM_DATE, FACT])

# The current calendar: latest scrape of each listing-night, null dates skipped.
CURRENT = f"""current_calendar AS (
  SELECT listing_id, date, available, occupied_flag, night_price, minimum_nights, scraped_at FROM (
    SELECT listing_id, CAST(date AS DATE) AS date, available,
           CASE WHEN available = 't' THEN 0 ELSE 1 END AS occupied_flag,
           {money('price')} AS night_price, minimum_nights, scraped_at,
           row_number() OVER (PARTITION BY listing_id, date ORDER BY scraped_at DESC) AS rn
    FROM calendar WHERE date IS NOT NULL) WHERE rn = 1)"""

# Neighbourhood and borough of each listing id through its first row's coordinates.
LISTING_PLACE = """listing_place AS (
  SELECT m.listing_id, loc.neighborhood, loc.borough
  FROM location_map m LEFT JOIN dim_location loc
    ON m.latitude IS NOT DISTINCT FROM loc.latitude AND m.longitude IS NOT DISTINCT FROM loc.longitude)"""

PLACE_CTES = ",\n".join([FIRST_LISTING, FIRST_DETAIL, LOOKUP, DIM_LOCATION, LOCATION_MAP, LISTING_PLACE])


def cents_sum(expr: str) -> str:
    """Exact sum of a money amount, in cents, reported as double (0 when nothing to sum)."""
    return f"CAST(coalesce(sum(CAST({expr} AS DECIMAL(18,2))), 0) AS DOUBLE)"
