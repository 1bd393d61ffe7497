"""Spatial jobs: boundary polygons containing listing points, and neighbours within a radius.

No job pairs every listing with every feature or every other listing. Points
and features meet through an equi-join on grid cells; only the few candidates
sharing a cell are tested exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions import EARTH_RADIUS_M, haversine_m, normalize_name
from lodgestar.operators import broadcast_if_small, dedup_keep_first
from lodgestar.operators.nearest import nearest_in_groups, with_cell, with_near_cells
from lodgestar.sources.geojson import parse_features

# Side of the grid cells indexing boundary features, in degrees.
FEATURE_CELL_DEG = 0.01
# Above this many index rows the feature index is joined like any table instead of broadcast.
INDEX_BROADCAST_ROWS = 2_000_000


def _ring_sql(ring: str, x: str, y: str, tag: str) -> tuple[str, str]:
    """SQL for (point strictly inside ring by even-odd crossings, point on the ring's boundary)."""
    i, n = f"i{tag}", f"size({ring})"
    a0, a1 = f"{ring}[{i}][0]", f"{ring}[{i}][1]"
    b0, b1 = f"{ring}[({i} + 1) % {n}][0]", f"{ring}[({i} + 1) % {n}][1]"
    crosses = (f"CASE WHEN ({a1} > {y}) <> ({b1} > {y}) "
               f"THEN {x} < ({b0} - {a0}) * ({y} - {a1}) / ({b1} - {a1}) + {a0} ELSE false END")
    inside = f"aggregate(sequence(0, {n} - 1), false, (acc{tag}, {i}) -> acc{tag} <> ({crosses}))"
    on_edge = (f"exists(sequence(0, {n} - 1), {i} -> "
               f"({x} - {a0}) * ({b1} - {a1}) - ({y} - {a1}) * ({b0} - {a0}) = 0 "
               f"AND {x} BETWEEN least({a0}, {b0}) AND greatest({a0}, {b0}) "
               f"AND {y} BETWEEN least({a1}, {b1}) AND greatest({a1}, {b1}))")
    return inside, on_edge


def contains_point_sql(polygons: str, x: str, y: str) -> str:
    """SQL that is true when point (x, y) lies in one of the polygons, boundary included.

    A polygon holds the point when it is inside or on its outer ring and not
    strictly inside one of its holes.
    """
    outer_in, outer_on = _ring_sql("pg[0]", x, y, "o")
    hole_in, hole_on = _ring_sql("h", x, y, "h")
    polygon = (f"(({outer_in}) OR ({outer_on})) AND NOT exists(slice(pg, 2, size(pg)), h -> "
               f"({hole_in}) AND NOT ({hole_on}))")
    return f"exists({polygons}, pg -> size(pg) > 0 AND {polygon})"


def _cell(v, size: float):
    return F.floor(v / F.lit(size)).cast("bigint")


def feature_cells(features: DataFrame, cell: float = FEATURE_CELL_DEG) -> DataFrame:
    """(cell_x, cell_y, feature_no, neighbourhood, polygons) for every grid cell a feature's box touches."""
    pts = F.flatten(F.flatten(F.col("polygons")))
    box = features.where(F.col("polygons").isNotNull()).select(
        "feature_no", "neighbourhood", "polygons",
        F.array_min(F.transform(pts, lambda p: p[0])).alias("x0"),
        F.array_max(F.transform(pts, lambda p: p[0])).alias("x1"),
        F.array_min(F.transform(pts, lambda p: p[1])).alias("y0"),
        F.array_max(F.transform(pts, lambda p: p[1])).alias("y1"))
    return (box.withColumn("cell_x", F.explode(F.sequence(_cell(F.col("x0"), cell), _cell(F.col("x1"), cell))))
            .withColumn("cell_y", F.explode(F.sequence(_cell(F.col("y0"), cell), _cell(F.col("y1"), cell))))
            .select("cell_x", "cell_y", "feature_no", "neighbourhood", "polygons"))


def shape_of_points(points: DataFrame, features: DataFrame, cell: float = FEATURE_CELL_DEG) -> DataFrame:
    """Per point row (listing_id, longitude, latitude): the containing feature with the smallest feature_no."""
    index = broadcast_if_small(feature_cells(features, cell), INDEX_BROADCAST_ROWS)
    p = points.withColumn("cell_x", _cell(F.col("longitude"), cell)).withColumn("cell_y", _cell(F.col("latitude"), cell))
    cand = p.join(index, ["cell_x", "cell_y"]).where(F.expr(contains_point_sql("polygons", "longitude", "latitude")))
    return cand.groupBy("__row").agg(F.min_by(F.struct("feature_no", "neighbourhood"), F.col("feature_no"))
                                     .alias("hit"))


def borough_by_shape(listings: DataFrame, shapes: DataFrame, neighbourhoods: DataFrame,
                     cell: float = FEATURE_CELL_DEG) -> DataFrame:
    """Each listings row's neighbourhood by the polygon containing its point, and that name's borough."""
    features = parse_features(shapes)
    pts = listings.select(F.col("line_no").alias("__row"), F.col("id").alias("listing_id"), "longitude", "latitude")
    hits = shape_of_points(pts, features, cell)
    located = pts.join(hits, "__row", "left").select("__row", "listing_id",
                                                     F.col("hit.neighbourhood").alias("shape_neighbourhood"))
    lookup = dedup_keep_first(
        neighbourhoods.select("line_no", normalize_name(F.col("neighbourhood")).alias("k"), "neighbourhood_group")
        .where(F.col("k").isNotNull()), ["k"], ["line_no"])
    lookup = broadcast_if_small(lookup.select("k", F.col("neighbourhood_group").alias("borough")), 100_000)
    out = located.join(lookup, normalize_name(F.col("shape_neighbourhood")) == F.col("k"), "left")
    return out.select("listing_id", "shape_neighbourhood", "borough")


def neighbourhood_name_vs_shape(listings: DataFrame, shapes: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Listings rows whose stated neighbourhood differs from the polygon their point falls in."""
    features = parse_features(shapes)
    pts = listings.select(F.col("line_no").alias("__row"), F.col("id").alias("listing_id"),
                          F.col("neighbourhood").alias("stated_neighbourhood"), "longitude", "latitude")
    hits = shape_of_points(pts, features)
    j = pts.join(hits, "__row", "left").withColumn("shape_neighbourhood", F.col("hit.neighbourhood"))
    same = normalize_name(F.col("stated_neighbourhood")) == normalize_name(F.col("shape_neighbourhood"))
    return j.where(~F.coalesce(same, F.lit(False))).select("listing_id", "stated_neighbourhood", "shape_neighbourhood")


def listings_within_radius(listings: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Per listings row: other listings rows within ``radius_m`` metres (identical points included).

    Listings at exactly the same point are first collapsed into one weighted
    point, so a building with many units adds one candidate, not one per unit.
    Distinct points then meet through the 3 x 3 block of grid cells around them,
    also across 180 degrees of longitude.
    """
    pts = listings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("w"))
    reach = F.lit(math.degrees(radius_m / EARTH_RADIUS_M) * (1 + 1e-9))
    cells = with_cell(pts, reach)
    probe = with_near_cells(pts.drop("w"), reach).withColumnsRenamed({"latitude": "lat", "longitude": "lon"})
    pairs = probe.join(cells, ["band", "cell"]).where(
        haversine_m(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")) <= F.lit(radius_m))
    near = pairs.groupBy("lat", "lon").agg(F.sum("w").alias("near"))
    rows = listings.select(F.col("id").alias("listing_id"), "latitude", "longitude")
    j = rows.join(near, rows["latitude"].eqNullSafe(near["lat"]) & rows["longitude"].eqNullSafe(near["lon"]), "left")
    return j.select("listing_id", (F.coalesce(F.col("near"), F.lit(1)) - 1).cast("bigint").alias("neighbours_500m"))


_FEATURES = """features AS (
  SELECT feature_no, json_extract_string(feature, '$.properties.neighbourhood') AS neighbourhood,
    CASE json_extract_string(feature, '$.geometry.type')
      WHEN 'Polygon' THEN [CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][])]
      WHEN 'MultiPolygon' THEN CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][][]) END AS polygons
  FROM neighbourhood_shapes),
polys AS (SELECT feature_no, neighbourhood, unnest(polygons) AS pg, generate_subscripts(polygons, 1) AS pi
          FROM features WHERE polygons IS NOT NULL),
rings AS (SELECT feature_no, neighbourhood, pi, unnest(pg) AS r, generate_subscripts(pg, 1) AS ri FROM polys),
edges AS (SELECT feature_no, neighbourhood, pi, ri, r[k] AS a, r[(k % len(r)) + 1] AS b
          FROM rings, range(1, CAST(len(r) + 1 AS BIGINT)) t(k)),
ring_hits AS (
  SELECT l.line_no, e.feature_no, e.neighbourhood, e.pi, e.ri,
    sum(CASE WHEN (e.a[2] > l.latitude) <> (e.b[2] > l.latitude)
             AND l.longitude < (e.b[1] - e.a[1]) * (l.latitude - e.a[2]) / (e.b[2] - e.a[2]) + e.a[1]
        THEN 1 ELSE 0 END) % 2 = 1 AS inside,
    bool_or((l.longitude - e.a[1]) * (e.b[2] - e.a[2]) - (l.latitude - e.a[2]) * (e.b[1] - e.a[1]) = 0
            AND l.longitude BETWEEN least(e.a[1], e.b[1]) AND greatest(e.a[1], e.b[1])
            AND l.latitude BETWEEN least(e.a[2], e.b[2]) AND greatest(e.a[2], e.b[2])) AS on_edge
  FROM listings l, edges e GROUP BY ALL),
poly_hits AS (
  SELECT line_no, feature_no, neighbourhood, pi FROM ring_hits GROUP BY ALL
  HAVING bool_or(ri = 1 AND (inside OR on_edge)) AND NOT bool_or(ri > 1 AND inside AND NOT on_edge)),
shape_of AS (SELECT line_no, arg_min(neighbourhood, feature_no) AS shape_neighbourhood FROM poly_hits GROUP BY line_no)"""

BOROUGH_BY_SHAPE_SQL = "WITH " + _FEATURES + """,
lookup AS (SELECT k, neighbourhood_group FROM (
  SELECT lower(regexp_replace(neighbourhood, '^[\\p{Z}\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x85]+|[\\p{Z}\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x85]+$', '', 'g')) AS k,
         neighbourhood_group, row_number() OVER (PARTITION BY k ORDER BY line_no) AS rn
  FROM neighbourhoods WHERE neighbourhood IS NOT NULL) WHERE rn = 1)
SELECT l.id AS listing_id, s.shape_neighbourhood, k.neighbourhood_group AS borough
FROM listings l LEFT JOIN shape_of s ON l.line_no = s.line_no
LEFT JOIN lookup k ON lower(regexp_replace(s.shape_neighbourhood, '^[\\p{Z}\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x85]+|[\\p{Z}\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x85]+$', '', 'g')) = k.k"""

NEIGHBOURHOOD_NAME_VS_SHAPE_SQL = "WITH " + _FEATURES + """
SELECT l.id AS listing_id, l.neighbourhood AS stated_neighbourhood, s.shape_neighbourhood
FROM listings l LEFT JOIN shape_of s ON l.line_no = s.line_no
WHERE NOT coalesce(lower(regexp_replace(l.neighbourhood, '^[\\p{Z}\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x85]+|[\\p{Z}\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x85]+$', '', 'g'))
                   = lower(regexp_replace(s.shape_neighbourhood, '^[\\p{Z}\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x85]+|[\\p{Z}\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x85]+$', '', 'g')), false)"""

LISTINGS_WITHIN_RADIUS_SQL = """
WITH h AS (
  SELECT a.line_no, b.line_no AS other,
    2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS d
  FROM listings a, listings b)
SELECT l.id AS listing_id, count(h.other) FILTER (WHERE h.other <> l.line_no AND h.d <= 500) AS neighbours_500m
FROM listings l LEFT JOIN h ON h.line_no = l.line_no GROUP BY l.line_no, l.id"""


def nearest_listings(listings: DataFrame, k: int = 5) -> DataFrame:
    """For each listings row, the ``k`` nearest other rows by great-circle distance (ties to the smaller id)."""
    points = listings.select(F.struct("id", "line_no").alias("id"), F.struct(F.lit(1)).alias("group"),
                             "latitude", "longitude")
    return nearest_in_groups(points, k).select(
        F.col("id.id").alias("listing_id"), F.col("rank").cast("int").alias("rank"),
        F.col("neighbour_id.id").alias("neighbour_id"), "distance_m")


NEAREST_LISTINGS_SQL = """
WITH h AS (
  SELECT a.id AS listing_id, a.line_no, b.id AS neighbour_id, b.line_no AS other,
    2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS distance_m
  FROM listings a JOIN listings b ON a.line_no <> b.line_no)
SELECT listing_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY distance_m, neighbour_id, other) AS rank FROM h)
WHERE rank <= 5"""
