"""The nearest other points of each point among those of its own group, anywhere on the globe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.functions import EARTH_RADIUS_M, haversine_m
from lodgestar.session import checkpoint_dir

GROWTH = 3.0  # of the search radius from round to round
WHOLE_GLOBE = 180.0
SMALL_GROUP = 64  # points that are compared with each other directly


def _cells_around(band: Column, reach: Column) -> Column:
    """Into how many cells a band of latitude is cut so that points within reach lie in neighbouring cells.

    ``reach`` is an angle in degrees, and the height of a band.
    """
    farthest = F.least(F.greatest(F.abs(band * reach), F.abs((band + 1) * reach)) + reach, F.lit(90.0))
    sine = F.sin(F.radians(reach / 2)) / F.greatest(F.cos(F.radians(farthest)), F.lit(1e-12))
    widest = F.degrees(2 * F.asin(F.least(sine, F.lit(1.0)))) * (1 + 1e-9)
    return F.when(sine >= 1, 1).otherwise(F.floor(360 / widest)).cast("bigint")


def _cell(longitude: Column, around: Column) -> Column:
    """The cell of a longitude; -180 and 180 degrees are the same place."""
    return F.pmod(F.floor((longitude + 180) / 360 * around), around)


def with_cell(points: DataFrame, reach: Column) -> DataFrame:
    """Points with the band and cell that they lie in; ``reach`` is an angle of up to 180 degrees."""
    band = F.floor(F.col("latitude") / reach)
    return points.withColumns({"band": band, "cell": _cell(F.col("longitude"), _cells_around(band, reach))})


def with_near_cells(points: DataFrame, reach: Column) -> DataFrame:
    """Points once for each of the up to nine cells that hold everything within ``reach`` of them."""
    band = F.floor(F.col("latitude") / reach)
    return (points.withColumn("band", F.explode(F.array(band - 1, band, band + 1)))
            .withColumn("_around", _cells_around(F.col("band"), reach))
            .withColumn("_own", _cell(F.col("longitude"), F.col("_around")))
            .withColumn("cell", F.explode(F.array_distinct(F.array(
                *(F.pmod(F.col("_own") + step, F.col("_around")) for step in (-1, 0, 1))))))
            .drop("_around", "_own"))


def _first_reach(places: DataFrame, k: int) -> DataFrame:
    """The angle within which each group's points are searched first, by how densely they lie."""
    height = F.max("latitude") - F.min("latitude")
    width = (F.max("longitude") - F.min("longitude")) * F.cos(F.radians(F.avg("latitude")))
    points = F.sum(F.size("ids"))
    spacing = F.sqrt(F.greatest(height * width, F.lit(1e-8)) * (k + 1) / points)
    return places.groupBy("group").agg(F.when(points <= SMALL_GROUP, WHOLE_GLOBE).otherwise(spacing / 2).alias("reach"))


def nearest_in_groups(points: DataFrame, k: int) -> DataFrame:
    """id, neighbour_id, distance_m and rank: the ``k`` nearest other points of the same group, fewer if it has fewer.

    ``points`` has id (unique), group (not null; a struct may hold nulls, which are equal), latitude and longitude.
    Points without coordinates have no neighbours. Ties go to the smaller id.

    Each group is searched in cells as large as its search radius. A place is settled once k + 1 points lie within
    the radius; the others search again with a larger one, so dense areas are only ever seen through small cells.
    Points at the same place are searched once, and only their k + 1 smallest ids can be anyone's neighbours.
    """
    checkpoint_dir(points.sparkSession)
    points = points.where("latitude IS NOT NULL AND longitude IS NOT NULL")
    place = ["group", "latitude", "longitude"]
    by_id = F.row_number().over(Window.partitionBy(*place).orderBy("id"))
    places = (points.withColumn("_n", by_id).where(F.col("_n") <= k + 1)
              .groupBy(*place).agg(F.sort_array(F.collect_list("id")).alias("ids")))
    reach = _first_reach(places, k)
    places = places.join(reach, "group").checkpoint()
    open_, settled, growth = places.drop("ids"), None, 1.0
    while True:
        now = F.least(F.col("reach") * growth, F.lit(WHOLE_GLOBE))
        cells = with_cell(places, now).select("group", "band", "cell", F.col("latitude").alias("lat"),
                                              F.col("longitude").alias("lon"), "ids")
        probes = with_near_cells(open_.withColumn("now", now), F.col("now"))
        distance = haversine_m(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
        order = F.row_number().over(Window.partitionBy(*place).orderBy("distance_m", "neighbour_id"))
        found = (probes.join(cells, ["group", "band", "cell"])
                 .select(*place, "now", distance.alias("distance_m"), F.explode("ids").alias("neighbour_id"))
                 .withColumn("rank", order).where(F.col("rank") <= k + 1)
                 .groupBy(*place).agg(F.max("now").alias("now"), F.max("distance_m").alias("far"),
                                      F.collect_list(F.struct("neighbour_id", "distance_m")).alias("near")))
        within = F.radians("now") * EARTH_RADIUS_M
        done = (F.col("now") >= WHOLE_GLOBE) | ((F.size("near") > k) & (F.col("far") <= within))
        found = found.withColumn("done", done).checkpoint()
        own = found.where("done").select(*place, "near")
        settled = own if settled is None else settled.unionByName(own)
        open_ = open_.join(found.where("done").select(*place), place, "left_anti").checkpoint()
        if open_.isEmpty():
            break
        growth *= GROWTH
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance_m", "neighbour_id"))
    return (points.select("id", *place).join(settled, place).select("id", F.inline("near"))
            .where("id != neighbour_id").withColumn("rank", rank).where(F.col("rank") <= k))
