"""Model jobs are judged on held-out listings against simple baselines."""

import os

import pytest
from pyspark.sql import functions as F

from lodgestar import jobs
from lodgestar.sources import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def mid():
    return os.path.join(data_root(), "sf0.01")


def test_location_clusters_assign_each_listing_to_its_nearest_centre(spark, mid):
    out = jobs.location_clusters(spark, mid).cache()
    assert out.count() == read_table(spark, mid, "listings").count()
    centres = {r["cluster"]: (r["center_latitude"], r["center_longitude"])
               for r in out.select("cluster", "center_latitude", "center_longitude").distinct().collect()}
    assert len(centres) == 8
    listings = read_table(spark, mid, "listings").select(F.col("id").alias("listing_id"), "latitude", "longitude")
    import math
    for r in out.join(listings, "listing_id").limit(200).collect():
        x = r["longitude"] * math.cos(math.radians(r["latitude"]))

        def d(c):
            lat, lon = centres[c]
            return (r["latitude"] - lat) ** 2 + (x - lon * math.cos(math.radians(lat))) ** 2
        assert d(r["cluster"]) <= min(d(c) for c in centres) + 1e-9


def test_room_type_model_beats_the_majority_class(spark, mid):
    out = jobs.room_type_from_text(spark, mid).cache()
    held = out.where("held_out")
    n = held.count()
    majority = held.groupBy("room_type").count().agg(F.max("count")).first()[0] / n
    accuracy = held.where(F.col("predicted_room_type") == F.col("room_type")).count() / n
    assert accuracy > majority
