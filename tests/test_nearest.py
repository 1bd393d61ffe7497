"""Nearest points inside groups against all pairs. Points are made up: dense, sparse, equal and across 180 degrees."""

import math
import random

from lodgestar.operators.nearest import nearest_in_groups
from lodgestar.plans import spatial


def distance(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    x = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1, math.sqrt(x)))


def test_matches_all_pairs(spark):
    rng = random.Random(6)
    points = [("a", rng.gauss(52, .01), rng.gauss(4, .01)) for _ in range(150)]
    points += [("a", rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)] + [("a", 10.0, 20.0)] * 30
    points += [("b", rng.uniform(-.01, .01), rng.choice([-1, 1]) * rng.uniform(179.99, 180)) for _ in range(120)]
    points += [("b", rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(40)]
    points += [(None, 1.0, 1.0), (None, 2.0, 2.0), ("c", 5.0, 5.0), ("a", None, 4.0)]
    rows = [(i, (group,), lat, lon) for i, (group, lat, lon) in enumerate(points)]
    df = spark.createDataFrame(rows, "id bigint, group struct<kind: string>, latitude double, longitude double")
    got = {}
    for r in nearest_in_groups(df, 4).collect():
        got.setdefault(r.id, []).append((r.distance_m, r.neighbour_id))
    for i, group, *own in rows:
        others = [] if None in own else [(distance(own, at), j) for j, kind, *at in rows
                                         if kind == group and j != i and None not in at]
        expected, found = sorted(others)[:4], sorted(got.get(i, []))
        assert len(found) == len(expected)
        assert all(abs(a[0] - b[0]) < 1e-3 for a, b in zip(found, expected))
    assert sorted(j for _, j in got[210]) == [211, 212, 213, 214]


def test_neighbours_across_180_degrees(spark):
    rows = [(1, 1, 10.0, 179.9999), (2, 2, 10.0, -179.9999), (3, 3, 10.0, 179.9), (4, 4, None, None)]
    listings = spark.createDataFrame(rows, "line_no bigint, id bigint, latitude double, longitude double")
    counted = {r.listing_id: r.neighbours_500m for r in spatial.listings_within_radius(listings).collect()}
    assert counted == {1: 1, 2: 1, 3: 0, 4: 0}
    nearest = {r.listing_id: r.neighbour_id for r in spatial.nearest_listings(listings, 1).collect()}
    assert nearest == {1: 2, 2: 1, 3: 1}


def test_empty(spark):
    df = spark.createDataFrame([], "id bigint, group struct<kind: string>, latitude double, longitude double")
    assert nearest_in_groups(df, 4).count() == 0
