import random

from lodgestar.operators.components import connected_components


def _expected(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def test_chain_hub_and_random_links(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1300)]
    rng.shuffle(chain)
    hub = [(5000 + i, 2000) for i in range(200)]
    loose = [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(150)]
    links = chain + hub + loose + loose[:20] + [(7, 7), (None, 3), (3, None)]
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in rows} == _expected(links)
    assert len(rows) == len({r["node"] for r in rows})


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
