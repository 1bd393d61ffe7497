"""A uniformly random shuffle of rows into shards whose sizes differ by one row at most.

Rows first fall into blocks. How many rows of each block go to each shard is
drawn from the multivariate hypergeometric distribution, the law that those
counts follow in a uniform permutation; the shard sizes are its exact margins.
Each block is permuted on its own and dealt by these counts, rows move to
their shards, and each shard is permuted again in small cells. No shard has to
fit one task, and the driver sees only the matrix of counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.session import checkpoint_dir

NUMPY_LIMIT = 10 ** 9  # numpy draws from smaller populations only


def _draw(rng: np.random.Generator, mine: int, others: int, n: int) -> int:
    """How many of n rows drawn from mine + others are mine: a hypergeometric number, for any population.

    Beyond numpy's limit, the chances of neighbouring numbers follow from each other, beginning at the likeliest.
    Numbers too far away to be drawn with a chance of 2**-53 are left out.
    """
    total = mine + others
    if total < NUMPY_LIMIT:
        return int(rng.hypergeometric(mine, others, n))
    likeliest = (n + 1) * (mine + 1) // (total + 2)
    room = 60 + int(12 * (n * (mine / total) * (others / total) * ((total - n) / total)) ** 0.5)
    first, last = max(0, n - others, likeliest - room), min(mine, n, likeliest + room)
    k = np.arange(first, last)
    step = (mine - k) / (k + 1) * ((n - k) / (others - n + k + 1))  # from the chance of k to that of k + 1
    below, above = step[:likeliest - first], step[likeliest - first:]
    chances = np.concatenate([np.cumprod(1 / below[::-1])[::-1], [1], np.cumprod(above)]).cumsum()
    return min(last, first + int(np.searchsorted(chances, rng.random() * chances[-1], "right")))


def communication_matrix(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows of each block for each shard; row sums are the blocks, column sums differ by one at most."""
    total = sum(blocks)
    left = [total // shards + (i < total % shards) for i in range(shards)]
    rng = np.random.default_rng(seed)
    matrix = np.zeros((len(blocks), shards), np.int64)
    for b, n in enumerate(blocks):
        rest = sum(left)
        for s in range(shards):
            rest -= left[s]
            matrix[b, s] = k = _draw(rng, left[s], rest, n)
            left[s] -= k
            n -= k
    return matrix


def _random(seed: int, step: str, keys: list[str]) -> Column:
    return F.xxhash64(F.lit(f"{seed} {step}"), *keys)


def shuffle_to_shards(rows: DataFrame, keys: list[str], shards: int, seed: int = 17,
                      blocks: int = 1024, cells: int = 256) -> DataFrame:
    """The rows with shard (0 to shards - 1) and slot (gapless from 0 in each shard).

    ``keys`` tell rows apart; rows equal in all of them are interchangeable. Nulls are ordinary values.
    The same rows, seed and settings always give the same result. Columns named shard or slot are replaced.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    rows = rows.drop("shard", "slot")
    columns = rows.columns
    blocked = rows.withColumn("_block", F.pmod(_random(seed, "block", keys[:1]), F.lit(blocks)).cast("int"))
    counts = {r["_block"]: r["count"] for r in blocked.groupBy("_block").count().collect()}
    sizes = [counts.get(b, 0) for b in range(blocks)]
    dealt = communication_matrix(sizes, shards, seed).cumsum(axis=1)
    matrix = spark.createDataFrame([(b, dealt[b].tolist()) for b in range(blocks)], "_block int, _dealt array<bigint>")

    order = [_random(seed, "deal", keys), *keys]
    placed = (blocked.withColumn("_row", F.row_number().over(Window.partitionBy("_block").orderBy(*order)))
              .join(F.broadcast(matrix), "_block")
              .withColumn("shard", F.size(F.filter("_dealt", lambda end: end < F.col("_row"))))
              .withColumn("_cell", F.pmod(_random(seed, "cell", keys), F.lit(cells)).cast("int"))
              .select(*columns, "shard", "_cell").checkpoint())
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "_cell").count()
              .select("shard", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    order = [_random(seed, "slot", keys), *keys]
    slot = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(*order)) - 1
    return (placed.withColumn("_place", slot).join(F.broadcast(starts), ["shard", "_cell"])
            .select(*columns, "shard", (F.col("_start") + F.col("_place")).alias("slot")))
