"""Mix sources to target weights: how many copies of each document to take.

A source's target divided by its size says how often each of its documents is
wanted on average. The whole part is taken as it is; the fraction is an
inclusion probability for one more copy. The cube method turns these fractions
into zeros and ones while the source's words and documents keep their totals:
three undecided documents at a time move along the one direction that changes
neither total, until one of them is decided. Blocks run side by side and each
leaves at most two undecided; those meet again in fewer blocks, until one block
a source is left, whose last two are rounded to the nearest total. If one of them
was large, that misses the total; documents that are no larger than the miss then
get one copy more or less, until the source's smallest ones can't mend it further.
"""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.session import checkpoint_dir

EPSILON = 1e-9
POOL = 4
BUCKETS = 4096


def source_targets(rows: DataFrame, weights: tuple[int, ...] = (5, 2, 1), cap: float = 3.0) -> DataFrame:
    """source, source_size and target: the total size shared by weight, no more than cap times a source's size.

    Sources take the weights in turn, in code point order, null last. What a capped source cannot use is
    shared again among the others by weight.
    """
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)),
                                                         (place % len(weights) + 1).cast("int")))
    # Sources reach their caps in the order of size per weight, so the level follows from running sums.
    by_cap = Window.orderBy(F.col("source_size") / F.col("_weight"), F.col("source").asc_nulls_last())
    up_to = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - cap * F.coalesce(F.sum("source_size").over(up_to), F.lit(0))) / F.sum("_weight").over(from_here)
    capped = cap * F.col("source_size") < level * F.col("_weight")
    free_level = F.max(F.when(~F.col("_capped"), F.col("_level"))).over(Window.partitionBy())
    return (sources.withColumn("_level", level).withColumn("_capped", capped)
            .withColumn("target", F.when(F.col("_capped"), cap * F.col("source_size"))
                        .otherwise(free_level * F.col("_weight")).cast("double"))
            .select("source", "source_size", "target"))


def flight(chance: list[float], size: list[float], rng: Random) -> list[float]:
    """Move chances to 0 or 1, keeping their sum and their size-weighted sum; at most two stay between."""
    chance = list(chance)
    waiting = [i for i, p in enumerate(chance) if EPSILON < p < 1 - EPSILON]
    active = waiting[-3:]
    del waiting[-3:]
    while len(active) == 3:
        a, b, c = active
        step = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if step == (0, 0, 0):
            step = (1.0, -1.0, 0.0)
        up = min((1 - chance[i]) / u if u > 0 else chance[i] / -u for i, u in zip(active, step) if u)
        down = min(chance[i] / u if u > 0 else (1 - chance[i]) / -u for i, u in zip(active, step) if u)
        move = up if rng.random() * (up + down) < down else -down
        for i, u in zip(active, step):
            chance[i] += move * u
        active = [i for i in active if EPSILON < chance[i] < 1 - EPSILON]
        while len(active) < 3 and waiting:
            active.append(waiting.pop())
    return chance


def land(chance: list[float], size: list[float]) -> list[float]:
    """Round what is undecided (two at most) so that the size-weighted sum stays nearest."""
    open_ = [i for i, p in enumerate(chance) if EPSILON < p < 1 - EPSILON]
    want = sum(chance[i] * size[i] for i in open_)
    out = [float(round(p)) if i not in open_ else 0.0 for i, p in enumerate(chance)]
    best = min(range(1 << len(open_)), key=lambda m: abs(
        want - sum(size[i] for k, i in enumerate(open_) if m >> k & 1)))
    for k, i in enumerate(open_):
        out[i] = float(best >> k & 1)
    return out


def _mend(done: DataFrame, cap: int) -> DataFrame:
    """Change the copies of short documents by one where their source misses its target by more than their sizes.

    Short are the documents in the smallest classes of size (powers of two) that hold POOL times the miss together, if
    there are as many. They change in a random order until the next one no longer fits. Sums over BUCKETS parts of that
    order come first, so no source is ordered in one task.
    """
    same = F.col("source").eqNullSafe(F.col("_source"))
    missed = done.groupBy(F.col("source").alias("_source")).agg(
        (F.max("target") - F.sum(F.col("size") * F.col("copies"))).alias("_miss"))
    changeable = ((F.col("size") > 0) & (F.col("size") <= F.abs("_miss"))
                  & F.when(F.col("_miss") > 0, F.col("copies") < cap).otherwise(F.col("copies") > 0))
    rows = (done.join(missed, same).drop("_source")
            .withColumns({"_class": F.when(changeable, F.floor(F.log2("size"))),
                          "_bucket": F.pmod("_order", F.lit(BUCKETS))}).checkpoint())
    so_far = Window.partitionBy("source").orderBy("_class").rowsBetween(Window.unboundedPreceding, -1)
    classes = (rows.where("_class IS NOT NULL").groupBy("source", "_class")
               .agg(F.sum("size").alias("_sum"), F.max(F.abs("_miss")).alias("_want"))
               .withColumn("_smaller", F.coalesce(F.sum("_sum").over(so_far), F.lit(0)))
               .where(F.col("_smaller") < POOL * F.col("_want"))
               .groupBy(F.col("source").alias("_source")).agg(F.max("_class").alias("_largest")))
    rows = rows.join(classes, same, "left").drop("_source").withColumn(
        "_part", F.when(F.col("_class") <= F.col("_largest"), F.col("size")).otherwise(F.lit(0)))
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (rows.groupBy("source", "_bucket").agg(F.sum("_part").alias("_sum"))
               .select(F.col("source").alias("_source"), F.col("_bucket").alias("_own"),
                       F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("source", "_bucket").orderBy("_order", "size", "copies") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changed = (F.col("_part") > 0) & (F.col("_before") + F.sum("_part").over(inside) <= F.abs("_miss"))
    return (rows.join(buckets, same & (F.col("_bucket") == F.col("_own")))
            .withColumn("copies", F.col("copies") + F.when(changed, F.signum("_miss")).otherwise(0).cast("int"))
            .select(done.columns))


def _decide(seed: int, last: bool):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["_order", "size"], kind="stable").reset_index(drop=True)
        size = block["size"].astype(float).tolist()
        chance = flight(block["_chance"].tolist(), size, Random(f"{seed} {len(size)} {block['_order'].iloc[0]}"))
        block["_chance"] = land(chance, size) if last else np.array(chance)
        return block.drop(columns="_block")
    return run


def choose_copies(rows: DataFrame, keys: list[str], weights: tuple[int, ...] = (5, 2, 1), cap: int = 3,
                  seed: int = 17, block_rows: int = 20_000) -> DataFrame:
    """The rows with source_size, target and copies (0 to cap: how often the mix takes the row).

    ``rows`` has source and size (not negative; null counts as 0); ``keys`` tell rows apart. Other columns are
    kept. Copies depend on rows, settings and seed only. Rows of a source of size 0 are not taken.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    rows = rows.drop("source_size", "target", "copies").withColumn("size", F.coalesce("size", F.lit(0)))
    columns = rows.columns
    rows = rows.checkpoint()
    targets = source_targets(rows, weights, cap)
    counted = rows.groupBy("source").count().agg(F.max("count"), F.count(F.lit(1))).first()
    most = counted[0] or 0
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    open_ = (rows.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
             .drop("_source").withColumn("_whole", F.floor(rate + EPSILON))
             .withColumn("_chance", F.greatest(rate - F.col("_whole"), F.lit(0.0)))
             .withColumn("_order", F.xxhash64(F.lit(seed), *keys)))
    done = None
    while True:
        blocks = math.ceil(most / block_rows) or 1
        decided = (open_.withColumn("_block", F.pmod("_order", F.lit(blocks)))
                   .groupBy("source", "_block").applyInPandas(_decide(seed, blocks == 1), open_.schema).checkpoint())
        if blocks == 1:
            done = decided if done is None else done.unionByName(decided)
            break
        between = (F.col("_chance") > EPSILON) & (F.col("_chance") < 1 - EPSILON)
        settled = decided.where(~between)
        done = settled if done is None else done.unionByName(settled)
        open_, most = decided.where(between), 2 * blocks
    done = done.withColumn("copies", (F.col("_whole") + F.round("_chance")).cast("int"))
    return _mend(done, cap).select(*columns, "source_size", "target", "copies")
