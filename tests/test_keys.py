"""Gapless keys equal a global row number, also when the order values span many buckets."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lodgestar.operators import gapless_keys


def test_gapless_keys_across_many_buckets(spark):
    # Sparse, unordered order values spread over many 8-wide buckets, some buckets empty.
    df = spark.range(0, 3000).select((F.col("id") * 7 + (F.col("id") % 5) * 3).alias("ord"),
                                     F.col("id").alias("v")).repartition(11)
    got = gapless_keys(df, "ord", "key", bucket_bits=3)
    want = df.withColumn("key", F.row_number().over(Window.orderBy("ord")))
    assert sorted(map(tuple, got.select("ord", "v", "key").collect())) == \
        sorted(map(tuple, want.select("ord", "v", "key").collect()))
    keys = [r[0] for r in got.select("key").collect()]
    assert sorted(keys) == list(range(1, 3001))


def test_rank_within_equals_window_ranks(spark):
    from lodgestar.operators.ranking import rank_within
    # Made-up values: ties, zeros, negatives, wide and narrow spreads, a null group.
    df = spark.range(0, 2000).select(
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("id") % 3).alias("g"),
        F.when(F.col("id") % 5 == 0, F.lit(0.0)).otherwise(((F.col("id") * 37) % 101) * 1.5 - 20.0).alias("v"),
        F.col("id"))
    got = rank_within(df, ["g"], "v").select("id", "rank", "dense_rank", "group_size")
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = df.select("id", F.rank().over(w).alias("rank"), F.dense_rank().over(w).alias("dense_rank"),
                     F.count(F.lit(1)).over(Window.partitionBy("g")).alias("group_size"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_gapless_keys_refuse_a_null_order_value(spark):
    df = spark.createDataFrame([(5,), (None,)], "n bigint")
    with pytest.raises(Exception, match="no place in the order"):
        gapless_keys(df, "n", "key").collect()
