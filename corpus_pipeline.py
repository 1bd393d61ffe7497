"""Prepare a text corpus for training, stage by stage.

Every stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
each result as Parquet to the shared scratch folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgestar.llm import decontamination, jaccard_join, jobs, language_id, mixing, sharding
from lodgestar.llm.spans import row_key
from lodgestar.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose language stays doubtful."""
    found = language_id.identify(docs, language_id.train(docs))
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= 0.5)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares at least 80% of its runs of five words.

    Different texts under one id are different documents; documents without an id come after all others.
    """
    docs = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row_key().alias("row")))
    first = (jaccard_join.near_copies(docs.select(F.col("_key").alias("doc_id"), "text"), n=5, percent=80)
             .where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct())
    return docs.join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which at least 5% of the words stand in the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.find_benchmark_passages(docs, benchmark).where(~jobs.is_contaminated()).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' word counts come near their target shares.

    Rows equal in id, text and source are repeated or left out together.
    """
    keyed = docs.withColumn("_row", row_key())
    sizes = keyed.groupBy("_row", "source").agg(F.sum(jobs.word_count()).alias("size"))
    copies = (mixing.choose_copies(sizes, ["_row"]).where("copies > 0")
              .select(F.col("_row").alias("_mixed"), F.col("source").alias("_source"), "copies"))
    return (keyed.join(copies, (F.col("_row") == F.col("_mixed")) & F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every row a shard and a slot, uniformly at random."""
    return sharding.shuffle_to_shards(docs, ["doc_id"], shards=40)


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("mixing sources", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
