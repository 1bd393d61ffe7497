"""Corpus jobs over a folder of Parquet tables: each takes (spark, folder) and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgestar.llm import (chunk_dedup, decontamination, jaccard_join, language_id, language_model, mixing,
                           packing, quality_rules, sharding, suffix_dedup, toxicity, whitening)

WORD = r"[^\x20\x09-\x0D]+"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count() -> Column:
    """Words of the text between blanks; none in a null text."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")


def is_contaminated() -> Column:
    """At least one word, and at least 5% of all words, stand in the benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it is kept.

    A document fails the base rules with fewer than 20 words or over 30% of its words in repeated
    passages; beyond them the risk-controlled rules learned from the labels decide.
    """
    ruled = quality_rules.apply_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return ruled.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        base_failed.alias("base_failed"),
                        (~base_failed & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A shard (0 to 39) and a slot in it for every document, uniformly at random, in shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shuffle_to_shards(rows, ["doc_id", "text_crc32"], shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and whether that makes it contaminated (5% of its words)."""
    found = decontamination.find_benchmark_passages(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("benchmark_items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("benchmark_items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, so that each source comes near its target."""
    rows = _table(spark, folder, "documents").select(
        "doc_id", "source", word_count().alias("size"))
    mixed = mixing.choose_copies(rows, ["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def _id_remainder(n: int) -> Column:
    """Splits documents into n fixed parts by their id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % n


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model trained on two thirds of them (the rest is held out)."""
    docs = _table(spark, folder, "documents")
    held_out = _id_remainder(3) == 1
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, by a model trained on labels of three quarters of the ids."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _id_remainder(4) == 2
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur more than once in the corpus."""
    kept = suffix_dedup.remove_repeated_strings(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that already stand in an earlier document or place."""
    kept = chunk_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.withColumn("text", F.col("kept").cast("string")).drop("kept")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies every document belongs to: at least 85% of the runs of four words in common."""
    return jaccard_join.near_copies(_table(spark, folder, "documents"), n=4, percent=85)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under an n-gram model of six sevenths of them."""
    docs = _table(spark, folder, "documents").withColumn("train", _id_remainder(7) != 2)
    return language_model.score_documents(docs)


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where the tokens of every document stand in training sequences of 2048 tokens.

    ``tokenizers`` is the folder with the vocabulary, by default the one that TOKENIZER_DIR names.
    """
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizers or os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four main directions of all distinct ones, each scaled to variance one."""
    return whitening.whiten(_table(spark, folder, "embeddings")).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
