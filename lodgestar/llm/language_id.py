"""Language of a text by multinomial naive Bayes over hashed character n-grams.

Training sums n-gram counts per language over all labelled documents; each task
sends only its own totals. The model is a table of log-probabilities, one row
per bucket and one column per language, so its size is fixed by the number of
languages. Scoring looks up the n-grams of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.llm import bytetext

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
ORDERS = (1, 2, 3)
SMOOTHING = 0.5
# N-grams overlap and repeat, so a text's evidence counts as that of this many independent ones at most.
MAX_EVIDENCE = 100

_NOT_LETTER = ~bytetext.byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))[:128]


@dataclass
class Model:
    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray  # languages x buckets

    def classify(self, texts: bytetext.Texts) -> tuple[list[str | None], np.ndarray]:
        """The likeliest language of each text (None: no languages known) and its probability."""
        n = len(texts)
        if not self.languages:
            return [None] * n, np.zeros(n)
        sums, grams = np.zeros((n, len(self.languages))), np.zeros(n)
        for text, bucket in _ngrams(texts):
            grams += np.bincount(text, minlength=n)
            for k, table in enumerate(self.log_probability):
                sums[:, k] += np.bincount(text, weights=table[bucket], minlength=n)
        sums *= np.minimum(1, MAX_EVIDENCE / np.maximum(grams, 1))[:, None]
        sums += self.log_prior
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        best = sums.argmax(axis=1)
        return [self.languages[i] for i in best], 1 / odds.sum(axis=1)


def _ngrams(texts: bytetext.Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order: the text and the bucket of every n-gram. Marks and digits count as blanks."""
    lead = (texts.data & 0xC0) != 0x80
    text = np.repeat(np.arange(len(texts), dtype=np.int32), texts.per_text(lead))
    # The one letter whose lower case is two characters is replaced first, so that lengths stay.
    plain = texts.data.tobytes().decode("utf-8").replace("İ", "i").lower()
    code = np.frombuffer(plain.encode("utf-32-le"), np.uint32).copy()
    code[(code < 128) & _NOT_LETTER[np.minimum(code, 127)]] = 0x20
    rolling = np.zeros(len(code), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        rolling = rolling[:len(code) - order + 1] * np.uint32(0x01000193) + code[order - 1:] + np.uint32(1)
        if order in ORDERS:
            bucket = (rolling * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            inside = text[order - 1:] == text[:len(text) - order + 1]
            yield text[:len(inside)][inside], bucket[inside]


def train(labelled: DataFrame) -> Model:
    """Fit on the columns text and lang; rows with a null in either are left out.

    Every document counts. One row a language reaches the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        docs: dict[str, int] = {}
        for batch, texts in bytetext.text_batches(batches):
            langs = batch.column("lang").dictionary_encode()
            names, own = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            sums = np.zeros(len(names) * BUCKETS, np.int64)
            for text, bucket in _ngrams(texts):
                sums += np.bincount(own[text] * BUCKETS + bucket, minlength=len(sums))
            for k, (name, n) in enumerate(zip(names, np.bincount(own, minlength=len(names)))):
                totals[name] = totals.get(name, 0) + sums[k * BUCKETS:(k + 1) * BUCKETS]
                docs[name] = docs.get(name, 0) + int(n)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([name] * (len(used) + 1), pa.string()),
                "bucket": pa.array(np.append(used, -1).astype(np.int32)),
                "n": pa.array(np.append(total[used], docs[name]))})

    rows = (labelled.select("lang", "text").where("text IS NOT NULL AND lang IS NOT NULL")
            .mapInArrow(count, "lang string, bucket int, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.collect_list("bucket").alias("bucket"), F.collect_list("n").alias("n"))
            .orderBy("lang").collect())
    counts, docs = np.full((len(rows), BUCKETS), SMOOTHING), np.zeros(len(rows))
    for k, row in enumerate(rows):
        bucket, n = np.array(row["bucket"]), np.array(row["n"])
        counts[k, bucket[bucket >= 0]] += n[bucket >= 0]
        docs[k] = n[bucket < 0].sum()
    return Model([r["lang"] for r in rows], np.log(docs / max(1, docs.sum())),
                 np.log(counts / counts.sum(axis=1, keepdims=True)))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """The documents with lang_pred and score (its probability, 0 to 1).

    Texts that are null or have no letter get "und" and 0, as do all texts when the model knows no language.
    Columns named lang_pred or score are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in bytetext.text_batches(batches):
            languages, score = shared.value.classify(texts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(languages, pa.string()), pa.array(score, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    schema = bytetext.extended(docs, lang_pred="string", score="double")
    known = F.coalesce(F.col("text").rlike(r"\p{L}") & F.col("lang_pred").isNotNull(), F.lit(False))
    return docs.mapInArrow(run, schema).withColumns({
        "score": F.when(known, F.col("score")).otherwise(0.0),
        "lang_pred": F.when(known, F.col("lang_pred")).otherwise("und")})
