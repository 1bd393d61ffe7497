"""Toxicity of texts from subword vectors and a linear softmax.

A passage is the bag of its words' character n-grams. Their vectors are
averaged and a linear softmax decides; vectors and softmax are trained together.
A misspelt or inflected word shares most n-grams with the words seen in training.

Insults are few among many harmless words, so a document is judged by its most
toxic passage. Labels exist for whole documents only; training therefore
alternates between picking the most suspicious passage of each document and
fitting the model to these passages.

After training, the product of a vector and the softmax weights is one number an
n-gram, so scoring averages table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.llm import bytetext

BUCKET_BITS = 18
NGRAM_BYTES = (4, 6)
PASSAGE_WORDS = 8
DIMENSIONS = 8
PICKS = 5
CLEAN_PARTS = 6
LEAST_GRAMS = 40  # a bag of fewer n-grams is filled up with neutral ones
EPOCHS = 6
BATCH = 256


@dataclass
class Grams:
    """N-gram buckets of consecutive texts, ordered by word; first[w] is where word w begins."""

    words: bytetext.Words
    bucket: np.ndarray
    first: np.ndarray


def subwords(texts: bytetext.Texts) -> Grams:
    """Whole words and their n-grams, hashed to buckets; a word repeated inside a passage is read once."""
    words = texts.words(bytetext.ALPHANUMERIC)
    hashes = texts.hash(lower=True)
    own = hashes.of(words.start, words.end) + words.text.astype(np.uint64)
    new = np.ones(len(words), bool)
    for back in range(1, PASSAGE_WORDS):
        new[back:] &= own[back:] != own[:len(own) - back]
    words = bytetext.Words(texts, words.start[new], words.end[new])
    word = np.full(len(texts.data), -1, np.int32)
    length = words.end - words.start
    inside = np.repeat(words.start - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
    word[inside] = np.repeat(np.arange(len(words), dtype=np.int32), length)
    owners, keys = [np.arange(len(words), dtype=np.int32)], [hashes.of(words.start, words.end)]
    for n in NGRAM_BYTES:
        if len(word) >= n:
            at = np.flatnonzero((word[n - 1:] == word[:len(word) - n + 1]) & (word[n - 1:] >= 0))
            owners.append(word[at])
            keys.append(hashes.of(at, at + n))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    bucket = (np.concatenate(keys) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)[order]
    return Grams(words, bucket, np.searchsorted(owner[order], np.arange(len(words) + 1)))


@dataclass
class Model:
    weight: np.ndarray  # one number a bucket: how much it speaks for toxic
    bias: float

    def passages(self, grams: Grams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds, first and last word (exclusive) of the passage around every word."""
        words = grams.words
        begin = np.arange(len(words))
        end = np.minimum(begin + PASSAGE_WORDS, words.first[words.text + 1])
        begin = np.maximum(np.minimum(begin, end - PASSAGE_WORDS), words.first[words.text])
        sums = np.concatenate([[0], np.cumsum(self.weight[grams.bucket], dtype=np.float64)])
        begin_gram, end_gram = grams.first[begin], grams.first[end]
        return self.bias + (sums[end_gram] - sums[begin_gram]) / np.maximum(end_gram - begin_gram, LEAST_GRAMS), begin, end

    def score(self, texts: bytetext.Texts) -> np.ndarray:
        """Probability of toxic, from each text's most toxic passage; 0 for texts without words."""
        grams = subwords(texts)
        out = np.zeros(len(texts))
        filled = np.flatnonzero(grams.words.count)
        if len(filled):
            odds = np.maximum.reduceat(self.passages(grams)[0], grams.words.first[filled])
            out[filled] = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        return out


def fit(texts: list[str], toxic: list[int], seed: int = 17) -> Model:
    """Train on whole texts with their labels."""
    y = np.array(toxic, bool)
    slices = [(first, subwords(part)) for first, _, part in bytetext.Texts.of(texts).slices()]
    if not y.any() or y.all():
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), 20.0 if len(y) and y.all() else -20.0)
    model = Model(_document_odds(slices, y), 0.0)
    rng = np.random.default_rng(seed)
    for _ in range(PICKS):
        bags, labels = [], []
        for first, grams in slices:
            odds, begin, end = model.passages(grams)
            filled = np.flatnonzero(grams.words.count)
            for text in filled.tolist():
                a, b = grams.words.first[text], grams.words.first[text + 1]
                label = y[first + text]
                # A clean document is clean everywhere: the most suspicious passage of each part teaches that.
                for part in np.array_split(np.arange(a, b), 1 if label else min(CLEAN_PARTS, b - a)):
                    w = part[odds[part].argmax()]
                    bags.append(grams.bucket[grams.first[begin[w]]:grams.first[end[w]]])
                    labels.append(label)
        model = _train(bags, np.array(labels, int), rng)
    return model


def _document_odds(slices: list[tuple[int, Grams]], toxic: np.ndarray) -> np.ndarray:
    """A first guess of the weights: how much oftener a bucket occurs in toxic documents."""
    seen = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for first, grams in slices:
        for text in range(len(grams.words.texts)):
            a, b = grams.first[grams.words.first[text]], grams.first[grams.words.first[text + 1]]
            seen[int(toxic[first + text]), np.unique(grams.bucket[a:b])] += 1
    rate = (seen + 0.5) / np.array([[(~toxic).sum() + 1], [toxic.sum() + 1]], np.float32)
    return np.maximum(np.log(rate[1] / rate[0]) * (seen[1] > 1), 0)


def _train(bags: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> Model:
    """Vectors and softmax together, by stochastic gradient steps scaled per parameter (Adagrad)."""
    used, index = np.unique(np.concatenate(bags), return_inverse=True)
    sizes = np.array([len(b) for b in bags])
    first = np.concatenate([[0], np.cumsum(sizes)])
    vectors = rng.normal(0, 0.1, (len(used), DIMENSIONS))
    softmax, bias = rng.normal(0, 0.1, (DIMENSIONS, 2)), np.log(np.bincount(labels, minlength=2) / len(labels))
    vector_steps, softmax_steps, bias_steps = np.full(len(used), 1e-4), np.full(softmax.shape, 1e-2), np.full(2, 1e-2)
    for _ in range(EPOCHS):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            n = sizes[rows]
            full = np.maximum(n, LEAST_GRAMS)[:, None]
            grams = index[np.repeat(first[rows] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())]
            mean = np.add.reduceat(vectors[grams], np.concatenate([[0], np.cumsum(n)[:-1]])) / full
            logits = mean @ softmax + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), labels[rows]] -= 1
            back = np.repeat(p @ softmax.T / full, n, axis=0)
            unique, place = np.unique(grams, return_inverse=True)
            grad = np.stack([np.bincount(place, weights=back[:, d]) for d in range(DIMENSIONS)], axis=1)
            vector_steps[unique] += (grad ** 2).mean(axis=1)
            vectors[unique] -= 0.5 * grad / np.sqrt(vector_steps[unique])[:, None]
            grad = mean.T @ p / len(rows)
            softmax_steps += grad ** 2
            softmax -= 0.1 * grad / np.sqrt(softmax_steps)
            grad = p.mean(axis=0)
            bias_steps += grad ** 2
            bias = bias - 0.1 * grad / np.sqrt(bias_steps)
    weight = np.zeros(1 << BUCKET_BITS, np.float32)
    weight[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return Model(weight, float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, max_toxic: int = 1500, max_clean: int = 3000) -> Model:
    """Fit on a bounded sample of labelled documents, chosen by a hash of doc_id.

    ``labels`` has doc_id and toxic (0 or 1); a document with several labels is toxic if any says so.
    At most ``max_toxic`` and ``max_clean`` whole texts reach the driver.
    """
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("toxic IS NOT NULL")
    mixed = F.xxhash64("doc_id", F.lit("toxicity"))
    sample = [known.where(F.col("toxic") == value).orderBy(mixed, "doc_id").limit(most)
              for value, most in ((1, max_toxic), (0, max_clean))]
    rows = (docs.select("doc_id", "text").where("text IS NOT NULL")
            .join(F.broadcast(sample[0].unionByName(sample[1])), "doc_id").orderBy(mixed, "text")
            .select("text", "toxic").collect())
    return fit([r["text"] for r in rows], [r["toxic"] for r in rows])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The documents with score, the probability of toxic (0 to 1). Null and wordless texts score 0."""
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in bytetext.text_batches(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(texts))],
                                             names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, bytetext.extended(docs, score="double"))
