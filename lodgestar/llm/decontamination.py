"""Find benchmark passages inside training documents.

A benchmark item is cut into windows of 13 normalised words; an item of fewer
words is one window. The windows' hashes go to every task; a document's own
windows are looked up there, each hit is verified word by word, and the words
under a verified window are marked.

The benchmark is measured before it is sent. When it is larger than
``max_part_bytes`` it is dealt into parts of at most about that size, and the
documents pass one part after the other, so nothing unbounded is broadcast.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.llm import bytetext

WINDOW = 13
FILTER_BITS = 22
_GAP = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # after lower-casing


class Windows:
    """The distinct windows of some benchmark items: hashes by length, and each one's words and items."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        texts = bytetext.Texts.of([text for _, text in items])
        words = texts.words(bytetext.ALPHANUMERIC)
        hashes = words.hashes(lower=True)
        self.known: dict[tuple[int, int], dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for n in sorted({min(int(c), WINDOW) for c in words.count if c}):
            first, keys = words.windows(hashes, n)
            for i, key in zip(first.tolist(), keys.tolist()):
                item = int(words.text[i])
                if n == WINDOW or words.count[item] == n:
                    self.known[n, key][_plain(words, i, n)].add(items[item][0])
        self.known = {k: dict(v) for k, v in self.known.items()}
        self.hashes = {n: np.sort(np.array([k for m, k in self.known if m == n], np.uint64))
                       for n in {m for m, _ in self.known}}
        self.filters = {n: np.bincount((keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64),
                                       minlength=1 << FILTER_BITS) > 0 for n, keys in self.hashes.items()}

    def hits(self, words: bytetext.Words) -> Iterator[tuple[int, int, set[str]]]:
        """First word, length and items of each verified window in the texts."""
        hashes = words.hashes(lower=True)
        for n, known in self.hashes.items():
            first, keys = words.windows(hashes, n)
            maybe = np.flatnonzero(self.filters[n][keys >> np.uint64(64 - FILTER_BITS)])
            at = np.minimum(np.searchsorted(known, keys[maybe]), len(known) - 1)
            for i in maybe[known[at] == keys[maybe]].tolist():
                items = self.known[n, int(keys[i])].get(_plain(words, first[i], n))
                if items:
                    yield int(first[i]), n, items


def _plain(words: bytetext.Words, first: int, n: int) -> bytes:
    stretch = words.texts.data[words.start[first]:words.end[first + n - 1]]
    return _GAP.sub(b" ", bytetext.ASCII_LOWER[stretch].tobytes())


def _benchmark_parts(benchmark: DataFrame, max_part_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / max_part_bytes))
    for part in range(parts):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
               .toLocalIterator()]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, max_part_bytes: int = 16 << 20) -> DataFrame:
    """The documents with n_words, n_hit (words inside a benchmark window) and benchmark_items.

    ``docs`` needs a column text; all its columns are kept, but clashing result names are replaced.
    Null and wordless texts have no words and no hits. Items without words match nothing; items without
    an id mark words but are not listed. Equal items under several ids are all listed.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_hit", "benchmark_items", "_hits")
    columns = docs.columns
    found = docs.withColumns({
        "n_words": F.lit(0).cast("bigint"), "benchmark_items": F.array().cast("array<string>"),
        "_hits": F.array().cast("array<int>")})
    for items in _benchmark_parts(benchmark, max_part_bytes):
        windows = spark.sparkContext.broadcast(Windows(items))
        found = found.mapInArrow(_scanner(windows), found.schema)
    return found.select(*columns, "n_words", F.size("_hits").cast("bigint").alias("n_hit"),
                        F.array_sort("benchmark_items").alias("benchmark_items"))


def _scanner(windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in bytetext.text_batches(batches):
            words = texts.words(bytetext.ALPHANUMERIC)
            hit = [set(x) for x in batch.column("_hits").to_pylist()]
            items = [set(x) for x in batch.column("benchmark_items").to_pylist()]
            for first, n, found in windows.value.hits(words):
                text = words.text[first]
                begin = first - int(words.first[text])
                hit[text].update(range(begin, begin + n))
                items[text].update(x for x in found if x is not None)
            new = {"n_words": words.count.astype(np.int64), "benchmark_items": [sorted(x) for x in items],
                   "_hits": [sorted(x) for x in hit]}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema],
                schema=batch.schema)
    return run
