"""Remove every long string that occurs more than once anywhere in a corpus.

A suffix array shows repeated strings as neighbours, but one array over the
whole corpus has no place in one task. Strings are therefore dealt to shards
by content. Each string of ``length`` bytes has an anchor, the seed inside it
with the smallest hash, and equal strings have equal anchors. A run of starts
with the same anchor occurrence is a piece; a piece that occurs in several
places is sent once. Only anchors with several different pieces need sorting:
each shard builds the suffix array of its pieces by repeated refinement
(Larsson and Sadakane), and common prefixes of neighbours (Kasai) show which
starts repeat. An anchor too large for one shard is split over several; their
sorted strings are then merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.llm import bytetext
from lodgestar.llm.spans import cut_spans, row_key
from lodgestar.session import checkpoint_dir

LENGTH = 400
SEED_BYTES = 24
SHARD_BYTES = 2 << 20


def pieces_of(texts: bytetext.Texts, length: int, seed_bytes: int) -> dict[str, np.ndarray]:
    """Runs of consecutive starts that share an anchor: text, start, number of starts, and two hashes.

    ``anchor`` is the hash of the seed, ``digest`` that of all bytes the run's strings cover.
    """
    window = length - seed_bytes + 1
    n = len(texts.data) - length + 1
    hashes = texts.hash()
    if n <= 0:
        return dict.fromkeys(("text", "start", "starts", "anchor", "digest"), np.zeros(0, np.int64))
    # The upper bits order seeds by hash, the lower ones by place: ties go to the first seed in the string.
    place = np.uint64((1 << max(28, len(texts.data).bit_length())) - 1)
    seeds = hashes.windows(seed_bytes) & ~place | np.arange(n + window - 1, dtype=np.uint64)
    blocks = np.concatenate([seeds, np.full(-len(seeds) % window, ~np.uint64(0))]).reshape(-1, window)
    to_here = np.minimum.accumulate(blocks, axis=1).ravel()
    from_here = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(from_here[:n], to_here[window - 1:window - 1 + n]) & place).astype(np.int64)

    whole = np.zeros(n + 1, bool)  # starts whose string ends inside their text
    for begin, end in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
        whole[begin:max(begin, end - length + 1)] = True
    breaks = np.ones(n + 1, bool)
    breaks[1:n] = anchor[1:] != anchor[:-1]
    breaks[texts.offsets[texts.offsets <= n]] = True
    breaks[1:] |= whole[1:] != whole[:-1]
    edges = np.flatnonzero(breaks)
    begin, end = edges[:-1], edges[1:]
    begin, end = begin[whole[begin]], end[whole[begin]]
    text = np.searchsorted(texts.offsets, begin, "right") - 1
    seed = anchor[begin]
    return {"text": text, "start": begin - texts.offsets[text], "starts": end - begin,
            "anchor": hashes.of(seed, seed + seed_bytes).view(np.int64),
            "digest": hashes.of(begin, end + length - 1).view(np.int64)}


def suffix_array(data: np.ndarray) -> np.ndarray:
    """All places in the order of the bytes from there on, a shorter rest first.

    Each round doubles the prefix that is sorted and touches only places whose order is still open.
    """
    n = len(data)
    words = _words(data)
    order = np.argsort(words, kind="stable")
    sorted_ = words[order]
    rank = np.full(n + 1, -1)
    rank[order] = np.maximum.accumulate(np.where(np.append(True, sorted_[1:] != sorted_[:-1]), np.arange(n), 0))
    known = 8
    while True:
        ranks = rank[order]
        same = np.append(ranks[1:] == ranks[:-1], False)
        open_ = np.flatnonzero(same | np.append(False, same[:-1]))
        if not len(open_):
            return order
        key = (ranks[open_] << 32) + rank[np.minimum(order[open_] + known, n)] + 1
        by_key = np.argsort(key)
        key = key[by_key]
        order[open_] = order[open_[by_key]]
        first = np.append(True, key[1:] != key[:-1])
        rank[order[open_]] = np.maximum.accumulate(np.where(first, open_, 0))
        known *= 2


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, in the order of the bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(data)].copy().view(">u8").ravel().astype(np.uint64)


def repeated_starts(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which starts of the pieces have a string that occurs at another start of any piece.

    Returns the joined pieces, where each begins, and by place: the marks, and whether the place just before in
    the suffix array has the same string. Common prefixes are found as Kasai does: the next start shares at least
    one byte less with its neighbour than this one. All pieces advance together, one start a step.
    """
    ends = b"\xff"  # never part of UTF-8, so no string of a piece reaches over its end
    data = np.frombuffer(ends.join(pieces) + ends, np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begin = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    order = suffix_array(data)
    slot = np.empty(len(order), np.int64)
    slot[order] = np.arange(len(order))
    words = _words(data)
    marks, again = np.zeros(len(data), bool), np.zeros(len(data), bool)
    starts = sizes - length + 1
    common = np.zeros(len(pieces), np.int64)
    for t in range(int(starts.max(initial=0))):
        active = np.flatnonzero(starts > t)
        here = begin[active] + t
        before = order[slot[here] - 1]  # the first place in order meets the last, an end mark: nothing shared
        shared = np.maximum(common[active] - 1, 0)
        growing = np.arange(len(active))
        while len(growing):
            at = np.minimum(shared[growing], length - 8)
            equal = words[here[growing] + at] == words[before[growing] + at]
            growing, at = growing[equal], at[equal]
            shared[growing] = at + 8
            growing = growing[at < length - 8]
        common[active] = shared
        full = shared >= length
        marks[here[full]] = again[here[full]] = True
        marks[before[full]] = True
    return data, begin, marks, again


def _ranges(marks: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.view(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _marked(part: pd.DataFrame, begin: np.ndarray, marks: np.ndarray, length: int) -> pd.DataFrame:
    rows = [(anchor, digest, first, last)
            for anchor, digest, at, piece in zip(part["anchor"], part["digest"], begin.tolist(), part["piece"])
            for first, last in _ranges(marks[at:at + len(piece) - length + 1])]
    return pd.DataFrame(rows, columns=["anchor", "digest", "first", "last"])


RANGE_SCHEMA = "anchor bigint, digest bigint, first bigint, last bigint"
LIST_SCHEMA = ", range bigint, hashes binary, digests binary, starts binary"


def _sort_shard(length: int, shard_bytes: int):
    """Repeated ranges of starts for the pieces of a shard; pieces of one anchor are sorted together.

    A shard of a split anchor also lists its distinct strings, for the other shards of that anchor.
    """
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["anchor", "digest"])
        ends = shard["piece"].str.len().groupby(shard["anchor"]).sum().cumsum()
        found = []
        for _, part in shard.groupby((shard["anchor"].map(ends) // shard_bytes).to_numpy()):
            data, begin, marks, again = repeated_starts(part["piece"].tolist(), length)
            found.append(_marked(part, begin, marks, length).assign(range=-1, hashes=b"", digests=b"", starts=b""))
            if part["bytes"].iloc[0] > shard_bytes:
                found.append(_distinct_strings(part, data, begin, again, length,
                                               int(part["bytes"].iloc[0]) // shard_bytes + 1))
        return pd.concat(found)
    return run


def _distinct_strings(pieces: pd.DataFrame, data: np.ndarray, begin: np.ndarray, again: np.ndarray, length: int,
                      ranges: int) -> pd.DataFrame:
    """Hashes of the strings in sorted order with one start each, cut into ranges of equal width."""
    sizes = pieces["piece"].str.len().to_numpy() - length + 1
    piece = np.repeat(np.arange(len(pieces)), sizes)
    start = np.concatenate([np.arange(n) for n in sizes])
    new = ~again[begin[piece] + start]
    piece, start = piece[new], start[new]
    place = begin[piece] + start
    hashes = bytetext.Texts(data, np.array([0, len(data)])).hash().of(place, place + length)
    order = np.argsort(hashes)
    hashes, digests, start = hashes[order], pieces["digest"].to_numpy()[piece[order]], start[order]
    limits = np.array([i * (1 << 64) // ranges for i in range(ranges)], np.uint64)
    cuts = np.append(np.searchsorted(hashes, limits), len(hashes))
    return pd.DataFrame({
        "anchor": pieces["anchor"].iloc[0], "digest": 0, "first": 0, "last": 0, "range": np.arange(ranges),
        **{name: [values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
           for name, values in (("hashes", hashes), ("digests", digests), ("starts", start))}})


def _merge_lists(lists: pd.DataFrame) -> pd.DataFrame:
    """Starts of strings that several sorted lists have, looked up by binary search."""
    hashes = [np.frombuffer(x, np.uint64) for x in lists["hashes"]]
    merged = np.sort(np.concatenate(hashes))
    found = []
    for own, digests, starts in zip(hashes, lists["digests"], lists["starts"]):
        again = np.searchsorted(merged, own, "right") - np.searchsorted(merged, own, "left") > 1
        first = np.frombuffer(starts, np.int64)[again]
        found.append(pd.DataFrame({"anchor": lists["anchor"].iloc[0], "digest": np.frombuffer(digests, np.int64)[again],
                                   "first": first, "last": first + 1}))
    return pd.concat(found)


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, seed_bytes: int = SEED_BYTES,
                            shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The documents without the bytes covered by a ``length``-byte string that also starts anywhere else.

    ``docs`` has doc_id and text. Returns doc_id and the columns of :func:`spans.cut_spans`. All copies are
    removed, the first too; strings never reach over the end of a text. A null text counts as empty; equal
    rows count as separate documents.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text").withColumn("_row", row_key())
    names = ["start", "starts", "anchor", "digest"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in bytetext.text_batches(batches):
            found = pieces_of(texts, length, seed_bytes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row").take(pa.array(found["text"])), *(pa.array(found[n]) for n in names)],
                names=["_row", *names])

    pieces = docs.select("_row", "text").mapInArrow(cut, "_row bigint, " + ", ".join(f"{n} bigint" for n in names))
    distinct = pieces.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("places"), F.min(F.struct("_row", "start", "starts")).alias("at"))
    anchors = distinct.groupBy("anchor").agg(
        F.sum("places").alias("all_places"), F.count(F.lit(1)).alias("variants"),
        F.sum(F.col("at.starts") + length - 1).alias("bytes")).where("all_places > 1")
    distinct = (distinct.join(anchors, "anchor")
                .select("anchor", "digest", "places", "at.*", "variants", "bytes").checkpoint())
    total = distinct.where("variants > 1").agg(F.sum(F.col("starts") + length - 1)).first()[0] or 0

    piece = F.struct("anchor", "digest", "bytes", "start", F.col("starts").alias("n"))
    wanted = distinct.where("variants > 1").groupBy("_row").agg(F.collect_list(piece).alias("wanted"))
    body = F.col("text").cast("binary")
    texts = docs.join(wanted, "_row").select(F.inline(F.transform("wanted", lambda w: F.struct(
        w["anchor"].alias("anchor"), w["digest"].alias("digest"), w["bytes"].alias("bytes"),
        F.substring(body, (w["start"] + 1).cast("int"), (w["n"] + length - 1).cast("int")).alias("piece")))))

    split = F.col("bytes") > shard_bytes
    sorted_ = (texts.groupBy(
        F.when(split, F.col("anchor")).alias("own"),
        F.when(split, F.pmod("digest", F.floor(F.col("bytes") / shard_bytes) + 1))
        .otherwise(F.pmod(F.xxhash64("anchor"), F.lit(max(1, total // shard_bytes)))).alias("shard"))
        .applyInPandas(_sort_shard(length, shard_bytes), RANGE_SCHEMA + LIST_SCHEMA).checkpoint())
    merged = (sorted_.where("range >= 0").groupBy("anchor", "range").applyInPandas(_merge_lists, RANGE_SCHEMA))
    found = sorted_.where("range < 0").select(merged.columns).unionByName(merged)

    ranges = (found.unionByName(distinct.where("places > 1").select(
        "anchor", "digest", F.lit(0).cast("bigint").alias("first"), F.col("starts").alias("last")))
        .groupBy("anchor", "digest").agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    # One key of its own shuffles both sides for this join, so Spark can split the places of a very common piece.
    key = F.struct("anchor", "digest").alias("key")
    spans = (pieces.select("_row", "start", key).join(ranges.select("ranges", key), "key")
             .select("_row", "start", F.inline("ranges"))
             .groupBy("_row").agg(F.collect_list((F.col("start") + F.col("first"))).alias("begins"),
                                  F.collect_list(F.col("start") + F.col("last") + length - 1).alias("ends")))
    return cut_spans(docs.join(spans, "_row", "left").drop("_row"))
