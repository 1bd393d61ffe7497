"""Remove repeated passages, found by content-defined chunks.

A rolling gear hash over 32 bytes decides where chunks begin: at the smallest
hash among any WINDOW neighbouring places. The same passage is therefore cut
alike wherever it stands, and chunks never grow longer than WINDOW. The
``min_bytes`` bytes from the beginning of each chunk are its seed. Two equal seeds prove
a repeated passage; it is then followed to both sides by comparing bytes with
the first copy (by document id and place), which stays. Every repeated passage
of ``min_bytes + WINDOW - 1`` bytes holds a seed, and so do many shorter ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from lodgestar.llm import bytetext
from lodgestar.llm.spans import cut_spans, row_key
from lodgestar.session import checkpoint_dir

GEAR_BYTES = 32
MIN_BYTES = 128
WINDOW = 64  # a power of two
REACH = 2 * WINDOW  # a passage ends less than this before its first and after its last seed
LONG_WORD = 32  # longer words may be cut, between characters
_GEAR = (bytetext.mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the last 32 bytes' gear values, each shifted by its distance."""
    rolling = _GEAR[data]
    reach = 1
    while reach < GEAR_BYTES:
        longer = rolling.copy()
        longer[reach:] += rolling[:-reach] << np.uint32(reach)
        rolling = longer
        reach *= 2
    return rolling


def _cuts(texts: bytetext.Texts, seed_bytes: int) -> np.ndarray:
    """The place with the smallest hash of every WINDOW places whose seeds lie in one text."""
    data, offsets = texts.data, texts.offsets
    places = len(data) - seed_bytes + 1
    if places < WINDOW:
        return np.zeros(0, np.int64)
    hashes = gear_hash(data)[GEAR_BYTES - 1:][:places].astype(np.uint64)  # of the bytes from each place on
    least = hashes << np.uint64(32) | np.arange(places, dtype=np.uint64)
    reach = 1
    while reach < WINDOW:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
    least = least[np.arange(len(least)) + WINDOW - 1 + seed_bytes <= ends]
    return np.unique(least[np.diff(least, prepend=~np.uint64(0)) != 0] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def chunks_of(texts: bytetext.Texts, seed_bytes: int = MIN_BYTES) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, end and seed digest of every chunk; together the chunks of a text are the text.

    Seeds that would reach over the end of their text stop there.
    """
    offsets = texts.offsets
    start = np.union1d(_cuts(texts, seed_bytes), offsets[:-1][np.diff(offsets) > 0])
    text = np.searchsorted(offsets, start, "right") - 1
    digest = texts.hash().of(start, np.minimum(start + seed_bytes, offsets[text + 1])).view(np.int64)
    # A short string repeated over and over is cut at each copy; one cut per WINDOW bytes finds it as well.
    new = np.ones(len(start), bool)
    for values in (text, digest, (start - offsets[text]) // WINDOW):
        new[1:] &= values[1:] == values[:-1]
    new[1:] = ~new[1:]
    text, start, digest = text[new], start[new], digest[new]
    end = np.append(start[1:], len(texts.data))
    return text, start - offsets[text], end - offsets[text], digest


def _follow(text: bytes, begin: int, end: int, before: bytes, after: bytes) -> tuple[int, int]:
    """The range extended as far as the text equals the bytes before and after the first copy, in whole words.

    The blank in front of the range stays and the one behind it goes, so that the words around it stay apart.
    """
    begin -= len(commonprefix((text[max(0, begin - len(before)):begin][::-1], before[::-1])))
    end += len(commonprefix((text[end:end + len(after)], after)))
    while begin < end and text[begin] & 0xC0 == 0x80:
        begin += 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    first = next((i for i in range(begin, begin + LONG_WORD) if i == 0 or text[i - 1:i].isspace()), begin)
    last = next((i for i in range(end, end - LONG_WORD, -1)
                 if i == len(text) or text[i - 1:i].isspace() or text[i:i + 1].isspace()), end)
    return first, last


def _extend(docs: DataFrame) -> DataFrame:
    """Replaces ``edges`` by begins and ends of the whole passages.

    Each run of seeds (begin, end) has two edges: one with the bytes before its first copy, one with those after it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for text, edges in zip(batch.column("text"), batch.column("edges")):
                runs = {}
                for edge in edges.as_py() or []:
                    runs.setdefault((edge["begin"], edge["end"]), {})[edge["before"]] = edge["piece"]
                body = text.as_py().encode() if runs else b""
                spans.append([_follow(body, *ends, piece[True], piece[False]) for ends, piece in runs.items()])
            own, lists = batch.drop_columns(["edges"]), pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*own.columns, *(pa.array([[span[side] for span in row] for row in spans], lists) for side in (0, 1))],
                names=[*own.schema.names, "begins", "ends"])

    places = ArrayType(IntegerType())
    return docs.mapInArrow(run, bytetext.extended(docs.drop("edges")).add("begins", places).add("ends", places))


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """The documents without passages that stand earlier in the corpus.

    ``docs`` has doc_id and text; ``min_bytes`` is at least GEAR_BYTES. Returns doc_id and the columns of
    :func:`spans.cut_spans`. Null and empty texts have no chunks. Of rows equal in id
    and text the copies cannot be told apart: if the text stands nowhere earlier, all of them stay.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text").withColumn("_row", row_key())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in bytetext.text_batches(batches):
            text, start, _, digest = chunks_of(texts, min_bytes)
            whole = start + min_bytes <= np.diff(texts.offsets)[text]
            rows = pa.array(text[whole])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("_row").take(rows),
                 pa.array(start[whole].astype(np.int32)), pa.array(digest[whole])],
                names=["doc_id", "_row", "start", "digest"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    seeds = docs.mapInArrow(cut, f"doc_id {id_type}, _row bigint, start int, digest bigint")
    place = F.struct("doc_id", "_row", "start")
    # Keys of their own shuffle both sides of a join, so Spark can split the places of a very common passage.
    key = F.struct("digest").alias("key")
    repeated = (seeds.groupBy("digest").agg(F.count(F.lit(1)).alias("places"), F.min(place).alias("first"))
                .where("places > 1").select(key, "first"))
    apart = (F.col("first._row") != F.col("_row")) | (F.col("start") - F.col("first.start") >= min_bytes)
    again = (seeds.select(key, "doc_id", "_row", "start").join(repeated, "key").where((F.col("first") < place) & apart)
             .select("_row", "start", F.col("first._row").alias("source"), F.col("first.start").alias("origin")).distinct())
    # Runs of seeds that overlap or touch: a gap before a seed begins a new run.
    by_place = Window.partitionBy("_row").orderBy("start")
    seed = F.struct("start", "source", "origin")
    runs = (again.withColumn("new", F.coalesce(F.col("start") > F.lag("start").over(by_place) + min_bytes, F.lit(True)))
            .withColumn("run", F.sum(F.col("new").cast("int")).over(by_place))
            .groupBy("_row", "run").agg(F.min(seed).alias("head"), F.max(seed).alias("tail")))

    # Inside one text, a passage is not followed back into its own first copy.
    room = F.when(F.col("head.source") == F.col("_row"), F.col("head.start") - F.col("head.origin") - min_bytes)
    origin, after = F.col("head.origin"), F.col("tail.origin") + min_bytes
    edges = runs.select(
        "_row", F.col("head.start").alias("begin"), (F.col("tail.start") + min_bytes).alias("end"), F.inline(F.array(
            F.struct(F.lit(True).alias("before"), F.struct(
                F.col("head.source").alias("source"),
                F.greatest(origin - F.least(F.lit(REACH), room), F.lit(0)).alias("from"),
                origin.alias("to")).alias("key")),
            F.struct(F.lit(False).alias("before"), F.struct(
                F.col("tail.source").alias("source"), after.alias("from"), (after + REACH).alias("to")).alias("key"))))
        ).checkpoint()
    wanted = (edges.select("key").distinct().groupBy(F.col("key.source").alias("_row"))
              .agg(F.collect_list("key").alias("keys")))
    body = F.col("text").cast("binary")
    pieces = (docs.join(wanted, "_row").select(F.inline(F.transform("keys", lambda k: F.struct(
        k["source"].alias("source"), k["from"].alias("from"), k["to"].alias("to"),
        F.substring(body, k["from"] + 1, k["to"] - k["from"]).alias("piece")))))
        .groupBy("source", "from", "to").agg(F.max("piece").alias("piece"))
        .select(F.struct("source", "from", "to").alias("key"), "piece"))
    found = (edges.join(pieces, "key").groupBy("_row")
             .agg(F.collect_list(F.struct("begin", "end", "before", "piece")).alias("edges")))
    return cut_spans(_extend(docs.join(found, "_row", "left").drop("_row")))
