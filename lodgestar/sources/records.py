"""Records of CSV files with newlines inside quotes, read by many tasks a file.

Whether a line begins a record depends on all quotes before it. So the quotes of each block (the part of a file that
one task reads) are counted first. Their running sum says for every block if it begins inside a quoted field, and with
which record. Each task then puts its lines together on its own; only records that a cut between blocks divides are
brought together afterwards, for which the blocks concerned are read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SPLITS = "spark.sql.files.minPartitionNum"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    return (spark.read.option("lineSep", "\n").text(path)
            .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
            .select("file", "start", quotes.alias("quotes"), F.col("value").isin("", "\r").alias("blank"), "value"))


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Slices that lie in one block each, and whether a slice begins a block."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        start = batch["start"].to_numpy()
        file = pc.dictionary_encode(batch["file"]).indices.to_numpy()
        cuts = np.flatnonzero((np.diff(start) != 0) | (np.diff(file) != 0)) + 1
        for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
            block = (batch["file"][low].as_py(), int(start[low]))
            yield batch.slice(low, high - low), block != before
            before = block


def _count_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block its quotes, and the records that begin in it if it begins outside or inside a quoted field."""
    found: list[dict] = []
    for lines, new in _by_block(batches):
        if new:
            found.append({"file": lines["file"][0].as_py(), "start": lines["start"][0].as_py(),
                          "quotes": 0, "outside": 0, "inside": 0})
        block, quotes = found[-1], lines["quotes"].to_numpy()
        before = block["quotes"] + np.cumsum(quotes) - quotes
        text = ~lines["blank"].to_numpy(zero_copy_only=False)
        block["outside"] += int((text & (before % 2 == 0)).sum())
        block["inside"] += int((text & (before % 2 == 1)).sum())
        block["quotes"] += int(quotes.sum())
    if found:
        yield pa.RecordBatch.from_pylist(found)


def _blocks(lines: DataFrame) -> DataFrame:
    """Per block: the file's place in name order, if it begins and ends in a quoted field, and the records before it."""
    counted = lines.drop("value").mapInArrow(
        _count_block, "file string, start bigint, quotes bigint, outside bigint, inside bigint")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file")
    opened = (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2).cast("int")
    blocks = (counted.withColumn("opened", opened).withColumn("all_quotes", F.sum("quotes").over(whole))
              .withColumn("begun", F.when(F.col("opened") == 1, F.col("inside")).otherwise(F.col("outside")))
              .withColumn("number", F.coalesce(F.sum("begun").over(before), F.lit(0)) - F.col("opened")))
    odd = F.raise_error(F.concat(F.lit("a quoted field has no end in "), F.col("file"))).cast("int")
    return blocks.select(
        "file", "start", "number", F.when(F.col("all_quotes") % 2 == 1, odd).otherwise(F.col("opened")).alias("opened"),
        ((F.col("opened") + F.col("quotes")) % 2).alias("left_open"),
        # One row a block: a few million for the largest inputs.
        (F.dense_rank().over(Window.orderBy("file")) - 1).cast("bigint").alias("file_no"))


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each block; those that began before it or end behind it are marked as not whole."""
    names = ["file_no", "start", "number", "record", "whole"]
    held: list[str] = []
    file_no = start = number = opened = 0
    whole = True

    def rest() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([file_no]), pa.array([start]), pa.array([number]),
                                           pa.array(["\n".join(held)]), pa.array([False])], names)

    for lines, new in _by_block(batches):
        if new:
            if held:
                yield rest()
            held = []
            file_no, start, number, opened = (lines[c][0].as_py() for c in ("file_no", "start", "number", "opened"))
            if opened is None:
                raise RuntimeError(f"the file was cut in another way when its quotes were counted; set {_SPLITS}")
            whole = not opened
        quotes, value = lines["quotes"].to_numpy(), lines["value"]
        after = (opened + np.cumsum(quotes)) % 2
        ends = np.flatnonzero(after == 0) + 1
        if len(ends):
            begins = np.concatenate([[0], ends[:-1]])
            blank = lines["blank"].to_numpy(zero_copy_only=False)[begins] & (ends - begins == 1)
            records = pc.binary_join(pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], ends]), pa.int32()), value.slice(0, ends[-1])), "\n")
            wholes = np.ones(len(ends), bool)
            if opened:
                blank[0], wholes[0] = False, whole
                records = pa.concat_arrays([pa.array(["\n".join([*held, records[0].as_py()])], records.type),
                                            records.slice(1)])
            numbers = number + np.cumsum(~blank) - ~blank
            number += int((~blank).sum())
            out = pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ends), file_no)), pa.array(np.full(len(ends), start)), pa.array(numbers), records,
                 pa.array(wholes)], names)
            yield out.filter(pa.array(~blank))
            held, whole = [], True
        held += value.slice(ends[-1] if len(ends) else 0).to_pylist()
        opened = int(after[-1])
    if held:
        yield rest()


def quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """``file_no`` (place in name order), ``number`` (from 0, the header) and ``record`` text of every CSV record.

    Files are in UTF-8, lines end in ``\\n`` or ``\\r\\n``, and quotes stand only around fields and, doubled, in them.
    A file with an odd number of quotes raises. Empty lines between records are skipped. Numbers do not depend on where
    files are cut. Both readings must cut files alike, so the least number of file parts, which otherwise follows the
    executors at hand, is fixed for the session if it is not set.
    """
    if spark.conf.get(_SPLITS, None) is None:
        spark.conf.set(_SPLITS, str(spark.sparkContext.defaultParallelism))
    lines = _lines(spark, path)
    blocks = _blocks(lines)
    schema = "file_no bigint, start bigint, number bigint, record string, whole boolean"
    inner = lines.join(F.broadcast(blocks), ["file", "start"], "left").mapInArrow(_put_together, schema)
    cut = blocks.where("opened = 1 OR left_open = 1")
    parts = lines.join(F.broadcast(cut), ["file", "start"]).mapInArrow(_put_together, schema).where("NOT whole")
    in_order = F.array_sort(F.collect_list(F.struct("start", "record")))
    glued = parts.groupBy("file_no", "number").agg(F.array_join(in_order["record"], "\n").alias("record"))
    records = inner.where("whole").select("file_no", "number", "record").unionByName(glued)
    return records.withColumn("record", F.rtrim(F.col("record"), F.lit("\r")))
