"""Cut byte ranges out of texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.llm import bytetext


def row_key() -> Column:
    """Tells rows of documents apart by their id and text, so that ids may be null or repeated."""
    return F.xxhash64("doc_id", "text")


def cut_spans(docs: DataFrame) -> DataFrame:
    """The documents with n_bytes, n_removed, n_spans (longest removed runs), kept and kept_sha256.

    ``docs`` has text and two arrays of equal length, begins and ends: byte ranges that may overlap or touch;
    null arrays cut nothing. ``kept`` is binary: a cut may fall inside a character.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in bytetext.text_batches(batches):
            rows = {name: [] for name in ("n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")}
            data, offsets = texts.data.tobytes(), texts.offsets.tolist()
            for i, (begins, ends) in enumerate(zip(batch.column("begins").to_pylist(),
                                                   batch.column("ends").to_pylist())):
                text = data[offsets[i]:offsets[i + 1]]
                kept, at, spans = [], 0, 0
                if begins:
                    order = np.argsort(begins)
                    begin, end = np.array(begins)[order], np.maximum.accumulate(np.array(ends)[order])
                    new = np.concatenate([[True], begin[1:] > end[:-1]])
                    last = np.append(np.flatnonzero(new)[1:], len(begin)) - 1
                    for a, b in zip(begin[new].tolist(), end[last].tolist()):
                        kept.append(text[at:a])
                        at, spans = b, spans + 1
                kept = b"".join([*kept, text[at:]])
                for name, value in zip(rows, (len(text), len(text) - len(kept), spans, kept,
                                              hashlib.sha256(kept).hexdigest())):
                    rows[name].append(value)
            own = batch.drop_columns(["begins", "ends"])
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [*own.columns, *(pa.array(v, t) for v, t in zip(rows.values(), types))],
                names=[*own.schema.names, *rows])

    schema = bytetext.extended(docs.drop("begins", "ends"), n_bytes="long", n_removed="long", n_spans="long",
                               kept="binary", kept_sha256="string")
    return docs.mapInArrow(run, schema)
