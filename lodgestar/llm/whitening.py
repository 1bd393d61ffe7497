"""Whiten embeddings: project them on their main directions, each scaled to variance one.

Vectors are rounded down to 1/256 first, which makes their sums exact. Repeated
vectors count once, so that copies do not bend the directions. Tasks add up small
matrices over their vectors; only those sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lodgestar.llm.contour_eigen import largest_eigenpairs
from lodgestar.session import scratch_path

SCALE = 256


def whole_vectors(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """The rows whose vector is complete and finite, and these vectors in whole units of 1/256."""
    column = batch.column("embedding")
    rows = np.flatnonzero(pc.fill_null(pc.greater(pc.list_value_length(column), 0), False).to_numpy(zero_copy_only=False))
    column = column.take(pa.array(rows))
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    if len(rows) == 0:
        return batch.slice(0, 0), np.zeros((0, 0), np.int64)
    if lengths.min() != lengths.max():
        raise ValueError("embeddings differ in length")
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    finite = np.isfinite(values).all(axis=1)  # a null entry arrives as NaN
    return batch.take(pa.array(rows[finite])), np.floor(values[finite] * SCALE).astype(np.int64)


def distinct_vectors(embeddings: DataFrame) -> DataFrame:
    """Each vector once, as the bytes of its whole numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = whole_vectors(batch)
            yield pa.RecordBatch.from_pydict({"x": pa.array([row.tobytes() for row in x], pa.binary())})

    return embeddings.select("embedding").mapInArrow(run, "x binary").distinct()


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type = float) -> np.ndarray | None:
    """The sum of ``part`` (a matrix for some vectors, one a row) over all vectors; None without any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = np.frombuffer(b"".join(batch.column("x").to_pylist()), np.int64).reshape(batch.num_rows, -1)
                total = part(x) if total is None else total + part(x)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int64()),
                                              "row": pa.array([row.tobytes() for row in total], pa.binary())})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(row, kind) for row in rows["row"])
        return pd.DataFrame({"i": rows["i"].iloc[:1], "row": [total.tobytes()]})

    rows = vectors.mapInArrow(run, "i bigint, row binary").groupBy("i").applyInPandas(add, "i bigint, row binary")
    found = {row["i"]: np.frombuffer(row["row"], kind) for row in rows.collect()}  # as many as a vector has entries
    return np.stack([found[i] for i in range(len(found))]) if found else None


def _count_and_sums(x: np.ndarray) -> np.ndarray:
    return np.concatenate([[len(x)], x.sum(axis=0)])[None]


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum of (n x - sums)^2 in whole numbers; null where it exceeds 64 bits."""
    apart = n * x.astype(float) - sums
    fits = (apart * apart).sum(axis=1) < 2.0 ** 62
    exact = np.zeros(len(x), np.int64)
    exact[fits] = ((n * x[fits] - sums) ** 2).sum(axis=1)
    return pa.array(exact, mask=~fits)


WHITENED = ("n bigint, deviation bigint, component int, whitened double, explained double, identity_error double")


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """vec_id, n, deviation, component, whitened, explained and identity_error for each vector and main direction.

    ``embeddings`` has vec_id and embedding, an array of numbers, all of one length. Rows whose vector is null, empty
    or holds null or non-finite entries are dropped; other columns are ignored; a null or repeated vec_id stays.
    Directions are those of the distinct vectors (n of them) and are numbered from 1 by falling variance; ``explained``
    is a direction's share of the whole variance, ``deviation`` the squared distance from the mean times n^2, and
    ``identity_error`` how far the covariance of all whitened distinct vectors is from the identity. Directions without
    variance have no rows: an empty table, or one of equal vectors, gives none.
    """
    spark = embeddings.sparkSession
    schema = f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, {WHITENED}"
    path = scratch_path(spark, "distinct-vectors")
    distinct_vectors(embeddings).write.parquet(path)
    vectors = spark.read.parquet(path)
    totals = summed(vectors, _count_and_sums, np.int64)
    if totals is None:
        return spark.createDataFrame([], schema)
    n, sums = int(totals[0, 0]), totals[0, 1:]
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = summed(vectors, products) / n
    values, directions = largest_eigenpairs((covariance + covariance.T) / 2, components)
    if len(values) == 0:
        return spark.createDataFrame([], schema)
    scaled = directions / np.sqrt(values)
    explained = values / np.trace(covariance)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return white.T @ white

    error = float(np.abs(summed(vectors, whitened_products) / n - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            rows, x = whole_vectors(batch)
            if len(x):
                each = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_pydict({
                    "vec_id": rows.column("vec_id").take(each), "n": pa.array(np.full(len(each), n)),
                    "deviation": _deviation(x, n, sums).take(each),
                    "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    "whitened": pa.array(((x - mean) @ scaled).ravel()),
                    "explained": pa.array(np.tile(explained, len(x))),
                    "identity_error": pa.array(np.full(len(each), error))})

    return embeddings.select("vec_id", "embedding").mapInArrow(project, schema)
