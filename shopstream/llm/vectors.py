"""Columns of vectors: which rows count, their values as numpy arrays, and sums over all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 2.0**16  # larger components count as this, so that sums of whole squares stay exact


def complete_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The rows whose vector is complete: not null or empty, all components finite numbers, and as long
    as that of the smallest ``key`` among such rows."""
    finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))  # NaN counts as larger, null is neither
    whole = rows.where(F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0))
    first = whole.agg(F.min(F.struct(F.col(key), F.size(vector).alias("size")))["size"]).first()[0]
    return whole.where(F.size(vector) == (first or 0))


def matrix(column: pa.Array, factor: int) -> np.ndarray:
    """The vectors of a column as rows of whole numbers, ``floor(factor * x)`` for each component."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(factor * np.clip(values, -LARGEST, LARGEST)).astype(np.int64).reshape(len(column), -1)


def sum_arrays(rows: DataFrame, compute: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum of the arrays of ``size`` numbers that ``compute`` gives for the batches of ``rows``.

    Each task adds up its own; the sums meet place by place, so only ``size`` numbers reach
    the driver however many rows and tasks there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(compute, batches), np.zeros(size))
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float64)], pa.list_(pa.float64()))], ["part"])

    parts = rows.mapInArrow(run, "part array<double>").select(F.posexplode("part").alias("place", "value"))
    total = np.zeros(size)
    for row in parts.groupBy("place").agg(F.sum("value").alias("value")).collect():
        total[row.place] = row.value
    return total
