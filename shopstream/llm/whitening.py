"""Whiten embeddings: centre them and scale their main directions to variance one.

The covariance is added up over all vectors where they lie, its leading eigenvectors are
found from that one small matrix, and every vector is projected on them in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.eigen import leading_components
from shopstream.llm.vectors import complete_vectors, matrix, sum_arrays

FACTOR = 64
LEAST = 1e-10  # directions with a smaller share of the variance hold rounding errors only


@dataclass
class Whitening:
    """What the vectors have in common: number, sums by dimension, variances and unit directions (as columns)."""

    n: int
    sums: np.ndarray
    variance: float
    variances: np.ndarray
    directions: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / max(1, self.n)) @ self.directions / np.sqrt(self.variances)


def covariance(n: int, sums: np.ndarray, products: np.ndarray) -> np.ndarray:
    """From sums and products of vectors that were centred up to a small rest."""
    return products / n - np.outer(sums / n, sums / n)


def moments(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x.sum(0), (x.T @ x).ravel()])


def fit(vectors: DataFrame, most: int = 32) -> Whitening:
    """The whitening of the column ``vector``, on whole numbers floor(64 x), for up to ``most`` directions.

    Vectors are centred to the nearest whole number before they are multiplied, so all sums
    are whole and the same in whatever order they are added.
    """
    size = len((vectors.select("vector").first() or [[]])[0])
    total = sum_arrays(vectors, lambda b: np.append(matrix(b.column("vector"), FACTOR).sum(0), len(b)), size + 1).astype(np.int64)
    n, sums = int(total[-1]), total[:-1]
    none = Whitening(n, sums, 0.0, np.zeros(0), np.zeros((size, 0)))
    if n == 0:
        return none
    middle = np.round(sums / n).astype(np.int64)
    found = sum_arrays(vectors, lambda b: moments((matrix(b.column("vector"), FACTOR) - middle).astype(np.float64)), size + size * size)
    shared = covariance(n, found[:size], found[size:].reshape(size, size))
    variance = float(np.trace(shared))
    if variance <= 0:
        return none
    variances, directions = leading_components(shared, min(most, size))
    kept = variances > LEAST * variance
    return Whitening(n, sums, variance, variances[kept], directions[:, kept])


def whiten(rows: DataFrame, most: int = 32, key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, Whitening, float]:
    """``key, deviation, whitened`` of every complete vector, the whitening, and how far it is from perfect.

    ``whitened`` holds the vector's place along each of up to ``most`` directions, by falling
    variance. ``deviation`` is the exact square of n times its distance from the mean, null if
    that exceeds a long. The last value is the largest difference between the covariance of
    the results and the identity. Components count as floor(64 x). Vectors that are null, hold
    null or non-finite components, or differ in length from that of the smallest key are left
    out; repeated rows count each. Directions without variance are left out, so equal vectors,
    or a single one, have an empty ``whitened``.
    """
    vectors = complete_vectors(rows, key, vector).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    model = fit(vectors.select("vector"), most)
    size = len(model.variances)
    found = sum_arrays(vectors.select("vector"), lambda b: moments(model.project(matrix(b.column("vector"), FACTOR))), size + size * size)
    rest = covariance(max(1, model.n), found[:size], found[size:].reshape(size, size)) - np.eye(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector"), FACTOR)
            away = model.n * x - model.sums
            fits = (away.astype(np.float64) ** 2).sum(1) < 2.0**62
            bounds = pa.array(np.arange(len(x) + 1, dtype=np.int32) * size)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array((away * away).sum(1), mask=~fits), pa.ListArray.from_arrays(bounds, pa.array(model.project(x).ravel()))],
                                             [key, "deviation", "whitened"])

    kind = vectors.schema["key"].dataType.simpleString()
    return vectors.mapInArrow(run, f"`{key}` {kind}, deviation bigint, whitened array<double>"), model, float(np.abs(rest).max(initial=0))
