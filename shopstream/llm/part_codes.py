"""Compress vectors to short codes: cut into parts, each named by its nearest codebook entry.

Every part position has a codebook, fitted by rounds of k-means over whole numbers. Metric
trees over the parts are built once and kept; each round walks them with the codebook at hand
and sends back sums and counts only.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.metric_tree import MetricTree
from shopstream.llm.shared import cut_lineage
from shopstream.llm.vectors import complete_vectors, matrix, sum_arrays

FACTOR = 256


def plant_trees(vectors: DataFrame, parts: int) -> DataFrame:
    """A row for each Arrow batch of ``vectors``: its ``keys`` and ``notes``, and a tree for each part position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            split = np.split(matrix(batch.column("vector"), FACTOR), parts, axis=1)
            bounds = pa.array([0, len(batch)], pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, batch.column(name)) for name in ("key", "note")]
            yield pa.RecordBatch.from_arrays([*lists, pa.array([pickle.dumps([MetricTree(p) for p in split])])], ["keys", "notes", "trees"])

    kinds = [vectors.schema[name].dataType.simpleString() for name in ("key", "note")]
    return vectors.mapInArrow(run, f"keys array<{kinds[0]}>, notes array<{kinds[1]}>, trees binary")


def fit_codebooks(planted: DataFrame, start: np.ndarray, rounds: int) -> np.ndarray:
    """``start`` (part, entry, place in the part) after ``rounds`` of k-means over all vectors.

    An entry becomes the mean of the parts nearest to it, rounded down; unused entries stay.
    """
    parts, entries, width = start.shape
    for _ in range(rounds if start.size else 0):
        def totals(batch: pa.RecordBatch, books: np.ndarray = start) -> np.ndarray:
            return sum(np.concatenate([t.totals(b).ravel() for t, b in zip(pickle.loads(trees), books)]) for trees in batch.column("trees").to_pylist())

        found = sum_arrays(planted.select("trees"), totals, parts * entries * (width + 1)).astype(np.int64).reshape(parts, entries, width + 1)
        count = found[..., -1:]
        start = np.where(count > 0, found[..., :-1] // np.maximum(count, 1), start)
    return start


def compress(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, key: str = "vec_id",
             vector: str = "embedding", note: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``key, note, codes, error`` of every complete vector, and the codebooks.

    A component x counts as floor(256 x). ``codes`` has an entry number for each of ``parts``
    equal parts and ``error`` is the squared distance between the vector and its entries.
    Codebooks start as the parts of the vectors with the smallest keys; of equally near
    entries the first is taken. ``note`` is any column to carry along. Vectors that are null,
    hold null or non-finite components, or differ in length from that of the smallest key
    have no code; repeated rows have one each. A length that ``parts`` does not divide is an
    error. Without vectors the codebooks are empty.
    """
    vectors = complete_vectors(rows, key, vector).select(F.col(key).alias("key"), F.col(note).alias("note"), F.col(vector).alias("vector"))
    first = vectors.orderBy("key", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    books = matrix(first, FACTOR).reshape(len(first), parts, -1).swapaxes(0, 1) if len(first) else np.zeros((parts, 0, 0), np.int64)
    planted = cut_lineage(plant_trees(vectors, parts))
    books = fit_codebooks(planted, books, rounds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(batch.column("trees").to_pylist()):
                found = [t.nearest(b) for t, b in zip(pickle.loads(trees), books)]
                codes = np.stack([codes for codes, _ in found], 1).astype(np.int32)
                bounds = np.arange(len(codes) + 1, dtype=np.int32) * parts
                columns = [batch.column(name)[i].values for name in ("keys", "notes")]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(bounds), pa.array(codes.ravel())), pa.array(sum(e for _, e in found))],
                                                 [key, note, "codes", "error"])

    kinds = [vectors.schema[name].dataType.simpleString() for name in ("key", "note")]
    return planted.mapInArrow(run, f"`{key}` {kinds[0]}, `{note}` {kinds[1]}, codes array<int>, error bigint"), books
