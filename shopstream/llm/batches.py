"""Run a function over a column of texts, a few megabytes at a time.

Python workers get Arrow batches of thousands of rows; with long texts one batch can
hold far more than the arrays derived from it may take. The slices bound that memory,
while each text stays whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose texts take ``limit`` bytes together, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // limit
    edges = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *edges], [*edges, batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)


def per_text(docs: DataFrame, start: Callable[[], Callable[[pa.Array], dict]], columns: str,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the columns that ``start()`` computes from ``text``, a row for each row.

    ``start`` runs once in each task and returns a function from an Arrow array of texts to
    a dict of equally long arrays, in the order of ``columns`` (a DDL list). Other columns
    of ``docs`` are neither read nor able to clash.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, "text"):
                found = compute(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("key"), *map(pa.array, found.values())], [key, *found])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(run, f"`{key}` {kind}, {columns}")


def keep_texts(docs: DataFrame, start: Callable[[], Callable[[pa.Array], dict]], text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, for whose text ``start()`` computes a true ``kept``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(compute(part.column(text))["kept"]))

    return docs.mapInArrow(run, docs.schema)
