"""Tables of row versions: batches only append, and readers keep one version of each key.

A batch writes its own rows to a folder of its own, so it costs what it holds however large
the table is, and a replayed batch replaces its first try.  Which version of a key counts
follows from the rows alone, not from the order of batches.  From time to time
:meth:`VersionTable.merge` writes the rows that count in one piece; readers then need only
the batches after it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.sources.sinks import by_folder, keep_one, list_folders, path_exists


@dataclass(frozen=True)
class VersionTable:
    """Versions of rows under ``path``.  Per ``keys``, the one with the largest ``order`` counts,
    or with the smallest if ``earliest``.  ``batch_id`` may be part of the order."""

    path: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    partition_by: str
    earliest: bool = False

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of one batch; a second try of the batch replaces the first."""
        by_folder(rows, [self.partition_by]).write.mode("overwrite").partitionBy(self.partition_by).parquet(f"{self.path}/batches/batch_id={batch_id}")

    def _merged_up_to(self, spark: SparkSession) -> int:
        done = [name for name in list_folders(spark, f"{self.path}/merged") if path_exists(spark, f"{self.path}/merged/{name}/_SUCCESS")]
        return max((int(name.partition("=")[2]) for name in done), default=-1)

    def versions(self, spark: SparkSession, schema: str) -> DataFrame:
        """The stored versions (``schema`` and ``batch_id``), those that the last merge dropped left out."""
        last, schema = self._merged_up_to(spark), f"{schema}, batch_id int"
        rows = spark.createDataFrame([], schema)
        if path_exists(spark, f"{self.path}/batches"):
            rows = spark.read.schema(schema).parquet(f"{self.path}/batches").where(F.col("batch_id") > last)
        if last >= 0:
            rows = rows.unionByName(spark.read.schema(schema).parquet(f"{self.path}/merged/upto={last}"))
        return rows

    def newest(self, versions: DataFrame) -> DataFrame:
        """One row per key of ``versions``: the one that counts."""
        return keep_one(versions, self.keys, [F.col(c).asc() if self.earliest else F.col(c).desc() for c in self.order])

    def read(self, spark: SparkSession, schema: str, parts: list | None = None) -> DataFrame:
        """The rows that count, of all partitions or of ``parts`` alone.

        Where ``partition_by`` is no key, a newer version may have moved a row to another
        partition; of those outside ``parts`` only the keys and the order are read.
        """
        versions = self.versions(spark, schema)
        if parts is None:
            return self.newest(versions).drop("batch_id")
        inside = F.col(self.partition_by).isin(parts)
        found = self.newest(versions.where(inside))
        if self.partition_by not in self.keys:
            place, mine = F.struct(*self.order), [F.col(k).alias(f"_{k}") for k in self.keys]
            others = versions.where(~inside).groupBy(*mine).agg((F.min if self.earliest else F.max)(place).alias("_other"))
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys]
            moved = F.col("_other") < place if self.earliest else F.col("_other") > place
            found = found.join(others, [*same, moved], "left_anti")
        return found.drop("batch_id")

    def merge(self, spark: SparkSession, schema: str) -> None:
        """Write the rows that count in one piece, for readers from now on.

        Earlier merges and the batches up to the last one are then no longer read; remove
        them by the storage's own rules once no running query needs them.
        """
        batches = [int(name.partition("=")[2]) for name in list_folders(spark, f"{self.path}/batches")]
        if batches and max(batches) > self._merged_up_to(spark):
            rows = self.newest(self.versions(spark, schema))
            by_folder(rows, [self.partition_by]).write.mode("overwrite").partitionBy(self.partition_by).parquet(f"{self.path}/merged/upto={max(batches)}")


def document_table(path: str, id_col: str, partition_by: str) -> VersionTable:
    """Documents by id, of which the one saved last counts."""
    return VersionTable(path, (id_col,), ("batch_id",), partition_by)


def save_documents(rows: DataFrame, path: str, id_col: str, partition_by: str, batch_id: int) -> None:
    """Save a batch of documents: the same id replaces, a null id always adds, an empty batch does nothing.

    A document without id gets one made from the batch and its content, so a second try of
    the batch does not add it twice.
    """
    own = F.concat(F.lit(f"batch{batch_id}_"), F.sha2(F.to_json(F.struct(*rows.columns)), 256))
    document_table(path, id_col, partition_by).append(rows.withColumn(id_col, F.coalesce(id_col, own)), batch_id)
