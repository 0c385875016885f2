"""Sinks of the ingest jobs: log archive and topics, each batch in folders of its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.exists(hpath)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()] if fs.exists(hpath) else []


def keep_one(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order_by``."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def by_folder(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """The rows of each output folder together, in parts of a good size for a file.

    Without it every task writes a file to every folder: thousands of small ones, which cost
    more than their rows, here and in each job that reads them.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def archive_json_lines(df: DataFrame, path: str, text_col: str, partition_by: str, batch_id: int) -> None:
    """Keep ``text_col`` as JSON lines under ``path``, one folder per ``partition_by`` value."""
    write_batch_partitions(df.select(F.col(text_col).alias("value"), partition_by), path,
                           [partition_by], batch_id, fmt="text")


def write_batch_partitions(df: DataFrame, path: str, partition_by: Sequence[str], batch_id: int,
                           fmt: str = "parquet") -> None:
    """Write one micro-batch under ``path`` partitioned by ``partition_by`` and the batch id.

    Only this batch's partitions are replaced, so a replayed batch overwrites
    its own output instead of adding a second copy.
    """
    (by_folder(df, partition_by).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "batch_id")
     .format(fmt).save(path))


def unpublished(messages: DataFrame, path: str, date_col: str, batch_id: int) -> DataFrame:
    """The messages whose ``seq`` no earlier batch published under ``path``.

    Copies of a message share its ``date_col``, so only the stored dates of this batch are
    read.  A replayed batch does not see its own first try.
    """
    spark = messages.sparkSession
    if not path_exists(spark, path):
        return messages
    dates = [r[0] for r in messages.select(date_col).distinct().collect()]
    stored = spark.read.schema(f"seq bigint, {date_col} date, batch_id int").parquet(path)
    earlier = stored.where(F.col(date_col).isin(dates) & (F.col("batch_id") < batch_id))
    return messages.join(earlier.select("seq"), "seq", "left_anti").select(*messages.columns)


def write_topics(df: DataFrame, path: str, date_col: str, batch_id: int) -> None:
    """Publish messages (a ``topic`` column plus payload) as files, one folder per topic and date.

    With the Kafka connector on the classpath, ``df.write.format("kafka")`` with
    ``topic`` and ``value`` columns publishes the same messages to brokers.
    """
    write_batch_partitions(df, path, ["topic", date_col], batch_id)
