"""Folders that all machines share, running sums over long groups, and joins on hot keys."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, which driver and executors share.

    In local mode an unset checkpoint folder is set to a temporary one; on a cluster that
    would lose files, so there it is an error.
    """
    context = spark.sparkContext
    top = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not top:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        top = tempfile.mkdtemp(prefix="corpus-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(top)
    return f"{top.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the shared folder."""
    shared_folder(df.sparkSession, "")
    return df.checkpoint()


def running_total(df: DataFrame, value: str, block: str, order: list[Column], group: list[str], name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same group.

    The rows of a group follow ``block`` and then ``order``. Only the rows of one block meet
    in a task; the sums of whole blocks carry over, so a group may be of any length.
    ``group`` columns hold no nulls.
    """
    keys = [*group, block]
    before = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = df.groupBy(*keys).agg(F.sum(value).alias("_sum")).select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carried"))
    inner = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.join(blocks, keys).withColumn(name, F.col("_carried") + F.coalesce(F.sum(value).over(inner), F.lit(0))).drop("_carried")


def join_hot(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join where ``left`` may hold many rows of one key and ``right`` was aggregated by it.

    An aggregate stays partitioned by its key, and adaptive execution can't split a hot
    partition of such a join. Joining on a wrapped key deals out both sides anew, so it can.
    """
    wrapped = F.struct(*keys)
    return left.withColumn("_key", wrapped).join(right.withColumn("_key", wrapped).drop(*keys), "_key", how).drop("_key")


def broadcast_small(df: DataFrame, rows: int) -> DataFrame:
    """Offer ``df`` for broadcast if it has at most so many rows; beyond that the join shuffles."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
