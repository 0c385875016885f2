"""Streaming readers of app log and change entry messages.

Messages arrive as files of the raw tables (one or more Parquet files per
delivery) or, where the Kafka connector is installed, as topic records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.sources.tables import APP_LOGS_SCHEMA as APP_LOG_SCHEMA
from shopstream.sources.tables import CHANGE_ENTRIES_SCHEMA as CHANGE_ENTRY_SCHEMA


def read_file_stream(spark: SparkSession, folder: str, schema: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of ``folder`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


LOG_TOPIC_SCHEMA = "seq bigint, value string, received_ts timestamp"
CHANGE_TOPIC_SCHEMA = "seq bigint, row_index int, message string, arrival_ts timestamp"


def read_topic(spark: SparkSession, topics_path: str, topic: str, schema: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The messages that another job publishes to ``topic`` under ``topics_path``, as a stream.

    The topic may still be empty.  A publisher that repeats its last batch replaces that
    batch's files: the new files are read as new messages, the old ones may be gone.
    """
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
              .option("ignoreMissingFiles", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{topics_path}/topic={topic}/*")


def read_log_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """App log records of a Kafka topic as ``seq, value, received_ts, arrival_ts``.

    ``seq`` combines partition and offset; the collector's receipt time is the
    record timestamp.  Needs the Spark Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "latest").load())
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("seq"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("received_ts"),
        F.col("timestamp").alias("arrival_ts"),
    )
