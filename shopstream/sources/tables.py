"""Batch readers for the raw tables, by folder.

Each table is one Parquet dataset named after it inside a folder.  Readers
return the rows untouched: repeated deliveries (equal ``seq``) are removed by
the operators that need it, so aggregates that ignore copies skip that shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


# Column types of the raw tables.  Reading with a fixed schema skips schema
# inference (a job over file footers) and fails fast on a changed layout.
APP_LOGS_SCHEMA = "seq bigint, value string, received_ts timestamp, arrival_ts timestamp"
CHANGE_ENTRIES_SCHEMA = (
    "seq bigint, entry_type string, database string, table_name string, event_type string, "
    "rows array<struct<before: array<struct<name: string, value: string>>, "
    "after: array<struct<name: string, value: string>>>>, exec_ts timestamp, arrival_ts timestamp"
)
PROVINCES_SCHEMA = "province_id bigint, province_name string, region_name string, iso_code string"
SCHEMAS = {"app_logs": APP_LOGS_SCHEMA, "change_entries": CHANGE_ENTRIES_SCHEMA, "provinces": PROVINCES_SCHEMA}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` as a DataFrame, with its fixed schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_app_logs(spark: SparkSession, folder: str) -> DataFrame:
    """App log messages: ``seq, value, received_ts, arrival_ts``."""
    return read_table(spark, folder, "app_logs")


def read_change_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded row-change entries: ``seq, entry_type, database, table_name, event_type, rows, exec_ts, arrival_ts``."""
    return read_table(spark, folder, "change_entries")


def read_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """Province dimension: ``province_id, province_name, region_name, iso_code``."""
    return read_table(spark, folder, "provinces")
