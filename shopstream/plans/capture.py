"""Change capture: row changes of the shop database flattened into routed JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import changes as ch
from shopstream.sources import read_change_entries


def capture_db_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON message per changed row, routed to the order, order detail and user topics."""
    return ch.capture_changes(read_change_entries(spark, folder))


def capture_db_changes_literal(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`capture_db_changes`, but any update of a shop table goes to the user topic."""
    return ch.capture_changes(read_change_entries(spark, folder), any_update_to_user=True)
