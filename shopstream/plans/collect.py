"""The log collector: stamp received app logs with receipt time and route them to topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import logs as lg
from shopstream.sources import read_app_logs


def collect_app_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Each JSON-object body once per ``seq``: its topic, the stamped JSON, receipt ms and date."""
    return lg.once_per_seq(lg.stamp_logs(read_app_logs(spark, folder)))
