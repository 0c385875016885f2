"""Queries over app logs: parsing, daily active devices, launches, new devices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import percent_change, report_dates
from shopstream.operators import activity as act
from shopstream.operators import logs as lg
from shopstream.operators import sessions
from shopstream.sources import read_app_logs

DEFAULT_DAY = "2025-11-11"


def parse_startup_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed startup logs, one row per ``seq``, with UTC date and hour."""
    return lg.parse_startups(read_app_logs(spark, folder))


def parse_event_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed behaviour events, one row per ``seq``, page and item ids as text."""
    return lg.parse_events(read_app_logs(spark, folder))


def log_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """App log bodies that cannot be used, with the reason (``not_json``, ``no_mid``)."""
    return lg.log_rejects(read_app_logs(spark, folder))


def daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """The daily active device table: each device's earliest launch per UTC day."""
    return act.first_launch(lg.startup_logs(read_app_logs(spark, folder))).select(*act.DAU_COLUMNS)


def dedup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, startups before and after daily device dedup."""
    return act.dedup_counts(lg.startup_logs(read_app_logs(spark, folder)))


def dau_stream_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5 seconds of arrival, launches received, those of devices not seen before, and devices added."""
    return act.arrival_counts(lg.startup_logs(read_app_logs(spark, folder)))


def launch_activity_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Launches and distinct launching devices per day and hour, before dedup."""
    return act.launch_activity(lg.startup_logs(read_app_logs(spark, folder)))


def device_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's first-ever launch."""
    return act.device_first_seen(lg.startup_logs(read_app_logs(spark, folder)))


def new_devices_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Devices first seen on each date, every date of the startup range, with the day-over-day change."""
    return act.new_devices_by_date(act.device_days(lg.startup_logs(read_app_logs(spark, folder))))


def dau_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily active devices with the percent change on the previous calendar day."""
    daily = act.daily_active(lg.startup_logs(read_app_logs(spark, folder)))
    return act.with_previous_day(daily, "log_date", "dau", "prev_dau").select(
        "log_date", "dau", "prev_dau", "change_pct")


def launch_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily launches with the percent change on the previous calendar day."""
    daily = act.daily_launches(lg.startup_logs(read_app_logs(spark, folder)))
    return act.with_previous_day(daily, "log_date", "launches", "prev_launches").select(
        "log_date", "launches", "prev_launches", "change_pct")


def hourly_dau_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated daily active devices by first-seen hour, every date."""
    return act.first_hour_counts(lg.startup_logs(read_app_logs(spark, folder)))


def _two_day_startups(spark: SparkSession, folder: str, day: dt.date, yesterday: dt.date) -> DataFrame:
    return lg.startup_logs(lg.within_days(read_app_logs(spark, folder), yesterday, day))


def hourly_first_seen_vs_yesterday(spark: SparkSession, folder: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Devices per first-seen hour of ``date`` and the day before: 24 rows ``hour, today, yesterday``."""
    day, yesterday = report_dates(date)
    counts = act.first_hour_counts(_two_day_startups(spark, folder, day, yesterday))
    return act.today_vs_yesterday(counts, day, yesterday, "log_date", "log_hour", "devices", 0).select(
        "hour", F.col("today").cast("bigint").alias("today"), F.col("yesterday").cast("bigint").alias("yesterday"))


def cumulative_dau_by_hour(spark: SparkSession, folder: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Running daily active devices through each hour of ``date`` and the day before."""
    hourly = hourly_first_seen_vs_yesterday(spark, folder, date)
    # 24 rows: the running sum needs no partitioning.
    running = hourly.select(
        "hour",
        F.expr("sum(today) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)").alias("today"),
        F.expr("sum(yesterday) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)").alias("yesterday"),
    )
    return running.select("hour", F.col("today").cast("bigint").alias("today"),
                          F.col("yesterday").cast("bigint").alias("yesterday"),
                          percent_change("today", "yesterday").alias("change_pct"))


def hourly_active_vs_yesterday(spark: SparkSession, folder: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Distinct launching devices per hour of ``date`` against the same hour the day before."""
    day, yesterday = report_dates(date)
    startups = _two_day_startups(spark, folder, day, yesterday)
    per_hour = startups.groupBy("log_date", "log_hour").agg(F.count_distinct("mid").alias("devices"))
    pair = act.today_vs_yesterday(per_hour, day, yesterday, "log_date", "log_hour", "devices", 0)
    return pair.select("hour", F.col("today").cast("bigint").alias("today"),
                       F.col("yesterday").cast("bigint").alias("yesterday"),
                       percent_change("today", "yesterday").alias("change_pct"))


# Sketches of 2^14 registers: exact for small groups, under 1 % off for large ones.
SKETCH_BITS = 14


def estimated_distinct(column: str) -> Column:
    """Estimated distinct values, from mergeable HyperLogLog sketches; 0 where all are null."""
    sketch = F.hll_sketch_agg(column, SKETCH_BITS)
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def approx_daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct launching devices per date, from mergeable sketches."""
    startups = lg.startup_logs(read_app_logs(spark, folder))
    return startups.groupBy("log_date").agg(
        estimated_distinct("mid").alias("devices"))


def approx_monthly_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices with any usable log over the whole input."""
    logs = lg.usable_logs(read_app_logs(spark, folder))
    return logs.agg(estimated_distinct("mid").alias("devices"))


def approx_hourly_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices with any usable log per date and hour."""
    logs = lg.usable_logs(read_app_logs(spark, folder))
    return logs.groupBy("log_date", "log_hour").agg(
        estimated_distinct("mid").alias("devices"))


def device_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per date of first launch, the share of new devices that launch again on each later day."""
    return act.device_retention(lg.startup_logs(read_app_logs(spark, folder)))


def app_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Usage sessions of each device, with duration, pages and clicks."""
    return sessions.app_sessions(lg.usable_logs(read_app_logs(spark, folder)))
