"""Dashboard queries: daily totals and hourly curves against the day before.

Per-date answers scan only the days they need: the date bounds are literals on
the raw receipt time, so the Parquet reader skips other row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import report_dates
from shopstream.functions.json import hourly_json, totals_json
from shopstream.operators import activity as act
from shopstream.operators import changes as ch
from shopstream.operators import logs as lg
from shopstream.plans.activity import DEFAULT_DAY, hourly_first_seen_vs_yesterday
from shopstream.sources import read_app_logs, read_change_entries

AMOUNT = "decimal(28,2)"

# Tile ids and their display names on the dashboard, in display order.
TOTAL_TILES = (
    (1, "dau", "每天活跃"),
    (2, "new_mid", "新增设备"),
    (3, "order_amount", "新增交易额"),
)


def realtime_totals(spark: SparkSession, folder: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Three rows for ``date``: daily active devices, new devices, order amount."""
    day, _ = report_dates(date)
    # Logs end with the day, so a device's last launch tells whether it was active on it,
    # and its first one whether it is new: one pass over the devices serves both counts.
    startups = lg.startup_logs(lg.within_days(read_app_logs(spark, folder), None, day))
    devices = startups.groupBy("mid").agg(F.min("log_date").alias("first"), F.max("log_date").alias("last"))
    counts = devices.agg(F.count_if(F.col("last") == F.lit(day)).alias("dau"), F.count_if(F.col("first") == F.lit(day)).alias("new_mid"))
    orders = ch.orders(read_change_entries(spark, folder), "create_date", "total_amount")
    amount = orders.where(F.col("create_date") == F.lit(day)).agg(F.sum("total_amount").cast(AMOUNT).alias("value"))
    tiles = {tile_id: (F.lit(pos).cast("int").alias("pos"), F.lit(tile_id).alias("id"), F.lit(name).alias("name"))
             for pos, tile_id, name in TOTAL_TILES}
    logs = counts.select(F.inline(F.array(*[
        F.struct(*tiles[c], F.col(c).cast(AMOUNT).alias("value")) for c in ("dau", "new_mid")])))
    return logs.unionByName(amount.select(*tiles["order_amount"], "value"))


def realtime_totals_json(spark: SparkSession, folder: str, date: str = DEFAULT_DAY) -> DataFrame:
    """The totals as the JSON array the dashboard reads."""
    return totals_json(realtime_totals(spark, folder, date))


def realtime_hourly_dau(spark: SparkSession, folder: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Devices per first-seen hour of ``date`` and the day before, every hour filled."""
    return hourly_first_seen_vs_yesterday(spark, folder, date)


def realtime_hourly_gmv(spark: SparkSession, folder: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Order amount per creation hour of ``date`` and the day before, every hour filled."""
    day, yesterday = report_dates(date)
    orders = ch.orders(read_change_entries(spark, folder), "create_date", "create_hour", "total_amount")
    hourly = (orders.where(F.col("create_date").isin(day, yesterday))
              .groupBy("create_date", "create_hour").agg(F.sum("total_amount").alias("amount")))
    pair = act.today_vs_yesterday(hourly, day, yesterday, "create_date", "create_hour", "amount", 0)
    return pair.select("hour", F.col("today").cast(AMOUNT).alias("today"),
                       F.col("yesterday").cast(AMOUNT).alias("yesterday"))


# Hourly curves the dashboard can ask for, by metric name.
HOURLY_METRICS = {"dau": realtime_hourly_dau, "order_amount": realtime_hourly_gmv}


def hourly_vs_yesterday_json(spark: SparkSession, folder: str, metric: str, date: str = DEFAULT_DAY) -> DataFrame:
    """One hourly curve as ``{"today": {HH: v}, "yesterday": {HH: v}}``; an unknown metric raises ``ValueError``."""
    if metric not in HOURLY_METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {sorted(HOURLY_METRICS)}")
    return hourly_json(HOURLY_METRICS[metric](spark, folder, date))


def daily_totals_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard totals for every date with a startup or an order."""
    # Each device's dates, at most one per day, with the first of them.
    devices = lg.startup_logs(read_app_logs(spark, folder)).groupBy("mid").agg(
        F.min("log_date").alias("first"), F.collect_set("log_date").alias("dates"))
    active = devices.select("first", F.explode("dates").alias("report_date")).groupBy("report_date").agg(
        F.count(F.lit(1)).alias("dau"), F.count_if(F.col("first") == F.col("report_date")).alias("new_mid"))
    orders = ch.orders(read_change_entries(spark, folder), "create_date", "total_amount")
    amount = orders.groupBy(F.col("create_date").alias("report_date")).agg(
        F.sum("total_amount").cast(AMOUNT).alias("order_amount"))
    joined = active.join(amount, "report_date", "full_outer")
    return joined.select("report_date",
                         F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
                         F.coalesce("new_mid", F.lit(0)).cast("bigint").alias("new_mid"),
                         "order_amount")
