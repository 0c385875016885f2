"""Dashboard answers from the tables the streaming jobs maintain.

The streaming jobs keep the daily active device table by ``log_date`` and the order
table by ``create_date``.  A dashboard request reads the report date and the day before;
of other dates it reads at most the keys, to leave out orders that have moved to another date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import report_dates
from shopstream.functions.json import hourly_json, totals_json
from shopstream.operators import activity as act
from shopstream.plans.dashboard import AMOUNT, TOTAL_TILES
from shopstream.streaming import jobs

DEFAULT_DAY = "2025-11-11"


def served_hourly_dau(spark: SparkSession, dau_path: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Devices per first-seen hour of ``date`` and the day before, 24 rows, from the DAU table."""
    day, yesterday = report_dates(date)
    counts = (jobs.read_daily_active(spark, dau_path, [day, yesterday])
              .groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("devices")))
    pair = act.today_vs_yesterday(counts, day, yesterday, "log_date", "log_hour", "devices", 0)
    return pair.select("hour", F.col("today").cast("bigint").alias("today"),
                       F.col("yesterday").cast("bigint").alias("yesterday"))


def served_hourly_gmv(spark: SparkSession, orders_path: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Order amount per creation hour of ``date`` and the day before, 24 rows, from the order table."""
    day, yesterday = report_dates(date)
    sums = (jobs.read_placed_orders(spark, orders_path, [day, yesterday])
            .groupBy("create_date", "create_hour").agg(F.sum("total_amount").alias("amount")))
    pair = act.today_vs_yesterday(sums, day, yesterday, "create_date", "create_hour", "amount", 0)
    return pair.select("hour", F.col("today").cast(AMOUNT).alias("today"),
                       F.col("yesterday").cast(AMOUNT).alias("yesterday"))


def served_totals(spark: SparkSession, dau_path: str, first_seen_path: str, orders_path: str,
                  date: str = DEFAULT_DAY) -> DataFrame:
    """The three dashboard totals of ``date`` from served tables: ``pos, id, name, value``.

    ``first_seen_path`` is a device first-seen table (``mid, first_date, ...``).
    """
    day, _ = report_dates(date)
    dau = jobs.read_daily_active(spark, dau_path, [day]).agg(F.count(F.lit(1)).cast(AMOUNT).alias("value"))
    new_mid = (jobs.read_first_seen(spark, first_seen_path, [day])
               .agg(F.count(F.lit(1)).cast(AMOUNT).alias("value")))
    amount = jobs.read_placed_orders(spark, orders_path, [day]).agg(
        F.sum("total_amount").cast(AMOUNT).alias("value"))
    parts = [value.select(F.lit(pos).cast("int").alias("pos"), F.lit(tile).alias("id"),
                          F.lit(name).alias("name"), "value")
             for (pos, tile, name), value in zip(TOTAL_TILES, (dau, new_mid, amount))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def served_totals_json(spark: SparkSession, dau_path: str, first_seen_path: str, orders_path: str,
                       date: str = DEFAULT_DAY) -> DataFrame:
    """The totals as the dashboard's JSON array."""
    return totals_json(served_totals(spark, dau_path, first_seen_path, orders_path, date))


def served_hourly_json(spark: SparkSession, metric: str, path: str, date: str = DEFAULT_DAY) -> DataFrame:
    """One hourly curve as JSON; ``metric`` is ``dau`` (DAU table) or ``order_amount`` (order table)."""
    if metric == "dau":
        return hourly_json(served_hourly_dau(spark, path, date))
    if metric == "order_amount":
        return hourly_json(served_hourly_gmv(spark, path, date))
    raise ValueError(f"unknown metric {metric!r}; expected 'dau' or 'order_amount'")
