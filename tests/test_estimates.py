"""Estimated distinct counts stay within 5 % of the exact counts, for every group."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopstream.operators import changes as ch
from shopstream.operators import logs as lg
from shopstream.plans import activity, orders
from shopstream.sources import read_app_logs, read_change_entries


def _within(estimates, exact, keys, col):
    joined = exact.join(estimates, keys, "full_outer").collect()
    assert joined, "no groups"
    for row in joined:
        want, got = row[f"exact_{col}"], row[col]
        assert want is not None and got is not None, row
        assert abs(got - want) <= 0.05 * want, row


def test_daily_active_estimate(spark, medium_folder):
    startups = lg.startup_logs(read_app_logs(spark, medium_folder))
    exact = startups.groupBy("log_date").agg(F.count_distinct("mid").alias("exact_devices"))
    _within(activity.approx_daily_active_devices(spark, medium_folder), exact, ["log_date"], "devices")


def test_hourly_active_estimate(spark, medium_folder):
    logs = lg.usable_logs(read_app_logs(spark, medium_folder))
    exact = logs.groupBy("log_date", "log_hour").agg(F.count_distinct("mid").alias("exact_devices"))
    _within(activity.approx_hourly_active_devices(spark, medium_folder), exact, ["log_date", "log_hour"], "devices")


def test_monthly_active_estimate(spark, medium_folder):
    logs = lg.usable_logs(read_app_logs(spark, medium_folder))
    exact = logs.agg(F.count_distinct("mid").alias("exact_devices")).collect()[0][0]
    got = activity.approx_monthly_active_devices(spark, medium_folder).collect()
    assert len(got) == 1 and abs(got[0]["devices"] - exact) <= 0.05 * exact


def test_daily_buyers_estimate(spark, medium_folder):
    exact = (ch.orders(read_change_entries(spark, medium_folder)).groupBy("create_date")
             .agg(F.count_distinct("user_id").alias("exact_buyers")))
    _within(orders.approx_daily_buyers(spark, medium_folder), exact, ["create_date"], "buyers")
