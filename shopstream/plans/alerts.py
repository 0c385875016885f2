"""Coupon-farming alert queries over the event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import alerts as al
from shopstream.operators import logs as lg
from shopstream.operators import rings
from shopstream.sources import read_app_logs


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return lg.event_logs(read_app_logs(spark, folder))


def coupon_abuse_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts with the stated rule: 5-minute windows sliding every 5 seconds."""
    return al.coupon_alerts(_events(spark, folder), size_ms=300_000, slide_ms=5_000)


def coupon_alerts_coded_window(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts with 30-second windows sliding every 5 seconds."""
    return al.coupon_alerts(_events(spark, folder), size_ms=30_000, slide_ms=5_000)


def coupon_alerts_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts tested on 5-second tumbling windows, one micro-batch at a time."""
    return al.coupon_alerts(_events(spark, folder), size_ms=5_000, slide_ms=5_000)


def device_window_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and 30-second window sliding by 5 seconds: coupon accounts and items, events, clicks."""
    panes = al.event_panes(_events(spark, folder), 5_000)
    return al.window_activity(panes, 30_000, 5_000)


def alerts_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, alerts fired and the devices and accounts involved."""
    return al.daily_alert_summary(coupon_abuse_alerts(spark, folder))


def alerts_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per coupon account, the devices and minutes of the alerts it appears in."""
    return al.account_alerts(coupon_abuse_alerts(spark, folder))


def farming_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Every device and account tied to an alerting device by coupon claims, directly or over others."""
    events = _events(spark, folder)
    return rings.farming_rings(events, al.alert_windows(events))
