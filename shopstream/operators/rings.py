"""Coupon-farming rings: devices and accounts tied together by coupon claims.

A claim links a device and an account.  Devices take the smallest device id they can reach
as the name of their group: in each round over the accounts they share, and then over what
the device so named has found itself, so that long chains need few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import checkpoint_dir


def _join_dealt(links: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Join links with a value for each ``key``.

    The wrapped key makes Spark deal out both sides anew; it can then split a key with very
    many links, which it could not where ``found`` is still laid out by its aggregate.
    """
    return links.withColumn("_key", F.struct(key)).join(found.withColumn("_key", F.struct(key)).drop(key), "_key").drop("_key")


def group_devices(links: DataFrame) -> DataFrame:
    """``mid, ring``: for each device of ``links`` (``mid, uid``), the smallest device connected to it."""
    checkpoint_dir(links.sparkSession)
    links = links.distinct().checkpoint()
    rings = links.select("mid").distinct().withColumn("ring", F.col("mid"))
    while True:
        by_account = _join_dealt(links, rings, "mid").groupBy("uid").agg(F.min("ring").alias("low"))
        lower = _join_dealt(links, by_account, "uid").groupBy("mid").agg(F.min("low").alias("near")).checkpoint()
        names = lower.select(F.col("mid").alias("near"), F.col("near").alias("ring"))
        moved = lower.join(names, "near").join(rings.withColumnRenamed("ring", "before"), "mid").select("mid", "ring", "before").checkpoint()
        rings = moved.select("mid", "ring")
        if moved.where("ring <> before").isEmpty():
            return rings


def farming_rings(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Members of every group of devices and accounts in which a device has an alert.

    ``events`` are usable event logs, ``alerts`` has a row (``mid``) for each alert.  Output:
    ``member_type, member, ring_id, ring_devices, ring_accounts, ring_alerts``.
    """
    links = events.where("evid = 'coupon' and uid is not null").select("mid", "uid")
    devices = group_devices(links)
    accounts = _join_dealt(links.distinct(), devices, "mid").groupBy("uid").agg(F.min("ring").alias("ring"))
    raised = devices.join(alerts.groupBy("mid").agg(F.count(F.lit(1)).alias("alerts")), "mid", "left")
    members = raised.select(F.lit("device").alias("member_type"), F.col("mid").alias("member"), F.col("ring").alias("ring_id"), "alerts").unionByName(
        accounts.select(F.lit("account").alias("member_type"), F.col("uid").alias("member"), F.col("ring").alias("ring_id"), F.lit(None).cast("bigint").alias("alerts")))
    rings = members.groupBy("ring_id").agg(
        F.count_if(F.col("member_type") == "device").alias("ring_devices"), F.count_if(F.col("member_type") == "account").alias("ring_accounts"),
        F.sum("alerts").alias("ring_alerts")).where("ring_alerts > 0")
    return _join_dealt(members.drop("alerts"), rings, "ring_id").select(
        "member_type", "member", "ring_id", "ring_devices", "ring_accounts", "ring_alerts")
