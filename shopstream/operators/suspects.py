"""Orders placed by accounts that had taken part in a coupon-farming alert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.functions import epoch_millis
from shopstream.session import checkpoint_dir

BLOCK_MS = 3_600_000


def suspect_orders(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Orders (``id, user_id, create_time, total_amount``) with an alert (``id, mid, uids, ts``) of their
    account at or before their time: ``id, user_id, create_time, total_amount, alerts, devices,
    last_alert_id, seconds_since``.

    Orders and alerts are not paired.  They form one timeline per account, cut into hours: running
    totals inside an hour start from those of the hours before, so neither an account with many
    alerts nor one with many orders meets in one task.
    """
    checkpoint_dir(alerts.sparkSession)
    seen = alerts.select(F.explode(F.array_distinct("uids")).alias("user_id"), "ts", "id", "mid")
    new_device = F.col("ts") == F.min("ts").over(Window.partitionBy("user_id", "mid"))
    # Alerts are costly to find and few, so they are kept for the steps that need them.
    steps = seen.withColumn("devices", new_device.cast("int")).groupBy("user_id", "ts").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("devices").alias("devices"), F.min("id").alias("alert_id")).checkpoint()
    theirs = orders.join(steps.select("user_id").distinct(), "user_id", "left_semi")
    steps = steps.select("user_id", "ts", "alerts", "devices", F.struct("ts", "alert_id").alias("last"), F.lit(None).alias("placed"))
    placed = theirs.select("user_id", epoch_millis("create_time").alias("ts"), F.lit(0).alias("alerts"), F.lit(0).alias("devices"),
                           F.lit(None).alias("last"), F.struct("id", "create_time", "total_amount").alias("placed"))
    timeline = steps.unionByName(placed).withColumn("block", F.floor(F.col("ts") / F.lit(BLOCK_MS)))

    so_far = Window.partitionBy("user_id", "block").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("user_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    hours = timeline.groupBy("user_id", "block").agg(F.sum("alerts").alias("alerts"), F.sum("devices").alias("devices"), F.max("last").alias("last"))
    before = hours.select("user_id", "block", F.coalesce(F.sum("alerts").over(earlier), F.lit(0)).alias("alerts_before"),
                          F.coalesce(F.sum("devices").over(earlier), F.lit(0)).alias("devices_before"), F.max("last").over(earlier).alias("last_before"))
    running = timeline.select("user_id", "block", "placed", F.sum("alerts").over(so_far).alias("alerts"),
                              F.sum("devices").over(so_far).alias("devices"), F.max("last").over(so_far).alias("last"))
    found = running.where(F.col("placed").isNotNull()).join(before, ["user_id", "block"])
    last = F.coalesce("last", "last_before")
    found = found.select("placed.id", "user_id", "placed.create_time", "placed.total_amount",
                         (F.col("alerts") + F.col("alerts_before")).alias("alerts"), (F.col("devices") + F.col("devices_before")).alias("devices"),
                         last["alert_id"].alias("last_alert_id"),
                         F.floor((epoch_millis("create_time") - last["ts"]) / F.lit(1000)).alias("seconds_since"))
    return found.where("alerts > 0")
