"""Payment deadlines: which orders were paid in time, paid late, cancelled or left to expire.

What decides an order's outcome is a handful of extremes over its changes, so it is gathered in
one aggregate per order.  Such facts of parts of the input can be merged by the same extremes,
whatever order the parts come in; a stream therefore stores the facts of each batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import utc_timestamp_from_text
from shopstream.operators.changes import order_check, order_columns
from shopstream.operators.common import compute_once
from shopstream.operators.order_history import DELETED, order_changes

PAID = ("20", "30")
CANCELLED = "90"
ORDER = ("user_id", "create_time", "expire_time", "total_amount")
FACT_SCHEMA = ("id string, placed struct<seq: bigint, row_index: int, user_id: string, create_time: timestamp, "
               "expire_time: string, total_amount: decimal(18,2)>, paid_ts timestamp, closed_ts timestamp")


def merge_facts(facts: DataFrame) -> DataFrame:
    """One row per order: its newest usable insert, first payment, and first cancellation or delete."""
    return facts.groupBy("id").agg(F.max("placed").alias("placed"), F.min("paid_ts").alias("paid_ts"), F.min("closed_ts").alias("closed_ts"))


def payment_facts(entries: DataFrame) -> DataFrame:
    """What the change entries say about each order: ``id, placed, paid_ts, closed_ts``."""
    changes = compute_once(order_changes(entries), F.map_from_entries("image"), "m").drop("image")
    deleted, status = F.expr(DELETED), F.col("m")["order_status"]
    usable = (F.col("event_type") == "INSERT") & order_check().isNull()
    return merge_facts(changes.select(
        "id", F.when(usable, F.struct("seq", "row_index", *order_columns(ORDER))).alias("placed"),
        F.when(~deleted & status.isin(*PAID), F.col("exec_ts")).alias("paid_ts"),
        F.when(deleted | (status == CANCELLED), F.col("exec_ts")).alias("closed_ts")))


def payment_outcomes(facts: DataFrame, clock: Column) -> DataFrame:
    """The outcome of every order with a deadline as of ``clock``: ``id, user_id, create_time,
    expire_time, total_amount, paid_ts, outcome``.

    ``outcome`` is ``paid``, ``paid_late``, ``cancelled`` (before the deadline), ``expired`` or
    ``open``.  Orders whose deadline is missing or malformed are left out.
    """
    orders = facts.select("id", "placed.user_id", "placed.create_time", utc_timestamp_from_text("placed.expire_time").alias("expire_time"),
                          "placed.total_amount", "paid_ts", "closed_ts").where(F.col("expire_time").isNotNull())
    due = F.col("expire_time")
    outcome = (F.when(F.col("paid_ts") <= due, "paid").when(F.col("paid_ts") > due, "paid_late")
               .when(F.col("closed_ts") <= due, "cancelled").when(due < clock, "expired").otherwise("open"))
    return orders.withColumn("outcome", outcome).drop("closed_ts")
