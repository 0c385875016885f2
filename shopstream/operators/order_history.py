"""Orders over time: the current order table, status periods and status changes.

These apply updates and deletes too, in commit order (``exec_ts``, ``seq``, array position),
so an entry that arrives hours late never overwrites a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.functions import is_plain_decimal, mask_phone, utc_date
from shopstream.operators.changes import ORDER_FIELDS, ORDER_TABLE, order_columns, row_changes

COMMIT_ORDER = ("exec_ts", "seq", "row_index")
DELETED = "event_type = 'DELETE'"


def image_value(image: str, name: str) -> Column:
    """The value of column ``name`` in a row image; null if null or absent."""
    return F.get(F.filter(image, lambda c: c["name"] == name), F.lit(0))["value"]


def order_changes(entries: DataFrame) -> DataFrame:
    """Inserts, updates and deletes of orders with an id: ``id, event_type, image`` and the
    columns of the commit order.  Copies of one ``seq`` are kept."""
    rows = row_changes(entries).where(
        (F.col("table_name") == ORDER_TABLE) & F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))
    rows = rows.withColumn("image", F.when(F.expr(DELETED), F.col("before")).otherwise(F.col("after")))
    return rows.select(image_value("image", "id").alias("id"), "event_type", "image", *COMMIT_ORDER).where("id is not null")


def last_changes(entries: DataFrame) -> DataFrame:
    """The last change of each order, deletes included: typed order columns, ``event_type`` and commit order."""
    last = order_changes(entries).groupBy("id").agg(
        F.max_by(F.struct("event_type", "image", *COMMIT_ORDER), F.struct(*COMMIT_ORDER)).alias("v"))
    last = last.select("v.*").withColumn("m", F.map_from_entries("image"))
    amount_ok = is_plain_decimal(F.col("m")["total_amount"])
    return (last.select(*order_columns(), amount_ok.alias("amount_ok"), "event_type", *COMMIT_ORDER)
            .withColumn("total_amount", F.when(F.col("amount_ok"), F.col("total_amount"))).drop("amount_ok"))


def live_orders(last: DataFrame) -> DataFrame:
    """The order table: orders whose last change is no delete, phone masked, with ``changed_ts``."""
    live = last.where(~F.expr(DELETED)).withColumn("consignee_tel", mask_phone("consignee_tel"))
    return live.select(*ORDER_FIELDS, F.col("exec_ts").alias("changed_ts"))


def status_periods(entries: DataFrame) -> DataFrame:
    """Which status each order had from when to when: ``order_id, period, order_status,
    valid_from, valid_to``; the open period has no end.

    Changes that keep the status extend its period; a delete ends it.
    """
    states = order_changes(entries).select(
        "id", *COMMIT_ORDER, F.expr(DELETED).alias("deleted"),
        F.when(~F.expr(DELETED), image_value("image", "order_status")).alias("order_status")).dropDuplicates(["seq", "row_index"])
    in_order = Window.partitionBy("id").orderBy(*COMMIT_ORDER)
    state = F.struct("deleted", "order_status")
    turns = states.withColumn("before", F.lag(state).over(in_order)).where(~F.col("before").eqNullSafe(state))
    periods = turns.select(
        F.col("id").alias("order_id"), "deleted", F.count_if(~F.col("deleted")).over(in_order).cast("int").alias("period"),
        "order_status", F.col("exec_ts").alias("valid_from"), F.lead("exec_ts").over(in_order).alias("valid_to"))
    return periods.where("not deleted").drop("deleted")


def status_changes(entries: DataFrame) -> DataFrame:
    """Per UTC commit date, how many order updates moved one status to another:
    ``change_date, from_status, to_status, changes, orders``."""
    updates = row_changes(entries).where((F.col("table_name") == ORDER_TABLE) & (F.col("event_type") == "UPDATE"))
    moves = updates.select(
        "seq", "row_index", utc_date("exec_ts").alias("change_date"), image_value("after", "id").alias("id"),
        image_value("before", "order_status").alias("from_status"),
        image_value("after", "order_status").alias("to_status"))
    moves = moves.where(~F.col("from_status").eqNullSafe(F.col("to_status"))).dropDuplicates(["seq", "row_index"])
    return moves.groupBy("change_date", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("id").alias("orders"))
