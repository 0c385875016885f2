"""Orders: first-order flags, buyers, and order amount (GMV) breakdowns.

A buyer's first order is the smallest ``(create_time, id)`` among their orders,
ids compared as text.  It is found with a partial aggregate per buyer and
joined back by order id, which is unique: neither a buyer with a large share of
the orders nor orders without a buyer meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions import mask_phone
from shopstream.operators.activity import with_previous_day
from shopstream.operators.changes import ORDER_FIELDS

ORDER_TABLE_COLUMNS = (*ORDER_FIELDS, "create_date", "create_hour", "order_flag")


def first_orders(orders: DataFrame) -> DataFrame:
    """Per non-null buyer: ``user_id, first_order_id, first_create_time, orders``."""
    buyers = (orders.where(F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.min(F.struct("create_time", "id")).alias("f"), F.count(F.lit(1)).alias("orders")))
    return buyers.select("user_id", F.col("f.id").alias("first_order_id"),
                         F.col("f.create_time").alias("first_create_time"), "orders")


def flag_first_orders(orders: DataFrame, buyers: DataFrame | None = None) -> DataFrame:
    """Add ``order_flag``: 1 for each buyer's first order, else 0 (0 without a buyer).

    ``buyers`` (``user_id, first_order_id``) defaults to :func:`first_orders` of
    ``orders``; a streaming job passes its maintained key table instead.
    """
    if buyers is None:
        buyers = first_orders(orders)
    first = buyers.select(F.col("user_id").alias("_buyer"), F.col("first_order_id").alias("_first"))
    flagged = orders.join(first, F.col("id") == F.col("_first"), "left")
    flag = F.coalesce((F.col("user_id") == F.col("_buyer")).cast("int"), F.lit(0))
    return flagged.withColumn("order_flag", flag).drop("_buyer", "_first")


def mark_new_buyers(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Add ``new_buyer``: true when the order's user has no recorded order in ``buyers``
    (``user_id`` column); orders without a user are never new buyers."""
    known = buyers.select("user_id").distinct().withColumn("known", F.lit(True))
    marked = orders.where(F.col("user_id").isNotNull()).join(known, "user_id", "left")
    marked = marked.withColumn("new_buyer", F.col("known").isNull()).drop("known")
    return marked.unionByName(orders.where(F.col("user_id").isNull()).withColumn("new_buyer", F.lit(False)))


def order_table(orders: DataFrame, buyers: DataFrame | None = None) -> DataFrame:
    """The served order rows: masked phone, creation date and hour, first-order flag."""
    flagged = flag_first_orders(orders, buyers)
    return flagged.withColumn("consignee_tel", mask_phone("consignee_tel")).select(
        *ORDER_TABLE_COLUMNS)


def amount_by(orders: DataFrame, *keys: str) -> DataFrame:
    """Order count and amount (all statuses) per ``keys``: ``*keys, orders, amount``."""
    return orders.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"),
                                     F.sum("total_amount").alias("amount"))


def gmv_day_over_day(orders: DataFrame) -> DataFrame:
    """Order amount per creation date with the previous calendar day's and the percent change."""
    daily = amount_by(orders, "create_date")
    return with_previous_day(daily, "create_date", "amount", "prev_amount").select(
        "create_date", "orders", "amount", "prev_amount", "change_pct")


def new_buyer_orders(flagged: DataFrame) -> DataFrame:
    """Per creation date, first orders and repeat orders with their amounts."""
    first = F.col("order_flag") == 1
    zero = F.lit(0).cast("decimal(28,2)")
    return flagged.groupBy("create_date").agg(
        F.count(F.when(first, 1)).alias("first_orders"),
        F.coalesce(F.sum(F.when(first, F.col("total_amount"))), zero).alias("first_amount"),
        F.count(F.when(~first, 1)).alias("repeat_orders"),
        F.coalesce(F.sum(F.when(~first, F.col("total_amount"))), zero).alias("repeat_amount"),
    )


def name_provinces(amounts: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add ``province_name``: the province whose id equals the order's id text read as an integer."""
    dim = provinces.select(F.col("province_id").alias("pid"), "province_name")
    key = F.col("province_id").try_cast("bigint")
    return amounts.join(dim, key == F.col("pid"), "left").drop("pid")
