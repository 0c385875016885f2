"""Queries over order and user changes: parsing, first orders, GMV, provinces, buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import changes as ch
from shopstream.operators import deadlines
from shopstream.operators import order_history as oh
from shopstream.operators import orders as od
from shopstream.operators import suspects
from shopstream.plans.activity import estimated_distinct
from shopstream.plans.alerts import coupon_abuse_alerts
from shopstream.sources import read_change_entries, read_provinces


def _orders(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return ch.orders(read_change_entries(spark, folder), *columns)


def parse_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order insert messages, one row per changed row; bad amounts and times rejected."""
    return ch.parse_orders(read_change_entries(spark, folder)).select(
        "seq", "row_index", *ch.ORDER_FIELDS, "arrival_ts")


def order_batch_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed orders a console preview prints, batch by batch (see the streaming preview job)."""
    return parse_orders(spark, folder)


def parse_order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order line insert messages, one row per changed row."""
    return ch.parse_order_details(read_change_entries(spark, folder))


def parse_user_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every user insert and update as a typed version."""
    return ch.parse_user_versions(read_change_entries(spark, folder))


def user_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension: the latest version of each user."""
    return ch.latest_users(ch.parse_user_versions(read_change_entries(spark, folder)))


def change_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Order and order line messages rejected by parsing, with the failing column."""
    return ch.change_rejects(read_change_entries(spark, folder))


def first_order_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The order table: masked phone, creation date and hour, first-order flag."""
    return od.order_table(_orders(spark, folder))


def first_order_per_buyer(spark: SparkSession, folder: str) -> DataFrame:
    """Each buyer's first order and order count."""
    return od.first_orders(_orders(spark, folder, "user_id", "create_time"))


def gmv_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Order amount per creation date with the percent change on the day before."""
    return od.gmv_day_over_day(_orders(spark, folder, "create_date", "total_amount"))


def hourly_gmv_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and amount per creation date and hour."""
    orders = _orders(spark, folder, "create_date", "create_hour", "total_amount")
    return od.amount_by(orders, "create_date", "create_hour")


def new_buyer_orders_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per creation date, first orders versus repeat orders."""
    orders = _orders(spark, folder, "user_id", "create_time", "create_date", "total_amount")
    return od.new_buyer_orders(od.flag_first_orders(orders))


def sales_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and amount per province, named from the province table."""
    amounts = od.amount_by(_orders(spark, folder, "province_id", "total_amount"), "province_id")
    named = od.name_provinces(amounts, read_provinces(spark, folder))
    return named.select("province_id", "province_name", "orders", "amount")


def sales_by_province_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and amount per province and creation date."""
    orders = _orders(spark, folder, "create_date", "province_id", "total_amount")
    amounts = od.amount_by(orders, "create_date", "province_id")
    named = od.name_provinces(amounts, read_provinces(spark, folder))
    return named.select("create_date", "province_id", "province_name", "orders", "amount")


def approx_daily_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per order creation date (see ``estimated_distinct``)."""
    return _orders(spark, folder, "create_date", "user_id").groupBy("create_date").agg(
        estimated_distinct("user_id").alias("buyers"))


def order_table_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's order table as of its last change, updates and deletes applied."""
    return oh.live_orders(oh.last_changes(read_change_entries(spark, folder)))


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which status every order had from when to when."""
    return oh.status_periods(read_change_entries(spark, folder))


def order_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many orders moved from one status to another."""
    return oh.status_changes(read_change_entries(spark, folder))


def payment_deadlines(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each order was paid in time, paid late, cancelled or expired, as of the last database change."""
    entries = read_change_entries(spark, folder)
    clock = entries.agg(F.max("exec_ts")).scalar()
    return deadlines.payment_outcomes(deadlines.payment_facts(entries), clock)


def suspect_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders placed by accounts after they took part in a coupon-farming alert."""
    orders = _orders(spark, folder, "user_id", "create_time", "total_amount")
    return suspects.suspect_orders(orders, coupon_abuse_alerts(spark, folder))
