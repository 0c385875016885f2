"""Sale-line queries: order/line matching, enriched sale lines, search and breakdowns."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import parse_day
from shopstream.operators import changes as ch
from shopstream.operators import sales as sl
from shopstream.operators.logs import event_logs
from shopstream.plans.activity import DEFAULT_DAY
from shopstream.session import checkpoint_dir
from shopstream.sources import read_app_logs, read_change_entries

DEFAULT_KEYWORD = "ceramic mug"


def _sides(spark: SparkSession, folder: str, *fields: str):
    """Orders, order lines and users from one scan of the change entries, with these fields."""
    return ch.shop_records(read_change_entries(spark, folder), *fields)


def order_detail_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer match of orders and order lines by order id, with the match state."""
    orders, details, _ = _sides(spark, folder, "order_id")
    return sl.match_orders(orders, details)


def sale_details(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines of orders and lines arriving at most 300 s apart, with the buyer's gender, level and age."""
    return sl.sale_details(*_sides(spark, folder, *sl.ORDER_SIDE, *sl.LINE_SIDE, *sl.BUYER_SIDE))


def sale_details_stream_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of orders and order lines, those left without a partner, and how long each side waited."""
    orders, details, _ = _sides(spark, folder, *sl.ORDER_SIDE, *sl.LINE_SIDE)
    return sl.match_waits(orders, details, read_change_entries(spark, folder).select("arrival_ts"))


def sale_details_same_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines of orders and lines arriving in the same 5-second batch."""
    orders, details, _ = _sides(spark, folder, *sl.ORDER_SIDE, *sl.LINE_SIDE)
    return sl.pair_same_batch(orders, details, 5).select(*sl.SAME_BATCH_COLUMNS)


def _matches(spark: SparkSession, folder: str, date: str, keyword: str) -> DataFrame:
    return sl.search_sales(sale_details(spark, folder), parse_day(date), keyword)


def sale_search_page(spark: SparkSession, folder: str, date: str = DEFAULT_DAY,
                     keyword: str = DEFAULT_KEYWORD, offset: int = 0, size: int = 20) -> DataFrame:
    """One page of a day's keyword-matching sale lines, with the total match count."""
    return sl.page_sales(_matches(spark, folder, date, keyword), offset, size)


def write_sale_table(lines: DataFrame, path: str) -> None:
    """Store sale lines by date, for the sale page to read."""
    lines.hint("rebalance", "dt").write.partitionBy("dt").parquet(path)


def stored_sale_page(spark: SparkSession, path: str, date: str = DEFAULT_DAY, keyword: str = "",
                     offset: int = 0, size: int = 20) -> DataFrame:
    """The sale page of a day: total, age and gender breakdowns, and one page of lines.

    Reads one date of the table that :func:`write_sale_table` stored; orders and lines are
    not joined again.
    """
    return sl.sale_page(sl.search_sales(spark.read.schema(sl.SALE_SCHEMA).parquet(path), parse_day(date), keyword), offset, size)


def sale_page_response(spark: SparkSession, folder: str, date: str = DEFAULT_DAY,
                       keyword: str = "", offset: int = 0, size: int = 20) -> DataFrame:
    """The sale page of a day, from a table of sale lines that is stored first."""
    table = f"{checkpoint_dir(spark).rstrip('/')}/sale-lines-{uuid.uuid4().hex}"
    write_sale_table(sale_details(spark, folder), table)
    return stored_sale_page(spark, table, date, keyword, offset, size)


def sale_gender_shares(spark: SparkSession, folder: str, date: str = DEFAULT_DAY,
                       keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Count and share of a day's keyword-matching sale lines by buyer gender."""
    return sl.gender_shares(_matches(spark, folder, date, keyword))


def sale_age_band_shares(spark: SparkSession, folder: str, date: str = DEFAULT_DAY,
                         keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Count and share of a day's keyword-matching sale lines by buyer age band."""
    return sl.age_band_shares(_matches(spark, folder, date, keyword))


def user_sku_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer, SKU and day: units bought, orders and amount, over all order/line pairs."""
    orders, details, _ = _sides(spark, folder, "create_time", "user_id", "order_id", "sku_id", "order_price", "sku_num")
    return sl.user_sku_daily(sl.pair_lines(orders, details))


def sku_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per SKU, how many accounts clicked it, then put it in the cart, then ordered it."""
    orders, details, _ = _sides(spark, folder, "create_time", "user_id", "order_id", "sku_id")
    return sl.sku_funnel(event_logs(read_app_logs(spark, folder)), sl.pair_lines(orders, details))
