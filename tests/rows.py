"""Builders of small hand-written input tables.

All bodies, names and phone numbers built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 11, 11, 0, 0, 0, tzinfo=UTC)

LOG_SCHEMA = "seq long, value string, received_ts timestamp, arrival_ts timestamp"
CHANGE_SCHEMA = (
    "seq long, entry_type string, database string, table_name string, event_type string, "
    "rows array<struct<before: array<struct<name: string, value: string>>, "
    "after: array<struct<name: string, value: string>>>>, exec_ts timestamp, arrival_ts timestamp"
)


def at(seconds: float, base: dt.datetime = BASE) -> dt.datetime:
    return base + dt.timedelta(seconds=seconds)


def log(seq: int, seconds: float, **body) -> tuple:
    t = at(seconds)
    return (seq, json.dumps(body), t, t)


def logs_df(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def image(**values) -> list[dict]:
    return [{"name": k, "value": v} for k, v in values.items()]


def entry(seq: int, table: str, event: str, images: list[list[dict]], seconds: float = 0.0,
          database: str = "shop_db", entry_type: str = "ROWDATA") -> tuple:
    t = at(seconds)
    rows = [{"before": [], "after": img} for img in images]
    return (seq, entry_type, database, table, event, rows, t, t)


def changes_df(spark, rows):
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def order(id: str, user_id: str | None, create_time: str, amount: str = "10.00", tel: str | None = "13000000042",
          province_id: str | None = "1") -> list[dict]:
    return image(id=id, user_id=user_id, create_time=create_time, total_amount=amount, consignee_tel=tel,
                 province_id=province_id, order_status="10")


def detail(id: str, order_id: str, sku_name: str = "red ceramic mug", price: str = "5.00", num: str = "2") -> list[dict]:
    return image(id=id, order_id=order_id, sku_id="7", sku_name=sku_name, order_price=price, sku_num=num)
