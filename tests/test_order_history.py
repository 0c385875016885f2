"""Hand-computed cases of order history, retention, the SKU funnel, shared accounts and sale shares."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopstream.operators import activity as act
from shopstream.operators import alerts as al
from shopstream.operators import order_history as oh
from shopstream.operators import sales as sl
from tests.rows import at, changes_df, image


def change(seq, event, before, after, seconds):
    row = {"before": before, "after": after}
    return (seq, "ROWDATA", "shop_db", "order_info", event, [row], at(seconds), at(seconds + 1000 - seq))


def status(id, code):
    return image(id=id, order_status=code)


# Made up for the test; entries arrive in the reverse of their commit order.
CHANGES = [
    change(1, "INSERT", [], status("1", "10"), 0),
    change(2, "UPDATE", status("1", "10"), status("1", "20"), 10),
    change(2, "UPDATE", status("1", "10"), status("1", "20"), 10),
    change(3, "UPDATE", status("1", "20"), status("1", "20"), 20),
    change(4, "DELETE", status("1", "20"), [], 30),
    change(5, "UPDATE", status("2", None), status("2", "20"), 40),
    change(6, "UPDATE", status(None, "10"), status(None, "20"), 50),
]


def test_status_periods(spark):
    got = sorted(tuple(r) for r in oh.status_periods(changes_df(spark, CHANGES[::-1])).withColumns(
        {c: F.unix_seconds(c) - int(at(0).timestamp()) for c in ("valid_from", "valid_to")}).collect())
    assert got == [("1", 1, "10", 0, 10), ("1", 2, "20", 10, 30), ("2", 1, "20", 40, None)]


def test_status_changes_and_live_orders(spark):
    df = changes_df(spark, CHANGES)
    got = {(r.from_status, r.to_status): (r.changes, r.orders) for r in oh.status_changes(df).collect()}
    assert got == {("10", "20"): (2, 1), (None, "20"): (1, 1)}
    assert [r.id for r in oh.live_orders(oh.last_changes(df)).collect()] == ["2"]


def test_retention_fills_days_without_launches(spark):
    day = lambda n: dt.date(2025, 11, n)
    rows = spark.createDataFrame([("a", day(1)), ("a", day(1)), ("a", day(3)), ("b", day(1)), ("c", day(3))], "mid string, log_date date")
    got = sorted(tuple(r) for r in act.device_retention(rows).collect())
    assert got == [(day(1), 0, 2, 2, 1.0), (day(1), 1, 2, 0, 0.0), (day(1), 2, 2, 1, 0.5), (day(3), 0, 1, 1, 1.0)]


def test_funnel_counts_only_later_steps(spark):
    events = spark.createDataFrame([
        ("u", "7", "clickItem", at(10)), ("u", "7", "addCart", at(10)), ("v", "7", "clickItem", at(5)),
        ("v", "7", "addCart", at(6)), ("w", "8", "addCart", at(1)), (None, "7", "clickItem", at(1))],
        "uid string, itemid string, evid string, received_ts timestamp")
    lines = spark.createDataFrame([("7", "u", at(11)), ("7", "v", at(5)), ("9", "x", at(1)), ("9", None, at(1))],
                                  "sku_id string, user_id string, create_time timestamp")
    got = sorted(tuple(r) for r in sl.sku_funnel(events, lines).collect())
    assert got == [("7", 2, 1, 1, 2, 0.5), ("9", 0, 0, 0, 1, None)]


def test_accounts_shared_by_devices(spark):
    alerts = spark.createDataFrame([("a", ["1", "2"], 60_000), ("b", ["1"], 61_000), ("b", ["1"], 120_000)], "mid string, uids array<string>, ts long")
    got = sorted(tuple(r) for r in al.account_alerts(alerts).collect())
    assert got == [("1", 2, ["a", "b"], 3, [1, 2]), ("2", 1, ["a"], 1, [1])]


def test_sale_shares(spark):
    lines = spark.createDataFrame([("F", 19), ("F", 20), ("M", 30), (None, None)], "user_gender string, user_age int")
    assert {tuple(r) for r in sl.gender_shares(lines).collect()} == {("F", 2, 0.5), ("M", 1, 0.25), ("unknown", 1, 0.25)}
    assert {tuple(r) for r in sl.age_band_shares(lines).collect()} == {
        ("<20", 1, 0.25), ("20-29", 1, 0.25), (">=30", 1, 0.25), ("unknown", 1, 0.25)}
    assert sl.gender_shares(lines.limit(0)).count() == 0
