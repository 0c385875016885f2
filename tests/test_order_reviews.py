"""Payment deadlines and suspect orders, in batch and from streamed tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopstream.operators.suspects import suspect_orders
from shopstream.plans import orders
from shopstream.sources import read_change_entries
from shopstream.streaming import jobs
from tests.compare import normalize_rows
from tests.rows import at, changes_df, entry, image, log, logs_df, order


def _rows(df):
    return normalize_rows([r.asDict(recursive=True) for r in df.collect()], df.columns)


def _order(status, due="2025-11-11 00:10:00", id="1"):
    return image(id=id, user_id="u", create_time="2025-11-11 00:00:00", total_amount="10.00", order_status=status, expire_time=due)


def test_payment_tables_equal_batch_in_any_order(spark, small_folder, scratch_dir):
    entries = read_change_entries(spark, small_folder)
    for batch_id, part in enumerate((1, 2, 0, 2)):
        jobs.payment_batch(entries.where(F.pmod(F.xxhash64("seq"), F.lit(3)) == part), batch_id, scratch_dir)
    assert _rows(jobs.read_payment_outcomes(spark, scratch_dir)) == _rows(orders.payment_deadlines(spark, small_folder))


def test_order_expires_without_a_change_and_late_payment_corrects_it(spark, scratch_dir):
    batches = [entry(1, "order_info", "INSERT", [_order("10"), _order("10", "soon", id="2")]),
               entry(3, "heartbeat", "INSERT", [image(id="1")], 601, database="ops_db"),
               entry(4, "order_info", "UPDATE", [_order("30")], 900),
               entry(2, "order_info", "UPDATE", [_order("20")], 600)]
    outcomes = []
    for batch_id, row in enumerate(batches):
        jobs.payment_batch(changes_df(spark, [row]), batch_id, scratch_dir)
        outcomes += [(r.id, r.outcome) for r in jobs.read_payment_outcomes(spark, scratch_dir).collect()]
    assert outcomes == [("1", "open"), ("1", "expired"), ("1", "paid_late"), ("1", "paid")]


def test_suspect_orders_count_alerts_up_to_the_order(spark):
    start = int(at(0).timestamp() * 1000)
    alerts = spark.createDataFrame([("b_1", "b", ["u", "v"], start), ("a_1", "a", ["u"], start), ("a_9", "a", ["u"], start + 7_200_000)],
                                   "id string, mid string, uids array<string>, ts bigint")
    placed = spark.createDataFrame([("before", "u", at(-1)), ("same", "u", at(0)), ("later", "u", at(3_700)), ("last", "u", at(7_201)),
                                    ("other", "w", at(9)), ("nobody", None, at(9))], "id string, user_id string, create_time timestamp")
    found = suspect_orders(placed.withColumn("total_amount", F.lit(None).cast("decimal(18,2)")), alerts).collect()
    assert {r.id: (r.alerts, r.devices, r.last_alert_id, r.seconds_since) for r in found} == {
        "same": (2, 2, "a_1", 0), "later": (2, 2, "a_1", 3_700), "last": (3, 2, "a_9", 1)}


def test_suspect_table_follows_orders_and_alerts(spark, scratch_dir):
    p = jobs.scratch_paths(scratch_dir)
    claims = logs_df(spark, [log(i, i, mid="m", uid=f"u{i}", type="event", evid="coupon", itemid=1) for i in range(3)])
    entries = changes_df(spark, [entry(1, "order_info", "INSERT", [order("1", "u1", "2025-11-11 03:00:00")])])
    jobs.first_order_batch(entries, 0, p["orders"], p["order_rejects"])

    def watch(logs, batch_id):
        jobs.coupon_alert_batch(logs, batch_id, p["alert_events"], p["alerts"], p["log_rejects"], 300_000, 5_000, 3)
        jobs.save_suspect_orders(spark, p["orders"], p["alerts"], p["suspects"], batch_id)
        return [r.id for r in jobs.read_suspect_orders(spark, p["suspects"]).collect()]

    assert watch(claims, 0) == ["1"]
    # A click that arrives late clears the device, and with it the order.
    assert watch(logs_df(spark, [log(9, 1.5, mid="m", uid="u1", type="event", evid="clickItem", itemid=1)]), 1) == []
