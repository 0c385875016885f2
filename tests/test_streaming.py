"""Streaming jobs end with the same tables as the batch queries, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq

from shopstream.operators import alerts as al
from shopstream.operators import changes as ch
from shopstream.operators import logs as lg
from shopstream.operators import orders as od
from shopstream.plans import activity, alerts, orders
from shopstream.streaming import jobs
from shopstream.streaming.sources import APP_LOG_SCHEMA, CHANGE_ENTRY_SCHEMA, read_file_stream
from tests.compare import normalize_rows
from tests.rows import at, changes_df, detail, entry, image, log, logs_df, order


def _split(source: str, folder: str, parts: int) -> list[str]:
    """Write ``source`` as ``parts`` files in arrival order, like successive deliveries."""
    table = pq.read_table(source)
    order = np.argsort(table.column("seq").to_numpy(), kind="stable")
    table = table.take(order)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, idx in enumerate(np.array_split(np.arange(table.num_rows), parts)):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


def _rows(df):
    return normalize_rows([r.asDict(recursive=True) for r in df.collect()], df.columns)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_daily_active_stream_equals_batch(spark, small_folder, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    _split(os.path.join(small_folder, "app_logs.parquet"), inbox, 6)
    p = jobs.scratch_paths(scratch_dir)
    stream = read_file_stream(spark, inbox, APP_LOG_SCHEMA, max_files_per_trigger=2)
    _run(jobs.daily_active_stream(stream, p["dau"], p["log_rejects"], p["ckpt_dau"], launches_path=p["launches"], available_now=True))
    assert _rows(jobs.read_arrival_counts(spark, p["launches"])) == _rows(activity.dau_stream_counts(spark, small_folder))
    want = _rows(activity.daily_active_devices(spark, small_folder))
    assert _rows(jobs.read_daily_active(spark, p["dau"])) == want
    assert _rows(jobs.read_log_rejects(spark, p["log_rejects"])) == _rows(activity.log_parse_rejects(spark, small_folder))
    # Every batch delivered again under a new checkpoint changes nothing.
    again = read_file_stream(spark, inbox, APP_LOG_SCHEMA, max_files_per_trigger=3)
    _run(jobs.daily_active_stream(again, p["dau"], p["log_rejects"], p["ckpt_dau"] + "-replay", available_now=True))
    assert _rows(jobs.read_daily_active(spark, p["dau"])) == want


def test_daily_active_stream_resumes_from_checkpoint(spark, small_folder, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    files = _split(os.path.join(small_folder, "app_logs.parquet"), staged, 4)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    p = jobs.scratch_paths(scratch_dir)
    for path in files[:2]:
        os.link(path, os.path.join(inbox, os.path.basename(path)))
    first = read_file_stream(spark, inbox, APP_LOG_SCHEMA, max_files_per_trigger=1)
    _run(jobs.daily_active_stream(first, p["dau"], p["log_rejects"], p["ckpt_dau"], available_now=True))
    for path in files[2:]:
        os.link(path, os.path.join(inbox, os.path.basename(path)))
    second = read_file_stream(spark, inbox, APP_LOG_SCHEMA, max_files_per_trigger=1)
    _run(jobs.daily_active_stream(second, p["dau"], p["log_rejects"], p["ckpt_dau"], available_now=True))
    assert _rows(jobs.read_daily_active(spark, p["dau"])) == _rows(activity.daily_active_devices(spark, small_folder))


def test_first_order_stream_equals_batch(spark, small_folder, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    _split(os.path.join(small_folder, "change_entries.parquet"), inbox, 5)
    p = jobs.scratch_paths(scratch_dir)
    stream = read_file_stream(spark, inbox, CHANGE_ENTRY_SCHEMA, max_files_per_trigger=1)
    _run(jobs.first_order_stream(stream, p["orders"], p["order_rejects"], p["ckpt_orders"],
                                 available_now=True))
    want_orders = _rows(orders.first_order_flags(spark, small_folder))
    want_buyers = _rows(orders.first_order_per_buyer(spark, small_folder))
    assert _rows(jobs.read_orders(spark, p["orders"])) == want_orders
    assert _rows(jobs.read_buyers(spark, p["orders"])) == want_buyers
    again = read_file_stream(spark, inbox, CHANGE_ENTRY_SCHEMA, max_files_per_trigger=2)
    _run(jobs.first_order_stream(again, p["orders"], p["order_rejects"], p["ckpt_orders"] + "-replay",
                                 available_now=True))
    assert _rows(jobs.read_orders(spark, p["orders"])) == want_orders
    assert _rows(jobs.read_buyers(spark, p["orders"])) == want_buyers


def test_user_dimension_stream_equals_batch(spark, small_folder, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    _split(os.path.join(small_folder, "change_entries.parquet"), inbox, 4)
    p = jobs.scratch_paths(scratch_dir)
    stream = read_file_stream(spark, inbox, CHANGE_ENTRY_SCHEMA, max_files_per_trigger=1)
    _run(jobs.user_dimension_stream(stream, p["users"], p["ckpt_users"], available_now=True))
    assert _rows(jobs.read_users(spark, p["users"])) == _rows(orders.user_latest_versions(spark, small_folder))


def test_coupon_alert_stream_equals_batch(spark, small_folder, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    _split(os.path.join(small_folder, "app_logs.parquet"), inbox, 4)
    p = jobs.scratch_paths(scratch_dir)
    stream = read_file_stream(spark, inbox, APP_LOG_SCHEMA, max_files_per_trigger=1)
    _run(jobs.coupon_alert_stream(stream, p["alert_events"], p["alerts"], p["log_rejects"], p["ckpt_alerts"],
                                  available_now=True))
    want = _rows(alerts.coupon_abuse_alerts(spark, small_folder))
    assert want, "the sample should raise alerts"
    assert _rows(jobs.read_alerts(spark, p["alerts"])) == want
    again = read_file_stream(spark, inbox, APP_LOG_SCHEMA, max_files_per_trigger=2)
    _run(jobs.coupon_alert_stream(again, p["alert_events"] + "-replay", p["alerts"], p["log_rejects"],
                                  p["ckpt_alerts"] + "-replay", available_now=True))
    assert _rows(jobs.read_alerts(spark, p["alerts"])) == want


def test_collector_and_capture_streams(spark, small_folder, scratch_dir):
    from shopstream.plans import capture, collect

    p = jobs.scratch_paths(scratch_dir)
    logs_inbox = os.path.join(scratch_dir, "logs")
    _split(os.path.join(small_folder, "app_logs.parquet"), logs_inbox, 3)
    stream = read_file_stream(spark, logs_inbox, APP_LOG_SCHEMA, max_files_per_trigger=1)
    _run(jobs.log_collector_stream(stream, p["archive"], p["log_topics"], p["log_rejects"], p["ckpt_archive"],
                                   available_now=True))
    published = spark.read.parquet(p["log_topics"]).select("seq", "topic")
    assert _rows(published) == _rows(collect.collect_app_logs(spark, small_folder).select("seq", "topic"))
    assert spark.read.text(p["archive"]).count() == published.count()

    changes_inbox = os.path.join(scratch_dir, "changes")
    _split(os.path.join(small_folder, "change_entries.parquet"), changes_inbox, 3)
    stream = read_file_stream(spark, changes_inbox, CHANGE_ENTRY_SCHEMA, max_files_per_trigger=1)
    _run(jobs.change_capture_stream(stream, p["change_topics"], p["ckpt_change_topics"], available_now=True))
    got = spark.read.parquet(p["change_topics"]).select("seq", "row_index", "topic", "message", "arrival_ts")
    assert _rows(got) == _rows(capture.capture_db_changes(spark, small_folder))


def test_sale_details_stream_equals_batch(spark, small_folder, scratch_dir):
    from shopstream.plans import sales

    inbox = os.path.join(scratch_dir, "inbox")
    _split(os.path.join(small_folder, "change_entries.parquet"), inbox, 4)
    p = jobs.scratch_paths(scratch_dir)
    stream = read_file_stream(spark, inbox, CHANGE_ENTRY_SCHEMA, max_files_per_trigger=1)
    _run(jobs.sale_details_stream(stream, p["sales"], p["ckpt_sales"], available_now=True))
    assert _rows(jobs.read_sales(spark, p["sales"])) == _rows(sales.sale_details(spark, small_folder))
    waits = _rows(jobs.read_sale_waits(spark, p["sales"]))
    assert waits == _rows(sales.sale_details_stream_lateness(spark, small_folder))
    assert len({row[2] for row in waits}) == 3


def test_served_tables_answer_like_the_batch_queries(spark, small_folder, scratch_dir):
    from shopstream.plans import dashboard, serving

    p = jobs.scratch_paths(scratch_dir)
    logs_inbox = os.path.join(scratch_dir, "logs")
    _split(os.path.join(small_folder, "app_logs.parquet"), logs_inbox, 3)
    stream = read_file_stream(spark, logs_inbox, APP_LOG_SCHEMA, max_files_per_trigger=1)
    _run(jobs.daily_active_stream(stream, p["dau"], p["log_rejects"], p["ckpt_dau"],
                                  first_seen_path=p["first_seen"], available_now=True))
    changes_inbox = os.path.join(scratch_dir, "changes")
    _split(os.path.join(small_folder, "change_entries.parquet"), changes_inbox, 3)
    stream = read_file_stream(spark, changes_inbox, CHANGE_ENTRY_SCHEMA, max_files_per_trigger=1)
    _run(jobs.first_order_stream(stream, p["orders"], p["order_rejects"], p["ckpt_orders"],
                                 available_now=True))
    assert _rows(jobs.read_first_seen(spark, p["first_seen"])) == _rows(activity.device_first_seen(spark, small_folder))
    for day in ("2025-11-11", "2025-11-28"):
        assert _rows(serving.served_hourly_dau(spark, p["dau"], day)) == \
            _rows(dashboard.realtime_hourly_dau(spark, small_folder, day))
        assert _rows(serving.served_hourly_gmv(spark, p["orders"], day)) == \
            _rows(dashboard.realtime_hourly_gmv(spark, small_folder, day))
        assert _rows(serving.served_totals(spark, p["dau"], p["first_seen"], p["orders"], day)) == \
            _rows(dashboard.realtime_totals(spark, small_folder, day))
    day = "2025-11-11"
    assert serving.served_totals_json(spark, p["dau"], p["first_seen"], p["orders"], day).collect() == \
        dashboard.realtime_totals_json(spark, small_folder, day).collect()
    assert serving.served_hourly_json(spark, "dau", p["dau"], day).collect() == \
        dashboard.hourly_vs_yesterday_json(spark, small_folder, "dau", day).collect()
    assert serving.served_hourly_json(spark, "order_amount", p["orders"], day).collect() == \
        dashboard.hourly_vs_yesterday_json(spark, small_folder, "order_amount", day).collect()


def test_first_order_flags_revised_by_late_earlier_orders(spark, scratch_dir):
    import random

    from pyspark.sql import functions as F

    rnd = random.Random(11)
    # Made-up orders of three buyers over three days, delivered in shuffled order.
    specs = []
    for i in range(1, 25):
        user = rnd.choice(["u1", "u2", "u3", None])
        created = f"2025-11-{rnd.randint(10, 12)} {rnd.randint(0, 23):02d}:{rnd.randint(0, 59):02d}:00"
        specs.append((str(i), user, created))
    rnd.shuffle(specs)
    entries = [entry(seq, "order_info", "INSERT", [order(oid, user, created)], seconds=seq)
               for seq, (oid, user, created) in enumerate(specs, start=1)]
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    for n, chunk in enumerate([entries[i:i + 6] for i in range(0, len(entries), 6)]):
        out = os.path.join(scratch_dir, f"chunk{n}")
        changes_df(spark, chunk).coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        os.link(os.path.join(out, part), os.path.join(inbox, f"part-{n:04d}.parquet"))
    p = jobs.scratch_paths(scratch_dir)
    stream = read_file_stream(spark, inbox, CHANGE_ENTRY_SCHEMA, max_files_per_trigger=1)
    _run(jobs.first_order_stream(stream, p["orders"], p["order_rejects"], p["ckpt_orders"],
                                 available_now=True))
    want = od.order_table(ch.orders(changes_df(spark, entries)))
    assert _rows(jobs.read_orders(spark, p["orders"])) == _rows(want)
    assert want.where(F.col("order_flag") == 1).count() == len({u for _, u, _ in specs if u})


def test_coupon_alert_stream_resumes_from_checkpoint(spark, small_folder, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    files = _split(os.path.join(small_folder, "app_logs.parquet"), staged, 4)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    p = jobs.scratch_paths(scratch_dir)
    for path in files[:2]:
        os.link(path, os.path.join(inbox, os.path.basename(path)))
    first = read_file_stream(spark, inbox, APP_LOG_SCHEMA, max_files_per_trigger=1)
    _run(jobs.coupon_alert_stream(first, p["alert_events"], p["alerts"], p["log_rejects"], p["ckpt_alerts"],
                                  available_now=True))
    for path in files[2:]:
        os.link(path, os.path.join(inbox, os.path.basename(path)))
    second = read_file_stream(spark, inbox, APP_LOG_SCHEMA, max_files_per_trigger=1)
    _run(jobs.coupon_alert_stream(second, p["alert_events"], p["alerts"], p["log_rejects"], p["ckpt_alerts"],
                                  available_now=True))
    assert _rows(jobs.read_alerts(spark, p["alerts"])) == _rows(alerts.coupon_abuse_alerts(spark, small_folder))


def test_copies_in_later_batches_are_published_once(spark, scratch_dir):
    p = jobs.scratch_paths(scratch_dir)
    first, second = log(1, 0, mid="a", type="startup"), log(2, 5, mid="b", type="startup")
    for batch_id, rows in enumerate([[first], [first, second], [first, second]]):
        jobs.log_collector_batch(logs_df(spark, rows), min(batch_id, 1), p["archive"], p["log_topics"], p["log_rejects"])
    assert sorted(r.seq for r in spark.read.parquet(p["log_topics"]).collect()) == [1, 2]
    assert spark.read.text(p["archive"]).count() == 2

    one = entry(1, "order_info", "INSERT", [order("1", "7", "2025-11-11 00:00:00")])
    two = entry(2, "order_info", "INSERT", [order("2", "7", "2025-11-11 00:00:05")], 5)
    for batch_id, rows in enumerate([[one], [one, two], [one, two]]):
        jobs.change_capture_batch(changes_df(spark, rows), min(batch_id, 1), p["change_topics"], False)
    assert sorted(r.seq for r in spark.read.parquet(p["change_topics"]).collect()) == [1, 2]


def test_order_table_stream_equals_batch(spark, small_folder, scratch_dir):
    from shopstream.plans import orders

    inbox = os.path.join(scratch_dir, "inbox")
    _split(os.path.join(small_folder, "change_entries.parquet"), inbox, 3)
    p = jobs.scratch_paths(scratch_dir)
    stream = read_file_stream(spark, inbox, CHANGE_ENTRY_SCHEMA, max_files_per_trigger=1)
    _run(jobs.order_table_stream(stream, p["order_table"], p["ckpt_order_table"], available_now=True))
    want = _rows(orders.order_table_sync(spark, small_folder))
    assert _rows(jobs.read_order_table(spark, p["order_table"])) == want
    late = spark.read.parquet(os.path.join(inbox, "part-0000.parquet"))
    jobs.order_table_batch(late, 3, p["order_table"])
    assert _rows(jobs.read_order_table(spark, p["order_table"])) == want


def test_order_versions_with_other_dates_and_times_equal_batch(spark, scratch_dir):
    # Made-up orders: 1 moves to an earlier date, 2 to a later time, so that the buyer's first order changes twice.
    batches = [
        [entry(1, "order_info", "INSERT", [order("1", "u", "2025-11-11 10:00:00")]), entry(2, "order_info", "INSERT", [order("2", "u", "2025-11-11 09:00:00")], 1)],
        [entry(3, "order_info", "INSERT", [order("1", "u", "2025-11-10 10:00:00", "7.00")], 2)],
        [entry(5, "order_info", "INSERT", [order("1", "u", "2025-11-12 10:00:00", "8.00")], 4), entry(6, "order_info", "INSERT", [order("3", None, "2025-11-12 10:00:00")], 5)],
        [entry(4, "order_info", "INSERT", [order("1", "w", "2025-11-11 01:00:00", "9.00")], 3)],  # an older version, late
    ]
    p = jobs.scratch_paths(scratch_dir)
    for i, _ in enumerate(batches):
        jobs.first_order_batch(changes_df(spark, batches[i]), i, p["orders"], p["order_rejects"])
        if i == 1:  # the same batch again, as after a stop before its commit
            jobs.first_order_batch(changes_df(spark, batches[i]), i, p["orders"], p["order_rejects"])
        if i == 2:
            jobs.placed_order_table(p["orders"]).merge(spark, jobs.ORDER_SCHEMA)
        seen = changes_df(spark, [row for batch in batches[:i + 1] for row in batch])
        want = ch.orders(seen)
        assert _rows(jobs.read_orders(spark, p["orders"])) == _rows(od.order_table(want))
        assert _rows(jobs.read_buyers(spark, p["orders"])) == _rows(od.first_orders(want))
        for day in (10, 11, 12):
            found = jobs.read_placed_orders(spark, p["orders"], [dt.date(2025, 11, day)])
            assert _rows(found.select("id", "total_amount")) == _rows(want.where(want.create_date == dt.date(2025, 11, day)).select("id", "total_amount"))


def test_waits_follow_the_clock_of_all_arrivals(spark, scratch_dir):
    # Made-up entries: a line 300 s after its order, one 301 s after, one without order, then nothing for two hours.
    def heartbeat(seq, seconds):
        return (seq, "TRANSACTIONBEGIN", "", "", None, [], at(seconds), at(seconds))

    batches = [
        [entry(1, "order_info", "INSERT", [order("1", "u", "2025-11-11 10:00:00"), order("2", "u", "2025-11-11 10:00:01")]),
         entry(2, "user_info", "INSERT", [image(id="u", user_level="1", birthday="2000-01-01", gender="F")], 1)],
        [entry(3, "order_detail", "INSERT", [detail("11", "1")], 300), entry(4, "order_detail", "INSERT", [detail("12", "2"), detail("13", None)], 301)],
        [heartbeat(5, 601)], [heartbeat(6, 7500)],
        [entry(7, "user_info", "UPDATE", [image(id="u", user_level="5", birthday="2000-01-01", gender="F")], 7600)],
    ]
    released = {  # after each batch: milliseconds waited, by order and line
        0: {("1", None): None, ("2", None): None},
        1: {("1", "11"): 300_000, ("2", None): 301_000, ("2", "12"): None, (None, "13"): None},
        2: {("1", "11"): 300_000, ("2", None): 301_000, ("2", "12"): None, (None, "13"): None},
        3: {("1", "11"): 300_000, ("2", None): 301_000, ("2", "12"): 7_199_000, (None, "13"): 7_199_000},
    }
    p = jobs.scratch_paths(scratch_dir)
    for i, rows in enumerate(batches):
        jobs.sale_sides_batch(changes_df(spark, rows), i, p["sales"])
        jobs.sale_sides_batch(changes_df(spark, rows), i, p["sales"])
        found = {(r.order_id, r.order_detail_id): r.wait_ms for r in jobs.read_sale_waits(spark, p["sales"]).collect()}
        assert found == released.get(i, released[3])
    # The buyer's later level counts for the earlier sale.
    assert [r.user_level for r in jobs.read_sales(spark, p["sales"]).collect()] == ["5"]


def test_late_event_raises_its_alert_only(spark, scratch_dir):
    def coupon(seq, seconds, uid):
        return log(seq, seconds, type="event", mid="m", uid=uid, evid="coupon", itemid=1)

    p = jobs.scratch_paths(scratch_dir)
    args = (p["alert_events"], p["alerts"], p["log_rejects"], 300_000, 5_000, 3)
    early = [coupon(1, 0, "a"), coupon(2, 10, "b")]
    later = [coupon(10 + i, 108_000 + 20 * i, u) for i, u in enumerate("abc")]
    late = [coupon(5, 250, "c"), log(20, 108_050, type="event", mid="m", uid="a", evid="clickItem", itemid=1)]
    for i, rows in enumerate([early, later, late]):
        jobs.coupon_alert_batch(logs_df(spark, rows), i, *args)
        seen = lg.event_logs(logs_df(spark, [r for b in [early, later, late][:i + 1] for r in b]))
        want = _rows(al.coupon_alerts(seen))
        assert _rows(jobs.read_alerts(spark, p["alerts"])) == want and bool(want) == (i > 0)
    touched = jobs.touched_minutes(lg.event_logs(logs_df(spark, late)), 300_000, 5_000)
    assert touched.count() <= 12  # not the 30 hours between the two events
