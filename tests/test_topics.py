"""Tables filled from published topics equal those of the raw messages, and every message is accounted for."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from shopstream.operators import changes as ch
from shopstream.operators import logs as lg
from shopstream.plans import activity, orders
from shopstream.plans.topics import fill_tables, tables_from_topics
from shopstream.sources import read_app_logs, read_change_entries
from shopstream.streaming import jobs, topics
from tests.compare import normalize_rows
from tests.rows import changes_df, entry, image, log, logs_df, order


def _rows(df):
    return normalize_rows([r.asDict(recursive=True) for r in df.collect()], df.columns)


def _publish(p, batch_id, logs, entries):
    jobs.log_collector_batch(logs, batch_id, p["archive"], p["log_topics"], p["log_rejects"])
    jobs.change_capture_batch(entries, batch_id, p["change_topics"], False)


def _fill(spark, p, root):
    fill_tables(spark, p["log_topics"], p["change_topics"], root)


def _account(spark, p, root):
    return topics.message_account(spark, p["log_topics"], p["change_topics"], root)


def test_tables_from_topics_equal_those_from_raw_messages(spark, small_folder, scratch_dir):
    p = jobs.scratch_paths(scratch_dir)
    logs, entries = read_app_logs(spark, small_folder), read_change_entries(spark, small_folder)
    for batch_id, part in enumerate((2, 0, 1)):
        mine = F.pmod(F.xxhash64("seq"), F.lit(3)) == part
        _publish(p, batch_id, logs.where(mine), entries.where(mine))
        # The jobs stop after each delivery and go on from their checkpoints.
        _fill(spark, p, scratch_dir)

    def table(topic):
        return topics.topic_table(scratch_dir, topic)

    assert _rows(jobs.read_daily_active(spark, table(lg.STARTUP))) == _rows(activity.daily_active_devices(spark, small_folder))
    assert _rows(topics.read_events(spark, scratch_dir)) == _rows(activity.parse_event_logs(spark, small_folder))
    assert _rows(jobs.read_orders(spark, table(ch.ORDER_TOPIC))) == _rows(orders.first_order_flags(spark, small_folder))
    assert _rows(topics.read_order_details(spark, scratch_dir)) == _rows(orders.parse_order_details(spark, small_folder))
    assert _rows(jobs.read_users(spark, table(ch.USER_TOPIC))) == _rows(orders.user_latest_versions(spark, small_folder))
    assert _rows(_account(spark, p, scratch_dir)) == _rows(tables_from_topics(spark, small_folder))


def test_unusable_replaced_and_republished_messages(spark, scratch_dir):
    p = jobs.scratch_paths(scratch_dir)
    logs = logs_df(spark, [log(1, 0, mid="a", type="startup"), log(2, 5, mid="a", type="startup"), log(3, 9, type="startup"),
                           log(4, 9, mid=7), log(5, 9, mid="a", itemid=25), log(5, 9, mid="a", itemid=25)])
    entries = changes_df(spark, [
        entry(1, "order_info", "INSERT", [order("1", "u", "2025-11-11 10:00:00"), order("2", "u", "2025-11-11 10:00:00", "12,80")]),
        entry(2, "order_info", "INSERT", [order("1", "u", "2025-11-12 10:00:00")]),
        entry(3, "user_info", "INSERT", [image(id=None, gender="F"), image(id="u", gender=None)])])
    _publish(p, 0, logs, entries)
    _fill(spark, p, scratch_dir)
    want = [("event", 2, 1, 1, 0), ("order", 3, 1, 1, 1), ("startup", 3, 1, 1, 1), ("user", 2, 1, 1, 0)]
    # The publisher repeats its last batch: the jobs read the messages again and nothing changes.
    for _ in range(2):
        account = _account(spark, p, scratch_dir).orderBy("topic").collect()
        assert [(r.topic, r.published, r.rejected, r.stored, r.superseded) for r in account] == want
        _publish(p, 0, logs, entries)
        _fill(spark, p, scratch_dir)
    assert [(r.id, r.create_hour) for r in jobs.read_orders(spark, topics.topic_table(scratch_dir, ch.ORDER_TOPIC)).collect()] == [("1", "10")]


def test_no_messages_at_all(spark, scratch_dir):
    p = jobs.scratch_paths(scratch_dir)
    _publish(p, 0, logs_df(spark, []), changes_df(spark, []))
    _fill(spark, p, scratch_dir)
    assert _account(spark, p, scratch_dir).collect() == []
    assert topics.read_events(spark, scratch_dir).collect() == []


def test_tasks_share_the_files_of_a_folder(spark, scratch_dir):
    p = jobs.scratch_paths(scratch_dir)
    # A row of every topic in each of eight tasks.
    logs = logs_df(spark, [log(i, i, mid=f"m{i}", type=kind) for i, kind in enumerate(["startup", "event"] * 40)]).repartition(8)
    entries = changes_df(spark, [entry(i, "user_info", "INSERT", [image(id="u", gender="F")]) for i in range(40)]).repartition(8)
    _publish(p, 0, logs, entries)
    _fill(spark, p, scratch_dir)
    files = Counter(f.parent for f in Path(scratch_dir).rglob("part-*") if "checkpoints" not in f.parts)
    assert len(files) >= 7 and set(files.values()) == {1}
