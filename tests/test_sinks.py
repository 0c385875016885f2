"""Tables of row versions, saved documents and the console preview job."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F

from shopstream.sources.versions import VersionTable, document_table, save_documents
from shopstream.streaming import jobs
from shopstream.streaming.sources import CHANGE_ENTRY_SCHEMA, read_file_stream

SCHEMA = "id string, v int, day string"


def _ids(rows):
    return sorted(((r.id, r.v) for r in rows.collect()), key=lambda t: t[1])


def test_saved_documents(spark, scratch_dir):
    path = os.path.join(scratch_dir, "docs")

    def stored():
        return [(i if len(i) == 1 else None, v) for i, v in _ids(document_table(path, "id", "day").read(spark, SCHEMA))]

    first = spark.createDataFrame([("a", 2, "d1"), (None, 3, "d1"), (None, 4, "d1")], SCHEMA)
    save_documents(first, path, "id", "day", 0)
    assert stored() == [("a", 2), (None, 3), (None, 4)]
    # Replaying the batch and saving an empty one change nothing.
    save_documents(first, path, "id", "day", 0)
    save_documents(spark.createDataFrame([], SCHEMA), path, "id", "day", 1)
    assert stored() == [("a", 2), (None, 3), (None, 4)]
    save_documents(spark.createDataFrame([("a", 9, "d1"), ("b", 5, "d2")], SCHEMA), path, "id", "day", 2)
    assert stored() == [(None, 3), (None, 4), ("b", 5), ("a", 9)]


def test_versions_count_by_their_order_not_by_batch(spark, scratch_dir):
    batches = [[("a", 5, "d1"), ("b", 1, "d2")], [("a", 7, "d1"), ("c", 4, "d1")], [("b", 3, "d1")], [("b", 2, "d3")]]
    for earliest, want in ((True, [("b", 1), ("c", 4), ("a", 5)]), (False, [("b", 3), ("c", 4), ("a", 7)])):
        for merged in (None, 0, 2):
            table = VersionTable(os.path.join(scratch_dir, f"t{earliest}{merged}"), ("id",), ("v",), "day", earliest)
            assert table.read(spark, SCHEMA).count() == 0
            for i, rows in enumerate(batches):
                table.append(spark.createDataFrame(rows, SCHEMA), i)
                if i == merged:
                    table.merge(spark, SCHEMA)
            assert _ids(table.read(spark, SCHEMA)) == want
            by_day = {day: _ids(table.read(spark, SCHEMA, [day])) for day in ("d1", "d2", "d3")}
            assert sorted(sum(by_day.values(), [])) == sorted(want)
            assert by_day["d1"] == [w for w in want if not (earliest and w[0] == "b")]


def test_a_batch_writes_its_own_rows_only(spark, scratch_dir):
    table = VersionTable(os.path.join(scratch_dir, "t"), ("id",), ("v",), "day")
    table.append(spark.createDataFrame([(str(i), i, "d1") for i in range(500)], SCHEMA), 0)
    table.append(spark.createDataFrame([("1", 1000, "d1")], SCHEMA), 1)
    assert spark.read.parquet(os.path.join(scratch_dir, "t", "batches", "batch_id=1")).count() == 1
    assert table.read(spark, SCHEMA).count() == 500


def test_order_preview_prints_batches(spark, small_folder, scratch_dir):
    from tests.test_streaming import _split

    inbox = os.path.join(scratch_dir, "inbox")
    _split(os.path.join(small_folder, "change_entries.parquet"), inbox, 2)
    stream = read_file_stream(spark, inbox, CHANGE_ENTRY_SCHEMA, max_files_per_trigger=1)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        query = jobs.order_preview_stream(stream, os.path.join(scratch_dir, "ckpt"), available_now=True)
        query.awaitTermination()
    assert query.exception() is None
    printed = [line for line in out.getvalue().splitlines() if " | " in line]
    parsed = jobs._parsed_order_rows(spark.read.schema(CHANGE_ENTRY_SCHEMA).parquet(inbox))
    assert sorted(line.split(" | ")[0] for line in printed) == sorted(str(r.seq) for r in parsed.collect())
    assert len(printed) > 20


def test_alert_batch_without_events_keeps_alerts_and_saves_rejects(spark, scratch_dir):
    from tests.rows import log, logs_df

    p = jobs.scratch_paths(scratch_dir)
    # Made-up bodies: three accounts claiming coupons on one device, then a batch of only broken bodies.
    first = logs_df(spark, [log(1, 0, type="event", mid="m1", uid="a", evid="coupon", itemid=1),
                            log(2, 1, type="event", mid="m1", uid="b", evid="coupon", itemid=1),
                            log(3, 2, type="event", mid="m1", uid="c", evid="coupon", itemid=1)])
    jobs.coupon_alert_batch(first, 0, p["alert_events"], p["alerts"], p["log_rejects"], 5_000, 5_000, 3)
    before = sorted(r.id for r in jobs.read_alerts(spark, p["alerts"]).collect())
    assert len(before) == 1
    broken = spark.createDataFrame([(9, '{"mid":', None, None)], "seq long, value string, received_ts timestamp, "
                                   "arrival_ts timestamp").withColumn("received_ts", F.current_timestamp())
    jobs.coupon_alert_batch(broken, 1, p["alert_events"], p["alerts"], p["log_rejects"], 5_000, 5_000, 3)
    assert sorted(r.id for r in jobs.read_alerts(spark, p["alerts"]).collect()) == before
    assert [r.seq for r in jobs.read_log_rejects(spark, p["log_rejects"]).collect()] == [9]
