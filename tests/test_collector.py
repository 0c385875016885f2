"""The log collector stamps receipt time into each body and routes it."""

from __future__ import annotations

import datetime as dt
import json

from shopstream.operators import logs as lg
from shopstream.plans.collect import collect_app_logs
from shopstream.sources import read_app_logs

UTC = dt.timezone.utc


def _raw(spark, rows):
    return spark.createDataFrame(rows, "seq long, value string, received_ts timestamp, arrival_ts timestamp")


def test_stamp_replaces_client_ts_and_keeps_json_types(spark):
    t = dt.datetime(2025, 11, 11, 8, 30, 0, 123456, tzinfo=UTC)
    # Bodies made up for the test; two are deliberately broken.
    rows = [
        (1, '{"type":"startup","mid":"m1","ts":"abc","vs":"1.0"}', t, t),
        (2, '{"mid":"m2","pgid":25,"nested":{"a":[1,2]},"itemid":7}', t, t),  # no type: an event
        (3, '{"type":"Startup","mid":"m3"}', t, t),  # case matters
        (4, '{"mid":', t, t),  # cut off
        (5, '[1,2]', t, t),  # not an object
        (2, '{"mid":"m2","pgid":25,"nested":{"a":[1,2]},"itemid":7}', t, t),  # repeated delivery
    ]
    out = {r.seq: r for r in lg.once_per_seq(lg.stamp_logs(_raw(spark, rows))).collect()}
    assert sorted(out) == [1, 2, 3]
    ms = int(t.timestamp() * 1000)
    assert json.loads(out[1].stamped) == {"type": "startup", "mid": "m1", "ts": ms, "vs": "1.0"}
    assert json.loads(out[2].stamped) == {"mid": "m2", "pgid": 25, "nested": {"a": [1, 2]}, "itemid": 7, "ts": ms}
    assert [out[i].topic for i in (1, 2, 3)] == ["startup", "event", "event"]
    assert out[1].ts == ms and out[1].log_date == dt.date(2025, 11, 11)
    rejects = {r.seq for r in lg.stamp_rejects(_raw(spark, rows)).collect()}
    assert rejects == {4, 5}


def test_collector_on_sample_matches_bodies(spark, small_folder):
    from pyspark.sql import functions as F

    raw = {r.seq: r for r in read_app_logs(spark, small_folder)
           .select("seq", "value", F.unix_millis("received_ts").alias("ms")).collect()}
    out = collect_app_logs(spark, small_folder).collect()
    assert len({r.seq for r in out}) == len(out)
    for r in out:
        body = json.loads(raw[r.seq].value)
        body["ts"] = raw[r.seq].ms
        assert json.loads(r.stamped) == body
