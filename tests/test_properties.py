"""Laws the results obey, and the alert rule against a direct, window-by-window check."""

from __future__ import annotations

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstream.operators import alerts as al
from shopstream.operators import logs as lg
from shopstream.plans import activity, alerts, dashboard, orders
from tests.compare import normalize_rows
from tests.rows import BASE, at, logs_df


def _rows(df):
    return normalize_rows([r.asDict(recursive=True) for r in df.collect()], df.columns)


def test_first_seen_hours_sum_to_daily_active(spark, medium_folder):
    hourly = activity.hourly_dau_all_days(spark, medium_folder).groupBy("log_date").agg(F.sum("devices").alias("s"))
    daily = activity.dau_day_over_day(spark, medium_folder).select("log_date", "dau")
    joined = daily.join(hourly, "log_date", "full_outer").collect()
    assert joined and all(r["s"] == r["dau"] for r in joined)


def test_hourly_curves_sum_to_totals(spark, medium_folder):
    totals = {r.id: r.value for r in dashboard.realtime_totals(spark, medium_folder).collect()}
    dau = dashboard.realtime_hourly_dau(spark, medium_folder).agg(F.sum("today")).collect()[0][0]
    gmv = dashboard.realtime_hourly_gmv(spark, medium_folder).agg(F.sum("today")).collect()[0][0]
    assert dau == totals["dau"]
    assert gmv == totals["order_amount"]
    cumulative = {r.hour: r.today for r in activity.cumulative_dau_by_hour(spark, medium_folder).collect()}
    assert cumulative["23"] == totals["dau"]


def test_one_first_order_per_buyer(spark, medium_folder):
    flags = orders.first_order_flags(spark, medium_folder)
    per_user = flags.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.sum("order_flag").alias("f"))
    assert per_user.where(F.col("f") != 1).count() == 0
    assert flags.where(F.col("user_id").isNull() & (F.col("order_flag") != 0)).count() == 0


def test_one_alert_per_device_minute(spark, medium_folder):
    docs = alerts.coupon_abuse_alerts(spark, medium_folder)
    assert docs.count() == docs.select("id").distinct().count()
    summary = alerts.alerts_daily_summary(spark, medium_folder).agg(F.sum("alerts")).collect()[0][0]
    assert summary == docs.count()


def test_results_ignore_partitioning(spark, small_folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [_rows(activity.daily_active_devices(spark, small_folder)),
               _rows(alerts.coupon_alerts_coded_window(spark, small_folder))]
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = [_rows(activity.daily_active_devices(spark, small_folder)),
                 _rows(alerts.coupon_alerts_coded_window(spark, small_folder))]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


def _direct_alerts(events, size_ms, slide_ms, min_accounts=3):
    """Every window holding an event, tested one by one: the rule as written."""
    by_mid = {}
    for e in events:
        by_mid.setdefault(e["mid"], []).append(e)
    best = {}
    for mid, evs in by_mid.items():
        starts = set()
        for e in evs:
            first = (e["ts"] - size_ms) // slide_ms + 1
            starts.update(range(first, e["ts"] // slide_ms + 1))
        for s in starts:
            lo, hi = s * slide_ms, s * slide_ms + size_ms
            inside = sorted((e for e in evs if lo <= e["ts"] < hi), key=lambda e: (e["ts"], e["seq"]))
            coupons = [e for e in inside if e.get("evid") == "coupon"]
            uids = sorted({e["uid"] for e in coupons if e.get("uid")})
            if len(uids) < min_accounts or any(e.get("evid") == "clickItem" for e in inside):
                continue
            end = hi
            key = (mid, end // 60000)
            if key not in best or best[key]["ts"] < end:
                items = sorted({str(e["itemid"]) for e in coupons if e.get("itemid") is not None})
                best[key] = {"id": f"{mid}_{end // 60000}", "mid": mid, "uids": uids, "item_ids": items,
                             "events": [e["evid"] for e in inside if e.get("evid") is not None], "ts": end}
    return sorted((d["id"], d["mid"], tuple(d["uids"]), tuple(d["item_ids"]), tuple(d["events"]), d["ts"])
                  for d in best.values())


event_strategy = st.fixed_dictionaries({
    "mid": st.sampled_from(["m1", "m2"]),
    "offset": st.integers(min_value=0, max_value=900_000),
    "uid": st.sampled_from(["a", "b", "c", "d", "", None]),
    "evid": st.sampled_from(["coupon", "coupon", "coupon", "addCart", "clickItem", None]),
    "itemid": st.sampled_from([1, 2, 10, None]),
})


@settings(max_examples=12, deadline=None)
@given(st.lists(event_strategy, min_size=1, max_size=40), st.sampled_from([(300_000, 5_000), (30_000, 5_000),
                                                                         (5_000, 5_000), (60_000, 10_000)]))
def test_alerts_match_direct_window_check(spark, events, window):
    size_ms, slide_ms = window
    base_ms = int(BASE.timestamp() * 1000)
    rows, direct = [], []
    for seq, e in enumerate(events):
        body = {"type": "event", "mid": e["mid"]}
        for key in ("uid", "evid", "itemid"):
            if e[key] is not None:
                body[key] = e[key]
        t = at(e["offset"] / 1000)
        rows.append((seq, json.dumps(body), t, t))
        direct.append({**e, "seq": seq, "ts": base_ms + e["offset"]})
    got = al.coupon_alerts(lg.event_logs(logs_df(spark, rows)), size_ms, slide_ms).collect()
    got = sorted((r.id, r.mid, tuple(r.uids), tuple(r.item_ids), tuple(r.events), r.ts) for r in got)
    assert got == _direct_alerts(direct, size_ms, slide_ms)


def test_alerts_on_a_busy_device(spark):
    """Dense traffic across many block boundaries, checked window by window."""
    rnd = random.Random(7)
    base_ms = int(BASE.timestamp() * 1000)
    rows, direct = [], []
    for seq in range(400):
        offset = rnd.randrange(0, 1_800_000)
        e = {"mid": "m1", "uid": rnd.choice("abcdef"), "evid": rnd.choice(["coupon"] * 8 + ["clickItem"]),
             "itemid": rnd.randrange(1, 5)}
        rows.append((seq, json.dumps({"type": "event", **e}), at(offset / 1000), at(offset / 1000)))
        direct.append({**e, "seq": seq, "ts": base_ms + offset})
    got = al.coupon_alerts(lg.event_logs(logs_df(spark, rows)), 300_000, 5_000).collect()
    got = sorted((r.id, r.mid, tuple(r.uids), tuple(r.item_ids), tuple(r.events), r.ts) for r in got)
    want = _direct_alerts(direct, 300_000, 5_000)
    assert want and got == want


def _direct_window_activity(events, size_ms, slide_ms):
    """Every window holding an event, counted one by one."""
    out = []
    for mid in sorted({e["mid"] for e in events}):
        evs = [e for e in events if e["mid"] == mid]
        starts = set()
        for e in evs:
            starts.update(range((e["ts"] - size_ms) // slide_ms + 1, e["ts"] // slide_ms + 1))
        for s in starts:
            inside = [e for e in evs if s * slide_ms <= e["ts"] < s * slide_ms + size_ms]
            coupons = [e for e in inside if e.get("evid") == "coupon"]
            out.append((mid, s * slide_ms, len({e["uid"] for e in coupons if e.get("uid")}),
                        len({e["itemid"] for e in coupons if e.get("itemid") is not None}),
                        len(inside), any(e.get("evid") == "clickItem" for e in inside)))
    return sorted(out)


@settings(max_examples=8, deadline=None)
@given(st.lists(event_strategy, min_size=1, max_size=30))
def test_window_activity_matches_direct_count(spark, events):
    base_ms = int(BASE.timestamp() * 1000)
    rows, direct = [], []
    for seq, e in enumerate(events):
        body = {"type": "event", "mid": e["mid"]}
        for key in ("uid", "evid", "itemid"):
            if e[key] is not None:
                body[key] = e[key]
        t = at(e["offset"] / 1000)
        rows.append((seq, json.dumps(body), t, t))
        direct.append({**e, "seq": seq, "ts": base_ms + e["offset"]})
    panes = al.event_panes(lg.event_logs(logs_df(spark, rows)), 5_000)
    got = sorted(tuple(r) for r in al.window_activity(panes, 30_000, 5_000).collect())
    assert got == _direct_window_activity(direct, 30_000, 5_000)


def test_pages_cover_all_matches_in_order(spark, medium_folder):
    from shopstream.plans import sales

    matches = sales.sale_search_page(spark, medium_folder, keyword="", size=100).select("total").collect()
    total = matches[0]["total"] if matches else 0
    seen, offset = [], 0
    while offset < total:
        page = sales.sale_search_page(spark, medium_folder, keyword="", offset=offset, size=50).collect()
        assert page and all(r.total == total for r in page)
        seen += [r.order_detail_id for r in page]
        offset += 50
    assert len(seen) == total == len(set(seen)) and seen == sorted(seen)
    assert sales.sale_search_page(spark, medium_folder, keyword="", offset=total, size=10).count() == 0
    with pytest.raises(ValueError):
        sales.sale_search_page(spark, medium_folder, size=30)
