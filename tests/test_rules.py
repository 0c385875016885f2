"""Hand-written cases for the rules the jobs follow."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstream.functions import mask_phone, report_dates
from shopstream.operators import activity as act
from shopstream.operators import alerts as al
from shopstream.operators import changes as ch
from shopstream.operators import logs as lg
from shopstream.operators import orders as od
from shopstream.operators import sales as sl
from shopstream.plans import dashboard
from tests.rows import at, changes_df, detail, entry, image, log, logs_df, order


def test_mask_phone(spark):
    df = spark.createDataFrame([("13000000042",), ("12",), (None,)], "tel string")
    got = [r[0] for r in df.select(mask_phone("tel")).collect()]
    assert got == ["1300*******", "12*******", None]


def test_log_validation_and_fields(spark):
    # Bodies made up for the test; the last two are deliberately not JSON objects.
    rows = [
        log(1, 0, type="startup", mid="m1", uid="", area=" Beijing"),
        log(2, 1, mid="m1", evid="coupon", itemid=25, pgid=3),  # no type: an event
        log(3, 2, type="startup", mid=5),  # mid is not a string
        log(4, 3, type="startup", mid=""),
        log(5, 4, type="startup", uid="9"),
        (6, '{"type":"startup","mid":"m9"', at(5), at(5)),  # cut off
        (7, '"just text"', at(6), at(6)),
    ]
    df = logs_df(spark, rows)
    usable = {r.seq: r for r in lg.usable_logs(df).collect()}
    assert sorted(usable) == [1, 2]
    assert usable[1].uid is None and usable[1].area == " Beijing" and usable[1].is_startup
    assert not usable[2].is_startup and usable[2].itemid == "25" and usable[2].log_type is None
    reasons = {r.seq: r.reason for r in lg.log_rejects(df).collect()}
    assert reasons == {3: "no_mid", 4: "no_mid", 5: "no_mid", 6: "not_json", 7: "not_json"}


def test_daily_dedup_across_midnight_and_late_rows(spark):
    rows = [
        log(10, -1, type="startup", mid="m1"),          # 23:59:59 the day before
        log(11, 1, type="startup", mid="m1"),           # 00:00:01
        log(13, 10 * 3600, type="startup", mid="m2"),   # 10:00, delivered first
        log(12, 9 * 3600, type="startup", mid="m2"),    # 09:00, delivered later
        log(12, 9 * 3600, type="startup", mid="m2"),    # repeated delivery
    ]
    dau = act.first_launch(lg.startup_logs(logs_df(spark, rows))).collect()
    got = sorted((r.log_date.isoformat(), r.mid, r.log_hour) for r in dau)
    assert got == [("2025-11-10", "m1", "23"), ("2025-11-11", "m1", "00"), ("2025-11-11", "m2", "09")]
    counts = {r.log_date.isoformat(): (r.launches, r.kept, r.dropped)
              for r in act.dedup_counts(lg.startup_logs(logs_df(spark, rows))).collect()}
    assert counts == {"2025-11-10": (1, 1, 0), "2025-11-11": (3, 2, 1)}


def test_change_routing(spark):
    rows = [
        entry(1, "order_info", "UPDATE", [order("1", "u1", "2025-11-11 08:00:00")]),
        entry(2, "user_info", "UPDATE", [image(id="u1", login_name="a")]),
        entry(3, "order_info", "DELETE", [[]]),
        entry(4, "order_detail", "INSERT", [detail("d1", "1"), detail("d2", "1")]),
        entry(5, "order_info", "INSERT", [order("1", "u1", "2025-11-11 08:00:00")], database="ops_db"),
        (6, "TRANSACTIONEND", "", "", None, [], at(0), at(0)),
    ]
    df = changes_df(spark, rows)
    plain = sorted((r.seq, r.row_index, r.topic) for r in ch.capture_changes(df).collect())
    assert plain == [(2, 0, "user"), (4, 0, "order_detail"), (4, 1, "order_detail")]
    literal = sorted((r.seq, r.topic) for r in ch.capture_changes(df, any_update_to_user=True).collect())
    assert literal == [(1, "user"), (2, "user"), (4, "order_detail"), (4, "order_detail")]


def test_bad_amount_is_rejected_and_batch_continues(spark):
    # Orders made up for the test, with a deliberately bad amount and time.
    rows = [entry(1, "order_info", "INSERT", [order("1", "u1", "2025-11-11 08:00:00", amount="abc"),
                                             order("2", "u1", "2025-11-11 08:00:00"),
                                             order("3", "u1", "2025-11-11 8:00")])]
    df = changes_df(spark, rows)
    assert [r.id for r in ch.parse_orders(df).collect()] == ["2"]
    rejects = sorted((r.row_index, r.column, r.raw_value) for r in ch.change_rejects(df).collect())
    assert rejects == [(0, "total_amount", "abc"), (2, "create_time", "2025-11-11 8:00")]


def test_first_order_ties_compare_ids_as_text(spark):
    rows = [entry(1, "order_info", "INSERT", [order("9", "u1", "2025-11-11 08:00:00"),
                                             order("10", "u1", "2025-11-11 08:00:00"),
                                             order("11", "u1", "2025-11-11 08:00:01"),
                                             order("12", None, "2025-11-11 07:00:00", tel=None)]),
            entry(2, "order_info", "INSERT", [order("11", "u1", "2025-11-11 08:00:01", amount="20.00")])]
    flagged = {r.id: r for r in od.order_table(ch.orders(changes_df(spark, rows))).collect()}
    assert {k: v.order_flag for k, v in flagged.items()} == {"9": 0, "10": 1, "11": 0, "12": 0}
    assert str(flagged["11"].total_amount) == "20.00"  # the later version of an id wins
    assert flagged["12"].consignee_tel is None and flagged["10"].consignee_tel == "1300*******"
    assert flagged["10"].create_hour == "08" and flagged["10"].create_date == dt.date(2025, 11, 11)


def _alerts(spark, rows, size_ms):
    return al.coupon_alerts(lg.event_logs(logs_df(spark, rows)), size_ms=size_ms, slide_ms=5000).collect()


def _coupon(seq, seconds, uid, mid="m1", item=1):
    return log(seq, seconds, type="event", mid=mid, uid=uid, evid="coupon", itemid=item)


def test_alert_needs_three_accounts_within_the_window(spark):
    rows = [_coupon(1, 0, "a"), _coupon(2, 60, "b"), _coupon(3, 120, "c", item=2)]
    five_min = _alerts(spark, rows, 300_000)
    assert five_min and all(r.uids == ["a", "b", "c"] for r in five_min)
    assert all(r.events == ["coupon", "coupon", "coupon"] and r.item_ids == ["1", "2"] for r in five_min)
    assert len({r.id for r in five_min}) == len(five_min)
    assert _alerts(spark, rows, 30_000) == []


def test_alert_vetoes(spark):
    one_account = [_coupon(1, 0, "a"), _coupon(2, 1, "a"), _coupon(3, 2, "a")]
    assert _alerts(spark, one_account, 5000) == []
    null_uid = [_coupon(1, 0, "a"), _coupon(2, 1, "b"), _coupon(3, 2, None)]
    assert _alerts(spark, null_uid, 5000) == []
    clicked = [_coupon(1, 0, "a"), _coupon(2, 1, "b"), _coupon(3, 2, "c"),
               log(4, 3, type="event", mid="m1", uid="a", evid="clickItem", itemid=1)]
    assert _alerts(spark, clicked, 5000) == []


def test_alert_keeps_last_window_of_the_minute(spark):
    start = 600.0  # a minute boundary
    rows = [_coupon(1, start + 1, "a"), _coupon(2, start + 2, "b"), _coupon(3, start + 3, "c")]
    got = _alerts(spark, rows, 30_000)
    assert len(got) == 1
    base_ms = int(at(start).timestamp() * 1000)
    assert got[0].ts == base_ms + 30_000  # windows ending at +5 … +30 s: +30 s is in the next minute alone
    assert got[0].id == f"m1_{(base_ms + 30_000) // 60000}"


def _sale_inputs(spark, detail_offsets):
    rows = [entry(1, "order_info", "INSERT", [order("1", "u1", "2025-11-11 08:00:00")], seconds=1000)]
    for i, off in enumerate(detail_offsets):
        rows.append(entry(10 + i, "order_detail", "INSERT", [detail(f"d{i}", "1")], seconds=1000 + off))
    rows.append(entry(50, "user_info", "INSERT", [image(id="u1", birthday="1994-01-20", gender="F", user_level="2")]))
    return changes_df(spark, rows)


def test_interval_join_is_inclusive(spark):
    df = _sale_inputs(spark, [-300, 300, 301])
    lines = sl.pair_lines(ch.orders(df), ch.order_details(df), 300).collect()
    assert sorted(r.order_detail_id for r in lines) == ["d0", "d1"]


def test_age_in_365_day_years(spark):
    df = spark.createDataFrame([(dt.date(1994, 1, 20), dt.date(2024, 1, 15))], "b date, d date")
    from shopstream.functions import age_years
    assert df.select(age_years("b", "d")).collect()[0][0] == 30


def test_enrichment_without_user_gives_nulls(spark):
    df = _sale_inputs(spark, [0])
    lines = sl.pair_lines(ch.orders(df), ch.order_details(df), 300)
    empty_users = ch.latest_users(ch.parse_user_versions(df)).where(F.lit(False))
    got = sl.enrich_users(lines, empty_users).collect()
    assert len(got) == 1 and got[0].user_age is None and got[0].user_gender is None


def test_report_dates():
    assert report_dates("2024-03-01") == (dt.date(2024, 3, 1), dt.date(2024, 2, 29))
    for bad in ("2024-3-1", "20240301", "2024-02-30", None):
        with pytest.raises(ValueError):
            report_dates(bad)


def test_unknown_metric_is_rejected(spark, small_folder):
    with pytest.raises(ValueError):
        dashboard.hourly_vs_yesterday_json(spark, small_folder, "clicks", "2025-11-11")


def test_day_without_data(spark, small_folder):
    totals = {r.id: r.value for r in dashboard.realtime_totals(spark, small_folder, "2030-01-01").collect()}
    assert totals == {"dau": 0, "new_mid": 0, "order_amount": None}
    hourly = dashboard.realtime_hourly_dau(spark, small_folder, "2030-01-01").collect()
    assert len(hourly) == 24 and all(r.today == 0 and r.yesterday == 0 for r in hourly)


def test_json_answers(spark, small_folder):
    import json
    totals = json.loads(dashboard.realtime_totals_json(spark, small_folder, "2025-11-11").collect()[0][0])
    assert [t["id"] for t in totals] == ["dau", "new_mid", "order_amount"]
    curve = json.loads(dashboard.hourly_vs_yesterday_json(spark, small_folder, "dau", "2025-11-11").collect()[0][0])
    assert sorted(curve) == ["today", "yesterday"] and len(curve["today"]) == 24


def test_seen_keys_and_new_buyers(spark):
    startups = spark.createDataFrame(
        [(dt.date(2025, 11, 11), "m1"), (dt.date(2025, 11, 11), "m2"), (dt.date(2025, 11, 12), "m1")],
        "log_date date, mid string")
    seen = spark.createDataFrame([(dt.date(2025, 11, 11), "m1")], "log_date date, mid string")
    kept = sorted((r.log_date.isoformat(), r.mid) for r in act.drop_seen_devices(startups, seen).collect())
    assert kept == [("2025-11-11", "m2"), ("2025-11-12", "m1")]
    added = sorted((r.log_date.isoformat(), r.mid) for r in
                   act.remember_keys(seen, startups, ["log_date", "mid"]).collect())
    assert added == kept
    orders_df = spark.createDataFrame([("1", "u1"), ("2", "u2"), ("3", None)], "id string, user_id string")
    buyers = spark.createDataFrame([("u1",)], "user_id string")
    marks = {r.id: r.new_buyer for r in od.mark_new_buyers(orders_df, buyers).collect()}
    assert marks == {"1": False, "2": True, "3": False}


def test_matching_keeps_lines_without_order_id(spark):
    rows = [entry(1, "order_info", "INSERT", [order("1", "u1", "2025-11-11 08:00:00"),
                                             order("2", "u1", "2025-11-11 08:00:00")]),
            entry(2, "order_detail", "INSERT", [detail("d1", "1"), detail("d2", "9"),
                                               image(id="d3", order_id=None, sku_id="7", sku_name="x",
                                                     order_price="1.00", sku_num="1")])]
    df = changes_df(spark, rows)
    got = sorted(((r.order_id or ""), r.order_detail_id or "", r.match_state)
                 for r in sl.match_orders(ch.orders(df), ch.order_details(df)).collect())
    assert got == [("", "d3", "detail_only"), ("1", "d1", "matched"), ("2", "", "order_only"),
                   ("9", "d2", "detail_only")]


def test_coupon_abuse_rule(spark):
    from shopstream.functions import is_coupon_abuse

    df = spark.createDataFrame([(["a", "b", "c"], False), (["a", "b", "c"], True), (["a", "b"], False),
                                (["a", "b", "c"], None)], "uids array<string>, clicked boolean")
    assert [r[0] for r in df.select(is_coupon_abuse("uids", "clicked")).collect()] == [True, False, False, True]


def test_new_devices_fill_gaps_and_read_the_day_before(spark):
    def day(d):
        return dt.date(2025, 11, d)

    # (date, device): m1 first on the 1st, m2 on the 4th, m3 on the 5th; the 9th has only old devices.
    pairs = [(day(1), "m1"), (day(4), "m2"), (day(4), "m1"), (day(5), "m3"), (day(9), "m2"), (day(9), "m1")]
    days = spark.createDataFrame(pairs, "log_date date, mid string")
    got = {r.log_date.day: (r.new_devices, r.prev_new_devices, r.change_pct)
           for r in act.new_devices_by_date(days).collect()}
    assert sorted(got) == list(range(1, 10))
    assert got[1] == (1, None, None)
    assert got[2] == (0, 1, -100.0)
    assert got[3] == (0, 0, None)
    assert got[4] == (1, 0, None)
    assert got[5] == (1, 1, 0.0)
    assert got[6] == (0, 1, -100.0)
    assert got[9] == (0, 0, None)


def test_day_over_day_needs_the_calendar_day_before(spark):
    daily = spark.createDataFrame([(dt.date(2025, 11, 1), 4), (dt.date(2025, 11, 2), 6), (dt.date(2025, 11, 4), 3)],
                                  "log_date date, dau long")
    got = {r.log_date.day: (r.prev_dau, r.change_pct)
           for r in act.with_previous_day(daily, "log_date", "dau", "prev_dau").collect()}
    assert got == {1: (None, None), 2: (4, 50.0), 4: (None, None)}


def test_malformed_bodies_are_rejected(spark):
    from shopstream.operators import logs as lg

    # Deliberately malformed bodies, made up for the test.
    bodies = ['{"mid":"b"}]', '{"mid":"c"}] junk', '{"mid":"f"}]{"x":1}', '{"mid":"a"},{"type":"x"}', '{"mid":"a"} junk', '{"mid":"a"}{"mid":"b"}', "{'mid':'a'}", '{"mid":"a","ts":NaN}', '{"mid":"a"},{"mid":"b"}', '{"mid":"a"}']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "seq long, value string").selectExpr("*", "timestamp'2025-11-01' received_ts")
    assert [r.seq for r in lg.usable_logs(rows).collect()] == [9]
    assert {r.seq: r.reason for r in lg.log_rejects(rows).collect()} == {i: "not_json" for i in range(9)}
    assert [r.seq for r in lg.stamp_logs(rows).collect()] == [9]


def test_amounts_with_a_line_break_are_no_numbers(spark):
    from shopstream.functions.text import is_integer_text, is_plain_decimal

    rows = spark.createDataFrame([("59.80\n",), ("5\n",), ("5",)], "t string").select(is_plain_decimal("t"), is_integer_text("t"))
    assert [tuple(r) for r in rows.collect()] == [(False, False), (False, False), (True, True)]


def test_totals_without_orders_keep_their_value_key(spark):
    from shopstream.functions.json import totals_json

    totals = spark.createDataFrame([(1, "gmv", "Amount", None)], "pos int, id string, name string, value double")
    assert totals_json(totals).first().json == '[{"id":"gmv","name":"Amount","value":null}]'


def test_a_cluster_needs_a_shared_checkpoint_folder():
    from types import SimpleNamespace

    from shopstream.session import checkpoint_dir

    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(session)
