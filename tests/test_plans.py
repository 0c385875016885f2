"""Physical plans: no Python in the hot path, no cartesian products, pruned and pushed-down scans."""

from __future__ import annotations

import contextlib
import importlib
import io

import pytest

PLAN_MODULES = ["activity", "alerts", "capture", "collect", "dashboard", "orders", "sales"]
QUERIES = {
    "activity": ["daily_active_devices", "dedup_counts", "new_devices_by_date", "cumulative_dau_by_hour",
                 "approx_hourly_active_devices", "parse_event_logs"],
    "alerts": ["coupon_abuse_alerts", "device_window_activity", "alerts_daily_summary"],
    "capture": ["capture_db_changes"],
    "collect": ["collect_app_logs"],
    "dashboard": ["realtime_totals", "realtime_hourly_gmv", "daily_totals_all_days"],
    "orders": ["first_order_flags", "sales_by_province", "user_latest_versions"],
    "sales": ["sale_details", "sale_search_page", "sale_gender_shares", "order_detail_matches", "user_sku_daily"],
}
CASES = [(m, q) for m, qs in QUERIES.items() for q in qs]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", CASES)
def test_no_python_and_no_cartesian(spark, small_folder, module, name):
    df = getattr(importlib.import_module(f"shopstream.plans.{module}"), name)(spark, small_folder)
    plan = plan_text(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plan has {node}"


def test_day_bounds_reach_the_scan(spark, small_folder):
    from shopstream.plans import dashboard

    plan = plan_text(dashboard.realtime_hourly_dau(spark, small_folder, "2025-11-11"))
    pushed = [ln for ln in plan.splitlines() if "PushedFilters" in ln and "received_ts" in ln]
    assert pushed, "date bounds should be pushed into the Parquet scan"


def test_scans_read_only_needed_columns(spark, small_folder):
    from shopstream.plans import activity

    plan = plan_text(activity.daily_active_devices(spark, small_folder))
    schemas = [ln for ln in plan.splitlines() if "ReadSchema" in ln]
    assert schemas and all("arrival_ts" not in ln for ln in schemas)


def test_body_parsed_once(spark, small_folder):
    from shopstream.plans import activity

    plan = plan_text(activity.parse_startup_logs(spark, small_folder))
    physical = plan.split("== Physical Plan ==")[-1]
    assert physical.count("from_json(") == 1 and "parseJson(" not in physical


# Two reads: two tables, or for alerts the logs once to decide the windows (bounded per
# device) and once to gather the event lists of the few windows that alert.
TWO_TABLES = {"realtime_totals", "daily_totals_all_days", "sales_by_province", "sales_by_province_daily",
              "coupon_abuse_alerts", "alerts_daily_summary"}
SINGLE_SCAN = {
    "activity": ["new_devices_by_date", "dau_day_over_day", "launch_day_over_day", "dedup_counts"],
    "alerts": ["coupon_abuse_alerts", "alerts_daily_summary"],
    "dashboard": ["realtime_totals", "daily_totals_all_days"],
    "orders": ["first_order_flags", "new_buyer_orders_daily", "gmv_day_over_day", "sales_by_province",
               "change_parse_rejects"],
    "sales": ["sale_details", "sale_details_same_batch", "order_detail_matches", "sale_gender_shares",
              "user_sku_daily"],
}


@pytest.mark.parametrize("module,name", [(m, q) for m, qs in SINGLE_SCAN.items() for q in qs])
def test_each_table_is_read_once(spark, small_folder, module, name):
    df = getattr(importlib.import_module(f"shopstream.plans.{module}"), name)(spark, small_folder)
    df.collect()
    executed = plan_text(df).split("== Initial Plan ==")[0]
    scans = executed.split("\n\n")[0].count("Scan parquet")
    assert scans <= (2 if name in TWO_TABLES else 1), f"{name} reads its input {scans} times"


@pytest.mark.parametrize("module,name", [
    ("orders", "hourly_gmv_all_days"), ("orders", "new_buyer_orders_daily"), ("orders", "sales_by_province"),
    ("dashboard", "realtime_totals"), ("sales", "order_detail_matches"), ("sales", "sale_details")])
def test_long_order_texts_are_not_shuffled(spark, small_folder, module, name):
    df = getattr(importlib.import_module(f"shopstream.plans.{module}"), name)(spark, small_folder)
    exchanges = plan_text(df).split("Exchange\n")[1:]
    assert exchanges
    for text in exchanges:
        shuffled = text.split("\n\n")[0]
        assert "delivery_address" not in shuffled and "order_comment" not in shuffled


def test_shares_join_orders_to_lines_once(spark, small_folder):
    from shopstream.plans import sales

    df = sales.sale_gender_shares(spark, small_folder)
    physical = plan_text(df).split("\n\n")[0]
    assert physical.count("Join") == 2  # lines to orders, then to buyers
