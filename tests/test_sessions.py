"""Hand-computed cases of usage sessions and of the sale page's answer."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopstream.operators import logs as lg
from shopstream.operators import sales as sl
from shopstream.operators.sessions import app_sessions
from tests.rows import log, logs_df

HALF_HOUR = 1800


def sessions(spark, rows):
    found = app_sessions(lg.usable_logs(logs_df(spark, rows)))
    return sorted(tuple(r) for r in found.select("first_seq", "mid", "launched", "uid", "duration_ms", "events", "pages", "item_clicks").collect())


def test_sessions_cross_hours_and_end_after_a_pause(spark):
    # Made up for the test: pauses of exactly 30 minutes go on, one millisecond more does not.
    rows = [log(i, i * HALF_HOUR, mid="a", evid="clickItem", pgid=i % 3) for i in range(1, 8)]
    rows.append(log(8, 7 * HALF_HOUR + 1800.001, mid="a", uid="u", evid="addCart"))
    rows.append(rows[2])
    assert sessions(spark, rows[::-1]) == [(1, "a", False, None, 6 * HALF_HOUR * 1000, 7, 3, 7), (8, "a", False, "u", 0, 1, 0, 0)]


def test_every_startup_opens_a_session(spark):
    rows = [log(1, 10, mid="a", type="startup"), log(2, 10, mid="a", type="startup", uid="u"), log(3, 20, mid="a", uid="v", pgid=1),
            log(4, 3590, mid="a", type="startup"), log(5, 3610, mid="a", pgid=2), log(6, 3610, mid="b", pgid=2)]
    assert sessions(spark, rows) == [(1, "a", True, None, 0, 0, 0, 0), (2, "a", True, "u", 10_000, 1, 1, 0),
                                     (4, "a", True, None, 20_000, 1, 1, 0), (6, "b", False, None, 0, 1, 1, 0)]


def sale(spark, rows):
    kinds = ("string", "string", "string", "timestamp", "string", "string", "string", "int", "string", "decimal(18,2)", "string", "date")
    return spark.createDataFrame(rows, ", ".join(f"{c} {k}" for c, k in zip(sl.SALE_COLUMNS, kinds)))


def line(id, gender, age):
    day = dt.date(2025, 11, 11)
    return (id, "o", "10", dt.datetime(2025, 11, 11), "u", "s", gender, age, "1", Decimal("2.50"), "Blue mug", day)


def test_sale_page_counts_all_pages(spark):
    lines = sale(spark, [line(f"{i:02}", "F" if i % 2 else None, i * 3) for i in range(15)])
    row = sl.sale_page(lines, offset=10, size=10).collect()[0]
    assert row.total == 15
    assert [tuple(o) for o in row.age_options] == [("20-29", 3), ("<20", 7), (">=30", 5)]
    assert [tuple(o) for o in row.gender_options] == [("F", 7), ("unknown", 8)]
    assert [d.order_detail_id for d in row.detail] == ["10", "11", "12", "13", "14"]


def test_sale_page_without_matches(spark):
    row, = sl.sale_page(sale(spark, [])).collect()
    assert tuple(row) == (0, [], [], [])
