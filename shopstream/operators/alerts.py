"""Coupon-farming alerts over sliding event-time windows.

The rule: within one window a device claims coupons with at least three
accounts and never clicks an item; at most one alert per device and minute,
the window ending last in that minute wins.

Windows are ``[start, start + size)`` with ``start`` every ``slide`` since the
epoch, so with ``size`` a multiple of ``slide`` each window is a run of
``size / slide`` consecutive *panes* (slide-long buckets).  Events are first
aggregated per device and pane, then each pane is sent to at most two blocks
of window ends and every (device, block) group is solved on its own (see
:func:`alert_windows`), instead of copying each pane into every window that
contains it; event lists are gathered only for the windows that alert.  Every shuffle is keyed by (device, pane), (device, block) or
(device, window), so a device holding a large share of all events is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions import alert_id, utc_date

COUPON = "coupon"
CLICK_ITEM = "clickItem"


def _panes_per_window(size_ms: int, slide_ms: int) -> int:
    if size_ms <= 0 or slide_ms <= 0 or size_ms % slide_ms:
        raise ValueError("window size must be a positive multiple of the slide")
    return size_ms // slide_ms


def event_panes(events: DataFrame, slide_ms: int) -> DataFrame:
    """Per device and pane: coupon accounts and items, click flag and event count.

    ``events`` are usable event logs (copies of one ``seq`` allowed: sets and
    distinct counts absorb them).  Output: ``mid, pane, uids, items, clicked,
    n_events``.  Every value is bounded by the account and item domains, not by
    how many events a busy device sends.
    """
    is_coupon = F.col("evid") == F.lit(COUPON)
    pane = F.floor(F.col("ts") / F.lit(slide_ms))
    return events.groupBy("mid", pane.alias("pane")).agg(
        F.collect_set(F.when(is_coupon, F.col("uid"))).alias("uids"),
        F.collect_set(F.when(is_coupon, F.col("itemid"))).alias("items"),
        F.coalesce(F.bool_or(F.col("evid") == F.lit(CLICK_ITEM)), F.lit(False)).alias("clicked"),
        F.count_distinct("seq").alias("n_events"),
    )


def _to_blocks(panes: DataFrame, k: int, blocks: int, *carried) -> DataFrame:
    """Group panes by device and block of window ends: ``mid, block, ps`` where ``ps``
    holds each pane's position in the block (``rel``, from ``-k``) and ``carried`` values.

    A pane belongs to the windows ending ``1`` to ``k`` panes after it, which
    fall in at most two blocks since a block is at least ``k`` panes long.
    """
    first_block = F.floor((F.col("pane") + 1) / F.lit(blocks))
    last_block = F.floor((F.col("pane") + k) / F.lit(blocks))
    sent = panes.select("mid", "pane", *carried,
                        F.explode(F.array_distinct(F.array(first_block, last_block))).alias("block"))
    rel = (F.col("pane") - F.col("block") * F.lit(blocks)).cast("int").alias("rel")
    return sent.groupBy("mid", "block").agg(F.collect_list(F.struct(rel, *carried)).alias("ps"))


def window_activity(panes: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """Per device and window holding an event: ``mid, window_start, coupon_accounts,
    coupon_items, events, clicked``.

    Windows are evaluated inside (device, block) groups of at most ``B + k``
    panes (see :func:`_to_blocks`), so each pane is shuffled to two groups
    rather than copied into each of its ``k`` windows.
    """
    k, _, blocks = _block_panes(size_ms, slide_ms)
    groups = _to_blocks(panes, k, blocks, "uids", "items", "clicked", "n_events")
    in_window = f"filter(ps, p -> p.rel >= j - {k} AND p.rel <= j - 1)"
    windows = groups.select("mid", "block", F.explode(F.expr(
        f"filter(transform(sequence(0, {blocks - 1}), j -> named_struct("
        f"'j', j, "
        f"'accounts', size(array_distinct(flatten(transform({in_window}, p -> p.uids)))), "
        f"'items', size(array_distinct(flatten(transform({in_window}, p -> p.items)))), "
        f"'events', aggregate({in_window}, CAST(0 AS BIGINT), (acc, p) -> acc + p.n_events), "
        f"'clicked', exists({in_window}, p -> p.clicked))), w -> w.events > 0)")).alias("w"))
    start = (F.col("block") * F.lit(blocks) + F.col("w.j") - F.lit(k)) * F.lit(slide_ms)
    return windows.select("mid", start.cast("bigint").alias("window_start"),
                          F.col("w.accounts").cast("bigint").alias("coupon_accounts"),
                          F.col("w.items").cast("bigint").alias("coupon_items"),
                          F.col("w.events").alias("events"), F.col("w.clicked").alias("clicked"))


def _block_panes(size_ms: int, slide_ms: int) -> tuple[int, int, int]:
    """Panes per window ``k``, per minute ``pm`` and per block ``B``.

    Blocks group windows by the index of their end pane.  ``B`` is the
    smallest whole number of minutes holding at least one window, so a
    window's panes lie in its own block or the one before, and all windows
    ending in one minute share a block.
    """
    k = _panes_per_window(size_ms, slide_ms)
    if 60_000 % slide_ms:
        raise ValueError("the slide must divide a minute")
    pm = 60_000 // slide_ms
    return k, pm, -(-k // pm) * pm


def alert_windows(events: DataFrame, size_ms: int = 300_000, slide_ms: int = 5_000,
                  min_accounts: int = 3) -> DataFrame:
    """The windows that raise an alert, one per device and minute of window end: ``mid, ts``
    (the window end in epoch ms).

    Each pane is sent to the (at most two) blocks holding the ends of the
    windows that contain it, carrying only its ``min_accounts`` smallest
    accounts (exact for "at least ``min_accounts``") and its click flag, so a
    (device, block) group holds at most ``B + k`` small pane records however
    busy the device is.  Inside a group a window's content only changes where
    a pane enters or leaves, so the rule is evaluated once per change point
    and holds for the run of window ends up to the next one; per minute of
    window end, the last alerting end is read off those runs.
    """
    k, pm, blocks = _block_panes(size_ms, slide_ms)
    panes = event_panes(events, slide_ms).where((F.size("uids") > 0) | F.col("clicked")).select(
        "mid", "pane", F.slice(F.array_sort("uids"), 1, min_accounts).alias("uids"), "clicked")
    groups = _to_blocks(panes, k, blocks, "uids", "clicked")

    # Panes of the window ending at relative end index ``j``: rel in [j - k, j - 1].
    in_window = f"filter(ps, p -> p.rel >= j - {k} AND p.rel <= j - 1)"
    rule = (f"size(array_distinct(flatten(transform({in_window}, p -> p.uids)))) >= {int(min_accounts)} "
            f"AND NOT exists({in_window}, p -> p.clicked)")
    cuts = (f"array_sort(array_distinct(filter(concat(array(0), transform(ps, p -> p.rel + 1), "
            f"transform(ps, p -> p.rel + {k + 1})), j -> j >= 0 AND j < {blocks})))")
    solved = groups.select("mid", "block", "ps", F.expr(cuts).alias("cuts"))
    runs = solved.select("mid", "block", F.expr(
        f"filter(transform(cuts, (j, i) -> named_struct('j1', j, "
        f"'j2', coalesce(try_element_at(cuts, i + 2) - 1, {blocks - 1}), 'alert', {rule})), r -> r.alert)"
    ).alias("runs"))
    last_end = (f"aggregate(runs, CAST(NULL AS INT), (acc, r) -> greatest(acc, "
                f"IF(least(r.j2, q * {pm} + {pm - 1}) >= greatest(r.j1, q * {pm}), "
                f"least(r.j2, q * {pm} + {pm - 1}), NULL)))")
    chosen = runs.where(F.size("runs") > 0).select("mid", "block", F.explode(F.expr(
        f"filter(transform(sequence(0, {blocks // pm - 1}), q -> {last_end}), j -> j IS NOT NULL)"
    )).alias("j"))
    return chosen.select("mid", ((F.col("block") * F.lit(blocks) + F.col("j")) * F.lit(slide_ms))
                         .cast("bigint").alias("ts"))


def alert_documents(events: DataFrame, windows: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """Build the documents of alerting ``windows`` (``mid, ts``) from their events:
    ``id, mid, uids, item_ids, events, ts`` with sorted sets and time-ordered actions.

    Each window is matched to its panes by an equi-join on (device, pane), so
    only events of alerting windows are gathered; the action list is the
    document itself.
    """
    k = _panes_per_window(size_ms, slide_ms)
    wanted = windows.select("mid", "ts", F.explode(F.sequence(
        F.floor(F.col("ts") / F.lit(slide_ms)) - k, F.floor(F.col("ts") / F.lit(slide_ms)) - 1)).alias("pane"))
    is_coupon = F.col("evid") == F.lit(COUPON)
    located = events.select("mid", "uid", "evid", "itemid", "received_ts", "seq",
                            F.floor(F.col("ts") / F.lit(slide_ms)).alias("pane"))
    joined = wanted.join(located, ["mid", "pane"])
    docs = joined.groupBy("mid", "ts").agg(
        F.sort_array(F.collect_set(F.when(is_coupon, F.col("uid")))).alias("uids"),
        F.sort_array(F.collect_set(F.when(is_coupon, F.col("itemid")))).alias("item_ids"),
        F.sort_array(F.collect_set(F.when(F.col("evid").isNotNull(),
                                          F.struct("received_ts", "seq", "evid")))).alias("evs"),
    )
    return docs.select(alert_id("mid", "ts").alias("id"), "mid", "uids", "item_ids",
                       F.transform("evs", lambda e: e["evid"]).alias("events"), "ts")


def coupon_alerts(events: DataFrame, size_ms: int = 300_000, slide_ms: int = 5_000,
                  min_accounts: int = 3) -> DataFrame:
    """Alert documents for usable event logs: ``id, mid, uids, item_ids, events, ts``."""
    return alert_documents(events, alert_windows(events, size_ms, slide_ms, min_accounts), size_ms, slide_ms)


def daily_alert_summary(alerts: DataFrame) -> DataFrame:
    """Per UTC date of alert time: ``alert_date, alerts, devices, accounts``."""
    dated = alerts.select(utc_date(F.timestamp_millis("ts")).alias("alert_date"), "id", "mid", F.explode_outer("uids").alias("uid"))
    return dated.groupBy("alert_date").agg(F.count_distinct("id").alias("alerts"), F.count_distinct("mid").alias("devices"),
                                           F.count_distinct("uid").alias("accounts"))


def account_alerts(alerts: DataFrame) -> DataFrame:
    """Per coupon account, the devices and minutes of the alerts it appears in:
    ``uid, devices, mids, alerts, alert_minutes``.  More than one device means a shared account."""
    seen = alerts.select(F.explode("uids").alias("uid"), "mid", F.floor(F.col("ts") / F.lit(60000)).alias("minute"))
    grouped = seen.groupBy("uid").agg(F.sort_array(F.collect_set("mid")).alias("mids"), F.count(F.lit(1)).alias("alerts"),
                                      F.sort_array(F.collect_set("minute")).alias("alert_minutes"))
    return grouped.select("uid", F.size("mids").cast("bigint").alias("devices"), "mids", "alerts", "alert_minutes")
