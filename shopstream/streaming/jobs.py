"""The streaming jobs.

Each stateful job runs ``foreachBatch`` over the same DataFrame operators as
the batch queries and appends the micro-batch to tables of row versions (see
``sources.versions``).  Readers keep one version per key by a total order (time,
then position) and then apply the operators that need more than one key, such as
first-order flags or the join of orders and their lines.  So the result does not
depend on arrival order or batching, late rows revise earlier answers, and a
restart from the checkpoint, which repeats a batch, neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions import utc_date
from shopstream.operators import activity as act
from shopstream.operators import alerts as al
from shopstream.operators import changes as ch
from shopstream.operators import deadlines as dl
from shopstream.operators import logs as lg
from shopstream.operators import order_history as oh
from shopstream.operators import orders as od
from shopstream.operators import sales as sl
from shopstream.operators import suspects
from shopstream.sources import sinks
from shopstream.sources.versions import VersionTable, document_table, save_documents

MICRO_BATCH = "5 seconds"


def start(df: DataFrame, handler, checkpoint: str, name: str, trigger: str | None = MICRO_BATCH,
          available_now: bool = False) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` per micro-batch with a checkpoint.

    ``available_now`` processes everything present and stops (replays, tests);
    otherwise a batch starts every ``trigger``.
    """
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


# ---------------------------------------------------------------- app logs

def save_log_rejects(rejects: DataFrame, rejects_path: str, batch_id: int) -> None:
    """Quarantine unusable bodies, once per ``seq``."""
    log_reject_table(rejects_path).append(rejects.withColumn("reject_date", utc_date("received_ts")), batch_id)


def log_reject_table(path: str) -> VersionTable:
    return VersionTable(path, ("seq",), ("seq",), "reject_date")


def read_log_rejects(spark, path: str) -> DataFrame:
    """The quarantined bodies with the reason."""
    return log_reject_table(path).read(spark, "seq bigint, value string, received_ts timestamp, reason string, reject_date date").drop("reject_date")


def daily_active_table(path: str) -> VersionTable:
    """Launches by date and device, of which the earliest counts."""
    return VersionTable(path, ("log_date", "mid"), ("received_ts", "seq"), "log_date", earliest=True)


def first_seen_table(path: str) -> VersionTable:
    return VersionTable(path, ("mid",), ("first_ts", "first_seq"), "first_date", earliest=True)


DAU_SCHEMA = ("mid string, uid string, appid string, area string, os string, ch string, vs string, log_type string, "
              "log_date date, log_hour string, ts bigint, received_ts timestamp, seq bigint")
LAUNCH_SCHEMA = "seq bigint, mid string, log_date date, arrival_ts timestamp, arrival_date date"
FIRST_SEEN_SCHEMA = "mid string, first_date date, first_ts bigint, first_seq bigint"


def launch_table(path: str) -> VersionTable:
    """Launches by ``seq``, so that one delivered again counts once."""
    return VersionTable(path, ("seq",), ("arrival_ts",), "arrival_date")


def daily_active_batch(batch: DataFrame, batch_id: int, table_path: str, rejects_path: str,
                       first_seen_path: str | None = None, launches_path: str | None = None) -> None:
    """Add one batch of app logs to the daily active device table and, if given, to the device
    first-seen table (earliest launch ever per device) and to the launches behind the counts
    of :func:`read_arrival_counts`."""
    startups = lg.startup_logs(batch)
    if launches_path:
        launches = startups.select("seq", "mid", "log_date", "arrival_ts", utc_date("arrival_ts").alias("arrival_date"))
        launch_table(launches_path).append(launches, batch_id)
    daily_active_table(table_path).append(act.first_launch(startups, keep_order=True), batch_id)
    if first_seen_path:
        first_seen_table(first_seen_path).append(act.device_first_seen(startups), batch_id)
    save_log_rejects(lg.log_rejects(batch), rejects_path, batch_id)


def daily_active_stream(logs: DataFrame, table_path: str, rejects_path: str, checkpoint: str,
                        first_seen_path: str | None = None, launches_path: str | None = None, **start_args) -> StreamingQuery:
    """Stream app logs into the daily active device table (one row per date and device)
    and optionally the device first-seen table and the table of launches."""
    return start(logs, lambda b, i: daily_active_batch(b, i, table_path, rejects_path, first_seen_path, launches_path),
                 checkpoint, "daily_active_devices", **start_args)


def read_first_seen(spark, path: str, days: list | None = None) -> DataFrame:
    """Each device's earliest launch, or the devices first seen on ``days`` alone."""
    return first_seen_table(path).read(spark, FIRST_SEEN_SCHEMA, days).select("mid", "first_date", "first_ts", "first_seq")


def read_arrival_counts(spark, launches_path: str) -> DataFrame:
    """What the running stream has received and added, per 5 seconds of arrival."""
    return act.arrival_counts(launch_table(launches_path).versions(spark, LAUNCH_SCHEMA))


def read_daily_active(spark, table_path: str, days: list | None = None) -> DataFrame:
    """The daily active device table with its served columns, of all days or of ``days`` alone."""
    return daily_active_table(table_path).read(spark, DAU_SCHEMA, days).select(*act.DAU_COLUMNS)


def log_collector_batch(batch: DataFrame, batch_id: int, archive_path: str, topics_path: str,
                        rejects_path: str) -> None:
    """Stamp, archive and route one batch of received logs, each ``seq`` once over all batches."""
    stamped = lg.once_per_seq(lg.stamp_logs(batch, keep_received=True))
    stamped = sinks.unpublished(stamped, topics_path, "log_date", batch_id).persist()
    sinks.archive_json_lines(stamped, archive_path, "stamped", "log_date", batch_id)
    sinks.write_topics(stamped.select("topic", "seq", F.col("stamped").alias("value"), "received_ts", "log_date"),
                       topics_path, "log_date", batch_id)
    stamped.unpersist()
    save_log_rejects(lg.stamp_rejects(batch), rejects_path, batch_id)


def log_collector_stream(logs: DataFrame, archive_path: str, topics_path: str, rejects_path: str,
                         checkpoint: str, **start_args) -> StreamingQuery:
    """Stamp each received log, archive it by date and publish it to its topic."""
    return start(logs, lambda b, i: log_collector_batch(b, i, archive_path, topics_path, rejects_path),
                 checkpoint, "collect_app_logs", **start_args)


# ---------------------------------------------------------------- alerts

ALERT_SCHEMA = ("id string, mid string, uids array<string>, item_ids array<string>, events array<string>, "
                "ts bigint, active boolean, alert_date date")


def _minute(ts_ms: Column) -> Column:
    return F.floor(ts_ms / F.lit(60_000))


def _dates(minutes: DataFrame) -> list:
    """The UTC dates of ``minute`` values: those of one micro-batch, a handful."""
    return [r[0] for r in minutes.select(utc_date(F.timestamp_millis(F.col("minute") * 60_000))).distinct().collect()]


def touched_minutes(events: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """``mid, minute``: the minutes of window ends that these events can change."""
    pane = F.floor(F.col("ts") / F.lit(slide_ms))
    ends = [_minute((pane + k) * F.lit(slide_ms)) for k in (1, size_ms // slide_ms)]
    return events.select("mid", F.explode(F.sequence(*ends)).alias("minute")).distinct()


def coupon_alert_batch(batch: DataFrame, batch_id: int, events_path: str, alerts_path: str,
                       rejects_path: str, size_ms: int, slide_ms: int, min_accounts: int) -> None:
    """Store one batch of events and decide the alerts of the device-minutes it touches anew.

    Only events within a window's length of such a minute are read again, so a late event
    costs that much however late it is.  A batch without usable events changes no alert; its
    rejected bodies are still saved.
    """
    save_log_rejects(lg.log_rejects(batch), rejects_path, batch_id)
    spark = batch.sparkSession
    events = lg.event_logs(batch).select("mid", "uid", "evid", "itemid", "received_ts", "seq", "ts",
                                         "log_date").persist()
    touched = touched_minutes(events, size_ms, slide_ms).persist()
    try:
        sinks.write_batch_partitions(events, events_path, ["log_date"], batch_id)
        alert_dates = _dates(touched)
        if not alert_dates:
            return
        needed = touched.select("mid", F.explode(F.sequence(F.col("minute") - F.lit(-(-size_ms // 60_000)), "minute")).alias("minute")).distinct()
        stored = (spark.read.parquet(events_path).where(F.col("log_date").isin(_dates(needed)))
                  .withColumn("minute", _minute(F.col("ts"))).join(needed, ["mid", "minute"], "left_semi")
                  .select("mid", "uid", "evid", "itemid", "received_ts", "seq", "ts"))

        def of_touched(alerts: DataFrame) -> DataFrame:
            return alerts.withColumn("minute", _minute(F.col("ts"))).join(touched, ["mid", "minute"], "left_semi").drop("minute")

        fresh = of_touched(al.coupon_alerts(stored, size_ms, slide_ms, min_accounts)).withColumn("active", F.lit(True))
        # Stored alerts of these minutes that no longer hold are saved again as withdrawn.
        table = document_table(alerts_path, "id", "alert_date")
        earlier = table.newest(table.versions(spark, ALERT_SCHEMA).where(F.col("alert_date").isin(alert_dates) & (F.col("batch_id") < batch_id)))
        withdrawn = of_touched(earlier.where("active")).join(fresh.select("id"), "id", "left_anti").withColumn("active", F.lit(False))
        both = fresh.unionByName(withdrawn.select(*fresh.columns))
        save_documents(both.withColumn("alert_date", utc_date(F.timestamp_millis("ts"))), alerts_path, "id", "alert_date", batch_id)
    finally:
        touched.unpersist()
        events.unpersist()


def coupon_alert_stream(logs: DataFrame, events_path: str, alerts_path: str, rejects_path: str,
                        checkpoint: str, size_ms: int = 300_000, slide_ms: int = 5_000,
                        min_accounts: int = 3, **start_args) -> StreamingQuery:
    """Stream coupon-farming alert documents keyed by device and minute."""
    return start(logs, lambda b, i: coupon_alert_batch(b, i, events_path, alerts_path, rejects_path,
                                                       size_ms, slide_ms, min_accounts),
                 checkpoint, "coupon_abuse_alerts", **start_args)


def read_alerts(spark, alerts_path: str) -> DataFrame:
    """The alert documents in force."""
    return (document_table(alerts_path, "id", "alert_date").read(spark, ALERT_SCHEMA).where("active")
            .select("id", "mid", "uids", "item_ids", "events", "ts"))


# ---------------------------------------------------------------- changes

def change_capture_batch(batch: DataFrame, batch_id: int, topics_path: str, any_update_to_user: bool) -> None:
    """Route one batch of change entries into topic messages, each ``seq`` once over all batches."""
    messages = ch.capture_changes(batch, any_update_to_user).withColumn("arrival_date", utc_date("arrival_ts"))
    sinks.write_topics(sinks.unpublished(messages, topics_path, "arrival_date", batch_id), topics_path,
                       "arrival_date", batch_id)


def change_capture_stream(entries: DataFrame, topics_path: str, checkpoint: str,
                          any_update_to_user: bool = False, **start_args) -> StreamingQuery:
    """Publish one JSON message per routed changed row."""
    return start(entries, lambda b, i: change_capture_batch(b, i, topics_path, any_update_to_user),
                 checkpoint, "capture_db_changes", **start_args)


BUCKETS = 64


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


USER_SCHEMA = ("id string, seq bigint, row_index int, login_name string, user_level string, birthday date, "
               "gender string, arrival_ts timestamp, bucket int")


def user_table(path: str) -> VersionTable:
    return VersionTable(path, ("id",), ("seq", "row_index"), "bucket")


def user_dimension_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Add the users of one batch of change entries to the user table."""
    save_users(ch.parse_user_versions(batch), batch_id, table_path)


def save_users(versions: DataFrame, batch_id: int, table_path: str) -> None:
    """Add one batch of user versions to the user table."""
    latest = ch.latest_per_id(versions.where(F.col("id").isNotNull()))
    user_table(table_path).append(latest.withColumn("bucket", _bucket("id")), batch_id)


def user_dimension_stream(entries: DataFrame, table_path: str, checkpoint: str, **start_args) -> StreamingQuery:
    """Maintain the user dimension from user inserts and updates."""
    return start(entries, lambda b, i: user_dimension_batch(b, i, table_path), checkpoint,
                 "user_latest_versions", **start_args)


def read_users(spark, table_path: str) -> DataFrame:
    """The user dimension with its served columns."""
    return user_table(table_path).read(spark, USER_SCHEMA).select(
        "id", "login_name", "user_level", "birthday", "gender", F.col("seq").alias("version_seq"))


ORDER_KINDS = {"total_amount": "decimal(18,2)", "create_time": "timestamp"}
ORDER_SCHEMA = ", ".join([*[f"{c} {ORDER_KINDS.get(c, 'string')}" for c in ch.ORDER_FIELDS],
                          "seq bigint, row_index int, arrival_ts timestamp, create_date date, create_hour string"])
CHANGE_REJECT_SCHEMA = "seq bigint, row_index int, table_name string, `column` string, raw_value string"


def placed_order_table(path: str) -> VersionTable:
    """Order inserts by id, of which the newest counts, whatever date it has."""
    return VersionTable(path, ("id",), ("seq", "row_index"), "create_date")


def change_reject_table(path: str) -> VersionTable:
    return VersionTable(path, ("seq", "row_index"), ("seq",), "table_name")


def first_order_batch(batch: DataFrame, batch_id: int, orders_path: str, rejects_path: str) -> None:
    """Add one batch of order inserts to the order table; unusable ones go to the rejects."""
    rejects = ch.change_rejects(batch).where(F.col("table_name") == ch.ORDER_TABLE)
    change_reject_table(rejects_path).append(rejects, batch_id)
    placed_order_table(orders_path).append(ch.orders(batch), batch_id)


def first_order_stream(entries: DataFrame, orders_path: str, rejects_path: str, checkpoint: str, **start_args) -> StreamingQuery:
    """Stream order inserts into the order table that decides first orders."""
    return start(entries, lambda b, i: first_order_batch(b, i, orders_path, rejects_path),
                 checkpoint, "first_order_flags", **start_args)


def read_placed_orders(spark, orders_path: str, days: list | None = None) -> DataFrame:
    """One row per order, of all creation dates or of ``days`` alone, without flags."""
    return placed_order_table(orders_path).read(spark, ORDER_SCHEMA, days)


def read_orders(spark, orders_path: str) -> DataFrame:
    """The served order table: masked phone, date, hour and first-order flag.

    Flags follow from the stored orders, so when a buyer's first order changes, both the old
    and the new one are right at once.
    """
    return od.order_table(read_placed_orders(spark, orders_path))


def read_buyers(spark, orders_path: str) -> DataFrame:
    """Each buyer's first order and number of orders."""
    return od.first_orders(read_placed_orders(spark, orders_path))


def print_rows(batch: DataFrame, batch_id: int) -> None:
    """Print every row of a batch, fetching one partition at a time."""
    print(f"Batch {batch_id}: {', '.join(batch.columns)}")
    for row in batch.toLocalIterator():
        print(*row, sep=" | ")


def order_preview_stream(entries: DataFrame, checkpoint: str, **start_args) -> StreamingQuery:
    """Print each micro-batch of parsed orders to the console."""
    return start(_parsed_order_rows(entries), print_rows, checkpoint, "order_batch_preview", **start_args)


def _parsed_order_rows(entries: DataFrame) -> DataFrame:
    msgs = ch.table_messages(entries, ch.ORDER_TABLE).where(ch.order_check().isNull())
    return msgs.select("seq", "row_index", *ch.order_columns(), "arrival_ts")


def scratch_paths(root: str) -> dict[str, str]:
    """Conventional table and checkpoint folders of the jobs under one root."""
    names = ["dau", "first_seen", "launches", "log_rejects", "archive", "log_topics", "alert_events", "alerts", "change_topics",
             "users", "orders", "order_rejects", "sales", "order_table",
             "payments", "suspects"]
    paths = {n: os.path.join(root, n) for n in names}
    paths.update({f"ckpt_{n}": os.path.join(root, "_checkpoints", n) for n in names})
    return paths


# ---------------------------------------------------------------- order table

REPLICA_SCHEMA = ", ".join([*[f"{c} {ORDER_KINDS.get(c, 'string')}" for c in ch.ORDER_FIELDS],
                            "event_type string, exec_ts timestamp, seq bigint, row_index int, bucket int"])


def replica_table(path: str) -> VersionTable:
    return VersionTable(path, ("id",), oh.COMMIT_ORDER, "bucket")


def order_table_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Add one batch of order inserts, updates and deletes to the stored order table.

    The last change in commit order counts.  Deleted orders stay as marked rows, so an older
    change that arrives late does not bring them back.
    """
    replica_table(table_path).append(oh.last_changes(batch).withColumn("bucket", _bucket("id")), batch_id)


def order_table_stream(entries: DataFrame, table_path: str, checkpoint: str, **start_args) -> StreamingQuery:
    """Keep a replica of the shop's order table."""
    return start(entries, lambda b, i: order_table_batch(b, i, table_path), checkpoint, "order_table_sync", **start_args)


def read_order_table(spark, table_path: str) -> DataFrame:
    """The orders that are not deleted."""
    return oh.live_orders(replica_table(table_path).read(spark, REPLICA_SCHEMA))


# ---------------------------------------------------------------- order reviews

SUSPECT_SCHEMA = ("id string, user_id string, create_time timestamp, total_amount decimal(18,2), alerts bigint, devices bigint, "
                  "last_alert_id string, seconds_since bigint, create_date date")


def payment_table(path: str) -> VersionTable:
    """What each batch said about the payment of its orders."""
    return VersionTable(f"{path}/facts", ("id", "batch_id"), ("batch_id",), "bucket")


def payment_clock(path: str) -> VersionTable:
    """The latest commit time of each batch, whatever it changed."""
    return VersionTable(f"{path}/clock", ("clock",), ("clock",), "clock_date")


def payment_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store what one batch of change entries says about payments, and how far time has come."""
    payment_table(path).append(dl.payment_facts(batch).withColumn("bucket", _bucket("id")), batch_id)
    clock = batch.agg(F.max("exec_ts").alias("clock")).where(F.col("clock").isNotNull())
    payment_clock(path).append(clock.withColumn("clock_date", utc_date("clock")), batch_id)


def payment_stream(entries: DataFrame, path: str, checkpoint: str, **start_args) -> StreamingQuery:
    """Watch the payment deadlines of orders."""
    return start(entries, lambda b, i: payment_batch(b, i, path), checkpoint, "payment_deadlines", **start_args)


def read_payment_outcomes(spark, path: str) -> DataFrame:
    """The outcome of each order by now: one expires as the clock passes its deadline, without a change of its own."""
    facts = dl.merge_facts(payment_table(path).versions(spark, f"{dl.FACT_SCHEMA}, bucket int"))
    clock = payment_clock(path).versions(spark, "clock timestamp, clock_date date").agg(F.max("clock"))
    return dl.payment_outcomes(facts, clock.scalar())


def save_suspect_orders(spark, orders_path: str, alerts_path: str, path: str, run_id: int) -> None:
    """Bring the table of suspect orders up to date with the stored orders and alerts.

    Only orders whose row has changed are written.  One that is no longer suspect, because a
    late click withdrew its alert, is saved with no alerts.  Run ids must rise.
    """
    table = document_table(path, "id", "create_date")
    before = table.newest(table.versions(spark, SUSPECT_SCHEMA).where(F.col("batch_id") < run_id)).drop("batch_id")
    found = suspects.suspect_orders(read_placed_orders(spark, orders_path), read_alerts(spark, alerts_path))
    found = found.withColumn("create_date", utc_date("create_time"))
    withdrawn = before.where("alerts > 0").join(found.select("id"), "id", "left_anti").withColumn("alerts", F.lit(0).cast("bigint"))
    table.append(found.unionByName(withdrawn).select(*before.columns).subtract(before), run_id)


def read_suspect_orders(spark, path: str) -> DataFrame:
    """Orders to hold for review."""
    return document_table(path, "id", "create_date").read(spark, SUSPECT_SCHEMA).where("alerts > 0").drop("create_date")


# ---------------------------------------------------------------- sale lines

SALE_FIELDS = (*sl.ORDER_SIDE, *sl.LINE_SIDE, *sl.BUYER_SIDE)
SIDE_SCHEMA = ("kind string, id string, m struct<" + ", ".join(f"{c}: string" for c in ("id", *SALE_FIELDS))
               + ">, arrival_ts timestamp, seq bigint, row_index int")


def sale_side_table(path: str) -> VersionTable:
    """Orders, order lines and users by table and id."""
    return VersionTable(f"{path}/sides", ("kind", "id"), ("seq", "row_index"), "kind")


def arrival_table(path: str) -> VersionTable:
    """The times at which anything arrived, which is the clock of the join."""
    return VersionTable(f"{path}/arrivals", ("arrival_date", "arrival_ts"), ("arrival_ts",), "arrival_date")


def sale_sides_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store the orders, order lines and users of one batch, and its arrival times."""
    versions = ch.record_versions(batch, *SALE_FIELDS).withColumn("id", F.col("m")["id"]).dropDuplicates(["seq", "row_index"])
    sale_side_table(path).append(versions, batch_id)
    arrival_table(path).append(batch.select("arrival_ts", utc_date("arrival_ts").alias("arrival_date")).distinct(), batch_id)


def sale_details_stream(entries: DataFrame, path: str, checkpoint: str, **start_args) -> StreamingQuery:
    """Store both sides of the join of orders and their lines, and the buyers, as they arrive.

    A side waits in the table, not in memory, so a partner may stall for hours, and a newer
    version of an order, a line or a user counts for all its sale lines at once.
    """
    return start(entries, lambda b, i: sale_sides_batch(b, i, path), checkpoint, "sale_details", **start_args)


def _sale_sides(spark, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return ch.latest_records(sale_side_table(path).versions(spark, SIDE_SCHEMA), *SALE_FIELDS)


def read_sales(spark, path: str, tolerance_seconds: int = sl.TOLERANCE_SECONDS) -> DataFrame:
    """The sale lines of all orders and lines that arrived at most ``tolerance_seconds`` apart."""
    return sl.sale_details(*_sale_sides(spark, path), tolerance_seconds)


def read_sale_waits(spark, path: str, tolerance_seconds: int = sl.TOLERANCE_SECONDS) -> DataFrame:
    """Pairs and unmatched sides, with the time that each waited (see ``operators.sales.match_waits``)."""
    orders, details, _ = _sale_sides(spark, path)
    arrivals = arrival_table(path).versions(spark, "arrival_ts timestamp, arrival_date date").select("arrival_ts")
    return sl.match_waits(orders, details, arrivals, tolerance_seconds)
