"""Jobs on published topics, and the account of what became of every message.

The log collector and the change capture publish messages; each job here reads one topic
and nothing else, and fills one table:

=============  ==========================================
startup        daily active devices
event          parsed events
order          placed orders, which decide first orders
order_detail   parsed order lines
user           the user dimension
=============  ==========================================

The tables hold row versions (see ``sources.versions``), so a message that is read twice
counts once, and they equal those of the jobs on raw messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions import utc_date
from shopstream.operators import changes as ch
from shopstream.operators import logs as lg
from shopstream.sources.versions import VersionTable
from shopstream.streaming import jobs
from shopstream.streaming.sources import CHANGE_TOPIC_SCHEMA, LOG_TOPIC_SCHEMA, read_topic

LOG_TOPICS = (lg.STARTUP, lg.EVENT)
CHANGE_TOPICS = (ch.ORDER_TOPIC, ch.DETAIL_TOPIC, ch.USER_TOPIC)
CHECKS = {ch.ORDER_TOPIC: ch.order_check, ch.DETAIL_TOPIC: ch.detail_check, ch.USER_TOPIC: ch.user_check}

EVENT_COLUMNS = ("seq", "mid", "uid", "appid", "area", "os", "ch", "log_type", "evid", "pgid", "npgid", "itemid", "ts",
                 "log_date", "log_hour")
EVENT_KINDS = {"seq": "bigint", "ts": "bigint", "log_date": "date"}
EVENT_SCHEMA = ", ".join(f"{c} {EVENT_KINDS.get(c, 'string')}" for c in EVENT_COLUMNS)
DETAIL_COLUMNS = ("seq", "row_index", *ch.DETAIL_FIELDS, "arrival_ts")
DETAIL_KINDS = {"seq": "bigint", "row_index": "int", "order_price": "decimal(18,2)", "sku_num": "int", "arrival_ts": "timestamp"}
DETAIL_SCHEMA = ", ".join(f"{c} {DETAIL_KINDS.get(c, 'string')}" for c in DETAIL_COLUMNS) + ", arrival_date date"
REJECT_SCHEMA = "seq bigint, row_index int, `column` string, raw_value string, arrival_date date"


def topic_table(root: str, topic: str) -> str:
    """Where the job of ``topic`` keeps its table."""
    return f"{root}/tables/{topic}"


def topic_rejects(root: str, topic: str) -> str:
    """Where the job of ``topic`` keeps the messages it cannot use."""
    return f"{root}/rejects/{topic}"


def event_table(path: str) -> VersionTable:
    return VersionTable(path, ("seq",), ("seq",), "log_date")


def detail_table(path: str) -> VersionTable:
    return VersionTable(path, ("seq", "row_index"), ("seq",), "arrival_date")


def message_reject_table(path: str) -> VersionTable:
    return VersionTable(path, ("seq", "row_index"), ("seq",), "arrival_date")


def log_topic_batch(batch: DataFrame, batch_id: int, root: str, topic: str) -> None:
    """Add one batch of published logs to the topic's table; logs without a device are rejected."""
    table, rejects = topic_table(root, topic), topic_rejects(root, topic)
    if topic == lg.STARTUP:
        jobs.daily_active_batch(batch, batch_id, table, rejects)
    else:
        event_table(table).append(lg.parse_events(batch), batch_id)
        jobs.save_log_rejects(lg.log_rejects(batch), rejects, batch_id)


def change_topic_batch(batch: DataFrame, batch_id: int, root: str, topic: str) -> None:
    """Add one batch of published row changes to the topic's table; unusable ones are rejected."""
    messages, table, day = ch.topic_messages(batch), topic_table(root, topic), utc_date("arrival_ts").alias("arrival_date")
    bad = messages.withColumn("column", CHECKS[topic]()).where(F.col("column").isNotNull())
    bad = bad.select("seq", "row_index", "column", F.col("m")[F.col("column")].alias("raw_value"), day)
    message_reject_table(topic_rejects(root, topic)).append(bad, batch_id)
    if topic == ch.ORDER_TOPIC:
        jobs.placed_order_table(table).append(ch.newest_orders(messages), batch_id)
    elif topic == ch.DETAIL_TOPIC:
        detail_table(table).append(ch.typed_details(messages).select("*", day), batch_id)
    else:
        jobs.save_users(ch.typed_users(messages), batch_id, table)


def topic_stream(spark: SparkSession, topics_path: str, topic: str, root: str,
                 max_files_per_trigger: int | None = None, **start_args) -> StreamingQuery:
    """Fill the table of ``topic`` under ``root`` from the messages published under ``topics_path``."""
    schema, batch = (LOG_TOPIC_SCHEMA, log_topic_batch) if topic in LOG_TOPICS else (CHANGE_TOPIC_SCHEMA, change_topic_batch)
    messages = read_topic(spark, topics_path, topic, schema, max_files_per_trigger)
    return jobs.start(messages, lambda b, i: batch(b, i, root, topic), f"{root}/checkpoints/{topic}", f"topic_{topic}", **start_args)


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """The parsed events."""
    return event_table(topic_table(root, lg.EVENT)).read(spark, EVENT_SCHEMA).select(*EVENT_COLUMNS)


def read_order_details(spark: SparkSession, root: str) -> DataFrame:
    """The parsed order lines."""
    return detail_table(topic_table(root, ch.DETAIL_TOPIC)).read(spark, DETAIL_SCHEMA).select(*DETAIL_COLUMNS)


def message_account(spark: SparkSession, log_topics: str, change_topics: str, root: str) -> DataFrame:
    """What became of the messages of each topic and publishing date.

    ``topic, publish_date, published, rejected, stored, superseded``: ``stored`` messages are
    those behind a row of the topic's table, ``rejected`` ones were unusable, and the rest gave
    way to another message of the same key.  Everything is counted where it lies: each published
    message once from its topic, which holds no copies, so no message is shuffled.
    """
    def counted(rows: DataFrame, topic: Column, day: Column, kind: str) -> DataFrame:
        return rows.groupBy(topic.alias("topic"), day.alias("publish_date")).agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit(kind))

    received, arrived = F.col("log_date"), F.col("arrival_date")
    parts = [counted(spark.read.schema(f"topic string, {day} date, batch_id int").parquet(path), F.col("topic"), F.col(day), "published")
             for path, day in ((log_topics, "log_date"), (change_topics, "arrival_date"))]

    def table(topic: str) -> str:
        return topic_table(root, topic)

    stored = {
        lg.STARTUP: (jobs.daily_active_table(table(lg.STARTUP)).read(spark, jobs.DAU_SCHEMA), received),
        lg.EVENT: (read_events(spark, root), received),
        ch.ORDER_TOPIC: (jobs.read_placed_orders(spark, table(ch.ORDER_TOPIC)), utc_date("arrival_ts")),
        ch.DETAIL_TOPIC: (read_order_details(spark, root), utc_date("arrival_ts")),
        ch.USER_TOPIC: (jobs.user_table(table(ch.USER_TOPIC)).read(spark, jobs.USER_SCHEMA), utc_date("arrival_ts")),
    }
    for topic, (rows, day) in stored.items():
        parts.append(counted(rows, F.lit(topic), day, "stored"))
    for topic in LOG_TOPICS:
        parts.append(counted(jobs.read_log_rejects(spark, topic_rejects(root, topic)), F.lit(topic), utc_date("received_ts"), "rejected"))
    for topic in CHANGE_TOPICS:
        bad = message_reject_table(topic_rejects(root, topic)).read(spark, REJECT_SCHEMA)
        parts.append(counted(bad, F.lit(topic), arrived, "rejected"))
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    sums = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(kind) for kind in ("published", "rejected", "stored")]
    return (counts.groupBy("topic", "publish_date").agg(*sums)
            .withColumn("superseded", F.col("published") - F.col("rejected") - F.col("stored")))
