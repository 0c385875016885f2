"""Usage sessions of the app: what one visit of a device held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.functions import utc_date
from shopstream.operators.logs import once_per_seq

HOUR_MS = 3_600_000


def app_sessions(logs: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per session of usable ``logs``: ``first_seq, mid, launched, uid, log_date,
    start_ts, end_ts, duration_ms, events, pages, item_clicks``.

    A session starts with a device's first log, with every startup and with any log more
    than ``pause_minutes`` after the one before.

    Logs are cut into sessions per device and hour first. Only the first and the last piece
    of an hour can belong to a session that crosses it, so just these meet per device; a
    device with very many logs never lies in one task.
    """
    pause = F.expr(f"INTERVAL {int(pause_minutes)} MINUTES")
    rows = once_per_seq(logs.select("seq", "mid", "uid", "received_ts", "is_startup", "evid", "pgid"))
    rows = rows.withColumn("hour", F.floor(F.unix_millis("received_ts") / F.lit(HOUR_MS)))
    hour = Window.partitionBy("mid", "hour")
    in_order = hour.orderBy("received_ts", "seq")
    late = F.coalesce(F.col("received_ts") > F.lag("received_ts").over(in_order) + pause, F.lit(False))
    rows = rows.withColumn("starts", (F.col("is_startup") | late).cast("int"))
    # Piece 0 goes on from an earlier hour, unless the pause before it is too long.
    rows = rows.withColumn("piece", F.sum("starts").over(in_order)).withColumn("last_piece", F.max("piece").over(hour))

    is_event = ~F.col("is_startup")
    pieces = rows.groupBy("mid", "hour", "piece", "last_piece").agg(
        F.min(F.struct("received_ts", "seq", "is_startup")).alias("first"),
        F.max("received_ts").alias("end_ts"),
        F.min(F.when(F.col("uid").isNotNull(), F.struct("received_ts", "seq", "uid"))).alias("account"),
        F.count_if(is_event).alias("events"),
        F.collect_set(F.when(is_event, F.col("pgid"))).alias("pages"),
        F.count_if(is_event & (F.col("evid") == F.lit("clickItem"))).alias("item_clicks"))

    whole = (F.col("piece") > 0) & (F.col("piece") < F.col("last_piece"))
    across = Window.partitionBy("mid", F.when(whole, F.col("first.seq"))).orderBy("first")
    joins_on = (F.col("piece") == 0) & (F.col("first.received_ts") <= F.lag("end_ts").over(across) + pause)
    pieces = pieces.withColumn("first_seq", F.when(~F.coalesce(joins_on, F.lit(False)), F.col("first.seq")))
    pieces = pieces.withColumn("first_seq", F.last("first_seq", ignorenulls=True).over(across))

    sessions = pieces.groupBy("mid", "first_seq").agg(
        F.min("first").alias("first"), F.max("end_ts").alias("end_ts"), F.min("account").alias("account"),
        F.sum("events").alias("events"), F.array_distinct(F.flatten(F.collect_set("pages"))).alias("pages"),
        F.sum("item_clicks").alias("item_clicks"))
    start = F.col("first.received_ts")
    return sessions.select(
        "first_seq", "mid", F.col("first.is_startup").alias("launched"), F.col("account.uid").alias("uid"),
        utc_date(start).alias("log_date"), start.alias("start_ts"), "end_ts",
        F.floor((F.unix_micros("end_ts") - F.unix_micros(start)) / F.lit(1000)).alias("duration_ms"),
        "events", F.size("pages").cast("bigint").alias("pages"), "item_clicks")
