"""Device activity from startup logs: daily dedup, first-seen devices, hourly curves.

All aggregates here are idempotent over repeated deliveries (min, distinct
count), so they run on startups with copies; only launch counts (distinct
``seq``) need :func:`once_per_seq`.  Groups are keyed by (date, device), so one
very busy device never lands whole in one task: partial aggregation collapses
it before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.functions import epoch_millis, percent_change, utc_date, utc_hour
from shopstream.operators.logs import once_per_seq

DAU_COLUMNS = ("mid", "uid", "appid", "area", "os", "ch", "vs", "log_type",
               "log_date", "log_hour", "ts")


def first_launch(startups: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per (log_date, mid): the launch with the smallest (received_ts, seq).

    ``log_hour`` is that launch's hour, so hours mark first appearance.  With
    ``keep_order`` the launch's ``received_ts`` and ``seq`` are kept too, so
    stored rows can be merged with later batches by the same order.
    """
    carried = ["uid", "appid", "area", "os", "ch", "vs", "log_type"]
    first = (startups
             .groupBy("log_date", "mid")
             .agg(F.min(F.struct("received_ts", "seq", *carried)).alias("f")))
    return first.select(
        "mid", *[F.col(f"f.{c}").alias(c) for c in carried],
        "log_date",
        utc_hour("f.received_ts").alias("log_hour"),
        epoch_millis("f.received_ts").alias("ts"),
        *([F.col("f.received_ts").alias("received_ts"), F.col("f.seq").alias("seq")] if keep_order else []),
    )


def first_hour_counts(startups: DataFrame) -> DataFrame:
    """Devices by first-seen hour of each date: ``log_date, log_hour, devices``.

    Per date the counts sum to the daily active devices.
    """
    firsts = (startups.groupBy("log_date", "mid")
              .agg(F.min(F.struct("received_ts", "seq")).alias("f")))
    return (firsts.groupBy("log_date", utc_hour("f.received_ts").alias("log_hour"))
            .agg(F.count(F.lit(1)).alias("devices")))


def daily_active(startups: DataFrame) -> DataFrame:
    """Daily active devices: ``log_date, dau`` (distinct devices with a startup)."""
    return startups.groupBy("log_date").agg(F.count_distinct("mid").alias("dau"))


def daily_launches(startups: DataFrame) -> DataFrame:
    """Launches per day: ``log_date, launches`` (distinct startup ``seq``)."""
    return once_per_seq(startups.select("seq", "log_date")).groupBy("log_date").agg(
        F.count(F.lit(1)).alias("launches"))


def _launches_per_device(startups: DataFrame, *keys: str) -> DataFrame:
    """Distinct launches (``seq``) per ``keys`` and device, in one pass over the logs.

    The distinct count is planned as an aggregate on (keys, device, seq) and
    then on (keys, device), both with partial aggregation; keying by device
    and ``seq`` spreads a busy device, and copies of a ``seq`` collapse there.
    """
    return startups.groupBy(*keys, "mid").agg(F.count_distinct("seq").alias("n"))


def dedup_counts(startups: DataFrame) -> DataFrame:
    """Startup rows before and after daily device dedup: ``log_date, launches, kept, dropped``."""
    per_device = _launches_per_device(startups, "log_date")
    daily = per_device.groupBy("log_date").agg(F.sum("n").cast("bigint").alias("launches"),
                                               F.count(F.lit(1)).alias("kept"))
    return daily.select("log_date", "launches", "kept", (F.col("launches") - F.col("kept")).alias("dropped"))


def arrival_counts(startups: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Launches by time of arrival, before and after dropping devices already seen on their day:
    ``batch_start, received, unseen, added``.

    A batch takes the launches that arrive within ``batch_seconds``, counted from the epoch.
    ``unseen`` are those of devices that no earlier batch has for the same ``log_date``, and
    ``added`` is the number of such devices.
    """
    width = batch_seconds * 1_000_000
    batch = F.floor(F.unix_micros("arrival_ts") / F.lit(width))
    per_device = startups.groupBy("log_date", "mid", batch.alias("batch")).agg(F.count_distinct("seq").alias("n"))
    # A device has a row for each batch of a day at most, however many launches it sends.
    first = F.col("batch") == F.min("batch").over(Window.partitionBy("log_date", "mid"))
    counts = per_device.withColumn("first", first).groupBy("batch").agg(
        F.sum("n").alias("received"), F.sum(F.when(F.col("first"), F.col("n")).otherwise(0)).alias("unseen"), F.count_if("first").alias("added"))
    return counts.select(F.timestamp_micros(F.col("batch") * F.lit(width)).alias("batch_start"), "received", "unseen", "added")


def launch_activity(startups: DataFrame) -> DataFrame:
    """Per day and hour before dedup: ``log_date, log_hour, launches, active_devices``."""
    per_device = _launches_per_device(startups, "log_date", "log_hour")
    return per_device.groupBy("log_date", "log_hour").agg(
        F.sum("n").cast("bigint").alias("launches"), F.count(F.lit(1)).alias("active_devices"))


def device_days(startups: DataFrame) -> DataFrame:
    """One row per (log_date, mid) with a startup, holding the day's first launch ``f``
    (``received_ts``, ``seq``).  Daily counts and first-seen devices both derive
    from it, so one scan of the logs serves them all."""
    return startups.groupBy("log_date", "mid").agg(F.min(F.struct("received_ts", "seq")).alias("f"))


def device_first_seen(startups: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Each device's first-ever launch: ``mid, first_date, first_ts, first_seq``."""
    days = device_days(startups) if days is None else days
    first = days.groupBy("mid").agg(F.min("f").alias("f"))
    return first.select(
        "mid",
        utc_date("f.received_ts").alias("first_date"),
        epoch_millis("f.received_ts").alias("first_ts"),
        F.col("f.seq").alias("first_seq"),
    )


def new_devices(first_seen: DataFrame) -> DataFrame:
    """Devices first seen on each date: ``log_date, new_devices`` (dates with none absent)."""
    return first_seen.groupBy(F.col("first_date").alias("log_date")).agg(
        F.count(F.lit(1)).alias("new_devices"))


def with_previous_day(daily: DataFrame, date_col: str, value_col: str, prev_col: str) -> DataFrame:
    """Add ``prev_col``: ``value_col`` on the calendar day before (null if that day is absent),
    and ``change_pct`` on it.

    ``daily`` has one row per date, so the window over the day number holds one
    row per calendar day; a range frame of exactly one day reads the day before.
    """
    by_day = Window.orderBy(F.unix_date(F.col(date_col))).rangeBetween(-1, -1)
    return (daily.withColumn(prev_col, F.max(value_col).over(by_day))
            .withColumn("change_pct", percent_change(value_col, prev_col)))


def new_devices_by_date(days: DataFrame) -> DataFrame:
    """New devices for every date from the first to the last startup date, 0-filled,
    with the previous day's value (null for the first date) and the percent change.

    ``days`` is :func:`device_days`.  A device's first date is found by a window
    over its own device-days, at most one row per day and device however busy
    it is.  The per-date rows (one per startup date) are then walked in date
    order once: each row also emits the zero days of the gap before it and
    reads the day before from the previous row.
    """
    by_device = Window.partitionBy("mid")
    per_date = (days.select("log_date", F.min("log_date").over(by_device).alias("first_date"))
                .groupBy("log_date")
                .agg(F.count(F.when(F.col("log_date") == F.col("first_date"), 1)).alias("n")))
    in_order = Window.orderBy("log_date")
    walked = per_date.select("log_date", "n",
                             F.lag("log_date").over(in_order).alias("prev_date"),
                             F.lag("n").over(in_order).alias("prev_n"))
    day = F.col("day")
    filled = walked.select(
        F.explode(F.sequence(F.coalesce(F.date_add("prev_date", 1), F.col("log_date")), F.col("log_date"))).alias("day"),
        "log_date", "n", "prev_date", "prev_n")
    value = F.when(day == F.col("log_date"), F.col("n")).otherwise(F.lit(0)).cast("bigint")
    previous = (F.when(F.col("prev_date").isNull(), F.lit(None))
                .when(day == F.date_add("prev_date", 1), F.col("prev_n"))
                .otherwise(F.lit(0))).cast("bigint")
    out = filled.select(day.alias("log_date"), value.alias("new_devices"), previous.alias("prev_new_devices"))
    return out.withColumn("change_pct", percent_change("new_devices", "prev_new_devices"))


def hours_of_day(spark) -> DataFrame:
    """The 24 hour labels "00" … "23"."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))


def today_vs_yesterday(hourly: DataFrame, day: dt.date, yesterday: dt.date,
                       date_col: str, hour_col: str, value_col: str, zero) -> DataFrame:
    """Pivot per-(date, hour) values of two days into 24 rows ``hour, today, yesterday``,
    filling absent hours with ``zero``."""
    spark = hourly.sparkSession
    picked = hourly.where(F.col(date_col).isin(day, yesterday)).select(
        F.when(F.col(date_col) == F.lit(day), F.lit("today")).otherwise(F.lit("yesterday")).alias("which"),
        F.col(hour_col).alias("hour"), F.col(value_col).alias("v"))
    pivoted = picked.groupBy("hour").pivot("which", ["today", "yesterday"]).agg(F.sum("v"))
    zero = F.lit(zero)
    return (hours_of_day(spark).join(pivoted, "hour", "left")
            .select("hour",
                    F.coalesce("today", zero).alias("today"),
                    F.coalesce("yesterday", zero).alias("yesterday")))


def drop_seen_devices(startups: DataFrame, seen: DataFrame) -> DataFrame:
    """Startups of devices not yet recorded on their day: anti-join on (log_date, mid)
    with ``seen`` (for example the daily active device table)."""
    return startups.join(seen.select("log_date", "mid"), ["log_date", "mid"], "left_anti")


def remember_keys(seen: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The keys of ``batch`` not in ``seen`` yet: what a key table appends for this batch.

    ``seen.unionByName(remember_keys(seen, batch, keys))`` is the updated set,
    without rewriting the stored keys.
    """
    return batch.select(*keys).distinct().join(seen.select(*keys), keys, "left_anti")


def device_retention(startups: DataFrame) -> DataFrame:
    """Per date of first launch and later day, the share of its new devices that launch again:
    ``first_date, day_number, new_devices, active_devices, retention``.

    Every day up to the last one with a startup has a row.
    """
    days = startups.groupBy("mid").agg(F.min("log_date").alias("first_date"), F.collect_set("log_date").alias("dates"))
    counts = (days.select("first_date", F.explode("dates").alias("log_date"))
              .groupBy("first_date", F.date_diff("log_date", "first_date").alias("day_number")).agg(F.count(F.lit(1)).alias("n")))
    # One row per date from here on.
    cohorts = counts.groupBy("first_date").agg(
        F.map_from_entries(F.collect_list(F.struct("day_number", "n"))).alias("active"), F.max("day_number").alias("longest"))
    last = F.max(F.date_add("first_date", F.col("longest"))).over(Window.partitionBy())
    filled = cohorts.withColumn("last", last).select(
        "first_date", "active", F.explode(F.sequence(F.lit(0), F.date_diff("last", "first_date"))).alias("day_number"))
    new, back = F.col("active")[F.lit(0)], F.coalesce(F.col("active")[F.col("day_number")], F.lit(0))
    return filled.select("first_date", "day_number", new.alias("new_devices"), back.cast("bigint").alias("active_devices"),
                         (back / new).alias("retention"))
