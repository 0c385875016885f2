"""App log bodies: validation, parsing, stamping and routing.

A body is usable when it is a JSON object whose key ``mid`` is a non-empty JSON
string.  The fields the jobs read are parsed from each body in one pass into a
struct, with ``mid`` kept as a VARIANT so its JSON type (string versus number)
stays visible.  Only bodies that are not usable are parsed again, to name the
reason, and the collector parses to a VARIANT map to keep every JSON type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import epoch_millis, utc_date, utc_day_start, utc_hour
from shopstream.operators.common import compute_once

STARTUP = "startup"
EVENT = "event"

# Numeric ids of events, written as integer text.
EVENT_ID_FIELDS = ("pgid", "npgid", "itemid")


# The fields the jobs read, as one struct parsed from the body in a single pass.
# ``mid`` stays a VARIANT so that its JSON type can be checked (it must be a string).
LOG_FIELDS = (
    "struct<mid: variant, uid: string, appid: string, area: string, os: string, ch: string, vs: string, "
    "type: string, evid: string, pgid: string, npgid: string, itemid: string>"
)


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _text(body: Column, key: str) -> Column:
    return F.try_variant_get(body, f"$.{key}", "string")


def _is_json_object(value: Column, body: Column) -> Column:
    return body.isNotNull() & value.rlike(r"^\s*\{") & _is_one_value(value)


def _closing_mark(value: Column) -> Column:
    """A hash of the body, which no body holds itself.

    Readers of JSON stop where a value ends, so text after it would pass unseen.  The body
    is therefore read as the first of two elements of an array: only if it is one whole value
    does this mark come second.
    """
    return F.hex(F.xxhash64(value))


def _is_one_value(value: Column) -> Column:
    """Strict JSON and nothing after it."""
    mark = _closing_mark(value)
    values = F.from_json(F.concat(F.lit("["), value, F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT)
    return F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1)) == mark), F.lit(False))


def _integer_text(text: Column) -> Column:
    """JSON number text as decimal integer text (``25``, ``25.0`` and ``2.5e1`` give ``"25"``)."""
    return text.try_cast("decimal(38,0)").cast("string")


def within_days(logs: DataFrame, first: dt.date | None = None, last: dt.date | None = None,
                ts_col: str = "received_ts") -> DataFrame:
    """Keep logs received from UTC day ``first`` through ``last``; the bounds are
    literals on the raw timestamp, so Parquet row groups are skipped."""
    if first is not None:
        logs = logs.where(F.col(ts_col) >= utc_day_start(first))
    if last is not None:
        logs = logs.where(F.col(ts_col) < utc_day_start(last + dt.timedelta(days=1)))
    return logs


def parse_once(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``, the JSON text in ``text_col`` parsed to a VARIANT (null if invalid),
    evaluated once per row however many conditions read it."""
    return compute_once(df, F.try_parse_json(F.col(text_col)), out_col)


def _fields(logs: DataFrame) -> DataFrame:
    """Add ``j``, the body's fields, and ``usable``: the body is a JSON object whose
    ``mid`` is a non-empty JSON string.  Bodies that are not JSON objects (cut off,
    arrays, scalars) parse to null fields."""
    mark = _closing_mark(F.col("value"))
    bodies = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit(',{"type":"'), mark, F.lit('"}]')), f"array<{LOG_FIELDS}>", STRICT)
    parsed = compute_once(logs, bodies, "bodies")
    whole = (F.size("bodies") == 2) & (F.get("bodies", F.lit(1))["type"] == mark)
    parsed = parsed.withColumn("j", F.when(whole, F.get("bodies", F.lit(0)))).drop("bodies")
    mid = F.col("j.mid")
    usable = F.coalesce(
        (F.schema_of_variant(mid) == F.lit("STRING"))
        & (F.variant_get(mid, "$", "string") != F.lit("")), F.lit(False))
    return parsed.withColumn("usable", usable)


def classify_logs(logs: DataFrame) -> DataFrame:
    """Add ``reject_reason``: null when usable, else ``not_json`` (the body is not a JSON
    object) or ``no_mid`` (``mid`` missing, null, not a string or empty).  Only
    rejected bodies are parsed a second time, to tell the two apart."""
    fields = _fields(logs)
    body = F.try_parse_json(F.col("value"))
    reason = F.when(~F.col("usable"), F.when(
        F.coalesce(_is_json_object(F.col("value"), body), F.lit(False)), F.lit("no_mid")
    ).otherwise(F.lit("not_json")))
    return fields.withColumn("reject_reason", reason)


def usable_logs(logs: DataFrame) -> DataFrame:
    """Parse usable bodies into typed columns; rejected bodies are left out.

    Output: ``seq, received_ts, arrival_ts, mid, uid, appid, area, os, ch, vs,
    log_type, is_startup, evid, pgid, npgid, itemid, ts, log_date, log_hour``.
    Text fields are kept exactly; ``uid`` "" becomes null; ``ts`` is the receipt
    time in epoch ms (the client value is ignored); date and hour are UTC.
    Copies of one ``seq`` are kept; use :func:`once_per_seq` where they would be
    counted twice.
    """
    fields = _fields(logs).where(F.col("usable"))

    def j(name: str) -> Column:
        return F.col(f"j.{name}")

    cols = [F.col("seq"), F.col("received_ts")]
    if "arrival_ts" in logs.columns:
        cols.append(F.col("arrival_ts"))
    cols += [
        F.variant_get(j("mid"), "$", "string").alias("mid"),
        F.when(j("uid") != F.lit(""), j("uid")).alias("uid"),
        *[j(k).alias(k) for k in ("appid", "area", "os", "ch", "vs")],
        j("type").alias("log_type"),
        F.coalesce(j("type") == F.lit(STARTUP), F.lit(False)).alias("is_startup"),
        j("evid").alias("evid"),
        *[_integer_text(j(k)).alias(k) for k in EVENT_ID_FIELDS],
        epoch_millis("received_ts").alias("ts"),
        utc_date("received_ts").alias("log_date"),
        utc_hour("received_ts").alias("log_hour"),
    ]
    return fields.select(*cols)


def once_per_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq``.  Rows sharing a ``seq`` are copies of one delivery, so
    any of them will do; call it after projecting, so the shuffle is narrow."""
    return df.dropDuplicates(["seq"])


def startup_logs(logs: DataFrame) -> DataFrame:
    """Usable startup logs (key ``type`` exactly ``startup``), copies kept."""
    return usable_logs(logs).where(F.col("is_startup"))


def event_logs(logs: DataFrame) -> DataFrame:
    """Usable event logs: every usable log that is not a startup, a missing type included."""
    return usable_logs(logs).where(~F.col("is_startup"))


def parse_startups(logs: DataFrame) -> DataFrame:
    """One typed row per startup ``seq``."""
    return once_per_seq(startup_logs(logs).select(
        "seq", "mid", "uid", "appid", "area", "os", "ch", "vs", "log_type", "ts", "log_date", "log_hour"))


def parse_events(logs: DataFrame) -> DataFrame:
    """One typed row per event ``seq``; page and item ids as integer text."""
    return once_per_seq(event_logs(logs).select(
        "seq", "mid", "uid", "appid", "area", "os", "ch", "log_type", "evid",
        "pgid", "npgid", "itemid", "ts", "log_date", "log_hour"))


def log_rejects(logs: DataFrame) -> DataFrame:
    """The quarantine: one row per ``seq`` whose body is unusable, with the reason."""
    rejected = classify_logs(logs).where(F.col("reject_reason").isNotNull())
    return once_per_seq(rejected.select("seq", "value", "received_ts",
                                        F.col("reject_reason").alias("reason")))


def route_logs(body: Column) -> Column:
    """Topic of a parsed body: ``startup`` if key type is exactly "startup", else ``event``."""
    is_startup = F.coalesce(_text(body, "type") == F.lit(STARTUP), F.lit(False))
    return F.when(is_startup, F.lit(STARTUP)).otherwise(F.lit(EVENT))


def _json_objects(logs: DataFrame) -> DataFrame:
    """Add ``body`` (the parsed VARIANT) and ``is_object``."""
    parsed = parse_once(logs, "value", "body")
    return parsed.withColumn("is_object", F.coalesce(_is_json_object(F.col("value"), F.col("body")), F.lit(False)))


def stamp_logs(logs: DataFrame, keep_received: bool = False) -> DataFrame:
    """Stamp each JSON-object body with its receipt time and route it.

    Output ``seq, topic, stamped, ts, log_date``: ``stamped`` is the body with key
    ``ts`` set to the receipt time in epoch ms (a client ``ts`` is replaced, every
    other key and JSON value kept).  Bodies that are not JSON objects are left
    out (see :func:`stamp_rejects`).  Copies of one ``seq`` are kept.  With
    ``keep_received``, ``received_ts`` follows: the stamp has only milliseconds.
    """
    objects = _json_objects(logs).where(F.col("is_object"))
    b = F.col("body")
    ts = epoch_millis("received_ts")
    fields = F.try_variant_get(b, "$", "map<string,variant>")
    stamped = F.map_concat(
        F.map_filter(fields, lambda k, _v: k != F.lit("ts")),
        F.create_map(F.lit("ts"), F.parse_json(ts.cast("string"))),
    )
    return objects.select(
        "seq",
        route_logs(b).alias("topic"),
        F.to_json(stamped).alias("stamped"),
        ts.alias("ts"),
        utc_date("received_ts").alias("log_date"),
        *(["received_ts"] if keep_received else []),
    )


def stamp_rejects(logs: DataFrame) -> DataFrame:
    """Bodies the collector cannot stamp: not JSON objects."""
    rejected = _json_objects(logs).where(~F.col("is_object"))
    return rejected.select("seq", "value", "received_ts", F.lit("not_json").alias("reason"))
