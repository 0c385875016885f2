"""Dates, hours and epoch milliseconds.

Log dates and hours are UTC by definition, so they are computed from the epoch
value and do not depend on the session time zone.  Order dates and hours are
read from the text as written, with no zone shift.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def epoch_millis(ts: Column | str) -> Column:
    """Timestamp → epoch milliseconds, rounded down."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of a timestamp as two digits, "00" to "23"."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    hour = F.pmod(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)), F.lit(24))
    return F.lpad(hour.cast("string"), 2, "0")


def text_date(text: Column | str) -> Column:
    """Date part of ``yyyy-MM-dd HH:mm:ss`` text, as written."""
    text = F.col(text) if isinstance(text, str) else text
    return F.to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def text_hour(text: Column | str) -> Column:
    """Hour of ``yyyy-MM-dd HH:mm:ss`` text, as written."""
    text = F.col(text) if isinstance(text, str) else text
    return F.substring(text, 12, 2)


_DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def utc_timestamp_from_text(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant; null if malformed or invalid."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(text.rlike(_DATETIME_TEXT), parsed)


def parse_day(day: str | dt.date) -> dt.date:
    """A report date; anything but ``yyyy-MM-dd`` raises ``ValueError``."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    if not isinstance(day, str) or len(day) != 10:
        raise ValueError(f"date must be yyyy-MM-dd, got {day!r}")
    try:
        return dt.date.fromisoformat(day)
    except ValueError as exc:
        raise ValueError(f"date must be yyyy-MM-dd, got {day!r}") from exc


def report_dates(day: str | dt.date) -> tuple[dt.date, dt.date]:
    """The report date and the calendar day before it."""
    today = parse_day(day)
    return today, today - dt.timedelta(days=1)


def utc_day_start(day: dt.date) -> Column:
    """Timestamp literal for UTC midnight starting ``day``; folds to a constant,
    so comparisons with it reach the Parquet scan as pushed filters."""
    seconds = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
    return F.timestamp_seconds(F.lit(seconds))
