"""Text checks and small value rules: masking, numeric text, keyword match, ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits, optional point and fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Integer text: optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(text: Column | str) -> Column:
    """True for text such as ``59.80`` or ``-3``; false for ``""``, ``NaN``, ``12,80``, null."""
    return F.coalesce(_col(text).rlike(PLAIN_DECIMAL), F.lit(False))


def is_integer_text(text: Column | str) -> Column:
    """True for integer text such as ``12``; false otherwise, null included."""
    return F.coalesce(_col(text).rlike(INTEGER_TEXT), F.lit(False))


def mask_phone(tel: Column | str) -> Column:
    """First four characters followed by exactly seven ``*``, whatever the length; null stays null."""
    tel = _col(tel)
    return F.when(tel.isNotNull(), F.concat(F.substring(tel, 1, 4), F.lit("*******")))


def matches_all_terms(text: Column | str, keyword: str) -> Column:
    """Every whitespace-separated term of ``keyword`` occurs in ``text``, ignoring case.

    An empty keyword matches everything.
    """
    text = F.lower(_col(text))
    cond = F.lit(True)
    for term in keyword.split():
        cond = cond & F.coalesce(text.contains(term.lower()), F.lit(False))
    return cond


def age_years(birthday: Column | str, as_of: Column | str) -> Column:
    """Whole 365-day years from ``birthday`` to ``as_of`` (not calendar age)."""
    days = F.datediff(_col(as_of), _col(birthday))
    return F.floor(days / F.lit(365)).cast("int")


def age_band(age: Column | str) -> Column:
    """Age band label: ``<20``, ``20-29``, ``>=30`` or ``unknown``."""
    age = _col(age)
    return (F.when(age.isNull(), "unknown")
            .when(age < 20, "<20")
            .when(age < 30, "20-29")
            .otherwise(">=30"))


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous * 100`` as a double; null if previous is null or 0."""
    cur, prev = _col(current).cast("double"), _col(previous).cast("double")
    return F.when(prev.isNotNull() & (prev != 0), (cur - prev) / prev * 100.0)
