"""Column expressions shared by the jobs; all are Spark built-ins, no Python UDFs."""

from shopstream.functions.time import (
    epoch_millis,
    parse_day,
    report_dates,
    text_date,
    text_hour,
    utc_date,
    utc_day_start,
    utc_hour,
    utc_timestamp_from_text,
)
from shopstream.functions.text import (
    age_band,
    age_years,
    is_integer_text,
    is_plain_decimal,
    mask_phone,
    matches_all_terms,
    percent_change,
)
from shopstream.functions.alerts import alert_id, is_coupon_abuse

__all__ = [
    "age_band", "age_years", "alert_id", "epoch_millis", "is_coupon_abuse",
    "is_integer_text", "is_plain_decimal", "mask_phone", "matches_all_terms",
    "parse_day", "percent_change", "report_dates", "text_date", "text_hour",
    "utc_date", "utc_day_start", "utc_hour", "utc_timestamp_from_text",
]
