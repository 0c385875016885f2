"""The coupon-abuse rule and alert document ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def alert_id(mid: Column | str, end_ms: Column | str) -> Column:
    """``mid + "_" + floor(end_ms / 60000)``: one document per device and epoch minute."""
    mid = F.col(mid) if isinstance(mid, str) else mid
    end_ms = F.col(end_ms) if isinstance(end_ms, str) else end_ms
    return F.concat(mid, F.lit("_"), F.floor(end_ms / F.lit(60000)).cast("string"))


def is_coupon_abuse(uids: Column | str, clicked: Column | str, min_accounts: int = 3) -> Column:
    """At least ``min_accounts`` distinct coupon accounts and no item click."""
    uids = F.col(uids) if isinstance(uids, str) else uids
    clicked = F.col(clicked) if isinstance(clicked, str) else clicked
    return (F.size(uids) >= min_accounts) & ~F.coalesce(clicked, F.lit(False))
