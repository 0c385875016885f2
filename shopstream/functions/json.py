"""Dashboard answers as JSON text, built by Spark from small result DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def totals_json(totals: DataFrame) -> DataFrame:
    """``pos, id, name, value`` rows → one row ``json``: ``[{id, name, value}, …]`` in ``pos`` order."""
    items = F.sort_array(F.collect_list(F.struct("pos", "id", "name", "value")))
    return totals.agg(F.to_json(F.transform(items, lambda x: F.struct(
        x["id"].alias("id"), x["name"].alias("name"), x["value"].alias("value"))), {"ignoreNullFields": "false"}).alias("json"))


def hourly_json(hourly: DataFrame) -> DataFrame:
    """``hour, today, yesterday`` rows → one row ``json``: ``{"today": {HH: v}, "yesterday": {HH: v}}``."""
    today = F.map_from_entries(F.sort_array(F.collect_list(F.struct("hour", "today"))))
    yesterday = F.map_from_entries(F.sort_array(F.collect_list(F.struct("hour", "yesterday"))))
    return hourly.agg(F.to_json(F.struct(today.alias("today"), yesterday.alias("yesterday"))).alias("json"))
