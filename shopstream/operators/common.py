"""Small plan-shaping helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated exactly once per row.

    The value is emitted by a one-row generator, so Catalyst cannot copy the
    expression into filters pushed below it (it would otherwise re-evaluate a
    JSON parse or map build for every condition that reads it).
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
