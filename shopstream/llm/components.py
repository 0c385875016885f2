"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.shared import cut_lineage, join_hot


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id, component`` of the documents in ``links`` (``a, b``).

    The smallest id of a component names it, and has no row of its own.

    Each round hangs the larger neighbours of every document, then its smaller ones, onto the
    smallest of them (large-star and small-star steps), until only stars are left. A document
    with very many neighbours is aggregated before it is shuffled, and its links stay spread.
    Each half of a round is a job of its own, so that its plan stays small.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    while True:
        both = cut_lineage(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = cut_lineage(join_hot(both.where("b > a"), lowest, ["a"]).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        if are_stars(links):
            return links.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        hung = join_hot(links, lowest, ["a"]).where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = hung.unionByName(lowest.withColumnRenamed("low", "b"))


def are_stars(links: DataFrame) -> bool:
    """Whether every ``a`` has one ``b``, which is itself no ``a``."""
    ends = links.select(F.col("a").alias("doc_id"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(links.select(F.col("b").alias("doc_id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("doc_id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()
