"""Mix document sources to target weights by weighted random order.

Every document draws an exponential key, scaled by its quality weight (Efraimidis-Spirakis
sampling): in ascending key order the documents form a weighted sample of their source,
however far one reads. Sources take whole epochs first and the rest of their target in key
order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.shared import cut_lineage, join_hot, running_total
from shopstream.llm.words import WORD

SYMBOLS = "#*$%&|<>"
BLOCKS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def quality_weight(text: Column) -> Column:
    """From 1 for plain prose towards 0.1 for a text of nothing but symbols; 1 for none."""
    plain = F.length(F.translate(text, SYMBOLS, "")) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(0.1 + 0.9 * F.when(F.length(text) > 0, plain), F.lit(1.0))


def source_targets(sizes: DataFrame, most: int = 3) -> DataFrame:
    """Add each source's ``target`` to ``source, source_size`` (a row for each source).

    Sources by code point, null last, weigh 1, 2, 3, 1, ... and share the sum of all sizes.
    No target exceeds ``most`` times its source; what is over goes to the others by weight.
    Sources reach that limit in the order of limit to weight, so one pass in this order
    finds all that do.
    """
    ranked = sizes.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    limit = most * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    here, every = order.rowsBetween(Window.currentRow, Window.unboundedFollowing), Window.partitionBy()
    earlier = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(every) - earlier) / F.sum("weight").over(here)
    levels = ranked.withColumn("level", level).withColumn("full", limit <= F.col("level") * F.col("weight"))
    share = F.min(F.when(~F.col("full"), F.struct(limit / F.col("weight"), F.col("level")))).over(every)["level"]
    return levels.select("source", "source_size", F.when(F.col("full"), limit).otherwise(share * F.col("weight")).cast("double").alias("target"))


def fill_gaps(ordered: DataFrame, gaps: DataFrame, group: list[str]) -> tuple[DataFrame, DataFrame]:
    """The later documents that still fit, as ``row``, and what they leave open, as ``gaps`` again.

    Documents that do not fit are passed over, in key order. Each round takes the documents
    up to the first that does not fit what is left, by running sums over blocks, and then
    drops all longer than the rest, so no list of a source's documents meets in one row.
    """
    left = ordered.where(~F.col("fits") & (F.col("size") > 0)).select(*group, "size", "block", "key", "doc_id", "row")
    taken = left.select("row").limit(0)
    while True:
        left = cut_lineage(join_hot(left, gaps, group).where("size <= gap"))
        if left.isEmpty():
            return taken, gaps
        summed = running_total(left, "size", "block", [F.col("key"), F.col("doc_id"), F.col("row")], group, "earlier")
        summed = cut_lineage(summed.withColumn("fits", F.col("earlier") + F.col("size") <= F.col("gap")).drop("earlier", "gap"))
        more, left = summed.where("fits"), summed.where("not fits").drop("fits")
        taken = taken.unionByName(more.select("row"))
        used = more.groupBy(*group).agg(F.sum("size").alias("used"))
        gaps = cut_lineage(gaps.join(used, group, "left").select(*group, (F.col("gap") - F.coalesce("used", F.lit(0))).alias("gap")))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken`` of every row of ``docs``.

    ``size`` is the number of words, ``copies`` how often the mix takes the document and
    ``taken`` the words that makes. A source's documents are taken in key order if they fit
    what is left of its target; one more, the best fit for the rest, closes the gap. The keys come
    from a hash of id and text, so a rerun gives the same mix, and repeated rows stay
    together. Null texts have size 0; null is a source of its own.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / 2.0**53
    key = -F.log(chance) / quality_weight(F.col("text"))
    rows = docs.select("doc_id", "source", F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed"),
                       word_count(F.col("text")).alias("size"), key.alias("key"))
    rows = cut_lineage(rows.withColumn("block", F.floor((1 - F.exp(-F.col("key"))) * BLOCKS)).withColumn("row", F.monotonically_increasing_id()))
    group = ["name", "unnamed"]

    sizes = rows.groupBy(*group, "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes.select("source", "source_size"))
    targets = targets.select(F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed"), "source_size", "target")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("bigint")
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    ordered = running_total(rows, "size", "block", [F.col("key"), F.col("doc_id"), F.col("row")], group, "earlier")
    ordered = join_hot(ordered, targets, group)
    ordered = ordered.withColumn("fits", F.col("earlier") + F.col("size") <= F.col("rest"))
    ordered = cut_lineage(ordered)
    gaps = ordered.groupBy(*group).agg((F.first("rest") - F.coalesce(F.sum(F.when(F.col("fits"), F.col("size"))), F.lit(0))).alias("gap"))
    taken, gaps = fill_gaps(ordered, cut_lineage(gaps), group)
    ordered = ordered.join(taken.withColumn("more", F.lit(True)), "row", "left").withColumn("fits", F.col("fits") | F.coalesce("more", F.lit(False))).drop("more")
    off = F.abs(F.col("size") - F.col("gap"))
    last = (join_hot(ordered.where(~F.col("fits")), gaps, group).where(off < F.col("gap"))
            .groupBy(*group).agg(F.min(F.struct(off, F.col("key"), F.col("row")))["row"].alias("last")))
    copies = F.col("epochs") + (F.col("fits") | F.coalesce(F.col("row") == F.col("last"), F.lit(False))).cast("bigint")
    return (join_hot(ordered, last, group, "left").withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def take_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns.

    Rows that share a ``doc_id`` are all taken as often as the one taken most.
    """
    copies = mix(docs, seed).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0")
    joined = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
