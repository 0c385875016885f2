"""Render logged conversations for training, without those that a longer one contains.

Chat logs often hold a snapshot after every turn. Each is a prefix of the next, so only the
longest is worth keeping. Rolling hashes of turn prefixes find the others by one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.shared import cut_lineage, join_hot, running_total

BLOCK = 1024
PART = 256


def number_turns(turns: DataFrame) -> DataFrame:
    """Add ``place`` (0, 1, ...) of each turn in its conversation, and its ``block``.

    Turns follow their ``turn`` numbers, equal numbers their role and text.
    """
    order = [F.col("turn").asc_nulls_last(), F.col("role").asc_nulls_last(), F.col("text").asc_nulls_last()]
    coarse = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(2**62)).cast("bigint")
    counted = turns.withColumn("range", coarse).withColumn("one", F.lit(1))
    return running_total(counted, "one", "range", order, ["conv_id"], "place").withColumn("block", F.floor(F.col("place") / BLOCK))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id, place, prefix``: two sums of hashes over each turn and those before it.

    A turn's hash covers its place, so equal sums mean equal turns in equal order. The sums
    are modulo 2^31 twice over (62 bits) and cannot overflow.
    """
    parts = [F.pmod(F.xxhash64(F.lit(i), "place", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))), F.lit(2**31)) for i in range(2)]
    turns = turns.select("conv_id", "place", "block", *[part.alias(f"hash{i}") for i, part in enumerate(parts)])  # the texts stay behind
    for i in range(2):
        turns = cut_lineage(running_total(turns, f"hash{i}", "block", [F.col("place")], ["conv_id"], f"before{i}"))
    sums = [F.pmod(F.col(f"before{i}") + F.col(f"hash{i}"), F.lit(2**31)) for i in range(2)]
    return turns.select("conv_id", "place", (F.shiftleft(sums[0], 31) + sums[1]).alias("prefix"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns`` of the conversations that no other continues or repeats.

    Of equal conversations the one with the smallest id stays.
    """
    hashed = prefix_hashes(turns)
    whole = hashed.groupBy("conv_id").agg(F.max(F.struct("place", "prefix")).alias("last")).select("conv_id", "last.*")
    first = whole.groupBy("place", "prefix").agg(F.min("conv_id").alias("conv_id"))
    # A conversation goes on after a prefix if the prefix is not its last turn.
    longer = join_hot(hashed, whole.select("conv_id", F.col("place").alias("end")), ["conv_id"]).where("place < end")
    longer = longer.select("place", "prefix").distinct()
    return first.join(longer, ["place", "prefix"], "left_anti").select("conv_id", (F.col("place") + 1).alias("n_turns"))


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("\n"))


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id, part, n_turns, text`` of every maximal conversation.

    ``turns`` has ``conv_id, turn, role, text``. A turn reads ``<|role|>``, a line break, its
    text and a line break. Conversations over 256 turns come in parts of so many, numbered
    from 0, so that no conversation has to fit in one row. Repeated rows are one turn; rows
    without ``conv_id`` belong to no conversation; a null role reads "unknown", a null text
    is empty.
    """
    turns = cut_lineage(turns.select("conv_id", "turn", "role", "text").where(F.col("conv_id").isNotNull()).distinct())
    turns = cut_lineage(number_turns(turns))
    kept = join_hot(turns.select("conv_id", "place", "role", "text"), cut_lineage(maximal_conversations(turns)), ["conv_id"])
    lines = F.array_sort(F.collect_list(F.struct("place", render_turn(F.col("role"), F.col("text")).alias("line"))))
    return (kept.groupBy("conv_id", F.floor(F.col("place") / PART).alias("part"))
            .agg(F.max("n_turns").alias("n_turns"), F.array_join(lines["line"], "").alias("text")))
