"""Group near-duplicate documents by tensored MinHash tables and exact checks.

Each document has a small collection of short MinHash keys. A table's key joins two of
them, so 14 keys (42 hashes) serve 91 tables, which would take 546 hashes of their own.
Texts that meet in a table are candidates; links count only after their full shingle sets
have been compared.

A group of thousands of copies meets in the same tables over and over, so candidates are
compared with two of their bucket, not with each other. What this leaves unlinked, though it
met, is compared by its rarest shingles: two sets that overlap by four fifths must share one
of those.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.batches import per_text
from shopstream.llm.components import connected_components
from shopstream.llm.shared import broadcast_small, cut_lineage, join_hot
from shopstream.llm.words import ODD, scramble, shingle_sets


KEYS = 14
HASHES = 3
LEAST = 80  # per cent of the union that linked sets share
COUNTERS = 1 << 18


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, digest, keys`` of every row of ``docs``.

    ``digest`` is the same for equal shingle sets only.
    """
    def start():
        draw = np.random.default_rng(1)
        flips, odds = (draw.integers(0, 2**63, (KEYS * HASHES, 1), np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))

        def keys(shingles: np.ndarray) -> np.ndarray:
            lowest = np.full(KEYS * HASHES, 2**64 - 1, np.uint64)
            for part in np.split(shingles, range(10_000, len(shingles), 10_000)):
                lowest = np.minimum(lowest, ((part ^ flips) * odds).min(1, initial=2**64 - 1))
            joined = np.zeros(KEYS, np.uint64)
            for own in lowest.reshape(HASHES, KEYS):
                joined = scramble(joined * ODD + own)
            return joined.view(np.int64)

        def compute(texts: pa.Array) -> dict:
            sets = shingle_sets(texts, size)
            return {"n_shingles": [len(s) for s in sets], "digest": pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                    "keys": pa.array([keys(s) for s in sets], pa.list_(pa.int64()))}

        return compute

    return per_text(docs, start, "n_shingles bigint, digest binary, keys array<bigint>")


def full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``doc_id, shingles`` of the documents in ``ids``."""
    def start():
        return lambda texts: {"shingles": pa.array([s.view(np.int64) for s in shingle_sets(texts, size)], pa.list_(pa.int64()))}

    wanted = docs.select("doc_id", "text").join(broadcast_small(ids, 1_000_000), "doc_id")
    return cut_lineage(per_text(wanted, start, "shingles array<bigint>").repartition("doc_id"))


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets share enough."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    same, both = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b")
    return pairs.where(100 * same >= LEAST * (both - same)).select("a", "b")


def shared_counts(sets: DataFrame) -> np.ndarray:
    """How often shingles of each of a fixed number of hash classes occur."""
    def run(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy() & (COUNTERS - 1), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["class", "n"])

    found = sets.select("shingles").mapInArrow(run, "class bigint, n bigint").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["class"].to_numpy()] = found["n"].to_numpy()
    return counts


def rare_pairs(sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of different ``nearest`` that may still share enough.

    With shingles in one order, rarest first, linked sets share one among their first fifth,
    and behind the first shared one enough must be left in both. Any order would find all
    links; the rare-first one leaves few pairs that are none.
    """
    counts = shared_counts(sets)

    def run(batches):
        for batch in batches:
            rows = []
            for doc, nearest, shingles in zip(batch.column("doc_id").to_numpy(), batch.column("nearest").to_numpy(), batch.column("shingles")):
                s = shingles.values.to_numpy()
                s = s[np.lexsort((s, counts[s & (COUNTERS - 1)]))][:len(s) - (LEAST * len(s) + 99) // 100 + 1]
                rows.append((s, np.full(len(s), doc), np.full(len(s), nearest), np.full(len(s), len(shingles)), len(shingles) - np.arange(len(s))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*rows)], ["shingle", "doc", "nearest", "size", "left"])

    def enough(left: Column, one: Column, other: Column) -> Column:
        return (100 + LEAST) * left >= LEAST * (one + other)

    first = cut_lineage(sets.mapInArrow(run, "shingle bigint, doc bigint, nearest bigint, size bigint, left bigint"))
    for _ in range(2):  # what has no partner in size or neighbourhood goes, which may leave others without
        mixed = first.groupBy("shingle").agg(F.min("nearest").alias("low"), F.max("nearest").alias("high"), F.min("size").alias("least")).where("low < high")
        first = cut_lineage(join_hot(first, mixed, ["shingle"]).where(enough(F.col("left"), F.col("size"), F.col("least")))
                            .select("shingle", "doc", "nearest", "size", "left"))
    a, b = first.alias("a"), first.alias("b")
    fits = enough(F.least("a.left", "b.left"), F.col("a.size"), F.col("b.size"))
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.nearest") < F.col("b.nearest")) & fits)
    return pairs.select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b")).distinct()


def near_duplicates(docs: DataFrame, size: int = 4) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs``.

    A document's set holds its distinct runs of ``size`` words (A-Z lower-cased); a shorter
    text is one run. Documents are linked if their sets share at least 80 % of their union,
    and form a component with all they reach. The smallest ``doc_id`` names it and is kept.
    Null texts and texts without words are linked with nothing, and so are rows without
    ``doc_id``, which are kept. Rows that repeat one id and text share the verdict.
    """
    known = cut_lineage(sketches(docs, size))
    texts = cut_lineage(known.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
                        .agg(F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("size"), F.any_value("keys").alias("keys")))

    tables = [F.xxhash64(F.lit(i), F.get("keys", F.lit(a)), F.get("keys", F.lit(b))) for i, (a, b) in enumerate(combinations(range(KEYS), 2))]
    placed = texts.select("doc_id", F.explode(F.array(*tables)).alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    met = cut_lineage(join_hot(placed, shared, ["bucket"]).groupBy("doc_id", "low", "high").agg(F.any_value("bucket").alias("bucket")))
    pairs = met.select(F.col("doc_id").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a != b")
    pairs = cut_lineage(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("size").alias(f"size_{side}")), side)
    pairs = pairs.where(100 * F.least("size_a", "size_b") >= LEAST * F.greatest("size_a", "size_b")).select("a", "b")

    sets = full_sets(docs, met.select("doc_id").distinct(), size)
    links = cut_lineage(linked(pairs, sets))

    # Texts that met others of another neighbourhood may have links that no comparison has shown yet.
    ends = links.select(F.explode(F.array("a", "b")).alias("doc_id"), F.least("a", "b").alias("low"))
    lowest = ends.groupBy("doc_id").agg(F.min("low").alias("nearest"))
    named = met.join(lowest, "doc_id", "left").withColumn("nearest", F.coalesce("nearest", "doc_id"))
    open_ends = named.groupBy("low", "high").agg(F.min("nearest").alias("one"), F.max("nearest").alias("other")).where("one < other")
    rest = cut_lineage(join_hot(named, open_ends, ["low", "high"]).select("doc_id", "nearest").distinct())
    more = linked(rare_pairs(sets.join(rest, "doc_id")), sets)
    groups = connected_components(links.unionByName(more))

    verdict = texts.select("digest", "doc_id").join(groups, "doc_id", "left").select("digest", F.coalesce("component", "doc_id").alias("component_id"))
    found = join_hot(known.drop("keys"), verdict, ["digest"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
