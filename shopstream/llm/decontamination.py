"""Find benchmark passages in training documents by spaced-seed hashing.

A seed looks at eight words in a row and ignores fixed ones among them, so two passages
still meet where a word was replaced. All seeds of the benchmark are joined with those of
the documents; where they meet, the aligned words are compared over the whole item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.shared import broadcast_small, cut_lineage

SPAN = 8
# With up to a fifth of 8 to 24 words replaced, wherever they stand, one of these still meets.
MASKS = [(1, 3, 4, 5, 6), (0, 1, 2, 6, 7), (0, 3, 4, 6, 7), (0, 1, 2, 3, 4, 5, 7)]
STRETCH = 24


def word_hashes(text: Column) -> Column:
    """The hash of each word in order, with A-Z lower-cased; null for a text without words."""
    found = F.filter(F.split(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(found, lambda w: F.xxhash64(w))


def seeds(texts: DataFrame, key: str) -> DataFrame:
    """``key, at, seed`` for every place of ``words`` where eight words follow, and every mask."""
    def hashed(at: Column) -> Column:
        return F.array(*[F.xxhash64(F.lit(i), *[F.get("words", at + step) for step in mask]) for i, mask in enumerate(MASKS)])

    places = F.when(F.size("words") >= SPAN, F.sequence(F.lit(0), F.size("words") - SPAN))
    found = texts.select(key, F.flatten(F.transform(places, hashed)).alias("seeds"))
    # The outer form keeps Spark from computing all seeds once more to filter empty texts.
    found = found.select(key, F.posexplode_outer("seeds").alias("at", "seed")).where(F.col("seed").isNotNull())
    return found.withColumn("at", F.floor(F.col("at") / len(MASKS)).cast("int"))


def matched_words(words: Column, hit: Column) -> Column:
    """The most words of one stretch of the item that stand at the same places in ``words``.

    Item and text are aligned by the hit's ``shift``; a running count over the whole item,
    from which the word that leaves the stretch is taken again, sees every stretch.
    """
    def same(i: Column) -> Column:
        return F.coalesce(F.get(hit["item"], i) == F.get(words, i + hit["shift"]), F.lit(False)).cast("int")

    def move(seen: Column, i: Column) -> Column:
        now = seen["now"] + same(i) - same(i - STRETCH)
        return F.struct(now.alias("now"), F.greatest(seen["most"], now).alias("most"))

    none = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))
    return F.aggregate(F.sequence(F.lit(0), F.size(hit["item"]) - 1), none, move, lambda seen: seen["most"])


def stretch_size(hit: Column) -> Column:
    return F.least(F.size(hit["item"]), F.lit(STRETCH))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, item_ids, matched_words`` of the documents that hold a benchmark passage.

    A passage is a stretch of 24 words of an item (``item_id, text``), or all of a shorter
    one, of which at least the share ``least`` stands word for word at the same places in
    the document. ``matched_words`` is the most words matched in one stretch. Rows of one
    ``doc_id`` count as one document; rows without ``doc_id`` are not searched. Texts and
    items under eight words, or null, have no passage.
    """
    items = benchmark.select(F.xxhash64("item_id", "text").alias("item_key"), "item_id", word_hashes(F.col("text")).alias("words"))
    known = seeds(items, "item_key").withColumnRenamed("at", "item_at")
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", word_hashes(F.col("text")).alias("words"))

    # All seeds that meet at one offset of item and document lead to the same comparison.
    hits = seeds(texts, "doc_id").join(broadcast_small(known, 1_000_000), "seed")
    hits = hits.select("doc_id", "item_key", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    hits = cut_lineage(hits)  # three numbers each

    # The item's words join where they are compared, to the few documents with a hit.
    found = texts.join(broadcast_small(hits, 1_000_000), "doc_id").join(items.withColumnRenamed("words", "item"), "item_key")
    found = found.select("doc_id", "words", F.struct("item_id", "item", "shift").alias("hit"))
    found = found.where(matched_words(F.col("words"), F.col("hit")) >= least * stretch_size(F.col("hit")))
    return (found.select("doc_id", "hit.item_id", matched_words(F.col("words"), F.col("hit")).alias("matched")).groupBy("doc_id")
            .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("matched").cast("bigint").alias("matched_words")))
