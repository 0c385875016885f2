"""Prepare a document corpus for training: clean, deduplicate, decontaminate, mix, tokenize.

``run(spark, folder)`` applies the stages to ``documents.parquet`` of the folder, which also
holds the ``labels`` and ``benchmark`` tables. Every stage takes what the one before it kept,
written as Parquet in between, so lost executors cost no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.llm import decontamination, mixing, near_duplicates, quality, token_store
from shopstream.llm.batches import read_table
from shopstream.llm.shared import broadcast_small, shared_folder


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not among ``ids``; rows without one stay."""
    return docs.join(broadcast_small(ids.select("doc_id").distinct(), 1_000_000), "doc_id", "left_anti").select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the word rules or that the trained model rejects."""
    model = quality.train(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return quality.keep_good(docs, model)


def deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, by runs of five words."""
    return without(docs, near_duplicates.near_duplicates(docs, size=5).where("not kept"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without(docs, decontamination.find_leaks(docs, read_table(spark, folder, "benchmark")))


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents, some repeatedly, so that the sources reach their target weights."""
    return mixing.take_mix(docs)


def token_output(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token ids as ORC files and return each document's place in them."""
    store = shared_folder(spark, "training-tokens")
    token_store.write_tokens(docs, store)
    return token_store.token_digests(token_store.read_tokens(spark, store))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the result of the last."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        kept = shared_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return docs
