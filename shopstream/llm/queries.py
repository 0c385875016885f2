"""The corpus queries over a folder of Parquet tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import (bpe, chats, decontamination, licences, mixing, near_duplicates, part_codes, quality, secret_scan,
                            token_store, tree_bpe, warc, whitening)
from shopstream.llm.batches import read_table
from shopstream.llm.shared import cut_lineage, join_hot, shared_folder


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1024 tokens."""
    return bpe.count_tokens(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and the trained quality verdict of each document."""
    docs = read_table(spark, folder, "documents")
    return quality.rate_quality(docs, quality.train(docs, read_table(spark, folder, "labels")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix(read_table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of WARC archives written from all pages, as read back."""
    archive = shared_folder(spark, "pages-warc")
    warc.write_archive(read_table(spark, folder, "pages"), archive)
    return warc.read_archive(spark, archive, with_payload=False).drop("payload")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, as read back from ORC files."""
    store = shared_folder(spark, "tokens-orc")
    token_store.write_tokens(read_table(spark, folder, "documents"), store)
    return token_store.token_digests(token_store.read_tokens(spark, store))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold passages of the benchmark, and of which items."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its place."""
    return licences.find_licences(read_table(spark, folder, "documents"))


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """The logged conversations that no longer one contains, rendered for training."""
    return chats.format_chats(read_table(spark, folder, "conversations"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in each document: counts by kind, spans and their hash."""
    docs = read_table(spark, folder, "documents")
    return secret_scan.find_secrets(docs, secret_scan.train(docs))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents, and which document of each to keep."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def coded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under byte-level BPE, and hashes of its ids and of the decoded bytes."""
    return tree_bpe.code_texts(read_table(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A short code for each embedding and its error, also summed by label, and a hash of the codebooks."""
    codes, books = part_codes.compress(read_table(spark, folder, "embeddings"))
    codes = cut_lineage(codes.select("vec_id", F.struct("label").alias("of"), F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"), "error"))
    sums = codes.groupBy("of").agg(F.sum("error").alias("label_error"))
    book = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_hot(codes, sums, ["of"]).select("vec_id", "code", "error", "label_error", F.lit(book).alias("codebooks_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's place along the main directions of all, scaled to variance one; a row for each direction."""
    found, model, error = whitening.whiten(read_table(spark, folder, "embeddings"))
    shares = F.lit([float(v / model.variance) for v in model.variances]).cast("array<double>")
    rows = found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
                       F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
