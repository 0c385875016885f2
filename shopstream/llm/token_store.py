"""Token ids in ORC files: ordered by document id, with row indexes and Bloom filters on it.

ORC run-length encodes the integers of each stripe and keeps their minimum and maximum, so
tasks read stripes in parallel and a look-up by document id skips all stripes but its own.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopstream.llm.batches import per_text
from shopstream.llm.bpe import LETTER, OTHER, PreTokenizer
from shopstream.llm.shared import running_total
from shopstream.llm.words import SPACE, Pieces, WordIds, cut, text_bytes

VOCABULARY = "word_bpe_49k.json"


SIGNS = np.isin(np.arange(256), [c for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) not in "'<|>"])
MARK = "\x01"  # stands between words that are encoded together


class Encoder:
    """Token ids of texts, for a vocabulary that drops white space and keeps letters and signs apart.

    Then the ids of a text are those of its words in turn, and those of a word are those of
    its letters and signs, so each distinct piece is encoded once and remembered.
    """

    def __init__(self, path: str, end: int, remembered: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.end = Tokenizer.from_file(path), end
        self.mark, = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.kinds, self.known = PreTokenizer([]), WordIds(self.encode_pieces, remembered)
        self.kinds.kinds[ord("İ")] = OTHER  # in lower case it ends in a dot of its own, which joins the signs after it

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces end to end, and the number of each; a hundred are encoded together."""
        texts = [p.decode() for p in pieces]
        if any(MARK in t for t in texts):
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return np.concatenate([np.array(e.ids, np.int32) for e in found]), np.array([len(e) for e in found])
        joined = [f" {MARK} ".join([*texts[i:i + 100], ""]) for i in range(0, len(texts), 100)]
        ids = np.concatenate([np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
        marks = np.flatnonzero(ids == self.mark)
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def cut(self, texts: pa.Array) -> Pieces:
        """The words of the texts, cut between letters and plain signs.

        Signs of contractions and special tokens stay with their letters, and so do characters
        outside ASCII that are no letters, since they may combine with what is before them.
        """
        data, starts = text_bytes(texts)
        letters, signs = self.kinds.kinds_of(data) == LETTER, SIGNS[data]
        between = np.zeros(len(data), bool)
        between[1:] = letters[1:] & signs[:-1] | signs[1:] & letters[:-1]
        return cut(data, starts, ~SPACE[data], between)

    def __call__(self, texts: pa.Array) -> pa.Array:
        ids, bounds = self.known(self.cut(texts), self.end)
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))


@lru_cache(maxsize=1)
def encoder(path: str, end: int) -> Encoder:
    """The encoder of a file, which a Python worker keeps from task to task with all it remembers."""
    return Encoder(path, end)


def write_tokens(docs: DataFrame, folder: str, vocabulary: str | None = None, end: int = 2) -> None:
    """Write ``doc_id, tokens, place`` of every row of ``docs`` to ORC files in ``folder``.

    Rows go in ascending ``doc_id`` order (nulls first, equal ids by text) over the files and
    within them; ``place`` grows in that order, its high bits numbering the file. Every
    document ends with the id ``end``, which is all there is of a null or empty text.
    ``vocabulary`` is a tokenizer file that drops white space, by default
    ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
    """
    def start():
        encode = encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), end)
        return lambda texts: {"tokens": encode(texts)}

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (per_text(ordered, start, "tokens array<int>").withColumn("place", F.monotonically_increasing_id())
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", 10_000).orc(folder))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("doc_id bigint, tokens array<int>, place bigint").orc(folder)


def token_digests(stored: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each stored document.

    ``start`` counts the ids of all documents before it; the checksum covers its ids as
    little-endian 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            bounds, ids = tokens.offsets.to_numpy(), tokens.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("place"), pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())],
                                             ["doc_id", "place", "n_tokens", "ids_crc32"])

    rows = stored.mapInArrow(run, "doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint")
    rows = rows.withColumn("file", F.shiftright("place", 33))
    return running_total(rows, "n_tokens", "file", [F.col("place")], [], "start").select("doc_id", "start", "n_tokens", "ids_crc32")
