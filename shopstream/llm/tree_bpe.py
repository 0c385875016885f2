"""Encode and decode texts with a byte-level BPE vocabulary, by joining halves.

The tokens of a piece are found from those of its halves. Only tokens near the seam can
differ in the whole, so a window around it is encoded anew and grows until the tokens on
both sides stand: two neighbours stand if they, taken alone, are encoded as just these two
tokens, and a sequence in which all neighbours stand is the encoding of its bytes. Joining
is associative, so the halves may be cut anywhere. Decoding joins the bytes of neighbouring
tokens, level by level.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopstream.llm.batches import per_text
from shopstream.llm.bpe import PreTokenizer
from shopstream.llm.words import WordIds, text_bytes

VOCABULARY = "byte_bpe_50k.tiktoken"
SHORT = 32  # halves of so many bytes are common enough to remember
FAN = 16
GONE = -1
COLUMNS = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"

Ids = tuple[int, ...]


class TreeEncoder:
    """Encodes pieces of text under a file of ranks (a line for each token: its bytes in base64, its rank)."""

    def __init__(self, path: str, remembered: int = 500_000):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.bytes = {rank: token for token, rank in self.ranks.items()}
        self.half = lru_cache(200_000)(self.join_halves)
        self.seam = lru_cache(200_000)(self.merge_tokens)
        self.stands = lru_cache(200_000)(lambda a, b: self.merge(self.bytes[a] + self.bytes[b]) == (a, b))
        self.pieces, self.known = PreTokenizer([]), WordIds(self.encode_pieces, remembered)

    def merge(self, window: bytes) -> Ids:
        """The tokens of a window by single merges: the lowest rank first, of equal ones the leftmost."""
        ranks, size = self.ranks, len(window)
        after, before = [*range(1, size + 1), size], [*range(-1, size)]
        waiting = [(ranks[window[i:i + 2]], i, i + 2) for i in range(size - 1) if window[i:i + 2] in ranks]
        heapify(waiting)
        while waiting:
            _, i, end = heappop(waiting)
            middle = after[i]
            if middle in (GONE, end) or after[middle] != end:
                continue  # one side has merged with another neighbour
            after[i], after[middle], before[end] = end, GONE, i
            for a, b in ((before[i], end), (i, after[end])):
                if a >= 0 and b > after[a] and window[a:b] in ranks:
                    heappush(waiting, (ranks[window[a:b]], a, b))
        starts = [i for i in range(size) if after[i] != GONE]
        return tuple(ranks[window[i:after[i]]] for i in starts)

    def merge_tokens(self, tokens: Ids) -> Ids:
        return self.merge(b"".join([self.bytes[t] for t in tokens]))

    def join(self, left: Ids, right: Ids) -> Ids:
        """The tokens of the bytes of ``left`` and ``right`` together."""
        i = j = 1
        if self.stands(left[-1], right[0]):
            return left + right
        while True:
            a, b = left[:-i], right[j:]
            window = left[-i:] + right[:j]
            seam = self.seam(window) if len(window) <= 8 else self.merge_tokens(window)
            left_stands, right_stands = not a or self.stands(a[-1], seam[0]), not b or self.stands(seam[-1], b[0])
            if left_stands and right_stands:
                return a + seam + b
            i, j = i * (2 - left_stands), j * (2 - right_stands)

    def join_halves(self, piece: bytes) -> Ids:
        if piece in self.ranks and (len(piece) == 1 or self.merge(piece) == (self.ranks[piece],)):
            return self.ranks[piece],
        middle = len(piece) // 2
        return self.join(self.encode(piece[:middle]), self.encode(piece[middle:]))

    def encode(self, piece: bytes) -> Ids:
        """The tokens of a piece; those of short ones are remembered."""
        return self.half(piece) if len(piece) <= SHORT else self.join_halves(piece)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces end to end, and the number of each. A piece that is a token is that token."""
        found = [(self.ranks[p],) if p in self.ranks else self.encode(p) for p in pieces]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text starts (and the last ends)."""
        return self.known(self.pieces(*text_bytes(texts)))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the tokens, joined from neighbour to neighbour."""
        parts = [self.bytes[i] for i in ids.tolist()]
        while len(parts) > 1:
            parts = [b"".join(parts[i:i + FAN]) for i in range(0, len(parts), FAN)]
        return parts[0] if parts else b""


@lru_cache(maxsize=1)
def encoder(path: str) -> TreeEncoder:
    """The encoder of a file, which a Python worker keeps from task to task with all it remembers."""
    return TreeEncoder(path)


def code_texts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every row of ``docs``.

    Each text is encoded whole and its ids are decoded again; the hashes are those of the ids
    as little-endian 32-bit integers and of the decoded bytes, in lower-case hexadecimal.
    ``ranks`` is the path of a rank file that every executor can open; without it,
    ``byte_bpe_50k.tiktoken`` in the folder named by TOKENIZER_DIR. There are no special
    tokens. A null text counts as empty and has no ids. Repeated rows are coded each.
    """
    def start():
        encode = encoder(ranks or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))

        def compute(texts: pa.Array) -> dict:
            ids, bounds = encode(texts)
            parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            return {"n_tokens": np.diff(bounds), "ids_sha256": [hashlib.sha256(p.astype("<u4")).hexdigest() for p in parts],
                    "decoded_sha256": [hashlib.sha256(encode.decode(p)).hexdigest() for p in parts]}

        return compute

    return per_text(docs, start, COLUMNS)
