"""Words, shingles and lines of whole Arrow batches of text, as flat numpy arrays.

A word is a run of characters other than the space and ``\\t \\n \\v \\f \\r``. A batch is
handled as one byte buffer, so no step loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WORD = r"[^\x20\x09-\x0D]+"

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Pieces:
    """Pieces (words or lines) of a batch of texts, in order.

    ``codes`` numbers the distinct pieces of ``values``; the pieces of text ``i`` are
    those from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    codes: np.ndarray
    values: pa.Array
    bounds: np.ndarray


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (and the last ends).

    A null text counts as empty. ``lower`` lower-cases A-Z.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    return data, starts - starts[0]


def cut(data: np.ndarray, starts: np.ndarray, inside: np.ndarray, fresh: np.ndarray | None = None) -> Pieces:
    """The runs of bytes marked in ``inside``, cut also where ``fresh`` is set and between texts."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] if fresh is None else ~inside[:-1] | fresh[1:]
    heads = starts[:-1][starts[:-1] < len(data)]
    begins[heads] = inside[heads]
    begins = np.flatnonzero(begins)
    kept = data[inside]
    at = np.append(np.cumsum(inside)[begins] - 1, len(kept)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(at), pa.py_buffer(kept)])
    coded = pieces.dictionary_encode()
    return Pieces(coded.indices.to_numpy().astype(np.int64), coded.dictionary, np.searchsorted(begins, starts))


def words(data: np.ndarray, starts: np.ndarray) -> Pieces:
    return cut(data, starts, ~SPACE[data])


class WordIds:
    """Token ids of texts whose pieces are encoded each on its own.

    ``encode`` turns distinct pieces into their ids end to end and the number of each.
    Pieces are remembered, up to about ``most``, so that a frequent one is encoded once.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], most: int):
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, pieces: Pieces, last: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text starts (and the last ends).

        The id ``last``, if any, closes each text.
        """
        distinct = pieces.values.to_pylist()
        if len(self.known) > self.most:
            self.forget()
        fresh = [w for w in distinct if w not in self.known]
        if fresh:
            ids, sizes = self.encode(fresh)
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        first, size, ids = self.ends[at], self.ends[at + 1] - self.ends[at], self.ids
        codes, bounds = pieces.codes, pieces.bounds
        if last is not None:
            first, size, ids = np.append(first, len(ids)), np.append(size, 1), np.append(ids, np.int32(last))
            codes, bounds = np.insert(codes, bounds[1:], len(distinct)), bounds + np.arange(len(bounds))
        length = size[codes]
        ends = np.append(0, np.cumsum(length))
        return ids[np.arange(ends[-1]) + np.repeat(first[codes] - ends[:-1], length)], ends[bounds]


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two bounds."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[bounds])


def word_hashes(pieces: Pieces) -> np.ndarray:
    """A 64-bit hash of each word, the same in every batch."""
    distinct = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in pieces.values.to_pylist()), np.uint64, len(pieces.values))
    return distinct[pieces.codes]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text, its distinct runs of ``size`` words as sorted 64-bit hashes.

    A-Z are lower-cased. A text with fewer words has its whole word sequence as one
    shingle; a null text or one without words has none.
    """
    pieces = words(*text_bytes(texts, lower=True))
    hashes = word_hashes(pieces)
    rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for i in range(size):
        rolled = rolled * ODD + hashes[i:i + len(rolled)]
    rolled = scramble(rolled)
    sets = []
    for a, b in zip(pieces.bounds[:-1], pieces.bounds[1:]):
        if b - a >= size:
            sets.append(np.unique(rolled[a:b - size + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = np.uint64((int(whole) * int(ODD) + int(h)) % 2**64)
            sets.append(scramble(np.array([whole])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
