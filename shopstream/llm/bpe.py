"""Token counts under a byte-level BPE vocabulary, by merging numpy arrays.

All distinct pre-tokens of a batch lie end to end in one array of symbols. In each round
every pre-token finds the lowest rank among its neighbouring pairs, and all those pairs
merge at once; what survives when no pair is left are its tokens. Very long pre-tokens
(a text without spaces) would need thousands of rounds over all their symbols, so they
keep their pairs sorted by rank and touch only the places that a merge changes.
"""

from __future__ import annotations

import heapq
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.batches import per_text
from shopstream.llm.words import Pieces, cut, text_bytes, totals

VOCABULARY = "byte_bpe_50k.json"
LONG = 400
SPACE, LETTER, NUMBER, OTHER, SPECIAL = range(5)
NONE = np.iinfo(np.int64).max


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Merger:
    """The merges of a tokenizer file, as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        ids = data["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        self.width = len(ids) + 1
        pairs = np.array([ids[a] * self.width + ids[b] for a, b in merges], np.int64)
        made = np.array([ids[a + b] for a, b in merges], np.int64)
        if len(np.unique(made)) < len(made):
            raise ValueError("a token with two merges: its pairs cannot be merged in whole rounds")
        order = np.argsort(pairs)
        self.pairs, self.ranks, self.made = pairs[order], order.astype(np.int64), made
        self.symbols = np.array([ids[c] for _, c in sorted(byte_characters().items())], np.int64)
        self.special = [t["content"] for t in data["added_tokens"]]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NONE)

    def count(self, words: list[bytes]) -> list[int]:
        """The number of tokens of each pre-token."""
        short = [i for i, w in enumerate(words) if len(w) <= LONG]
        counts = np.zeros(len(words), np.int64)
        counts[short] = self._count_short([words[i] for i in short])
        for i in set(range(len(words))) - set(short):
            counts[i] = self._count_long(words[i])
        return counts.tolist()

    def _count_short(self, words: list[bytes]) -> np.ndarray:
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols = self.symbols[np.frombuffer(b"".join(words), np.uint8)]
        counts = np.bincount(owner, minlength=len(words))
        if len(symbols) < 2:
            return counts
        ranks = np.append(self.rank(symbols[:-1], symbols[1:]), NONE)
        ranks[:-1][owner[1:] != owner[:-1]] = NONE
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(ranks, starts)
            lowest = np.repeat(lowest, np.diff(np.append(starts, len(symbols))))
            live = lowest < NONE
            if not live.all():  # finished pre-tokens leave the arrays
                symbols, owner, ranks, lowest = symbols[live], owner[live], ranks[live], lowest[live]
                continue
            hit = every_other(ranks == lowest)
            symbols[hit] = self.made[ranks[hit]]
            counts -= np.bincount(owner[hit], minlength=len(counts))
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            merged = np.zeros(len(symbols), bool)
            merged[hit] = True
            symbols, owner, ranks, merged = symbols[keep], owner[keep], ranks[keep], merged[keep]
            anew = np.flatnonzero(merged | np.append(merged[1:], False))
            inner = anew[anew < len(symbols) - 1]
            ranks[anew] = NONE
            same = inner[owner[inner] == owner[inner + 1]]
            ranks[same] = self.rank(symbols[same], symbols[same + 1])
        return counts

    def _count_long(self, word: bytes) -> int:
        n = len(word)
        symbols = np.append(self.symbols[np.frombuffer(word, np.uint8)], self.width - 1)  # a last one that merges with none
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        ranks = np.append(self.rank(symbols[:-1], symbols[1:]), NONE)
        waiting: dict[int, list[np.ndarray]] = {}
        heap: list[int] = []

        def wait(places: np.ndarray) -> None:
            places = places[ranks[places] < NONE]
            places = places[np.argsort(ranks[places], kind="stable")]
            for part in np.split(places, np.flatnonzero(np.diff(ranks[places])) + 1) if len(places) else []:
                r = int(ranks[part[0]])
                if r not in waiting:
                    heapq.heappush(heap, r)
                waiting.setdefault(r, []).append(part)

        wait(np.arange(n))
        left = n
        while heap:
            r = heapq.heappop(heap)
            at = np.unique(np.concatenate(waiting.pop(r)))
            at = at[ranks[at] == r]
            if not len(at):
                continue
            chained = np.append(False, after[at[:-1]] == at[1:])
            begun = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
            at = at[(np.arange(len(at)) - begun) % 2 == 0]
            gone = after[at]
            symbols[at], ranks[gone] = self.made[r], NONE
            after[at] = after[gone]
            before[after[at]] = at
            left -= len(at)
            anew = np.unique(np.concatenate((at, before[at][before[at] >= 0])))
            ranks[anew] = self.rank(symbols[anew], symbols[after[anew]])
            wait(anew)
        return left


def every_other(hits: np.ndarray) -> np.ndarray:
    """The places of ``hits`` without those that overlap the one before (``a a a`` merges once)."""
    places = np.flatnonzero(hits)
    begun = np.maximum.accumulate(np.where(np.append(True, np.diff(places) > 1), np.arange(len(places)), 0))
    return places[(np.arange(len(places)) - begun) % 2 == 0]


def character_kinds() -> np.ndarray:
    """For each code point: white space, letter, number or other."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for kind, known in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.findall(known, every):
            kinds[ord(run[0]):ord(run[-1]) + 1] = kind
    return kinds


class PreTokenizer:
    """Cuts texts into pre-tokens: words, numbers and signs with one space before them,
    contractions, and the white space that is left."""

    def __init__(self, special: list[str]):
        self.kinds, self.special = character_kinds(), [s.encode() for s in special]

    def kinds_of(self, data: np.ndarray) -> np.ndarray:
        """The kind of the character that each byte belongs to."""
        kinds = self.kinds[data]
        for low, size in ((0xC0, 2), (0xE0, 3), (0xF0, 4)):
            lead = np.flatnonzero((data >= low) & (data < 256 - (128 >> size)))
            point = (data[lead] & (127 >> size)).astype(np.int64)
            for i in range(1, size):
                point = point << 6 | data[lead + i] & 63
            for i in range(size):
                kinds[lead + i] = self.kinds[point]
        return kinds

    def __call__(self, data: np.ndarray, starts: np.ndarray) -> Pieces:
        if not len(data):
            return cut(data, starts, np.ones(0, bool))
        kinds = self.kinds_of(data)
        fresh = np.zeros(len(data) + 1, bool)
        fresh[starts] = True
        for word in self.special:
            at, raw = -1, data.tobytes()
            while (at := raw.find(word, at + 1)) >= 0:
                kinds[at:at + len(word)] = SPECIAL
                fresh[[at, at + len(word)]] = True
        ends = fresh.copy()
        fresh[1:-1] |= kinds[1:] != kinds[:-1]

        # The last of several spaces goes with what follows it, or stands alone if it is no plain space.
        begins = np.flatnonzero(fresh[:-1])
        after = np.append(begins[1:], len(data))
        space = (kinds[begins] == SPACE) & ~ends[after]
        after = after[space]
        last = after - 1
        while (inner := (data[last] & 0xC0) == 0x80).any():
            last = last - inner
        fresh[last] = True
        plain = after[data[last] == 0x20]
        fresh[plain] = False

        # A lone apostrophe takes the letters of a contraction with it.
        mark = np.flatnonzero((data == 0x27) & fresh[:-1] & fresh[1:] & ~ends[1:])
        mark = mark[kinds[mark + 1] == LETTER]
        one, two = data[mark + 1], data[np.minimum(mark + 2, len(data) - 1)]
        short = mark[np.isin(one, list(b"stmd"))]
        whole = ~fresh[np.minimum(mark + 2, len(data))]
        long = mark[whole & ((two == ord("e")) & np.isin(one, list(b"rv")) | (one == ord("l")) & (two == ord("l")))]
        fresh[short + 1] = fresh[long + 1] = False
        fresh[short + 2] = fresh[long + 3] = True
        return cut(data, starts, np.ones(len(data), bool), fresh[:-1])


class Counter:
    """Counts tokens of texts; remembers the counts of pre-tokens seen, up to ``remembered``."""

    def __init__(self, path: str, remembered: int = 300_000):
        self.merger, self.known, self.remembered = Merger(path), {}, remembered
        self.pre_tokens = PreTokenizer(self.merger.special)
        self.special = {s.encode(): 1 for s in self.merger.special}

    def __call__(self, texts: pa.Array) -> np.ndarray:
        pieces = self.pre_tokens(*text_bytes(texts))
        distinct = pieces.values.to_pylist()
        if len(self.known) > self.remembered:
            self.known.clear()
        self.known.update(self.special)
        fresh = [w for w in distinct if w not in self.known]
        self.known.update(zip(fresh, self.merger.count(fresh)))
        sizes = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        return totals(sizes[pieces.codes], pieces.bounds)


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``docs``.

    ``vocabulary`` is the path of a tokenizer file that every executor can open; without it,
    ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR. Special tokens written out in
    a text count as one token. A null text counts as empty: no bytes, no tokens. Repeated
    rows are counted each.
    """
    def start():
        count = Counter(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        return lambda texts: {"n_bytes": pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), "n_tokens": count(texts)}

    return per_text(docs, start, "n_bytes bigint, n_tokens bigint").withColumn("over_limit", F.col("n_tokens") > limit)
