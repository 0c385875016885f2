"""Find secrets in texts: fixed patterns, then a character network over all other candidates.

The patterns give the certain findings. Every other run of key-like characters is a
candidate, short or long: a small convolutional network, in numpy, reads all its characters
and those around it. It learns from every finding and every other candidate of all texts,
and from made-up keys and look-alikes in their places, so that it goes by what a random key
looks like and not by the few kinds that the patterns know.

No text is left out, and none leaves its task: a filter sees five characters of a few groups,
so counts of such runs are all that the filters need, and counts of rounded responses are all
that the output, its calibration and the threshold need. Both tables have a fixed size.
"""

from __future__ import annotations

import hashlib
import random
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.batches import per_text, slices

KINDS = ["assign", "access", "hex", "learned"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
NAMES = ["passw", "secret", "token", "apikey", "api_key"]  # one of which every assignment holds
COLUMNS = "n_assign bigint, n_access bigint, n_hex bigint, n_learned bigint, base_sha256 string, spans string"

SHORTEST = 6
AROUND = 16  # characters read on each side of a candidate
WIDTH, FILTERS = 5, 16
EDGE = WIDTH // 2
BLOCK = 200_000  # characters convolved at once
GROUPS = ["", " \t\n", "aeiou", "bcdf", "ghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "0123456789", "=:", "\"'", "-", "_", "+/", ".,;", "@", "#*$%&|<>!?"]
GROUP_OF = np.full(129, len(GROUPS), np.uint8)  # the last is any character outside ASCII
for _group, _characters in enumerate(GROUPS):
    GROUP_OF[[ord(c) for c in _characters]] = _group
KEY_LIKE = np.zeros(129, bool)
KEY_LIKE[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"]] = True


RUNS = (len(GROUPS) + 1) ** WIDTH  # all runs of characters that a filter can tell apart
UNIT, FARTHEST = 256, 8  # a response is a whole number of 1/256, and counts up to 8 either way
LEVELS = np.array([4, 16, 4, 4, 64, 4])  # to which the pooled responses are rounded
SECRET, MADE_UP_SECRET, OTHER, LOOK_ALIKE = range(4)  # the kinds of examples, which weigh the same


@dataclass
class Network:
    """One convolution, whose filters join to one response at each character: how much it looks like part of a secret.

    A logistic output reads the strongest and the mean response before, in and after a candidate.
    """

    filters: np.ndarray  # place in the filter, character group, filter
    bias: np.ndarray
    joint: np.ndarray
    output: np.ndarray | None = None  # for the pooled responses and a constant, calibrated
    threshold: float = 0.5

    @cached_property
    def responses(self) -> np.ndarray:
        """The response to every run of ``WIDTH`` characters."""
        f, groups = self.filters, len(GROUPS) + 1
        rest = (f[1][:, None, None, None] + f[2][:, None, None] + f[3][:, None] + f[4] + self.bias).reshape(-1, FILTERS)
        heat = np.concatenate([np.maximum(f[0][i] + rest, 0) @ self.joint[:-1] for i in range(groups)]) + self.joint[-1]
        return np.rint(UNIT * np.clip(heat, -FARTHEST, FARTHEST)).astype(np.int32)

    @cached_property
    def chances(self) -> np.ndarray:
        """The chance of every cell."""
        return logistic(cell_values(np.arange(LEVELS.prod())), self.output)

    def respond(self, codes: np.ndarray) -> np.ndarray:
        """The responses centred on all characters but the first and last ``EDGE``."""
        return self.responses.take(runs(codes))[:, None]

    def pool(self, codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """What the output reads of neighbouring candidates ``first`` to ``last``: strongest, then mean responses.

        Characters are convolved in pieces, so a candidate may be of any length.
        """
        low, high = int(first[0]) - AROUND, int(last[-1]) + AROUND
        bounds = np.stack([first - AROUND, first, last, last + AROUND], 1) - low
        top = np.full((len(first), 3), -UNIT * FARTHEST)
        total = np.zeros((len(first), 3), np.int64)
        for start in range(0, high - low, BLOCK):
            stop = min(high - low, start + BLOCK)
            heat = np.append(self.respond(codes[low + start - EDGE:low + stop + EDGE])[:, 0], -UNIT * FARTHEST)
            inside = np.clip(bounds, start, stop) - start
            some = inside[:, 1:] > inside[:, :3]
            pairs = np.stack([inside[:, :3], inside[:, 1:]], 2).ravel()  # even places start a region
            np.maximum(top, np.maximum.reduceat(heat, pairs)[::2].reshape(-1, 3), out=top, where=some)
            total += np.diff(np.append(0, np.cumsum(heat[:-1], dtype=np.int64))[inside], axis=1)
        return np.concatenate([top, total / np.diff(bounds, axis=1)], 1)

    def cells(self, codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The number of each candidate's rounded pooled responses, taking about ``BLOCK`` characters at a time."""
        found, at = [np.zeros(0, np.int64)], 0
        while at < len(first):
            end = max(at + 1, int(np.searchsorted(last, first[at] + BLOCK - 2 * AROUND)))
            share = (self.pool(codes, first[at:end], last[at:end]) / (UNIT * FARTHEST) + 1) / 2
            levels = np.minimum((share * LEVELS).astype(np.int64), LEVELS - 1)
            found.append(np.ravel_multi_index(tuple(levels.T), LEVELS))
            at = end
        return np.concatenate(found)

    def chance(self, codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The calibrated probability that each candidate is a secret."""
        return self.chances[self.cells(codes, first, last)]


def runs(codes: np.ndarray) -> np.ndarray:
    """The number of each run of ``WIDTH`` characters, given as groups."""
    found = codes[:len(codes) - WIDTH + 1].astype(np.int32)
    for i in range(1, WIDTH):
        found *= len(GROUPS) + 1
        found += codes[i:len(codes) - WIDTH + 1 + i]
    return found


def cell_values(cells: np.ndarray) -> np.ndarray:
    """The pooled responses that each cell stands for, and a constant."""
    levels = np.stack([*np.unravel_index(cells, LEVELS)], 1)
    return np.concatenate([(2 * levels + 1) / LEVELS - 1, np.ones((len(cells), 1))], 1)


def logistic(rows: np.ndarray, line: np.ndarray) -> np.ndarray:
    # Summed in one order for any number of rows, so that equal rows have equal chances.
    return 1 / (1 + np.exp(-sum(rows[:, i] * line[i] for i in range(len(line)))))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of the certain findings, in order; kinds may overlap."""
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    return sorted(found)


def lay_out(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts in one array (128 for any outside ASCII), with room between them, and where each starts."""
    room = np.zeros(AROUND + EDGE, np.uint8)
    parts = [np.minimum(np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32), 128).astype(np.uint8) for t in texts]
    starts = np.cumsum([len(room)] + [len(p) + len(room) for p in parts])[:-1]
    return np.concatenate([room, *[x for p in parts for x in (p, room)]]), starts.astype(np.int64)


def candidates(points: np.ndarray, taken: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place (exclusive) of the key-like runs that touch no place of ``taken``."""
    inside, touched = KEY_LIKE[points], np.flatnonzero(taken)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1  # the room around texts is not key-like
    first, last = edges[::2], edges[1::2]
    kept = (last - first >= SHORTEST) & (np.searchsorted(touched, first) == np.searchsorted(touched, last))
    return first[kept], last[kept]


def made_up_secret(draw: random.Random) -> str:
    """A random key: letters and digits of some alphabet, at times after a short prefix or in groups."""
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabet = draw.choice([lower + upper + digits, lower + upper + digits, lower + digits, upper + digits, lower + upper + digits + "+/", lower + upper + digits + "-_"])
    value = "".join(draw.choices(alphabet, k=draw.randrange(16, 65)))
    prefix = "".join(draw.choices(lower, k=draw.randrange(2, 5))) + draw.choice("_-")
    grouped = f"{draw.randrange(10**9, 10**13)}-{value[:32]}"
    return draw.choice([value, value, value + "=", prefix + value, prefix + grouped, prefix + "".join(draw.choices(lower, k=4)) + prefix[-1] + value])


def made_up_look_alike(draw: random.Random, some: list[str]) -> str:
    """A value that is no secret: an identifier, path, date, version, number, UUID or checksum; ``some`` are four words."""
    raw, number = draw.randbytes(32), str(draw.randrange(10**6, 10**12))
    return [
        lambda: str(uuid.UUID(bytes=raw[:16])), lambda: str(uuid.UUID(bytes=raw[:16])).upper(),
        lambda: raw[:draw.choice([4, 8, 10, 11])].hex(), lambda: raw[:draw.choice([16, 20, 32])].hex().upper(),
        lambda: "/".join(["", *some, some[1] + number[:1], "-".join(some[:2])]), lambda: "/".join(some[:3]) + "/" + number[:4],
        lambda: "_".join(some[:3]), lambda: "-".join(some), lambda: "".join(w.capitalize() for w in some[:3]), lambda: some[0] + number[:3],
        lambda: f"20{number[:2]}-{number[2:4]}-{number[4:6]}T{number[:2]}", lambda: number, lambda: "-".join([number[:3], number[3:6], number]),
        lambda: some[0].upper() + "_" + some[1].upper(), lambda: "=" * 20, lambda: "-" * 30,
    ][draw.randrange(16)]()


def examples(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """What the network learns from texts: characters as groups, first and last place of each value, and its kind.

    Values are all certain findings but plain hexadecimal ones, which checksums share, and all
    other candidates. Then follow made-up values: four secrets and look-alikes in the place of
    each finding, and one of both in the place of another candidate of each text.
    """
    points, starts = lay_out(texts)
    taken, room = np.zeros(len(points), bool), AROUND + EDGE
    places, secrets = [], []
    for i, (text, at) in enumerate(zip(texts, starts.tolist())):
        done = 0
        for start, kind, end in base_spans(text):
            taken[at + start:at + end] = True
            if kind != 2:
                start = end - len(ASSIGN.match(text, start)[2]) if kind == 0 else start
                places += [(i, start, end)] * 4
                if start >= done and HEX.fullmatch(text, start, end) is None:
                    secrets.append((at + start, at + end))
                    done = end
    first, last = candidates(points, taken)
    found = np.array(secrets, np.int64).reshape(-1, 2)
    kinds = np.repeat([SECRET, OTHER], [len(found), len(first)])
    order = np.argsort(both := np.append(found[:, 0], first))
    yield GROUP_OF[points], both[order], np.append(found[:, 1], last)[order], kinds[order]

    edges = np.searchsorted(first, np.append(starts, len(points))).tolist()
    draws = [random.Random(zlib.crc32(t.encode())) for t in texts]
    spans = list(zip(first.tolist(), last.tolist()))

    def drawn(i: int) -> tuple[int, int]:
        a, b = spans[draws[i].randrange(edges[i], edges[i + 1])]
        return a - int(starts[i]), b - int(starts[i])

    places += [(i, *drawn(i)) for i in range(len(texts)) if edges[i] < edges[i + 1]]
    windows, sizes = [], []
    for i, a, b in places:
        text = texts[i]
        near = [text[slice(*drawn(i))] for _ in range(4)] if edges[i] < edges[i + 1] else []
        words = [w.lower()[:9] if w.isalpha() else "name" for w in near] or ["name"] * 4
        for value in (made_up_secret(draws[i]), made_up_look_alike(draws[i], words)):
            windows.append(text[max(0, a - room):a].rjust(room, "\0") + value + text[b:b + room].ljust(room, "\0"))
            sizes.append(len(value))
    points, starts = lay_out(windows)
    yield GROUP_OF[points], starts + room, starts + room + np.array(sizes, np.int64), np.tile([MADE_UP_SECRET, LOOK_ALIKE], len(places))


def count_all(docs: DataFrame, start: Callable[[], Callable], size: int) -> np.ndarray:
    """How often each of ``size`` numbers occurs among those that ``start()`` finds in the examples of all texts.

    Texts are learned from in two halves, with all copies of a text in one: the function gets
    the half, then the examples. Only counts leave a task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, counts = start(), np.zeros(size, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                halves = [], []
                for text in part.column("text").to_pylist():
                    if text:
                        halves[zlib.crc32(text.encode()) % 2].append(text)
                for half, texts in enumerate(halves):
                    for example in examples(texts) if texts else []:
                        np.add.at(counts, numbers(half, *example), 1)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["number", "n"])

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "number bigint, n bigint")
    found = found.groupBy("number").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[found["number"].to_numpy()] = found["n"].to_numpy()
    return counts


def weigh(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight of secrets and of others in each column of ``counts``, which has a row for each kind."""
    shares = counts / np.maximum(1, counts.sum(1, keepdims=True)) / len(counts)
    return shares[SECRET] + shares[MADE_UP_SECRET], shares[OTHER] + shares[LOOK_ALIKE]


def fit_filters(counts: np.ndarray, rounds: int = 400) -> Network:
    """Filters that tell the characters of secrets from others, by the counts of their runs for each kind."""
    draw, groups = np.random.default_rng(0), len(GROUPS) + 1
    seen = np.flatnonzero(counts.sum(0))
    secret, other = weigh(counts[:, seen])
    places = np.stack(np.unravel_index(seen, (groups,) * WIDTH))
    known = [np.eye(groups, dtype=np.float32)[p] for p in places]
    parts = [draw.normal(0, 0.3, (WIDTH, groups, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), draw.normal(0, 0.3, FILTERS + 1)]
    steady, size = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, rounds + 1):
        filters, bias, joint = parts
        heat = np.maximum(sum(filters[i][places[i]] for i in range(WIDTH)) + bias, 0)
        error = (secret + other) / (1 + np.exp(-(heat @ joint[:-1] + joint[-1]))) - secret
        back = (error[:, None] * joint[:-1] * (heat > 0)).astype(np.float32)
        slopes = np.stack([k.T @ back for k in known]), back.sum(0), np.append(heat.T @ error, error.sum())
        for part, mean, square, slope in zip(parts, steady, size, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            part -= 0.03 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Network(*parts)


def fit_line(rows: np.ndarray, secret: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The line whose logistic fits rows with these weights of secrets and of others, by Newton's steps."""
    line, least = np.zeros(rows.shape[1]), 1e-4 * (secret.sum() + other.sum())
    for _ in range(50):
        chance = logistic(rows, line)
        curve = (rows * ((secret + other) * chance * (1 - chance))[:, None]).T @ rows + least * np.eye(len(line))
        line += np.clip(np.linalg.solve(curve, rows.T @ (secret - (secret + other) * chance) - least * line), -4, 4)
    return line


def train(docs: DataFrame, recall: float = 0.95) -> Network | None:
    """A network from all texts of ``docs``.

    The filters are fitted to each half of the texts and to all. The output, its calibration
    and the threshold, which is the highest that still finds the share ``recall`` of the
    secrets, go by every text as seen by the filters of the other half. Without a few secrets
    and other candidates in both halves there is no network.
    """
    def run_numbers():
        def numbers(half, codes, first, last, kinds):
            size = last - first
            places = np.repeat(first - EDGE - np.cumsum(size) + size, size) + np.arange(size.sum())
            return (half * 4 + np.repeat(kinds, size)) * RUNS + runs(codes)[places]

        return numbers

    counts = count_all(docs, run_numbers, 8 * RUNS).reshape(2, 4, RUNS)
    if counts.sum(2)[:, [SECRET, OTHER]].min() < 5 * SHORTEST:  # characters
        return None
    of_half = [fit_filters(counts[1]), fit_filters(counts[0])]  # each by the other half
    model = fit_filters(counts.sum(0))

    def cell_numbers():
        return lambda half, codes, first, last, kinds: kinds * LEVELS.prod() + of_half[half].cells(codes, first, last)

    counts = count_all(docs, cell_numbers, 4 * LEVELS.prod()).reshape(4, -1)
    seen = np.flatnonzero(counts.sum(0))
    rows, counts = cell_values(seen), counts[:, seen]
    secret, other = weigh(counts)
    line = fit_line(rows, secret, other)
    score = np.stack([rows @ line, np.ones(len(rows))], 1)
    slope, level = fit_line(score, counts[SECRET] + counts[MADE_UP_SECRET], counts[OTHER] + counts[LOOK_ALIKE])
    model.output = slope * line
    model.output[-1] += level
    chance = logistic(rows, model.output)
    order = np.argsort(-chance)
    reached = np.cumsum(secret[order])
    model.threshold = float(chance[order][np.searchsorted(reached, recall * reached[-1])])
    return model


def find_secrets(docs: DataFrame, model: Network | None) -> DataFrame:
    """``doc_id``, findings by kind, and their spans, for every row of ``docs``.

    ``spans`` lists ``kind:start:end`` by start, then kind, in characters, with the end
    exclusive; ``base_sha256`` is the hash of such a list without the learned findings.
    Kinds may overlap each other. A null text counts as empty and has no findings.
    """
    def listed(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def learned(texts: list[str], base: list[list[tuple[int, int, int]]]) -> list[tuple[int, int, int]]:
        """Number of the text, start and end of the candidates that the network takes for secrets."""
        points, starts = lay_out(texts)
        taken = np.zeros(len(points), bool)
        for at, spans in zip(starts, base):
            for start, _, end in spans:
                taken[at + start:at + end] = True
        first, last = candidates(points, taken)
        likely = model.chance(GROUP_OF[points], first, last) >= model.threshold
        of = np.searchsorted(starts, first[likely], "right") - 1
        return list(zip(of.tolist(), (first[likely] - starts[of]).tolist(), (last[likely] - starts[of]).tolist()))

    def start():
        def compute(texts: pa.Array) -> dict:
            texts = [t or "" for t in texts.to_pylist()]
            base = [base_spans(t) for t in texts]
            every = [list(b) for b in base]
            for i, a, b in learned(texts, base) if model and texts else []:
                every[i].append((a, 3, b))
            counts = np.array([np.bincount([kind for _, kind, _ in spans], minlength=4) for spans in every]).reshape(-1, 4)
            return {f"n_{kind}": counts[:, i] for i, kind in enumerate(KINDS)} | {
                "base_sha256": [hashlib.sha256(listed(b).encode()).hexdigest() for b in base],
                "spans": [listed(sorted(e)) for e in every],
            }

        return compute

    return per_text(docs, start, COLUMNS)
