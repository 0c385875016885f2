"""Document quality: fixed rules on words and lines, then a trained verdict.

The verdict is a logistic regression over hashed word and character n-grams, fitted on
labelled documents and calibrated to probabilities on labelled documents held out from the
fit. Texts are scored in Arrow batches against fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.batches import keep_texts, per_text
from shopstream.llm.words import ODD, cut, scramble, text_bytes, totals, word_hashes, words

SYMBOLS = "#*$%&|<>"
BITS = 16
LEAST = 0.2  # good documents rate far above, bad ones far below
FAMILIES = 4  # words, word pairs, runs of 3 and of 5 bytes
COLUMNS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
           "base_failed boolean, quality double, kept boolean")


@dataclass
class Model:
    """Weights of the hashed n-grams, and the line from score to log-odds."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0


def rule_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and repeated word runs."""
    data, starts = text_bytes(texts)
    found = words(data, starts)
    space = np.isin(data, [0x20, *range(0x09, 0x0E)])
    of = np.repeat(np.arange(len(starts) - 1), np.diff(found.bounds))
    return {
        "n_words": np.diff(found.bounds),
        "word_chars": totals(~space & ((data & 0xC0) != 0x80), starts),
        "n_symbols": totals(np.isin(data, list(SYMBOLS.encode())), starts),
        "n_dup_lines": duplicate_lines(data, starts, space),
        "n_repeat_words": totals(in_repeated_run(found.codes, of, 5), found.bounds),
    }


def duplicate_lines(data: np.ndarray, starts: np.ndarray, space: np.ndarray) -> np.ndarray:
    """For each text, its lines with a word that equal an earlier one."""
    lines = cut(data, starts, data != 10)
    filled = np.array([bool(line.strip(b" \t\n\v\f\r")) for line in lines.values.to_pylist()], bool)
    of = np.repeat(np.arange(len(starts) - 1), np.diff(lines.bounds))
    again = pd.Series(of * (len(lines.values) + 1) + lines.codes).duplicated().to_numpy()
    return totals(again & filled[lines.codes], lines.bounds)


def in_repeated_run(codes: np.ndarray, of: np.ndarray, size: int) -> np.ndarray:
    """Whether each word is in a run of ``size`` words that its text has twice or more.

    Runs are numbered exactly: a run one word longer is a pair of a run's number and a word.
    """
    runs, span = of * 1, np.int64(codes.max(initial=0) + 1)
    covered = np.zeros(len(codes), bool)
    if len(codes) < size:
        return covered
    for i in range(size):
        n = len(codes) - i
        runs = pd.factorize(runs[:n] * span + codes[i:])[0].astype(np.int64)
    whole = of[:n] == of[size - 1:]
    often = (np.bincount(runs[whole], minlength=runs.max() + 1)[runs] > 1) & whole
    for i in range(size):
        covered[i:i + n] |= often
    return covered


def ngrams(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each family of n-grams, the hashed bucket of each and the bounds of each text."""
    data, starts = text_bytes(texts)
    found = words(data, starts)
    hashes = scramble(word_hashes(found))
    pairs = scramble(hashes[:-1] * ODD + hashes[1:])
    grams = [(hashes, found.bounds), (pairs, np.minimum(found.bounds, len(pairs)))]
    wide = data.astype(np.uint64)
    for size in (3, 5):
        code = np.zeros(max(0, len(data) - size + 1), np.uint64)
        for i in range(size):
            code = code << np.uint64(8) | wide[i:i + len(code)]
        grams.append((scramble(code), np.minimum(starts, len(code))))
    shift = np.uint64(64 - BITS)
    return [((h >> shift).astype(np.int64) + (i << BITS), bounds) for i, (h, bounds) in enumerate(grams)]


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The mean weight of each text's n-grams, summed over the families."""
    total = np.zeros(len(texts))
    for buckets, bounds in ngrams(texts):
        running = np.append(0.0, np.cumsum(weights[buckets]))
        total += np.diff(running[bounds]) / np.maximum(1, np.diff(bounds))
    return total


def fit(buckets: list[np.ndarray], shares: list[np.ndarray], good: np.ndarray, rounds: int = 120) -> Model:
    """Fit on four fifths of the rows, calibrate on the rest.

    ``buckets`` and ``shares`` give each row's n-gram buckets and their share of its family.
    Both classes weigh the same in the fit; the calibration goes by the rows as they are.
    """
    size = np.array([len(b) for b in buckets])
    of, flat, value = np.repeat(np.arange(len(size)), size), np.concatenate(buckets), np.concatenate(shares)
    held = np.arange(len(good)) % 5 == 4
    weight = np.where(good, 0.5 / max(1, good[~held].sum()), 0.5 / max(1, (~good)[~held].sum())) * ~held
    model = np.zeros(FAMILIES << BITS)
    seen = np.full(len(model), 1e-12)
    score = np.zeros(len(good))
    for _ in range(rounds):
        error = weight * (good - 1 / (1 + np.exp(-score)))
        slope = np.bincount(flat, value * error[of], len(model))
        seen += slope * slope
        model += 0.5 * slope / np.sqrt(seen)
        score = np.bincount(of, value * model[flat], len(good))
    a, b = calibrate(score[held], good[held])
    return Model(model, a, b)


def calibrate(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """The line ``a * score + b`` whose logistic fits the outcomes, by Newton's steps.

    The outcomes are smoothed by one more row of each class, so that a score that divides
    them perfectly still gives finite odds.
    """
    wanted = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    spread = max(float(score.std()), 1e-9)
    rows = np.stack([(score - score.mean()) / spread, np.ones(len(score))])
    line = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-line @ rows))
        curve = (rows * chance * (1 - chance)) @ rows.T + 1e-3 * np.eye(2)
        line += np.clip(np.linalg.solve(curve, rows @ (wanted - chance) - 1e-3 * line), -2, 2)
    return float(line[0] / spread), float(line[1] - line[0] * score.mean() / spread)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 800) -> Model | None:
    """A model from at most ``per_class`` good and as many bad labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). The rows taken are those with the
    lowest hashes, the same in each run; only their hashed n-grams reach the driver. Without
    documents of both classes there is no model.
    """
    usable = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = [usable.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for q in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1])
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most 2 * per_class rows

    def start():
        def compute(texts: pa.Array) -> dict:
            rows = [([], []) for _ in range(len(texts))]
            for buckets, bounds in ngrams(texts):
                for (own, share), a, b in zip(rows, bounds[:-1], bounds[1:]):
                    distinct, counts = np.unique(buckets[a:b], return_counts=True)
                    own.append(distinct)
                    share.append(counts / max(1, b - a))
            return {"buckets": pa.array([np.concatenate(b).astype(np.int32) for b, _ in rows], pa.list_(pa.int32())),
                    "shares": pa.array([np.concatenate(s).astype(np.float32) for _, s in rows], pa.list_(pa.float32()))}

        return compute

    found = per_text(texts, start, "buckets array<int>, shares array<float>").toArrow().to_pandas()
    found = found.drop_duplicates("doc_id").merge(chosen.toPandas(), on="doc_id").sort_values("doc_id")
    good = found["quality"].to_numpy() == 1
    if len(good) < 10 or good.all() or not good.any():
        return None
    order = np.argsort(np.random.default_rng(0).random(len(good)))
    return fit([found["buckets"].iloc[i] for i in order], [found["shares"].iloc[i] for i in order], good[order])


def verdicts(model: Model | None, least: float) -> Callable[[pa.Array], dict]:
    """A function from texts to the columns of ``rate_quality``."""
    def compute(texts: pa.Array) -> dict:
        found = rule_measures(texts)
        failed = (found["n_words"] < 10) | (100 * found["n_repeat_words"] > 20 * found["n_words"])
        if model is None:
            return found | {"base_failed": failed, "quality": pa.nulls(len(texts), pa.float64()), "kept": ~failed}
        chance = 1 / (1 + np.exp(-(model.slope * scores(texts, model.weights) + model.shift)))
        return found | {"base_failed": failed, "quality": chance, "kept": ~failed & (chance >= least)}

    return compute


def rate_quality(docs: DataFrame, model: Model | None, least: float = LEAST) -> DataFrame:
    """``doc_id``, the rule counts, ``base_failed``, ``quality`` and ``kept`` of every row of ``docs``.

    ``base_failed``: fewer than 10 words, or over a fifth of them in runs of five words that
    the text repeats. ``quality`` is the calibrated probability that a document is good;
    ``kept`` needs at least ``least`` of it and passed rules. Without a model the rules decide
    and ``quality`` is null. A null text has no words, and so fails.
    """
    return per_text(docs, lambda: verdicts(model, least), COLUMNS)


def keep_good(docs: DataFrame, model: Model | None, least: float = LEAST) -> DataFrame:
    """The rows of ``docs`` that ``rate_quality`` keeps, with all their columns."""
    return keep_texts(docs, lambda: verdicts(model, least))
