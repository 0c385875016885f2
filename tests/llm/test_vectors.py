"""Operators on embeddings and on byte-level tokens, against plain numpy and the library."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from shopstream.llm import eigen, metric_tree, part_codes, tree_bpe, whitening

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "a", "a" * 3000, "=-" * 500, "It's  we'll\n\n x", "<|endoftext|>", "é字🙂　́ \x1c\x85"]


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tree_bpe.VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_texts_equal_the_library(spark, library):
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choices(["th", "er", "ing", "a", "É", "'s", "'", " ", "\n", "1", "字", "=="], k=draw.randrange(80))) for _ in range(300)]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, texts[-1]])], "doc_id bigint, text string, n_tokens int")
    found = tree_bpe.code_texts(rows).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        text = [*texts, texts[-1]][row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_halves_may_be_cut_anywhere(library):
    encoder = tree_bpe.TreeEncoder(os.path.join(os.environ["TOKENIZER_DIR"], tree_bpe.VOCABULARY))
    draw = random.Random(2)
    for _ in range(300):
        word = "".join(draw.choices("aaabeinst", k=draw.randrange(2, 40))).encode()
        cut = draw.randrange(1, len(word))
        assert encoder.join(encoder.encode(word[:cut]), encoder.encode(word[cut:])) == encoder.merge(word)
        assert encoder.decode(np.array(encoder.merge(word))) == word


def embeddings(spark, x: np.ndarray):
    """Vectors with an id and a label, and rows that are no complete vectors among them."""
    rows = [(2 * i, [float(c) for c in v], int(i) % 3 or None) for i, v in enumerate(x)]
    rows += [(1, None, 1), (3, [1.0, None] * 4, 1), (5, [float("nan")] * 8, None), (7, [float("inf")] * 8, 2), (11, [], 2)]
    rows += [(9, [1.0], 2)] if len(x) else []  # shorter than the vector of the smallest id
    return spark.createDataFrame(rows[::-1], "vec_id bigint, embedding array<float>, label int")


def brute_codes(x: np.ndarray, parts: int, entries: int, rounds: int):
    x = np.floor(256 * x.astype(np.float32).astype(float)).astype(int).reshape(len(x), parts, -1)
    books = x[:entries].copy()
    for last in [False] * rounds + [True]:
        square = ((x[:, None] - books) ** 2).sum(3)
        codes = square.argmin(1)
        for part in range(parts) if not last else []:
            for entry in range(len(books)):
                own = x[codes[:, part] == entry, part]
                if len(own):
                    books[entry, part] = own.sum(0) // len(own)
    return codes, square.min(1).sum(1), books.swapaxes(0, 1)


@pytest.mark.parametrize("count", [0, 3, 700])
def test_codes_equal_brute_force(spark, count):
    x = np.random.default_rng(count).normal(0, 0.1, (count, 8))
    x[count // 2:][:200] = x[:1]  # many copies
    found, books = part_codes.compress(embeddings(spark, x), parts=4, entries=16)
    rows = {r.vec_id: r for r in found.collect()}
    codes, errors, expected = brute_codes(x, 4, 16, 2) if count else ([], [], np.zeros(0))
    assert books.size == expected.size and (books.ravel() == expected.ravel()).all() and set(rows) == {2 * i for i in range(count)}
    for i in range(count):
        assert (rows[2 * i].codes, rows[2 * i].error, rows[2 * i].label) == (codes[i].tolist(), errors[i], i % 3 or None)


def test_trees_find_the_first_of_the_nearest():
    draw = np.random.default_rng(4)
    points = draw.integers(-9, 9, (5000, 3))
    entries = np.concatenate([points[:20], points[:5]])
    square = ((points[:, None] - entries) ** 2).sum(2)
    tree = metric_tree.MetricTree(points)
    nearest, errors = tree.nearest(entries)
    assert np.array_equal(nearest, square.argmin(1)) and np.array_equal(errors, square.min(1))
    assert np.array_equal(tree.totals(entries)[:, -1], np.bincount(nearest, minlength=25))
    assert len(tree.settle(entries)[0]) > 10  # balls that one entry owns whole


def test_whitened_vectors_equal_numpy(spark):
    x = np.random.default_rng(5).normal(0, 0.2, (400, 8)) * [1, 2, 3, 4, 5, 6, 7, 0] + 3
    found, model, error = whitening.whiten(embeddings(spark, x), most=5)
    rows = {r.vec_id: r for r in found.collect()}
    whole = np.floor(64 * x.astype(np.float32).astype(float)) + 1_000_000
    values, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    expected = (whole - whole.mean(0)) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    result = np.array([rows[2 * i].whitened for i in range(400)])
    assert np.allclose(np.abs(result), np.abs(expected), atol=1e-9) and error < 1e-9
    assert np.allclose(model.variances / model.variance, values[::-1][:5] / values.sum())
    sums = whole.astype(int).sum(0)
    assert [rows[2 * i].deviation for i in range(400)] == ((400 * whole.astype(int) - sums) ** 2).sum(1).tolist()
    # Without spread there are no directions, and without vectors no rows.
    assert whitening.whiten(embeddings(spark, x[:1]))[0].first().whitened == []
    assert whitening.whiten(embeddings(spark, x[:0]))[0].count() == 0


def test_eigenvectors_of_equal_values_are_perpendicular():
    basis = np.linalg.qr(np.random.default_rng(6).normal(size=(9, 9)))[0]
    whole = basis @ np.diag([7.0, 5, 5, 5, 1, 1, 0, 0, 0]) @ basis.T
    values, vectors = eigen.leading_components(whole, 6)
    assert np.allclose(values, [7, 5, 5, 5, 1, 1]) and np.allclose(vectors.T @ vectors, np.eye(6)) and np.allclose(whole @ vectors, vectors * values)
