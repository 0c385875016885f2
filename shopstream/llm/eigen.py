"""Leading eigenvalues and eigenvectors of a symmetric matrix, by way of a tridiagonal one."""

from __future__ import annotations

import numpy as np

CLUSTER = 1e-3  # eigenvalues this near to each other, by the matrix's size, have their vectors kept apart


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and reflectors of the tridiagonal form, by Householder's reflections."""
    a, size = matrix.astype(np.float64).copy(), len(matrix)
    mirrors = np.zeros((max(0, size - 2), size))
    for i in range(size - 2):
        v = a[i + 1:, i].copy()
        v[0] += np.copysign(np.sqrt(v @ v), v[0])
        length = np.sqrt(v @ v)
        if length == 0:
            continue
        v /= length
        mirrors[i, i + 1:] = v
        inner = a[i + 1:, i + 1:]
        p = inner @ v
        w = p - (v @ p) * v
        inner -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[i + 1:, i] -= 2 * v * (v @ a[i + 1:, i])
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each point of ``at``: the negative terms of Sturm's sequence."""
    count, pivot = np.zeros(len(at), np.int64), np.ones(len(at))
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    for d, e in zip(diagonal, np.append(0.0, beside)):
        pivot = d - at - e * e / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_values(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by halving an interval around each."""
    around = np.append(np.abs(beside), 0) + np.append(0, np.abs(beside))
    low, high = np.full(count, (diagonal - around).min()), np.full(count, (diagonal + around).max())
    margin = 4 * np.finfo(float).eps * max(1e-300, float(np.abs([low, high]).max()))
    low, high = low - margin, high + margin
    rank = len(diagonal) - 1 - np.arange(count)  # so many eigenvalues lie below
    for _ in range(120):
        middle = (low + high) / 2
        below = count_below(diagonal, beside, middle) > rank
        low, high = np.where(below, low, middle), np.where(below, middle, high)
    return (low + high) / 2


def solve(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The solution of a tridiagonal system, by elimination with row exchanges."""
    size, tiny = len(diagonal), np.finfo(float).eps * (float(np.abs(diagonal).max() + np.abs(beside).max(initial=0)) or 1.0)
    rows = [[d, e, 0.0] for d, e in zip(diagonal.tolist(), [*beside.tolist(), 0.0])]  # from the diagonal to the right
    x = right.tolist()
    for i in range(size - 1):
        under = [float(beside[i]), *rows[i + 1][:2]]
        if abs(under[0]) > abs(rows[i][0]):
            rows[i], under, x[i], x[i + 1] = under, rows[i], x[i + 1], x[i]
        factor = under[0] / (rows[i][0] or tiny)
        rows[i + 1] = [under[1] - factor * rows[i][1], under[2] - factor * rows[i][2], 0.0]
        x[i + 1] -= factor * x[i]
    for i in reversed(range(size)):
        for k in (1, 2):
            if i + k < size:
                x[i] -= rows[i][k] * x[i + k]
        x[i] /= rows[i][0] if abs(rows[i][0]) > tiny else tiny
    return np.array(x)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Inverse iteration finds a vector for each value; those of close values are made
    perpendicular to each other at every step.
    """
    diagonal, beside, mirrors = tridiagonalise(matrix)
    values = leading_values(diagonal, beside, count)
    spread = CLUSTER * float(np.abs(diagonal).max() + np.abs(beside).max(initial=0))
    draw, vectors = np.random.default_rng(0), np.zeros((len(matrix), count))
    for i, value in enumerate(values):
        close = vectors[:, :i][:, values[:i] - value <= spread]
        v = draw.normal(size=len(matrix))
        for _ in range(5):
            for _ in range(2):
                v = v - close @ (close.T @ v)
            v = solve(diagonal - value, beside, v / np.sqrt(v @ v))
            v /= np.abs(v).max()
        for _ in range(2):
            v = v - close @ (close.T @ v)
        vectors[:, i] = v / np.sqrt(v @ v)
    for v in mirrors[::-1]:
        vectors -= 2 * np.outer(v, v @ vectors)
    return values, vectors
