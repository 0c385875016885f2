"""Metric trees grown from their middle, for finding the nearest of a few entries for many points.

Anchors are points far from each other; every other point belongs to its nearest one. The
anchors' balls merge upwards in pairs, the most compact first, and are grown downwards in
the same way. A ball knows the sum and count of its points, so where one entry is nearest to
all of it, none of its points needs a look.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF = 48


@dataclass
class Ball:
    places: np.ndarray
    sums: np.ndarray
    radius: float
    parts: list[Ball] = field(default_factory=list)

    @property
    def centre(self) -> np.ndarray:
        return self.sums / len(self.places)


def lengths(steps: np.ndarray) -> np.ndarray:
    return np.sqrt((steps * steps).sum(-1))


def anchor_groups(points: np.ndarray, count: int) -> list[np.ndarray]:
    """Places of the points of each of up to ``count`` anchors.

    The next anchor is always the point farthest from its own. It can only take points that
    are more than half as far from their anchor as the two anchors are from each other.
    """
    anchors, owner = [0], np.zeros(len(points), np.int64)
    away = lengths(points - points[0])
    while len(anchors) < count and away.max() > 0:
        new = int(away.argmax())
        between = lengths(points[anchors] - points[new])
        maybe = np.flatnonzero(2 * away >= between[owner])
        near = lengths(points[maybe] - points[new])
        moved = near < away[maybe]
        owner[maybe[moved]], away[maybe[moved]] = len(anchors), near[moved]
        anchors.append(new)
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.cumsum(np.bincount(owner))[:-1])


def merge_balls(balls: list[Ball]) -> Ball:
    """One ball over all, by merging the two that are most compact together, again and again."""
    centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
    width = lengths(centres[:, None] - centres) + radii[:, None] + radii
    np.fill_diagonal(width, np.inf)
    balls = list(balls)
    for _ in range(len(balls) - 1):
        i, j = divmod(int(width.argmin()), len(balls))
        a, b = balls[i], balls[j]
        both = Ball(np.concatenate([a.places, b.places]), a.sums + b.sums, 0.0, [a, b])
        both.radius = max(float(lengths(both.centre - part.centre)) + part.radius for part in both.parts)
        balls[i], centres[i], radii[i] = both, both.centre, both.radius
        width[j], width[:, j] = np.inf, np.inf
        row = np.where(np.isinf(width[i]), np.inf, lengths(centres - both.centre) + radii + both.radius)
        width[i], width[:, i] = row, row
    return balls[i] if len(balls) > 1 else balls[0]


def grow(points: np.ndarray, places: np.ndarray) -> Ball:
    own = points[places]
    sums = own.sum(0)
    away = lengths(own - sums / len(own))
    if len(places) <= LEAF or not (own != own[0]).any():
        return Ball(places, sums, float(away.max()))
    return merge_balls([grow(points, places[g]) for g in anchor_groups(own, int(len(own) ** 0.5))])


def runs(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` up to its ``last``, end to end."""
    size = last - first
    return np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)


class MetricTree:
    """A tree over whole-number points, laid out in arrays so that a level is handled at once."""

    def __init__(self, points: np.ndarray):
        root = grow(points, np.arange(len(points)))
        balls, first, parts = [root], [0], []
        for at, ball in enumerate(balls):  # grows as it goes
            parts.append((len(balls), len(balls) + len(ball.parts)))
            start = first[at]
            for part in ball.parts:
                balls.append(part)
                first.append(start)
                start += len(part.places)
        self.order, self.points = root.places, points.astype(np.int32)[root.places]
        self.first = np.array(first)
        self.last = self.first + [len(b.places) for b in balls]
        self.parts = np.array(parts)
        self.sums, self.radius = np.array([b.sums for b in balls]), np.array([b.radius for b in balls])

    def settle(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Whole balls and the entry that owns each, then single points (by place in the tree) and theirs.

        Each part of a ball starts with the candidates that its parent could not rule out. An
        entry is ruled out where another is nearer to every point of the ball; of equally near
        ones the first owns a point.
        """
        found: list[list[np.ndarray]] = [[], [], [], []]
        live, maybe = np.zeros(1, np.int64), np.zeros((1, len(entries)), bool)
        maybe[0, np.unique(entries, axis=0, return_index=True)[1]] = True
        while len(live):
            centre = self.sums[live] / (self.last - self.first)[live, None]
            away = np.where(maybe, lengths(centre[:, None] - entries), np.inf)
            nearest = away.min(1, keepdims=True)
            maybe = away <= (nearest + 2 * self.radius[live, None]) * (1 + 1e-9) + 1e-9
            whole = maybe.sum(1) == 1
            found[0].append(live[whole])
            found[1].append(maybe[whole].argmax(1))
            first, last = self.parts[live].T
            leaf = ~whole & (first == last)
            size = (self.last - self.first)[live[leaf]]
            places = runs(self.first[live[leaf]], self.last[live[leaf]])
            steps = self.points[places].astype(np.int64)[:, None] - entries
            square = np.where(np.repeat(maybe[leaf], size, 0), (steps * steps).sum(2), np.iinfo(np.int64).max)
            found[2].append(places)
            found[3].append(square.argmin(1))
            inner = ~whole & ~leaf
            live, maybe = runs(first[inner], last[inner]), np.repeat(maybe[inner], (last - first)[inner], 0)
        return tuple(map(np.concatenate, found))

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """For each entry, the sums of the points it owns, and in the last column their number."""
        balls, owners, places, nearest = self.settle(entries)
        total = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
        np.add.at(total, owners, np.column_stack([self.sums[balls], (self.last - self.first)[balls]]))
        np.add.at(total, nearest, np.column_stack([self.points[places], np.ones(len(places), np.int64)]))
        return total

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each point, in its given order, the nearest entry and the squared distance to it."""
        balls, owners, places, nearest = self.settle(entries)
        entry = np.zeros(len(self.order), np.int64)
        entry[runs(self.first[balls], self.last[balls])] = np.repeat(owners, (self.last - self.first)[balls])
        entry[places] = nearest
        steps = self.points - entries[entry]
        square, found = (steps * steps).sum(1), np.zeros_like(entry)
        found[self.order] = entry
        errors = np.zeros_like(square)
        errors[self.order] = square
        return found, errors
