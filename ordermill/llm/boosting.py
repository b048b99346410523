"""Gradient-boosted trees for small numeric tables, with monotonic constraints.

Trees are grown on binned features for the logistic loss and kept as flat
arrays of nodes, so a batch of rows is scored by a few array lookups a level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """All trees in one set of node arrays; a leaf is its own child."""

    base: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(self.depth):
                goes_left = rows[every, self.feature[at]] <= self.threshold[at]
                at = np.where(goes_left, self.left[at], self.right[at])
            total += self.value[at]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    monotonic: dict[int, int] | None = None,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    penalty: float = 1.0,
    min_rows: int = 20,
) -> Trees:
    """Fit trees to 0/1 ``labels``. ``monotonic`` maps a feature to 1 (may only raise the score) or -1 (only lower it).

    With no rows, or one label only, the result is a constant.
    """
    monotonic = monotonic or {}
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    if len(labels) and labels.min() != labels.max():
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T, strict=True)])
        score = np.full(len(labels), base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            grower = _Grower(binned, edges, labels - p, p * (1 - p), monotonic, rate, penalty, min_rows, bins, nodes, score)
            roots.append(grower.grow(np.arange(len(labels)), depth, -np.inf, np.inf))
    table = np.array(nodes or [[0, 0, 0, 0, 0]], dtype=float)
    as_index = lambda k: table[:, k].astype(np.int64)
    return Trees(base, np.array(roots, np.int64), as_index(0), table[:, 1], as_index(2), as_index(3), table[:, 4], depth)


@dataclass
class _Grower:
    binned: np.ndarray
    edges: list[np.ndarray]
    gradient: np.ndarray
    hessian: np.ndarray
    monotonic: dict[int, int]
    rate: float
    penalty: float
    min_rows: int
    bins: int
    nodes: list[list[float]]
    score: np.ndarray

    def grow(self, members: np.ndarray, depth: int, low: float, high: float) -> int:
        """Add the node of these rows and those below it; values stay between ``low`` and ``high``. Returns its index."""
        at = len(self.nodes)
        value = float(np.clip(self.gradient[members].sum() / (self.hessian[members].sum() + self.penalty), low, high))
        self.nodes.append([0, np.inf, at, at, value * self.rate])
        best = self._best_split(members, low, high) if depth else None
        if best is None:
            self.score[members] += value * self.rate
            return at
        feature, cut, left_value, right_value = best
        middle, sign = (left_value + right_value) / 2, self.monotonic.get(feature, 0)
        goes_left = self.binned[feature, members] <= cut
        bounds = {0: (low, high, low, high), 1: (low, middle, middle, high), -1: (middle, high, low, middle)}[sign]
        left = self.grow(members[goes_left], depth - 1, *bounds[:2])
        right = self.grow(members[~goes_left], depth - 1, *bounds[2:])
        self.nodes[at] = [feature, self.edges[feature][cut], left, right, 0]
        return at

    def _best_split(self, members: np.ndarray, low: float, high: float) -> tuple[int, int, float, float] | None:
        g, h, best, most = self.gradient[members], self.hessian[members], None, 1e-6
        own = g.sum() ** 2 / (h.sum() + self.penalty)
        for feature, edges in enumerate(self.edges):
            if not len(edges):
                continue
            at = self.binned[feature, members]
            sums = [np.cumsum(np.bincount(at, x, self.bins + 1))[: len(edges)] for x in (g, h, np.ones(len(g)))]
            gl, hl, nl = sums
            gr, hr, nr = g.sum() - gl, h.sum() - hl, len(g) - nl
            left, right = (np.clip(a / (b + self.penalty), low, high) for a, b in ((gl, hl), (gr, hr)))
            gain = gl**2 / (hl + self.penalty) + gr**2 / (hr + self.penalty) - own
            allowed = (nl >= self.min_rows) & (nr >= self.min_rows) & (self.monotonic.get(feature, 0) * (right - left) >= 0)
            gain = np.where(allowed, gain, 0)
            if gain.max() > most:
                cut = int(gain.argmax())
                best, most = (feature, cut, float(left[cut]), float(right[cut])), gain[cut]
        return best
