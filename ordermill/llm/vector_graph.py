"""A flat neighbour graph of unit vectors, for use inside a task.

Edges are chosen by robust pruning: of a vector's candidates the nearest becomes
a neighbour and removes those much nearer to it than to the vector, then the next
one left, and so on. What stays points in different directions, which lets a
greedy search find its way.
"""

from __future__ import annotations

import numpy as np

DEGREE = 16
CANDIDATES = 48
#: A candidate goes if it is this many times nearer to a chosen neighbour than to the vector.
ALPHA = 1.2
BEAM = 24
#: Vectors handled at a time.
BLOCK = 256
#: Pairs whose cosines are computed at a time.
PAIRS = 1 << 16


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the largest component goes first, so that no square overflows or vanishes."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pruned_neighbours(units: np.ndarray) -> np.ndarray:
    """Up to DEGREE neighbours of each vector among these, robustly pruned; free places hold -1."""
    n, width = len(units), min(CANDIDATES, len(units) - 1)
    chosen = np.full((n, DEGREE), -1)
    for at in range(0, n if width else 0, BLOCK):
        own = np.arange(at, min(at + BLOCK, n))
        rows = np.arange(len(own))
        near = units[own] @ units.T
        near[rows, own] = -np.inf
        candidates = np.argpartition(-near, width - 1, axis=1)[:, :width]
        candidates = np.take_along_axis(candidates, np.argsort(-np.take_along_axis(near, candidates, 1), axis=1, kind="stable"), 1)
        distance = _distance(np.take_along_axis(near, candidates, 1))
        among = units[candidates]
        between = _distance(among @ among.transpose(0, 2, 1))
        left = np.ones(candidates.shape, bool)
        for place in range(DEGREE):
            first = left.argmax(axis=1)
            has = left[rows, first]
            if not has.any():
                break
            chosen[own[has], place] = candidates[rows[has], first[has]]
            left &= ALPHA * between[rows, first] > distance
            left[rows, first] = False
    return chosen


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def medoid(units: np.ndarray) -> int:
    """The vector nearest to the middle of all."""
    return int((units @ units.mean(axis=0)).argmax())


def components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place reachable from each of ``n`` places over the edges ``a``-``b``."""
    low = np.arange(n)
    while (apart := low[a] != low[b]).any():
        a, b = a[apart], b[apart]
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, low[a], least)
        np.minimum.at(low, low[b], least)
        while (low[low] != low).any():
            low = low[low]
    return low


class VectorGraph:
    """Unit vectors with the edges ``a`` to ``b``, taken both ways, and the places where searches start."""

    def __init__(self, units: np.ndarray, a: np.ndarray, b: np.ndarray, starts: np.ndarray):
        self.units, self.starts = units, np.unique(starts)
        self._link(a, b)

    def _link(self, a: np.ndarray, b: np.ndarray) -> None:
        n = len(self.units)
        codes = np.unique(np.concatenate([a * n + b, b * n + a]))
        self.sources, self.targets = codes // n, codes % n
        self.offsets = np.searchsorted(self.sources, np.arange(n + 1))

    def _expand(self, queries: np.ndarray, places: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a neighbour of its place that the query has not seen yet."""
        sizes = self.offsets[places + 1] - self.offsets[places]
        skipped = np.repeat(self.offsets[places] - np.cumsum(sizes) + sizes, sizes)
        owners, found = np.repeat(queries, sizes), self.targets[np.arange(sizes.sum()) + skipped]
        fresh = ~seen[owners, found]
        codes = np.unique(owners[fresh] * len(self.units) + found[fresh])
        owners, found = codes // len(self.units), codes % len(self.units)
        seen[owners, found] = True
        return owners, found

    def cosines(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        parts = (slice(at, at + PAIRS) for at in range(0, len(a), PAIRS))
        return np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", self.units[a[p]], self.units[b[p]]) for p in parts)])

    def greedy(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of each of the vectors ``own`` and the nearest that a greedy search from the starts finds.

        A search holds the BEAM nearest places so far and follows the nearest one
        not followed yet, until none is left.
        """
        rows = np.arange(len(own))
        seen = np.zeros((len(own), len(self.units)), bool)
        seen[rows, own] = True
        seen[:, self.starts] = True
        beam = np.broadcast_to(self.starts, (len(own), len(self.starts)))
        near = self.units[own] @ self.units[self.starts].T
        left = np.ones(beam.shape, bool)
        while left.any():
            best = np.where(left, near, -np.inf).argmax(axis=1)
            active = left[rows, best]
            left[rows, best] = False
            queries, found = self._expand(rows[active], beam[rows[active], best[active]], seen)
            if len(queries):
                place = np.arange(len(queries)) - np.searchsorted(queries, queries)
                more = np.full((len(own), place.max() + 1), -1)
                cosines = np.full(more.shape, -np.inf)
                more[queries, place], cosines[queries, place] = found, self.cosines(own[queries], found)
                beam, near, left = np.hstack([beam, more]), np.hstack([near, cosines]), np.hstack([left, more >= 0])
            if beam.shape[1] > BEAM:
                top = np.argpartition(-near, BEAM - 1, axis=1)[:, :BEAM]
                beam, near, left = (np.take_along_axis(x, top, 1) for x in (beam, near, left))
        found = np.isfinite(near) & (beam != own[:, None])
        return own[np.nonzero(found)[0]], beam[found]

    def add_near(self, similarity: float) -> None:
        """Link every vector to those within ``similarity`` that its greedy search finds."""
        pairs = [self.greedy(np.arange(at, min(at + BLOCK, len(self.units)))) for at in range(0, len(self.units), BLOCK)]
        a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
        near = self.cosines(a, b) >= similarity
        self._link(np.append(self.sources, a[near]), np.append(self.targets, b[near]))

    def within(self, own: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of each of the vectors ``own`` and another within ``similarity`` of it.

        The range expands from the vector over the graph, through everything within it.
        """
        seen = np.zeros((len(own), len(self.units)), bool)
        rows = np.arange(len(own))
        seen[rows, own] = True
        queries, places, pairs = rows, own, []
        while len(queries):
            queries, places = self._expand(queries, places, seen)
            near = self.cosines(own[queries], places) >= similarity
            queries, places = queries[near], places[near]
            pairs.append((own[queries], places))
        a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
        return a, b
