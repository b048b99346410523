"""Clusters against plain integer arithmetic over all centroids."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from ordermill.llm import centroids

SHAPE = "vec_id long, embedding array<float>, label int, cluster string"


def plain_clusters(rows, clusters, rounds, components):
    kept = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v, *_ in rows if v and len(v) == components and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centres = [kept[i] for i in first]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    assign = lambda: {i: min((far(v, c), k) for k, c in enumerate(centres)) for i, v in kept.items()}
    for _ in range(rounds):
        now = assign()
        for k in range(len(centres)):
            own = [kept[i] for i, (_, c) in now.items() if c == k]
            if own:
                centres[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    final = assign()
    total = lambda k=None: sum(d for d, c in final.values() if k in (None, c))
    digest = lambda k: hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest()
    return sorted((i, k, d, total(k), total(), digest(k)) for i, (d, k) in final.items())


@pytest.mark.parametrize("clusters", [1, 7, 16])
def test_clusters_match_plain_arithmetic(spark, clusters):
    drawn = random.Random(clusters)
    middles = [[drawn.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [m + drawn.gauss(0, 0.2) for m in drawn.choice(middles)], 0, "clash") for i in range(300)]
    rows += [(1000 + i, rows[3][1], None, None) for i in range(50)]
    rows += [(2000, None, 1, ""), (2001, [], 1, ""), (2002, [0.0] * 8, 1, ""), (2003, [None] * 8, 1, ""), (2004, [math.nan] * 8, 1, "")]
    rows += [(2005, [math.inf] + [0.0] * 7, 1, ""), (2006, [1.0] * 7, 1, ""), (2007, [-0.001] * 8, 1, "")]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SHAPE).repartition(3), clusters, components=8).collect()
    assert sorted(map(tuple, found)) == plain_clusters(rows, clusters, 3, 8)


def test_few_or_no_vectors(spark):
    empty = spark.createDataFrame([], SHAPE)
    assert centroids.cluster_vectors(empty).count() == 0
    one = spark.createDataFrame([(5, [0.5] * 64, 1, "")] * 3 + [(6, [3e38] * 64, 1, "")], SHAPE)
    assert [tuple(r)[:5] for r in centroids.cluster_vectors(one).collect()] == [(5, 0, 0, 0, 0)] * 3


def test_bounds_hold_and_spare_distances():
    drawn = np.random.default_rng(1)
    middles = drawn.integers(-1000, 1000, (12, 16))
    vectors = np.concatenate([m + drawn.integers(-20, 20, (50, 16)) for m in middles])
    pivots = centroids.Pivots(middles[:5])
    near = pivots.distances(vectors)
    for centre, own in zip(middles, pivots.distances(middles), strict=True):
        assert (pivots.lower_bounds(near, own) <= np.sqrt(centroids.squared_distances(vectors, centre))).all()
    best, least, computed = centroids.nearest(vectors, near, middles, pivots)
    exact = np.stack([centroids.squared_distances(vectors, c) for c in middles], axis=1)
    assert (best == exact.argmin(axis=1)).all() and (least == exact.min(axis=1)).all()
    assert computed < exact.size / 2
