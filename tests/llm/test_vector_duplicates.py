"""Links and groups of vectors against comparing all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ordermill.llm import vector_duplicates
from ordermill.llm.vector_graph import VectorGraph, components, medoid, pruned_neighbours, unit_vectors
from test_near_duplicates import groups_of

SHAPE = "vec_id long, embedding array<float>, label int, node string, links int"


def made_vectors(seed, singles, groups, size=32):
    """Random directions, and groups of vectors near one each."""
    drawn = np.random.default_rng(seed)
    parts = [drawn.normal(size=(singles, size))]
    for n in groups:
        parts.append(drawn.normal(size=size) + drawn.normal(size=(n, size)) * 0.15)
    return np.concatenate(parts).astype(np.float32)


def plain_links(rows, similarity):
    usable = [(i, np.array(v, float), label) for i, v, label in rows if v and label is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links = []
    for at, (i, v, label) in enumerate(usable):
        for j, w, other in usable[:at]:
            if label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= similarity:
                links.append((i, j))
    return links


@pytest.mark.parametrize(("region", "shard"), [(1 << 14, 1 << 10), (100, 40)])
def test_links_match_all_pairs(spark, monkeypatch, region, shard):
    monkeypatch.setattr(vector_duplicates, "REGION_ROWS", region)
    monkeypatch.setattr(vector_duplicates, "SHARD_ROWS", shard)
    vectors = made_vectors(1, 400, [2] * 20 + [5] * 10 + [60])
    rows = [(i, v, i % 2 if i < 400 else i // 20 % 2) for i, v in enumerate(vectors.tolist())]
    rows += [(1000 + i, rows[450][1], rows[450][2]) for i in range(40)] + [(1100, [2 * x for x in rows[450][1]], rows[450][2])]
    odd = [None, [], [0.0] * 32, [math.nan] * 32, [None] * 32, [math.inf] + [1.0] * 31, [1.0] * 5, [1e-30] * 5, [3e38] * 5]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(3000, rows[0][1], None)]
    links = plain_links(rows, 0.93)
    count = dict.fromkeys([r[0] for r in rows], 0)
    for pair in links:
        for i in pair:
            count[i] += 1
    group = groups_of(links, count)
    found = vector_duplicates.near_duplicate_vectors(spark.createDataFrame([(*r, "clash", 1) for r in rows], SHAPE).repartition(3)).collect()
    result = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    assert len(found) == len(rows)
    assert all(result[i][0] <= n for i, n in count.items())
    assert sum(r[0] for r in result.values()) >= 0.98 * sum(count.values())
    if region > len(rows):
        assert result == {i: (n, group[i], group[i] == i) for i, n in count.items()}
    else:
        assert sum(result[i][1] == group[i] for i in group) >= 0.98 * len(group)


def test_no_vectors_and_repeated_rows(spark):
    assert vector_duplicates.near_duplicate_vectors(spark.createDataFrame([], SHAPE)).count() == 0
    rows = [(1, [1.0, 0.0], 0, "", 0)] * 3 + [(2, [0.0, 1.0], 0, "", 0)]
    found = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, SHAPE)).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1, True)] * 3 + [(2, 0, 2, True)]


def test_missed_links_are_reported(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "RECALL", 1.1)
    with pytest.raises(RuntimeError, match="links were found"):
        vector_duplicates.near_duplicate_vectors(spark.createDataFrame([(1, [1.0, 0.0], 0, "", 0)], SHAPE))


def test_greedy_search_finds_what_shards_kept_apart():
    """Near vectors never share a shard here, so that only the search can link them."""
    first, second = (unit_vectors(v) for v in (made_vectors(2, 600, []), made_vectors(2, 600, []) + 0.1 * made_vectors(3, 600, [])))
    shared = unit_vectors(made_vectors(4, 200, []))
    units = np.concatenate([first, shared, second])
    edges, starts = [], []
    for own in (np.arange(800), np.arange(600, 1400)):
        chosen = pruned_neighbours(units[own])
        a, place = np.nonzero(chosen >= 0)
        edges.append((own[a], own[chosen[a, place]]))
        starts.append(own[medoid(units[own])])
    graph = VectorGraph(units, *(np.concatenate(side) for side in zip(*edges, strict=True)), np.array(starts))
    before = len(graph.within(np.arange(600), 0.93)[0])
    graph.add_near(0.93)
    a, b = graph.within(np.arange(600), 0.93)
    assert before == 0 and len(a) > 0.9 * 600 and (b - a == 800).all()


def test_components_of_a_chain():
    order = np.random.default_rng(0).permutation(500)
    assert (components(501, order[:-1], order[1:])[:500] == 0).all()
    assert components(3, np.array([], int), np.array([], int)).tolist() == [0, 1, 2]
