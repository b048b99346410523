"""Rates for target shares against a plain solver, on memberships made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpora import ODD_TEXTS
from ordermill.llm import mixing


def made_documents(spark, n=600, seed=1):
    """Documents that mostly belong to two of four domains at once."""
    drawn = np.random.default_rng(seed)
    member = drawn.dirichlet([0.4] * 4, n)
    words = drawn.integers(0, 500, n)
    rows = [(int(w), m.tolist()) for w, m in zip(words, member, strict=True)]
    return words, member, spark.createDataFrame(rows, "words int, member array<double>")


def domains(*names):
    return mixing.Domains(list(names), [], [], ())


def rates(weighted, start, steps):
    return np.array([r.rate for r in weighted.select(mixing.rate(F.col("member"), start, steps).alias("rate")).collect()])


def test_rates_match_a_plain_solver(spark):
    words, member, weighted = made_documents(spark)
    targets = dict(zip("abcd", (0.28, 0.26, 0.24, 0.22), strict=True))
    found = rates(weighted, *mixing.fit_rates(weighted, domains(*"abcd"), targets))
    have, wanted = words @ member, np.array(list(targets.values()))
    goals = wanted * (have / wanted).max()
    # The smallest change of all words' rates that gives the totals.
    exact = 1 + member @ np.linalg.solve((member * words[:, None]).T @ member, goals - have)
    assert exact.min() > 0 and np.abs(found - exact).max() < 0.01


def test_overlapping_domains_reach_uneven_targets(spark):
    words, member, weighted = made_documents(spark, seed=2)
    found = rates(weighted, *mixing.fit_rates(weighted, domains(*"abcd"), {"a": 0.85, "b": 0.05, "c": 0.05, "d": 0.05}))
    got = (words * found) @ member
    assert found.min() == 0 and np.abs(got / got.sum() - [0.85, 0.05, 0.05, 0.05]).max() < 0.01


def test_unreachable_targets_are_reported(spark):
    weighted = spark.createDataFrame([(100, [0.5, 0.5]), (50, [0.4, 0.6])], "words int, member array<double>")
    with pytest.raises(RuntimeError, match="can't be reached"):
        mixing.fit_rates(weighted, domains("a", "b"), {"a": 0.95, "b": 0.05})


def test_without_labels_every_document_is_taken_once(corpus, spark):
    docs = corpus(["some words here", *ODD_TEXTS])
    rows = mixing.mix_to_targets(docs, spark.createDataFrame([], "doc_id long, domain string")).collect()
    assert [(r.rate, r.copies, r.membership) for r in rows] == [(1.0, 1, None)] * 7
    assert rows[0].mix_words == 3
