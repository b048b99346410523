"""Toxicity by the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF weights over all terms. Telling
terms, those much more frequent in toxic than in other examples, weigh more. A
term is the start of a word, which holds for its inflected forms too, or the fact
that a text has it twice or three times.

The nearest examples are found exactly, in an inverted index with block maxima:
similar examples share a block, and a block is passed over if the largest weights
in it can't add up to one of a text's nearest.

These vote by their similarity. The vote becomes a probability by a logistic
curve, fitted to the votes on the examples themselves, each without its own. A
text without a near example gets the share of toxic labels among the examples
without a telling term.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.corpus import checkpointed, read_corpus

#: Labelled examples of each class in the index, at most, picked by a hash of their id.
EXAMPLES = 3_000
#: A telling term is in this many toxic examples, and this many times as frequent there as in others.
MIN_EXAMPLES = 5
MIN_LIFT = 5.0
TELLING_WEIGHT = 10.0
NEIGHBOURS = 15
#: Examples vote by this power of their similarity.
VOTE_POWER = 2
#: A term in more than this share of the examples is common.
COMMON_SHARE = 0.05
#: Texts compared at a time.
COMPARED_AT_ONCE = 256
#: Examples in a block, blocks computed before others are skipped, and groups by which examples are arranged.
BLOCK = 32
FIRST_BLOCKS = 4
GROUPS = 16
#: More than the rounding of a similarity can be.
ROUNDING = 1e-9
#: The vote of the share of toxic examples among those without a telling term.
PRIOR_WEIGHT = 0.5
#: Letters of a word's start, and how many repeats of it are told apart.
STEM = 5
LEVELS = 3
_WORD = re.compile(r"[^\W\d_]+")


def text_terms(text: str | None) -> dict[str, int]:
    """The starts of a text's words with their counts; ``x+2`` stands for all but the first ``x``, and so on."""
    stems = Counter([w[:STEM] for w in _WORD.findall((text or "").lower())])
    terms = dict(stems)
    for stem, n in stems.items():
        if n > 1:
            for level in range(2, min(n, LEVELS) + 1):
                terms[f"{stem}+{level}"] = n - level + 1
    return terms


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


@dataclass
class ExampleIndex:
    """Unit vectors of examples as postings by term, and by blocks of similar examples.

    The postings of term ``i`` lie from ``offsets[i]`` to ``offsets[i + 1]``; common
    terms come first. ``steepness`` and ``middle`` turn a vote into a probability.
    """

    places: dict[str, int]
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    share_without: float
    steepness: float = 1.0
    middle: float = 0.0

    @classmethod
    def build(cls, examples: Iterable[tuple[int, int, dict[str, int]]], idf: dict[str, float], telling: frozenset[str] = frozenset()) -> ExampleIndex:
        """``examples``: id, label and counts of terms, taken one at a time."""
        names = sorted(idf)
        index = cls({t: i for i, t in enumerate(names)}, np.array([idf[t] for t in names]), *(np.zeros(0, np.int64),) * 5, 0.0)
        ids, toxic, without = [], [], []
        vectors = [(np.zeros(0, np.int32), np.zeros(0))]
        for doc_id, label, counts in examples:
            ids.append(doc_id)
            toxic.append(label)
            vectors.append(index.unit(counts))
            if telling.isdisjoint(counts):
                without.append(label)
        index.share_without = (sum(without) + 0.5) / (len(without) + 2)
        terms, weights = (np.concatenate([v[k] for v in vectors]) for k in (0, 1))
        owners = np.repeat(np.arange(len(ids), dtype=np.int32), [len(v[0]) for v in vectors[1:]])
        common_first = np.argsort(-np.bincount(terms, minlength=len(names)), kind="stable")
        index.places, index.idf = {names[i]: place for place, i in enumerate(common_first.tolist())}, index.idf[common_first]
        terms = np.argsort(common_first)[terms]
        arranged = _similar_together(len(ids), owners, terms, weights, len(names))
        order = np.argsort(terms, kind="stable")
        index.examples, index.weights = np.argsort(arranged).astype(np.int32)[owners[order]], weights[order]
        index.offsets = np.searchsorted(terms[order], np.arange(len(names) + 1))
        index.ids, index.toxic = np.array(ids, np.int64)[arranged], np.array(toxic, np.int64)[arranged]
        return index

    def unit(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Places and weights of a text's terms as a unit vector; terms that no example has only add to its length."""
        places = np.fromiter(map(self.places.get, counts, repeat(-1)), np.int32, len(counts))
        values = 1 + np.log(np.fromiter(counts.values(), float, len(counts)))
        known = places >= 0
        unseen = values[~known] * log(len(self.ids) + 1)
        places, values = places[known], values[known] * self.idf[places[known]]
        return places, values / (np.sqrt(values @ values + unseen @ unseen) or 1.0)

    @cached_property
    def lengths(self) -> np.ndarray:
        """How many examples have each term."""
        return np.diff(self.offsets)

    @cached_property
    def blocks(self) -> np.ndarray:
        """The weights of common terms by block, term and example. Made in each task, as the postings are smaller to send."""
        n = int((self.lengths > COMMON_SHARE * len(self.ids)).sum())
        table, end = np.zeros((-(-len(self.ids) // BLOCK), n, BLOCK)), self.offsets[n]
        own = self.examples[:end]
        table[own // BLOCK, np.repeat(np.arange(n), self.lengths[:n]), own % BLOCK] = self.weights[:end]
        return table

    @cached_property
    def maxima(self) -> np.ndarray:
        """The largest weight of each common term in each block."""
        return self.blocks.max(axis=2, initial=0).T.copy()

    def nearest(self, texts: list[dict[str, int]], n: int = 0) -> list[list[tuple[float, int]]]:
        """Similarity and place of each text's ``n`` nearest examples, exact; equal ones by id.

        Rare terms are counted in full. What common terms can add in a block is
        bounded by their maxima, so after a text's most promising blocks, only
        those are computed that can still hold one of its nearest.
        """
        n, size = n or NEIGHBOURS, len(self.blocks) * BLOCK
        queries, rare = np.zeros((len(texts), self.maxima.shape[0])), np.zeros((len(texts), size))
        for row, counts in enumerate(texts):
            places, weights = self.unit(counts)
            often = places < queries.shape[1]
            queries[row, places[often]] = weights[often]
            places, weights = places[~often], weights[~often]
            starts, lengths = self.offsets[places], self.lengths[places]
            at = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
            rare[row] = np.bincount(self.examples[at], np.repeat(weights, lengths) * self.weights[at], size)
        rare = rare.reshape(len(texts), -1, BLOCK)
        bounds = queries @ self.maxima + rare.max(axis=2, initial=0)
        scores = np.full(rare.shape, -np.inf)
        promising = np.argsort(-bounds, axis=1)[:, : FIRST_BLOCKS + n // BLOCK]
        first = np.zeros(bounds.shape, bool)
        np.put_along_axis(first, promising, True, axis=1)
        self._compute(scores, queries, rare, first)
        least = np.zeros(len(texts))
        if not first.all():
            computed = np.take_along_axis(scores, promising[:, :, None], axis=1).reshape(len(texts), -1)
            least = np.partition(computed, -n, axis=1)[:, -n]
            self._compute(scores, queries, rare, ~first & (bounds + ROUNDING >= least[:, None]))
        return [_largest(own[: len(self.ids)], self.ids, n, low) for own, low in zip(scores.reshape(len(texts), -1), least, strict=True)]

    def _compute(self, scores: np.ndarray, queries: np.ndarray, rare: np.ndarray, wanted: np.ndarray) -> None:
        for block in np.flatnonzero(wanted.any(axis=0)):
            rows = np.flatnonzero(wanted[:, block])
            scores[rows, block] = rare[rows, block] + queries[rows] @ self.blocks[block]

    def votes(self, texts: list[dict[str, int]], own_ids: list[int] | None = None) -> Iterator[tuple[float, list[tuple[float, int]]]]:
        """For each text the share of toxic votes, and the examples that voted; an example with the text's own id doesn't."""
        for row, near in enumerate(self.nearest(texts, NEIGHBOURS + (own_ids is not None))):
            if own_ids is not None:
                near = [(s, i) for s, i in near if self.ids[i] != own_ids[row]][:NEIGHBOURS]
            weights = [s**VOTE_POWER for s, _ in near]
            toxic = sum(w for w, (_, i) in zip(weights, near, strict=True) if self.toxic[i])
            yield (toxic + PRIOR_WEIGHT * self.share_without) / (sum(weights) + PRIOR_WEIGHT), near

    def score(self, texts: list[dict[str, int]]) -> Iterator[tuple[float, list[dict]]]:
        """For each text the calibrated probability of the toxic label, and the examples that voted."""
        for vote, near in self.votes(texts):
            evidence = [{"doc_id": int(self.ids[i]), "similarity": s, "toxic": int(self.toxic[i])} for s, i in near]
            yield float(1 / (1 + np.exp(-self.steepness * (_log_odds(vote) - self.middle)))), evidence


def _log_odds(share: float | np.ndarray) -> float | np.ndarray:
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share))


def fit_probability(votes: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Steepness and middle of the logistic curve from the log odds of votes to the toxic label.

    Weighted logistic regression, held near the vote itself where there is little to learn from.
    """
    x = np.stack([_log_odds(votes), np.ones(len(votes))], axis=1)
    plain = np.array([1.0, 0.0])
    line = plain.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (weights * (p - toxic)) + line - plain
        line -= np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
    steepness = max(float(line[0]), 0.1)
    return steepness, -float(line[1]) / steepness


def _largest(scores: np.ndarray, ids: np.ndarray, n: int, least: float) -> list[tuple[float, int]]:
    """The ``n`` largest positive scores with their places; none of them is below ``least``."""
    near = np.flatnonzero((scores >= least) & (scores > 0))
    if len(near) > n:
        near = near[scores[near] >= np.partition(scores[near], -n)[-n]]
    near = near[np.lexsort((ids[near], -scores[near]))][:n]
    return list(zip(scores[near].tolist(), near.tolist(), strict=True))


def _similar_together(n: int, owners: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int) -> np.ndarray:
    """An order of ``n`` examples in which similar ones are near each other, which keeps block maxima low."""
    group = np.arange(n) * GROUPS // max(n, 1)
    for _ in range(2):
        sums = [np.bincount(terms[own], weights[own], n_terms) for own in (group[owners] == g for g in range(GROUPS))]
        near = [np.bincount(owners, weights * s[terms] / (np.sqrt(s @ s) or 1.0), n) for s in sums]
        group = np.argmax(near, axis=0)
    return np.lexsort((np.max(near, axis=0), group))


def fit_index(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ExampleIndex:
    """An index of at most ``examples`` toxic and as many other documents from ``labels`` (``doc_id``, ``toxic``)."""
    known_labels = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    pick = lambda label: known_labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    picked = checkpointed(pick(0).unionByName(pick(1)))

    @F.pandas_udf("array<struct<term: string, n: int>>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"term": term, "n": n} for term, n in text_terms(t).items()])

    texts = checkpointed(docs.join(F.broadcast(picked), "doc_id").select("doc_id", "toxic", terms("text").alias("terms")))
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not sizes.get(1):
        return ExampleIndex.build([(r.doc_id, 0, {}) for r in texts.select("doc_id").collect()], {})
    seen = texts.select("toxic", F.explode("terms.term").alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    )
    lift = (F.col("bad") / sizes[1]) / ((F.col("good") + 1) / (sizes.get(0, 0) + 1))
    known = seen.select("term", (F.col("bad") + F.col("good")).alias("n"), ((F.col("bad") >= MIN_EXAMPLES) & (lift >= MIN_LIFT)).alias("telling")).collect()
    telling = frozenset(r.term for r in known if r.telling)
    idf = {r.term: log((sum(sizes.values()) + 1) / r.n) * (TELLING_WEIGHT if r.telling else 1) for r in known}
    found = texts.select("doc_id", "toxic", F.col("terms.term").alias("terms"), F.col("terms.n").alias("counts")).orderBy("doc_id")
    counted = ((r.doc_id, r.toxic, dict(zip(r.terms or (), r.counts or (), strict=True))) for r in found.toLocalIterator())
    index = ExampleIndex.build(counted, idf, telling)
    if sizes.get(0):
        index.steepness, index.middle = _calibrated(index, texts, {r.toxic: r["count"] / sizes[r.toxic] for r in known_labels.groupBy("toxic").count().collect() if r.toxic in sizes})
    return index


def _calibrated(index: ExampleIndex, texts: DataFrame, weights: dict[int, float]) -> tuple[float, float]:
    """The probability curve from the votes on the examples; ``weights`` bring the classes to their shares among all labels."""

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), COMPARED_AT_ONCE):
                part = batch.iloc[at : at + COMPARED_AT_ONCE]
                counts = [{t["term"]: t["n"] for t in terms} for terms in part.terms]
                yield pd.DataFrame({"toxic": part.toxic.to_numpy(), "vote": [v for v, _ in index.votes(counts, part.doc_id.tolist())]})

    votes = texts.select("doc_id", "toxic", "terms").mapInPandas(vote, "toxic int, vote double").toPandas().sort_values(["toxic", "vote"])
    toxic = votes.toxic.to_numpy()
    return fit_probability(votes.vote.to_numpy(), toxic, np.where(toxic == 1, weights[1], weights[0]))


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1, and ``evidence``: the nearest examples. Null and empty texts have none."""
    evidence = "evidence array<struct<doc_id: long, similarity: double, toxic: int>>"

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), COMPARED_AT_ONCE):
                part = batch.iloc[at : at + COMPARED_AT_ONCE]
                rows = [(doc_id, *own) for doc_id, own in zip(part.doc_id, index.score([text_terms(t) for t in part.text]), strict=True)]
                yield pd.DataFrame(rows, columns=["doc_id", "score", "evidence"]).astype({"doc_id": batch.doc_id.dtype})

    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, {evidence}")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that aren't held out."""
    docs, labels = read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    scored = score_toxicity(docs, fit_index(docs, labels.where(~held_out(F.col("doc_id")))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
