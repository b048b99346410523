"""Sampling rates that bring the text of each domain to a target share.

A document need not belong to one domain: a naive Bayes classifier, fitted to
labelled documents, gives each document a probability for every domain from how
often certain letter groups occur in it. A document's words count towards the
domains by these probabilities. Projected gradient steps on the least-squares
error of the domain totals then set one rate per document, never negative.

Everything runs as column expressions. A gradient step sums a few numbers per
domain over all documents; only these reach the driver, and the steps taken so
far, put into one expression, give any document's rate.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.corpus import checkpointed, named, read_corpus

#: Letter groups that tell English, French, Spanish and German apart.
LETTER_GROUPS = ("th", "wh", "ing", "eau", "ou", "é", "è", "ción", "ñ", "ó", "sch", "ung", "ä", "ü")
#: Target share of words in each language.
LANGUAGE_TARGETS = {"en": 0.4, "fr": 0.2, "de": 0.2, "es": 0.2}
#: However long a text is, its letter groups count as evidence from this many characters.
EVIDENCE_CHARS = 100
MAX_STEPS = 40
#: How far a share may be from its target after the last step.
ALLOWED_GAP = 0.01
#: Gradient steps end when every domain is this close to its target, relative to it.
TOLERANCE = 0.002


@dataclass(frozen=True)
class Domains:
    """Names, and per domain the log of its share and of each letter group's frequency; the last stands for the rest."""

    names: list[str]
    shares: list[float]
    frequencies: list[list[float]]
    groups: Sequence[str]


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)


def group_frequencies(text: Column, groups: Sequence[str]) -> Column:
    """How often each letter group occurs per byte, and what is left of one."""

    def shares(lower: Column) -> Column:
        size = F.greatest(F.octet_length(lower), F.lit(1))
        return F.array(*((F.octet_length(lower) - F.octet_length(F.replace(lower, F.lit(g), F.lit("")))) / len(g.encode()) / size for g in groups))

    return named(named(F.lower(F.coalesce(text, F.lit(""))), shares), lambda f: F.concat(f, F.array(F.lit(1.0) - _sum(f))))


def fit_domains(docs: DataFrame, labelled: DataFrame, groups: Sequence[str] = LETTER_GROUPS) -> Domains:
    """Fit the classifier to ``labelled`` documents (``doc_id``, ``domain``); null domains are left out. There may be none."""
    known = docs.join(labelled.where(F.col("domain").isNotNull()).select("doc_id", "domain"), "doc_id")
    each = known.select("domain", group_frequencies(F.col("text"), groups).alias("f"))
    means = each.groupBy("domain").agg(F.count("*").alias("n"), *(F.avg(F.col("f")[i]).alias(f"f{i}") for i in range(len(groups) + 1)))
    rows = sorted(means.collect(), key=lambda r: r.domain)
    if not rows:
        return Domains([], [], [], groups)
    total = sum(r.n for r in rows)
    frequencies = [[math.log(max(r[f"f{i}"], 1e-5)) for i in range(len(groups) + 1)] for r in rows]
    return Domains([r.domain for r in rows], [math.log(r.n / total) for r in rows], frequencies, groups)


def memberships(text: Column, domains: Domains) -> Column:
    """The probability of each domain for a text; without any text, the domains' shares among labelled documents."""
    table = F.array(*(F.struct(F.lit(s).alias("share"), F.array(*map(F.lit, f)).alias("f")) for s, f in zip(domains.shares, domains.frequencies, strict=True)))
    evidence = F.least(F.length(F.coalesce(text, F.lit(""))), F.lit(EVIDENCE_CHARS))

    def powers(own: Column) -> Column:
        scores = F.transform(table, lambda d: d["share"] + evidence * _sum(F.zip_with(own, d["f"], lambda x, p: x * p)))
        return named(scores, lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))

    return named(named(group_frequencies(text, domains.groups), powers), lambda e: F.transform(e, lambda x: x / _sum(e)))


def rate(member: Column, start: float, steps: list[list[float]]) -> Column:
    """A document's rate after the given gradient steps; after each it is brought back to zero or more."""
    if not steps:
        return F.lit(start)
    taken = F.array(*(F.array(*map(F.lit, s)) for s in steps))
    down = lambda g: _sum(F.zip_with(member, g, lambda p, x: p * x))
    return F.aggregate(taken, F.lit(start), lambda r, g: F.greatest(F.lit(0.0), r - down(g)))


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0))


def fit_rates(weighted: DataFrame, domains: Domains, targets: Mapping[str, float]) -> tuple[float, list[list[float]]]:
    """The start rate and gradient steps for documents with ``words`` and ``member``.

    Targets are shares among the domains that have words. The total is as small
    as it can be without using any domain's text less than once. A step is the
    gradient scaled by the inverse curvature of the documents in use, so it would
    end at the targets if no rate were brought back to zero.

    Raises ``RuntimeError`` with the shares reached if no rates give the targets,
    as when documents of a wanted domain always hold as much of another one.
    """
    n = len(domains.names)
    words, member = F.col("words").cast("double"), F.col("member")
    have = [x or 0.0 for x in weighted.agg(*(F.sum(words * member[k]) for k in range(n))).first()]
    wanted = [float(targets.get(d, 0)) if h > 0 else 0.0 for d, h in zip(domains.names, have, strict=True)]
    if not sum(wanted):
        return 1.0, []
    total = max(h / w for h, w in zip(have, wanted, strict=True) if w)
    goals = np.array([w * total for w in wanted])
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    steps: list[list[float]] = []
    while True:
        now = weighted.select(words.alias("words"), "member", rate(member, 1.0, steps).alias("rate"))
        used = F.when(F.col("rate") > 0, F.col("words")).otherwise(0.0)
        sums = [F.sum(F.col("words") * F.col("rate") * member[k]) for k in range(n)] + [F.sum(used * member[i] * member[j]) for i, j in pairs]
        row = [x or 0.0 for x in now.agg(*(s.alias(f"s{i}") for i, s in enumerate(sums))).first()]
        got = np.array(row[:n])
        if (np.abs(got - goals) <= TOLERANCE * np.maximum(goals, TOLERANCE * total)).all():
            return 1.0, steps
        if len(steps) == MAX_STEPS:
            reached = {d: round(float(g / (got.sum() or 1.0)), 4) for d, g in zip(domains.names, got, strict=True)}
            if np.abs(got / (got.sum() or 1.0) - goals / goals.sum()).max() <= ALLOWED_GAP:
                return 1.0, steps
            raise RuntimeError(f"the targets can't be reached; the nearest shares found are {reached}")
        curvature = np.zeros((n, n))
        for (i, j), value in zip(pairs, row[n:], strict=True):
            curvature[i, j] = curvature[j, i] = value
        steps.append((np.linalg.pinv(curvature, rcond=1e-9, hermitian=True) @ (got - goals)).tolist())


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float] = LANGUAGE_TARGETS) -> DataFrame:
    """``docs`` with ``membership`` (a map), ``mix_words``, ``rate`` and ``copies``, how often the mixture takes the document.

    ``copies`` rounds the rate up or down by a hash of the document, so that it
    is right on average and the same in every run. A null or empty text has no
    words and moves no total. Columns of these names are replaced. No row is
    dropped: readers repeat a document ``copies`` times. Without any labelled
    document there are no domains: ``membership`` is null, and every document is
    taken once.
    """
    domains = fit_domains(docs, labelled)
    if not domains.names:
        plain = {"membership": F.lit(None).cast("map<string,double>"), "mix_words": n_words(F.col("text")), "rate": F.lit(1.0), "copies": F.lit(1)}
        return docs.withColumns(plain)
    member = memberships(F.col("text"), domains)
    weighted = checkpointed(docs.select(n_words(F.col("text")).alias("words"), member.alias("member")))
    start, steps = fit_rates(weighted, domains, targets)
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    return (
        docs.withColumn("membership", member)
        .withColumn("mix_words", n_words(F.col("text")))
        .withColumn("rate", rate(F.col("membership"), start, steps))
        .withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))
        .withColumn("membership", F.map_from_arrays(F.array(*map(F.lit, domains.names)), F.col("membership")))
    )


def reviewed_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents for language domains: the language tags of documents reviewed as good."""
    return docs.join(labels.where(F.col("quality") == 1).select("doc_id"), "doc_id", "left_semi").select("doc_id", F.col("lang").alias("domain"))


def run_source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's domain probabilities, words, rate and copies for the target shares of languages."""
    docs = read_corpus(spark, data_dir)
    mixed = mix_to_targets(docs, reviewed_languages(docs, read_corpus(spark, data_dir, "labels")))
    return mixed.select("doc_id", "lang", "source", "membership", "mix_words", "rate", "copies")
