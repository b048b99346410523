"""Mined phrases against counting every run of words in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpora import ODD_TEXTS
from ordermill.llm import phrases


def plain_phrases(rows, min_count, top):
    """``rows``: (lang, text)."""
    found = {}
    for lang, text in rows:
        counts = found.setdefault(lang or "und", Counter())
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            counts.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    result = []
    for lang, counts in found.items():
        total = sum(n for p, n in counts.items() if len(p) == 1)
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inside = {}
        for p, a in frequent.items():
            for sub in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inside[sub] = max(inside.get(sub, 0), a)
        ranked = []
        for p, a in frequent.items():
            if 100 * inside.get(p, 0) < 80 * a:
                score, _, l, r = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, i + 1, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(result)


@pytest.fixture(scope="module")
def texts():
    drawn = random.Random(5)
    names = ["New York City", "new york city council", "Zürich See", "a b a b a", "the of"]
    made = []
    for i in range(400):
        words = [drawn.choice(names) if drawn.random() < 0.2 else f"w{int(drawn.paretovariate(0.7)) % 500}" for _ in range(30)]
        made.append("".join(w + drawn.choice([" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\x0b", " ", "\x1f"]) for w in words))
    made += [*ODD_TEXTS, "very long text " * 20_000, "x" * 100_000]
    return [(drawn.choice(["en", "de", None]), t) for t in made]


@pytest.mark.parametrize("places", [phrases.PLACES, 40])
def test_phrases_match_plain_counts(spark, texts, places, monkeypatch):
    monkeypatch.setattr(phrases, "PLACES", places)
    docs = spark.createDataFrame([(i, t, lang, "clash") for i, (lang, t) in enumerate(texts)], "doc_id long, text string, lang string, key string").repartition(3)
    rows = phrases.top_phrases(phrases.mine_phrases(docs, min_count=8), top=60).collect()
    assert sorted(map(tuple, rows)) == plain_phrases(texts, 8, 60)


def test_shared_bits_only_cost_time(spark, texts, monkeypatch):
    monkeypatch.setattr(phrases, "FILTER_BITS", 1 << 15)
    docs = spark.createDataFrame([(t, lang) for lang, t in texts], "text string, lang string")
    assert sorted(map(tuple, phrases.top_phrases(phrases.mine_phrases(docs, min_count=8), top=60).collect())) == plain_phrases(texts, 8, 60)


def test_no_phrases(spark, corpus):
    assert phrases.mine_phrases(corpus([])).count() == 0
    assert phrases.mine_phrases(corpus([None, "", "one two"])).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 2**60 + 1, 2**61 + 3, 2**61 + 5
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(phrases.association(F.col("a"), F.col("l"), F.col("r"))).first()
    assert row[0] == 2_000_000 * a // (l + r)
