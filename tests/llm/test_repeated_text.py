"""Repeated windows against a brute-force count of every window."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from corpora import ODD_TEXTS, prose
from ordermill.llm import fm_index, passages, suffix_arrays


def covered_words(texts, window):
    """Per text, the flags of words in a window whose words start anywhere else too."""
    words = [(t or "").encode().split() for t in texts]
    times = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    flags = []
    for w in words:
        own = [False] * len(w)
        for i in range(len(w) - window + 1):
            if times[tuple(w[i : i + window])] > 1:
                own[i : i + window] = [True] * window
        flags.append(own)
    return words, flags


@pytest.fixture(scope="module")
def texts():
    shared, other = prose(1, 90), prose(2, 60)
    joined = lambda *parts: " ".join(w for p in parts for w in p)
    out = [joined(prose(10 + i, 40 + i), shared[i : 80 + i % 11], prose(50 + i, 30)) for i in range(12)]
    out += [joined(other), joined(other), joined(other[:50], ["changed"], other[51:])]
    out += [joined(prose(90, 70), other[:34]), joined(["same"] * 300), joined(["a", "b", "c"] * 40)]
    return out + ODD_TEXTS + [joined(prose(91, 500))]


@pytest.mark.parametrize("crowded", [passages.CROWDED, 3])
@pytest.mark.parametrize(("find", "window"), [(fm_index.windows_found_twice, 35), (suffix_arrays.windows_found_twice, 50)])
def test_spans_cover_the_words_of_repeated_windows(corpus, texts, find, window, crowded):
    _, expected = covered_words(texts, window)
    rows = passages.repeated_passages(passages.keyed(corpus(texts)), window, find, crowded).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = np.zeros(len(expected[row.doc_id]), bool)
        for first, end in passages.merged(row.spans):
            own[first:end] = True
        assert own.tolist() == expected[row.doc_id], row.doc_id


def test_removed_text_matches_brute_force(corpus, texts):
    words, flags = covered_words(texts, 35)
    rows = {r.doc_id: r for r in fm_index.remove_repeated_text(corpus(texts)).collect()}
    for i, (own, gone) in enumerate(zip(words, flags, strict=True)):
        kept = b" ".join(w for w, g in zip(own, gone, strict=True) if not g)
        assert (rows[i].n_words, rows[i].n_removed) == (len(own), sum(gone))
        assert rows[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert rows[i].kept == kept.decode()


def test_repeated_rows_null_ids_and_empty_tables(corpus, spark):
    text = " ".join(prose(5, 60))
    docs = corpus([text]).union(corpus([text])).union(corpus([" ".join(prose(6, 60))]))
    docs = docs.union(docs.selectExpr("cast(null as long)", "text", "lang", "source", "n_chars"))
    found = suffix_arrays.find_repeated_passages(docs).collect()
    assert len(found) == 6 and all(r.n_repeated == 60 for r in found)
    assert suffix_arrays.find_repeated_passages(corpus([None]).limit(0)).count() == 0
    assert fm_index.remove_repeated_text(corpus([None]).limit(0)).count() == 0
