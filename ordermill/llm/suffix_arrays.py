"""Repeated passages by sparse suffix arrays.

Only suffixes that start at a minimiser, a place chosen by content, are kept.
They are sorted by what follows and, a second time, by what precedes; comparing
neighbours tells how far each matches to the right and to the left. Two windows
around minimisers are equal if both parts match.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.corpus import read_corpus
from ordermill.llm.passages import RUN, keyed, merged, repeated_passages, split_words
from ordermill.llm.rolling import run_codes

WINDOW = 50


def _neighbour_groups(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows, and how many leading values each shares with the one before it."""
    order = np.argsort(np.ascontiguousarray(rows.astype(">u4")).view(f"V{4 * rows.shape[1]}")[:, 0])
    differs = rows[order][1:] != rows[order][:-1]
    return order, np.r_[0, np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])]


def windows_found_twice(parts: list[np.ndarray], copies: np.ndarray, window: int) -> list[np.ndarray]:
    """Per segment, which of its windows occur at least twice in the shard, by sorted suffixes."""
    twice = [np.full(len(p) - window + 1, n > 1) for p, n in zip(parts, copies, strict=True)]
    owner, place = [], []
    for i, part in enumerate(parts):
        runs = run_codes(part, RUN)
        # The smallest run of the first window; all windows of a segment share it.
        found = np.flatnonzero(runs == runs[: window - RUN + 1].min())
        owner.append(np.full(len(found), i))
        place.append(found)
    owner, place = np.concatenate(owner), np.concatenate(place)
    sizes = np.array([len(p) for p in parts])
    _, ids = np.unique(np.concatenate(parts), return_inverse=True)
    # Each suffix with the words around it; 0 stands for what lies beyond the segment.
    starts = np.r_[0, np.cumsum(sizes + 2 * window)]
    text = np.zeros(starts[-1], np.uint32)
    text[np.concatenate([np.arange(a, a + n) for a, n in zip(starts + window, sizes, strict=False)])] = ids + 1
    at = starts[owner] + window + place
    right_order, right = _neighbour_groups(text[at[:, None] + np.arange(window)])
    left_order, left = _neighbour_groups(text[at[:, None] - 1 - np.arange(window - RUN)])
    follows, precedes = np.empty(len(at), np.int64), np.empty(len(at), np.int64)
    for before in range(window - RUN + 1):
        first = place - before
        fits = (first >= 0) & (first + window <= sizes[owner])
        follows[right_order] = np.cumsum(right < window - before)
        precedes[left_order] = np.cumsum(left < before)
        pairs = (follows * (len(at) + 1) + precedes)[fits]
        _, which, times = np.unique(pairs, return_inverse=True, return_counts=True)
        for i, start in zip(owner[fits][times[which] > 1], first[fits][times[which] > 1], strict=True):
            twice[i][start] = True
    return twice


def find_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_repeated`` words, and its ``passages`` that occur elsewhere.

    A passage is a stretch of words (``first``, ``end``) in which every word lies
    in a window of ``window`` words that occurs more than once in the corpus.
    Documents without one have an empty list, as have null, empty and short texts.
    """

    @F.pandas_udf("n_words long, n_repeated long, passages array<struct<first: long, end: long>>")
    def report(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        found = [merged(s) for s in spans]
        return pd.DataFrame(
            {
                "n_words": [len(split_words(t)) for t in texts],
                "n_repeated": [sum(b - a for a, b in f) for f in found],
                "passages": [[{"first": a, "end": b} for a, b in f] for f in found],
            }
        )

    found = repeated_passages(keyed(docs), window, windows_found_twice)
    return found.select("doc_id", report("text", "spans").alias("found")).select("doc_id", "found.*")


def run_suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages of every document that occur elsewhere in the corpus."""
    return find_repeated_passages(read_corpus(spark, data_dir))
