"""Substring dedup: repeated word windows found by backward search in compressed FM-indexes.

Each shard indexes its segments: the Burrows-Wheeler transform of their words
is kept in a wavelet tree of packed bits. All windows of the shard's segments
are then matched against the index from their last word backwards, all at once
and one word a step. A window that still has two matches after its first word
occurs twice.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.corpus import read_corpus
from ordermill.llm.passages import keyed, merged, repeated_passages, split_words

WINDOW = 35
#: Every so many windows of a segment are matched first, as one mismatch settles the windows after it too.
STRIDES = (16, 4, 1)


class PackedBits:
    """Bits with the number of ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.octets = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.octets), dtype=np.int64)].astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.octets[block] & mask)


class FMIndex:
    """An index over a sequence of symbols from 0 to ``symbols - 1``, for patterns of at most ``depth`` symbols."""

    def __init__(self, text: np.ndarray, symbols: int, depth: int):
        order = suffix_order(text, depth)
        last = text[order - 1]
        self.starts = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols))]
        self.levels: list[tuple[int, PackedBits, int]] = []
        for shift in reversed(range(max(1, int(symbols - 1).bit_length()))):
            bits = last >> shift & 1
            self.levels.append((shift, PackedBits(bits), int(len(bits) - bits.sum())))
            last = np.concatenate([last[bits == 0], last[bits == 1]])
        every = np.arange(symbols)
        self.base = self._down(every, np.zeros(symbols, np.int64))

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow positions down the wavelet tree along the bits of their symbols."""
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbols >> shift & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The matches of patterns with one more symbol in front, given the matches so far."""
        offset = self.starts[symbols] - self.base[symbols]
        return offset + self._down(symbols, low), offset + self._down(symbols, high)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of a text ordered by the ``depth`` symbols from there on, at least."""
    rank, span, order = text.astype(np.int64), 1, np.argsort(text, kind="stable")
    while span < depth:
        key = rank * (len(text) + 1 + int(text.max(initial=0)))
        key[:-span] += rank[span:] + 1
        order = np.argsort(key, kind="stable")
        found = key[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.r_[0, found[1:] != found[:-1]])
        span *= 2
    return order


def windows_found_twice(parts: list[np.ndarray], copies: np.ndarray, window: int) -> list[np.ndarray]:
    """Per segment, which of its windows occur at least twice in the shard, by backward search."""
    sizes = np.array([len(p) for p in parts])
    _, ids = np.unique(np.concatenate(parts), return_inverse=True)
    starts = np.r_[0, np.cumsum(sizes + 1)]
    text = np.zeros(starts[-1], np.int64)  # symbol 0 ends each segment
    within = np.concatenate([np.arange(a, a + n) for a, n in zip(starts, sizes, strict=False)])
    text[within] = ids + 1
    index = FMIndex(text, int(ids.max()) + 2, window)
    counts = sizes - window + 1
    first = np.concatenate([np.arange(a, a + n) for a, n in zip(starts, counts, strict=False)])
    every = np.arange(len(first))
    last = np.repeat(np.cumsum(counts) - 1, counts)
    twice = np.repeat(copies > 1, counts)  # windows of segments that have copies are known to repeat
    open_ = ~twice
    for stride in STRIDES:
        tried = np.flatnonzero(open_ & ((last - every) % stride == 0))
        found, unique_from = _match_backwards(index, text, first[tried], window)
        twice[tried[found]] = True
        open_[tried] = False
        # If the words from some place to a window's end occur once, so does every later window that still holds them all.
        reach = np.full(len(first), -1)
        reach[tried] = np.minimum(tried + unique_from, last[tried])
        open_ &= np.maximum.accumulate(reach) < every
    return np.split(twice, np.cumsum(counts)[:-1])


def _match_backwards(index: FMIndex, text: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows match twice; for the others, how far into the window the words begin that already match once only."""
    left, low, high = np.arange(len(first)), np.zeros(len(first), np.int64), np.full(len(first), len(text))
    unique_from = np.zeros(len(first), np.int64)
    for back in range(window - 1, -1, -1):
        low, high = index.extend(text[first[left] + back], low, high)
        still = high - low > 1
        unique_from[left[~still]] = back
        left, low, high = left[still], low[still], high[still]
    found = np.zeros(len(first), bool)
    found[left] = True
    return found, unique_from


def remove_repeated_text(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed``, ``kept`` text and its ``kept_sha256``.

    Every word in a window of ``window`` words that also starts anywhere else is
    removed, in all places; the rest is joined by single spaces. A null or empty
    text has no words. Repeated rows are each other's repeats.
    """

    @F.pandas_udf("n_words long, n_removed long, kept string, kept_sha256 string")
    def rest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans, strict=True):
            words, kept, at = split_words(text), [], 0
            for first, end in merged(own):
                kept += words[at:first]
                at = end
            kept += words[at:]
            left = b" ".join(kept)
            rows.append((len(words), len(words) - len(kept), left.decode("utf-8", "replace"), hashlib.sha256(left).hexdigest()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept", "kept_sha256"])

    found = repeated_passages(keyed(docs), window, windows_found_twice)
    return found.select("doc_id", rest("text", "spans").alias("rest")).select("doc_id", "rest.*")


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the windows of words that occur elsewhere."""
    return remove_repeated_text(read_corpus(spark, data_dir)).drop("kept")
