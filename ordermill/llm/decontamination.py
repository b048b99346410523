"""Documents that hold a benchmark item, found by SimHash windows of the item's own size.

The benchmark is the query set, and every document is searched. Around each
place where a document shares a word shingle with an item, windows as long as
the item get a SimHash fingerprint. An index over the blocks of the items'
fingerprints returns every item within the Hamming radius: if two fingerprints
differ in at most RADIUS bits, one of the BLOCKS blocks differs in at most
RADIUS // BLOCKS bits, and the index lists each item under all such values. The
weighted similarity of the shingles then decides. A document shorter than the
item is one window as a whole.

A window that shares no shingle with an item has similarity zero, so skipping
the rest of a text loses nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.corpus import read_corpus
from ordermill.llm.rolling import run_codes, word_codes
from ordermill.llm.simhash import bit_counts, majority

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Shingle sets with a similarity of 0.8 differ in some 10 of 64 bits; 20 leaves room for chance.
RADIUS = 20
BLOCKS = 8
#: Characters of benchmark text that are searched for in one pass over the documents, and so sent to each task.
PASS_CHARS = 8_000_000
_WORD = re.compile(r"\w+")


def plain_words(text: str | None) -> list[bytes]:
    """Letters and digits in lower case, so that punctuation and line breaks don't hide a passage."""
    return [w.encode("utf-8", "surrogatepass") for w in _WORD.findall((text or "").lower())]


def shingle_weights(words: list[bytes]) -> Counter:
    """The shingles of a word sequence, each weighing the bytes it spells out, repeats added up."""
    weights: Counter = Counter()
    for run in zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False):
        weights[run] += sum(map(len, run))
    return weights


def weighted_similarity(a: Counter, b: Counter) -> float:
    shared = sum((a & b).values())
    return shared / max(1, sum(a.values()) + sum(b.values()) - shared)


def _block_values(print_: int) -> Iterator[tuple[int, int]]:
    """Every block of a fingerprint, with all values it may take within its share of the radius."""
    width = 64 // BLOCKS
    flips = [sum(1 << i for i in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(width), n)]
    for block in range(BLOCKS):
        value = print_ >> (width * block) & ((1 << width) - 1)
        yield from ((block, value ^ flip) for flip in flips)


@dataclass
class ItemIndex:
    """The items of one pass. Items with fewer words than a shingle aren't told from ordinary text and are left out."""

    ids: list = field(default_factory=list)
    weights: list[Counter] = field(default_factory=list)
    prints: list[int] = field(default_factory=list)
    sizes: dict[int, set[int]] = field(default_factory=lambda: defaultdict(set))
    blocks: dict[tuple[int, int, int], list[int]] = field(default_factory=lambda: defaultdict(list))
    seen: np.ndarray = field(default_factory=lambda: np.zeros(1 << 20, bool))

    def add(self, item_id, text: str | None) -> None:
        words = plain_words(text)
        if len(words) < SHINGLE_WORDS:
            return
        codes, at = run_codes(word_codes(words), SHINGLE_WORDS), len(self.ids)
        self.ids.append(item_id)
        self.weights.append(shingle_weights(words))
        self.prints.append(int(majority(bit_counts(codes), len(codes))) & (1 << 64) - 1)
        for code in codes.tolist():
            self.sizes[code].add(len(words))
        for block, value in _block_values(self.prints[-1]):
            self.blocks[len(words), block, value].append(at)
        self.seen[(codes & np.uint64(len(self.seen) - 1)).astype(np.int64)] = True

    def within_radius(self, size: int, print_: int) -> set[int]:
        """Items of ``size`` words whose fingerprints differ in at most RADIUS bits."""
        width = 64 // BLOCKS
        near: set[int] = set()
        for block in range(BLOCKS):
            near.update(self.blocks.get((size, block, print_ >> (width * block) & ((1 << width) - 1)), ()))
        return {i for i in near if (self.prints[i] ^ print_).bit_count() <= RADIUS}

    def search(self, text: str | None) -> dict[int, tuple[float, int, int]]:
        """For each item in the text: the similarity, first word and size of its best window."""
        words = plain_words(text)
        codes = run_codes(word_codes(words), SHINGLE_WORDS)
        starts: dict[int, set[int]] = defaultdict(set)
        for at in np.flatnonzero(self.seen[(codes & np.uint64(len(self.seen) - 1)).astype(np.int64)]).tolist():
            for size in self.sizes.get(int(codes[at]), ()):
                starts[size].update(range(max(0, at + SHINGLE_WORDS - size), min(at, max(0, len(words) - size)) + 1))
        best: dict[int, tuple[float, int, int]] = {}
        for size, firsts in starts.items():
            for first in sorted(firsts):
                own = codes[first : first + size - SHINGLE_WORDS + 1]
                near = self.within_radius(size, int(majority(bit_counts(own), len(own))) & (1 << 64) - 1)
                if near:
                    weights = shingle_weights(words[first : first + size])
                    for i in near:
                        like = weighted_similarity(weights, self.weights[i])
                        if like >= MIN_SIMILARITY and like > best.get(i, (0,))[0]:
                            best[i] = (like, first, min(size, len(words)))
        return best


def benchmark_matches(docs: DataFrame, items: DataFrame, pass_chars: int = PASS_CHARS) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity``, ``first_word``, ``n_words``: the best window of each item in each document.

    The benchmark is taken in passes of about ``pass_chars`` characters, so
    what a task holds stays bounded for any number of items. Null and empty
    texts match nothing; repeated rows and items are reported as often as they
    occur.
    """
    doc_type, item_type = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, item_id {item_type}, similarity double, first_word long, n_words long"
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, math.ceil(chars / pass_chars))
    found = None
    for k in range(passes):
        index = ItemIndex()
        for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).select("item_id", "text").toLocalIterator():
            index.add(row.item_id, row.text)
        part = docs.select("doc_id", "text").mapInPandas(_searcher(index), schema)
        found = part if found is None else found.unionByName(part)
    return found


def _searcher(index: ItemIndex):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc_id, index.ids[i], *best)
                for doc_id, text in zip(batch.doc_id, batch.text, strict=True)
                for i, best in index.search(text).items()
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return search


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows with a null id stay."""
    return docs.join(benchmark_matches(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return benchmark_matches(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
