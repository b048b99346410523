"""Passages that occur more than once in a corpus, found shard by shard.

Two equal windows of words have the same smallest run code inside them, their
minimiser. Consecutive windows of a document with the same minimiser form a
segment, and segments go to shards by minimiser, so that equal windows always
meet in one shard. Only segments whose minimiser occurs twice or more travel at
all. Equal segments are reduced to one with a count before they are sent.

A minimiser that very many segments have would make one large shard. Its
segments are cut into single windows, which go to shards by their own content.

What happens inside a shard is up to the caller: see ``fm_index`` and
``suffix_arrays``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.corpus import checkpointed
from ordermill.llm.rolling import run_codes, word_codes

#: Words in the runs whose codes are compared for the minimiser.
RUN = 8
#: Windows in a segment, at most.
SEGMENT_WINDOWS = 128
#: A minimiser in more segments than this has them cut into windows.
CROWDED = 5_000
#: Words that a shard holds at a time. A minimiser's segments are never divided between two such parts.
SHARD_WORDS = 200_000

#: Takes segments as word codes and the number of copies of each; returns per segment which of its windows occur twice.
Finder = Callable[[list[np.ndarray], np.ndarray, int], list[np.ndarray]]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span, least = 1, values
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[: len(values) - width + 1], least[width - span :])


def segments(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, end, minimiser, and whether the minimiser occurs again inside, of each segment of a word sequence."""
    if len(codes) < window:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, bool))
    runs = run_codes(codes, RUN)
    least = _sliding_min(runs, window - RUN + 1)
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    end = np.r_[first[1:], len(least)]
    if (end - first).max() > SEGMENT_WINDOWS:
        first = np.unique(np.concatenate([np.arange(a, b, SEGMENT_WINDOWS) for a, b in zip(first, end, strict=True)]))
        end = np.r_[first[1:], len(least)]
    again = np.zeros(len(first), bool)
    ordered = np.sort(runs)
    for i in np.flatnonzero(np.isin(least[first], ordered[1:][ordered[1:] == ordered[:-1]])):
        again[i] = np.count_nonzero(runs[first[i] : end[i] + window - RUN] == least[first[i]]) > 1
    return first, end, least[first], again


def _signed(codes: np.ndarray) -> np.ndarray:
    return codes.view(np.int64)


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_id``, ``text``. Rows with the same id but different texts stay apart; repeated rows share a result."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")


def _shared_minimisers(docs: DataFrame, window: int, crowded: int) -> DataFrame:
    """``doc_id``, ``text_id``, ``shared`` and ``crowded``: each document's minimisers that occur twice or more in the corpus."""

    @F.pandas_udf("array<long>")
    def minimisers(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            _, _, values, again = segments(word_codes(split_words(text)), window)
            found.append(_signed(np.concatenate([values, values[again]])))
        return pd.Series(found, dtype=object)

    each = checkpointed(docs.select("doc_id", "text_id", minimisers("text").alias("found")))
    each = each.select("doc_id", "text_id", F.explode("found").alias("minimiser"))
    times = each.groupBy("minimiser").count().where(F.col("count") > 1)
    # A checkpoint, so that a minimiser in a large part of all documents can be split in the join.
    times = checkpointed(times.select("minimiser", (F.col("count") > crowded).alias("many")))
    return checkpointed(
        each.join(times, "minimiser")
        .groupBy("doc_id", "text_id")
        .agg(
            F.collect_set(F.when(~F.col("many"), F.col("minimiser"))).alias("shared"),
            F.collect_set(F.when(F.col("many"), F.col("minimiser"))).alias("crowded"),
        )
        .withColumnsRenamed({"doc_id": "_doc_id", "text_id": "_text_id"})
    )


def _cut(window: int, id_type: str, with_words: bool) -> tuple[Callable, str]:
    """A function for mapInPandas that lists the shared segments of documents, and its schema."""

    def pieces(text: str, shared: np.ndarray, crowded: np.ndarray) -> Iterator[tuple[int, int, int]]:
        codes = word_codes(split_words(text))
        first, end, values, _ = segments(codes, window)
        values = _signed(values)
        for i in np.flatnonzero(np.isin(values, shared)):
            yield int(values[i]), int(first[i]), int(end[i])
        if len(crowded) and len(codes) >= window:
            own = _signed(run_codes(codes, window))
            for i in np.flatnonzero(np.isin(values, crowded)):
                yield from ((int(own[w]), w, w + 1) for w in range(first[i], end[i]))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text_id, text, shared, crowded in batch.itertuples(index=False, name=None):
                words = split_words(text)
                for shard, first, end in pieces(text, shared, crowded):
                    own = b" ".join(words[first : end + window - 1])
                    row = (shard, xxhash.xxh64_intdigest(own) - (1 << 63))
                    rows.append((*row, own) if with_words else (*row, doc_id, text_id, first))
                if len(rows) > 50_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            yield pd.DataFrame(rows, columns=names)

    names = ["shard", "segment", "words"] if with_words else ["shard", "segment", "doc_id", "text_id", "first"]
    more = "words binary" if with_words else f"doc_id {id_type}, text_id long, first long"
    return cut, f"shard long, segment long, {more}"


def _covered(repeated: np.ndarray, window: int) -> list[tuple[int, int]]:
    """The stretches of words that repeated windows cover."""
    spans: list[list[int]] = []
    for at in np.flatnonzero(repeated).tolist():
        if spans and at <= spans[-1][1]:
            spans[-1][1] = at + window
        else:
            spans.append([at, at + window])
    return [(a, b) for a, b in spans]


def _search(window: int, find: Finder) -> Callable:
    """A function for mapInPandas over segments sorted by shard: returns the repeated stretches of each."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                if size > SHARD_WORDS and row[0] != held[-1][0]:
                    yield found(held)
                    held, size = [], 0
                held.append((*row[:2], word_codes(bytes(row[2]).split()), row[3]))
                size += len(held[-1][2])
        if held:
            yield found(held)

    def found(held: list[tuple]) -> pd.DataFrame:
        windows = find([h[2] for h in held], np.array([h[3] for h in held]), window)
        rows = [(*h[:2], [{"first": a, "end": b} for a, b in _covered(w, window)]) for h, w in zip(held, windows, strict=True) if w.any()]
        return pd.DataFrame(rows, columns=["shard", "segment", "spans"])

    return search


def repeated_passages(docs: DataFrame, window: int, find: Finder, crowded: int = CROWDED) -> DataFrame:
    """``doc_id``, ``text_id``, ``text`` and ``spans``: the words of each document in windows that occur more than once.

    ``docs`` comes from :func:`keyed`. Spans are ``first``, ``end`` positions of
    words, may overlap, and are null for a document without any. A second
    occurrence in the same document counts. Null, empty and short texts have no
    windows.
    """
    shared = _shared_minimisers(docs, window, crowded)
    own = (docs["doc_id"].eqNullSafe(shared["_doc_id"])) & (docs["text_id"] == shared["_text_id"])
    joined = docs.join(shared, own).select("doc_id", "text_id", "text", "shared", "crowded")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    distinct = joined.mapInPandas(*_cut(window, id_type, True)).groupBy("shard", "segment").agg(F.min("words").alias("words"), F.count("*").alias("copies"))
    searched = distinct.repartition("shard").sortWithinPartitions("shard", "segment").mapInPandas(
        _search(window, find), "shard long, segment long, spans array<struct<first: long, end: long>>"
    )
    places = joined.mapInPandas(*_cut(window, id_type, False))
    spans = (
        places.join(searched, ["shard", "segment"])
        .select("doc_id", "text_id", F.explode("spans").alias("span"), "first")
        .groupBy("doc_id", "text_id")
        .agg(F.collect_set(F.struct((F.col("first") + F.col("span.first")).alias("first"), (F.col("first") + F.col("span.end")).alias("end"))).alias("spans"))
        .withColumnsRenamed({"doc_id": "_doc_id", "text_id": "_text_id"})
    )
    own = (docs["doc_id"].eqNullSafe(spans["_doc_id"])) & (docs["text_id"] == spans["_text_id"])
    return docs.join(spans, own, "left").select("doc_id", "text_id", "text", "spans")


def merged(spans) -> list[tuple[int, int]]:
    """Spans in order, with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for first, end in sorted((s["first"], s["end"]) for s in (spans if spans is not None else ())):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out
