"""Phrases whose words belong together, mined length by length over sorted occurrence relations.

The occurrences of frequent words are stored once, as arrays of keys in the order
of the text; a gap of zero stands between words that aren't
neighbours in one piece of text. Occurrences of a longer phrase come from joining
the relation with itself at neighbouring places, a merge of two sorted sides that
lie in the same task. They are counted by group, and only occurrences in frequent
groups are joined further.

A phrase can only be frequent if its parts are. Which groups are frequent goes to
the tasks as a bitmap of fixed size, however many there are. A group that shares
its bit with a frequent one is merely counted in vain, as its own count decides.

Words are known by 64-bit hashes of their language and text, and a phrase by the
two phrases that were joined into it, until the few that are left get their text
back.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.corpus import checkpointed, read_corpus
from ordermill.session import new_workspace

MIN_COUNT = 30
MAX_WORDS = 4
#: A phrase is dropped if a longer one that holds it has this share of its occurrences, in percent.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
TOP = 2000
#: Bits of the map of frequent groups: 8 MB, a power of two.
FILTER_BITS = 1 << 26
#: Places joined at a time, which bounds a task's memory.
PLACES = 1 << 20
#: Places in a stored array, unless no gap comes for longer. Readers hold thousands of arrays at once.
STORED_PLACES = 256
#: Ranks are first taken in this many parts of a language, so that no task sorts all phrases of a large one.
RANK_PARTS = 64
#: Key of a place between two words that aren't neighbours, and of nothing between two spaces.
GAP, NOTHING = 0, 1
#: Odd numbers with mixed bits.
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: A-Z in lower case, a tab as a space, and every end of a piece as a line feed.
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\x0d", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n"
)


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a text in order, with a line feed between pieces and empty strings between repeated spaces."""
    return (text or b"").translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")


def word_key(lang: str, word: bytes) -> int:
    key = xxhash.xxh64_intdigest(lang.encode() + b"\0" + word)
    key = key - (1 << 64) if key >> 63 else key
    return key if key not in (GAP, NOTHING) else 2


def joined_key(first: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The keys of phrases from those of all but the last and all but the first word."""
    return (first.view(np.uint64) * _FACTORS[0] + rest.view(np.uint64) * _FACTORS[1]).view(np.int64)


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & (FILTER_BITS - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def frequent_bits(groups: DataFrame) -> np.ndarray:
    """A bitmap of the lowest bits of ``key``. The driver gets it in at most FILTER_BITS / 32,768 rows of 4 KB."""
    place = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    rows = groups.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows.collect():
        start = (row.part - 1) * len(row.bits)
        bits[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bits


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``key`` and ``n`` of every word; the row with a null word counts the language's words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                counts[lang].update(split_words(text))
            for lang, own in counts.items():
                del own[b""], own[b"\n"]
                found = list(own)
                rows = [[lang] * (len(found) + 1), [*found, None], [*(word_key(lang, w) for w in found), None], [*own.values(), own.total()]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, (pa.string(), pa.binary(), pa.int64(), pa.int64()), strict=True)], ["lang", "word", "key", "n"])

    partial = texts.mapInArrow(count, "lang string, word binary, key long, n long")
    return partial.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def word_occurrences(texts: DataFrame, bits: np.ndarray) -> DataFrame:
    """``keys``: frequent words with a frequent neighbour in the order of the text, each array ending with a gap."""
    known = texts.sparkSession.sparkContext.broadcast(bits)

    class Keys(dict):
        def __init__(self, lang: str):
            super().__init__({b"": NOTHING, b"\n": GAP})
            self.lang = lang

        def __missing__(self, word: bytes) -> int:
            key = word_key(self.lang, word)
            place = key & (FILTER_BITS - 1)
            self[word] = key = key if known.value[place >> 3] >> (place & 7) & 1 else GAP
            return key

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys: dict[str, Keys] = {}
            found = []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                own = keys.get(lang) or keys.setdefault(lang, Keys(lang))
                words = split_words(text)
                found.append(_with_neighbours(np.fromiter(map(own.__getitem__, words), np.int64, len(words))))
            flat = np.concatenate([np.zeros(0, np.int64), *found])
            if len(flat):
                gaps = np.flatnonzero(flat == GAP) + 1
                cuts = np.searchsorted(gaps, np.arange(STORED_PLACES, len(flat) + STORED_PLACES, STORED_PLACES))
                ends = np.unique(np.append(0, gaps[np.minimum(cuts, len(gaps) - 1)])).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["keys"])

    return texts.mapInArrow(occurrences, "keys array<long>")


def _with_neighbours(keys: np.ndarray) -> np.ndarray:
    keys = np.concatenate([[GAP], keys[keys != NOTHING], [GAP]])
    pair = (keys[:-1] != GAP) & (keys[1:] != GAP)
    keys = np.where(np.append(pair, False) | np.append(False, pair), keys, GAP)
    return keys[1:][(keys[1:] != GAP) | (keys[:-1] != GAP)]


def join_neighbours(words: np.ndarray, length: int, frequent: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The keys of both parts of all phrases of ``length`` words whose parts are in frequent groups.

    The parts of a phrase are all but its last word and all but its first.
    ``frequent`` has the bitmaps of 2, 3, ... words. The relation is sorted by
    place, so the two sides of a join are next to each other in it.
    """

    def follows(places: np.ndarray) -> np.ndarray:
        return np.flatnonzero(places[1:] == places[:-1] + 1)

    places, keys = np.flatnonzero(words != GAP), words[words != GAP]
    for bits in frequent[: length - 2]:
        pairs = follows(places)
        places, keys = places[pairs], joined_key(keys[pairs], keys[pairs + 1])
        kept = _has(bits, keys)
        places, keys = places[kept], keys[kept]
    pairs = follows(places)
    return keys[pairs], keys[pairs + 1]


def _flat(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Many stored arrays in one. Each ends with a gap, so none run together."""
    for batch in batches:
        column = batch["keys"]
        ends, start = np.asarray(column.offsets), 0
        while start < len(column):
            end = max(start + 1, int(np.searchsorted(ends, ends[start] + PLACES, "right")) - 1)
            yield np.asarray(column.values)[ends[start] : ends[end]]
            start = end


def phrase_counts(occurrences: DataFrame, length: int, frequent: list[np.ndarray], min_count: int) -> DataFrame:
    """``key``, ``first``, ``rest`` and ``a`` of the phrases of ``length`` words that occur ``min_count`` times."""
    known = occurrences.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _flat(batches):
            first, rest = join_neighbours(words, length, known.value)
            _, example, n = np.unique(joined_key(first, rest), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (first[example], rest[example], n.astype(np.int64))], ["first", "rest", "n"])

    @F.pandas_udf("long")
    def key(first: pd.Series, rest: pd.Series) -> pd.Series:
        return pd.Series(joined_key(first.to_numpy(), rest.to_numpy()))

    counts = occurrences.mapInArrow(count, "first long, rest long, n long").groupBy("first", "rest").agg(F.sum("n").alias("a"))
    return checkpointed(counts.where(F.col("a") >= min_count)).select(key("first", "rest").alias("key"), "first", "rest", "a")


def with_parts(counts: DataFrame, shorter: DataFrame | None) -> DataFrame:
    """Counted phrases with the keys of their ``words``, of both sides of each cut, and of the phrases ``within``.

    ``shorter`` has these for the phrases of one word less, which ``first`` and
    ``rest`` are; None if those are words.
    """
    first, rest = F.col("first"), F.col("rest")
    if shorter is None:
        none = F.array().cast("array<long>")
        return counts.select("key", "a", F.array(first, rest).alias("words"), F.array(first).alias("firsts"), F.array(rest).alias("rests"), none.alias("within"))
    known = shorter.select("key", "words", "firsts", "rests", "within")
    left, right = (known.select([F.col(c).alias(f"{side}_{c}") for c in known.columns]) for side in ("left", "right"))
    return counts.join(left, first == F.col("left_key")).join(right, rest == F.col("right_key")).select(
        "key",
        "a",
        F.array_append("left_words", F.element_at("right_words", -1)).alias("words"),
        F.array_append("left_firsts", first).alias("firsts"),
        F.array_prepend("right_rests", rest).alias("rests"),
        F.array_distinct(F.concat(F.array(first, rest), "left_within", "right_within")).alias("within"),
    )


def association(a: Column, first: Column, rest: Column) -> Column:
    """``floor(SCORE_SCALE * a / (first + rest))``, exact: the product may need more than 64 bits."""
    whole = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", whole(a) * F.lit(SCORE_SCALE), whole(first) + whole(rest))


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """Phrases of 2 to ``max_words`` words that occur at least ``min_count`` times in a language.

    Columns: ``lang`` (``und`` for null), ``phrase``, its occurrences ``a``, those
    of its parts at the weakest cut ``l`` and ``r``, the language's words ``n``
    and ``score``. Phrases that nearly always are part of a longer one are left
    out. Texts are split at punctuation marks and line ends, which no phrase
    crosses. Null and empty texts have no words; repeated rows count as often as
    they are there. Only ``text`` and ``lang`` are read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = checkpointed(word_counts(texts).where(F.col("word").isNull() | (F.col("n") >= min_count)))
    totals = words.where(F.col("word").isNull()).select("lang", F.col("n").alias("n_words"))
    words = words.where(F.col("word").isNotNull()).withColumn("word", F.col("word").cast("string"))

    stored = new_workspace(spark, "phrases")
    word_occurrences(texts, frequent_bits(words)).write.parquet(stored)
    occurrences = spark.read.schema("keys array<long>").parquet(stored)
    frequent, phrases = [], []
    for length in range(2, max_words + 1):
        counts = phrase_counts(occurrences, length, frequent, min_count)
        phrases.append(checkpointed(with_parts(counts, phrases[-1] if phrases else None)))
        frequent.append(frequent_bits(phrases[-1]))
    candidates = reduce(DataFrame.unionByName, phrases)
    n_of = words.select("key", "n").unionByName(candidates.select("key", F.col("a").alias("n")))

    longer = candidates.select(F.explode("within").alias("key"), "a").groupBy("key").agg(F.max("a").alias("longer"))
    covered = F.coalesce(F.col("longer"), F.lit(0)) * 100 >= F.col("a") * COVERED_PERCENT
    # A checkpoint, so that a word in very many phrases can be split in the joins below.
    kept = checkpointed(candidates.join(longer, "key", "left").where(~covered).select("key", "a", "words", "firsts", "rests"))
    cuts = kept.select("key", "a", F.posexplode(F.arrays_zip("firsts", "rests")).alias("cut", "sides")).select("key", "a", "cut", "sides.*")
    cuts = cuts.join(n_of.toDF("firsts", "l"), "firsts").join(n_of.toDF("rests", "r"), "rests")
    weakest = cuts.groupBy("key", "a").agg(F.min(F.struct(association(F.col("a"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r")).alias("cut"))
    spelled = (
        kept.select(F.col("key").alias("phrase_key"), F.posexplode("words").alias("at", "key"))
        .join(words.select("key", "lang", "word"), "key")
        .groupBy(F.col("phrase_key").alias("key"))
        .agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
        .select("key", "lang", F.concat_ws(" ", F.col("words.word")).alias("phrase"))
    )
    return weakest.join(spelled, "key").join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", F.col("n_words").alias("n"), "cut.score")


def top_phrases(phrases: DataFrame, top: int = TOP) -> DataFrame:
    """Each language's first ``top`` phrases with their ``rank``: by score, then occurrences, then the phrase."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    first = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents table."""
    return top_phrases(mine_phrases(read_corpus(spark, data_dir)))
