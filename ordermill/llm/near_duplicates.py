"""Near-duplicate documents by SimHash, with pigeonring filtering of the candidates.

A fingerprint is cut into ``max_bits + 1`` segments that form a ring. If two
fingerprints differ in at most ``max_bits`` bits, there is a segment from which
every chain of consecutive segments stays within its share of the budget: the
first segment is equal, the first two differ in at most one bit, the first
three in at most two, and so on. The first two conditions become the join key
(the equal segment, and the half of the next one that a single differing bit
cannot touch); the longer chains prune what the key lets through; the full
distance decides.

Equal fingerprints are reduced to one row before anything is compared, so
copies cost nothing however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.components import connected_components
from ordermill.llm.corpus import checkpointed, read_corpus
from ordermill.llm.simhash import fingerprint, fingerprint_hex

SHINGLE_WORDS = 3
MAX_BITS = 3


def _field(value: Column, start: int, end: int) -> Column:
    """Bits ``start`` to ``end`` of a long, as a number."""
    width = end - start
    return value if width == 64 else F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << width) - 1))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    n = max_bits + 1
    return [(64 * i // n, 64 * (i + 1) // n) for i in range(n)]


def ring_keys(value: Column, max_bits: int) -> Column:
    """The join keys of a fingerprint: (start segment and half, bits that have to be equal)."""
    ring, keys = _segments(max_bits), []
    for i, (start, end) in enumerate(ring):
        if max_bits == 0:
            keys.append(F.struct(F.lit(0).alias("start"), value.alias("bits")))
            continue
        low, high = ring[(i + 1) % len(ring)]
        middle = (low + high) // 2
        for half, (x, y) in enumerate(((low, middle), (middle, high))):
            bits = F.shiftleft(_field(value, start, end), y - x).bitwiseOR(_field(value, x, y))
            keys.append(F.struct(F.lit(2 * i + half).alias("start"), bits.alias("bits")))
    return F.array(*keys)


def within_ring_budget(left: Column, right: Column, start: Column, max_bits: int) -> Column:
    """Whether the chains from the key's start segment stay within their budgets, up to the full distance."""
    ring, differing = _segments(max_bits), left.bitwiseXOR(right)
    full = F.bit_count(differing) <= max_bits
    if max_bits < 2:
        return full
    chains = F.lit(False)
    for i in range(len(ring)):
        within, spent = F.lit(True), F.lit(0)
        for length in range(1, len(ring)):
            spent = spent + F.bit_count(_field(differing, *ring[(i + length - 1) % len(ring)]))
            within = within & (spent <= length * max_bits // len(ring))
        chains = chains | (F.floor(start / 2) == i) & within
    return chains & full


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``left`` < ``right`` of the distinct fingerprints that differ in at most ``max_bits`` bits."""
    keyed = distinct.select("fp", F.explode(ring_keys(F.col("fp"), max_bits)).alias("key")).select("fp", "key.*")
    a, b = keyed.alias("a"), keyed.alias("b")
    near = (
        (F.col("a.start") == F.col("b.start"))
        & (F.col("a.bits") == F.col("b.bits"))
        & (F.col("a.fp") < F.col("b.fp"))
        & within_ring_budget(F.col("a.fp"), F.col("b.fp"), F.col("a.start"), max_bits)
    )
    return a.join(b, near).select(F.col("a.fp").alias("left"), F.col("b.fp").alias("right"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: ``doc_id``, ``fp`` and ``component_id``, the smallest id reachable over near fingerprints.

    Null and empty texts have fingerprint zero and are linked like any other.
    Documents with a null id are compared too, but never name a group; a group
    of such documents only has a null ``component_id``. Columns other than the
    id and the text are not read.
    """
    prints = checkpointed(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    distinct = checkpointed(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(near_fingerprints(distinct, max_bits))
    members = distinct.join(linked.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    names = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # A checkpoint, so that the fingerprint of a very large group of copies can be split in the join.
    named = checkpointed(members.join(names, "component").select("fp", "component_id"))
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near duplicates: the document with the smallest ``doc_id`` of each group stays.

    Rows that share an id are taken as one document, of which one row stays.
    Rows with a null id stay as they are, since no group can be named after them.
    """
    groups = near_duplicate_groups(docs, shingle_words=shingle_words, max_bits=max_bits)
    firsts = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.select("doc_id", fingerprint_hex(F.col("fp")).alias("fingerprint"), "component_id")
