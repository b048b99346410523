"""Removal of lines whose template recurs across documents (licence notes, navigation, generated headers).

Lines are parsed by a tree of fixed depth, as log parsers do: the number of
words picks the branch, the leading words lead to a leaf, and words that hold a
digit count as variable from the start. Within a leaf, a word that many lines
have at the same place is constant; all others are variable fields. What is
left of a line is its template. The tree is never built in one place: its
nodes are grouping keys, so a busy leaf is counted by all tasks together.

A template recurs if enough documents have it. Near copies of one document, told
by the SimHash fingerprint of the whole text, count once, so a document isn't
emptied because it has copies. The first document that has a recurring line
keeps it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ordermill.llm.components import connected_components
from ordermill.llm.corpus import checkpointed, read_corpus
from ordermill.llm.near_duplicates import SHINGLE_WORDS, near_fingerprints
from ordermill.llm.simhash import bit_counts, majority, shingle_hashes, words as text_words

#: Leading words that lead from the word count to a leaf.
DEPTH = 3
#: Documents that have to show a template before it is dropped; near copies count as one.
MIN_DOCS = 5
#: A template needs this many constant words, and this share of them.
MIN_CONSTANT_WORDS = 3
MIN_CONSTANT_SHARE = 0.7
FIELD = b"<*>"
#: Documents whose lines are held at a time.
PARSED_AT_ONCE = 500
_DIGIT = re.compile(rb"\d")
_DIGIT_WORD = re.compile(rb"[^\s\d]*\d\S*")
#: Moves an unsigned hash into the range of a long.
_HALF = 1 << 63


def _masked(line: bytes) -> bytes:
    """The line with every word that holds a digit replaced by the variable field."""
    return _DIGIT_WORD.sub(FIELD, line) if _DIGIT.search(line) else line


def line_ids(text: str) -> list[int]:
    """An id for each line of a text: lines that differ only in words with digits share one."""
    return [xxhash.xxh64_intdigest(_masked(line)) - _HALF for line in text.encode("utf-8", "surrogatepass").split(b"\n")]


def parsed_lines(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """``doc_id``, ``line_id``, ``leaf`` and ``fp`` (the document's fingerprint) of every line with enough words.

    ``with_text`` gives the masked ``words`` in place of the fingerprint.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (batch.column(k).to_pylist() for k in range(2))
            for at in range(0, len(texts), PARSED_AT_ONCE):
                rows: list[tuple] = []
                for doc_id, text in zip(ids[at : at + PARSED_AT_ONCE], texts[at : at + PARSED_AT_ONCE], strict=True):
                    if not with_text:
                        hashes = shingle_hashes(text_words(text), SHINGLE_WORDS)
                        print_ = int(majority(bit_counts(hashes), len(hashes)))
                    for line in text.encode("utf-8", "surrogatepass").split(b"\n"):
                        words = _masked(line).split()
                        if len(words) >= MIN_CONSTANT_WORDS:
                            leaf = xxhash.xxh64_intdigest(b"%d " % len(words) + b" ".join(words[:DEPTH])) - _HALF
                            last = b" ".join(words).decode("utf-8", "replace") if with_text else print_
                            rows.append((doc_id, xxhash.xxh64_intdigest(_masked(line)) - _HALF, leaf, last))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names
                    )

    names = ["doc_id", "line_id", "leaf", "words" if with_text else "fp"]
    source = docs.where(F.col("text").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "text")
    kinds = [to_arrow_type(source.schema["doc_id"].dataType), pa.int64(), pa.int64(), pa.string() if with_text else pa.int64()]
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, line_id long, leaf long, "
    return source.mapInArrow(parse, schema + ("words string" if with_text else "fp long"))


def line_templates(docs: DataFrame, lines: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``line_id`` and ``template`` of the lines in busy leaves whose template has enough constant words."""
    busy = lines.groupBy("leaf").count().where(F.col("count") >= min_docs).select("leaf")
    found = checkpointed(
        parsed_lines(docs, with_text=True)
        .join(checkpointed(busy), "leaf")
        .groupBy("leaf", "line_id")
        .agg(F.min("words").alias("words"), F.count("*").alias("n"))
    )
    placed = found.select("leaf", "line_id", "n", F.posexplode(F.split("words", " ")).alias("place", "word"))
    constant = placed.groupBy("leaf", "place", "word").agg(F.sum("n").alias("seen")).where(F.col("seen") >= min_docs)
    fields = placed.join(constant, ["leaf", "place", "word"], "left").select(
        "leaf", "line_id", "place", F.when(F.col("seen").isNotNull() & (F.col("word") != FIELD.decode()), F.col("word")).alias("word")
    )
    return (
        fields.groupBy("leaf", "line_id")
        .agg(
            F.count("word").alias("constants"),
            F.count("*").alias("words"),
            F.sort_array(F.collect_list(F.struct("place", F.coalesce("word", F.lit(FIELD.decode())).alias("word")))).alias("template"),
        )
        .where((F.col("constants") >= MIN_CONSTANT_WORDS) & (F.col("constants") >= MIN_CONSTANT_SHARE * F.col("words")))
        .select("line_id", F.xxhash64("template").alias("template"))
    )


def recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id`` and ``line_ids``: the lines that a document loses."""
    lines = checkpointed(parsed_lines(docs))
    templates = checkpointed(line_templates(docs, lines, min_docs))
    hits = checkpointed(lines.select("doc_id", "fp", "line_id").join(templates, "line_id"))
    # Copies are reduced to one row here; only templates in enough different texts are worth a search for near copies.
    shown = checkpointed(hits.groupBy("template", "fp").agg(F.min("doc_id").alias("doc_id")))
    often = shown.groupBy("template").count().where(F.col("count") >= min_docs).select("template")
    shown = checkpointed(shown.join(checkpointed(often), "template"))
    copies = checkpointed(connected_components(near_fingerprints(checkpointed(shown.select("fp").distinct()))))
    recurring = (
        shown.join(copies, F.col("fp") == F.col("node"), "left")
        .groupBy("template", F.coalesce("component", "fp").alias("text"))
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("template")
        .agg(F.count_distinct("doc_id").alias("docs"), F.min("doc_id").alias("first_id"))
        .where(F.col("docs") >= min_docs)
    )
    lost = hits.join(checkpointed(recurring), "template").where(F.col("doc_id") != F.col("first_id"))
    return lost.groupBy("doc_id").agg(F.collect_set("line_id").alias("line_ids"))


def _without_lines(text: str, lost: np.ndarray) -> str:
    """The text without the lines whose ids are listed."""
    gone = set(lost.tolist())
    return "\n".join(line for line, i in zip(text.split("\n"), line_ids(text), strict=True) if i not in gone)


def drop_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` without recurring lines, and without the documents that this leaves without a word.

    A null or empty text, and a text without recurring lines, stays as it is.
    Rows with a null id are not changed. Rows that share an id are one document
    and lose the same lines. ``n_chars``, if there is such a column, is brought
    up to date for changed texts.
    """

    @F.pandas_udf("string")
    def cut_lines(texts: pd.Series, lost: pd.Series) -> pd.Series:
        return pd.Series([t if x is None else _without_lines(t, x) for t, x in zip(texts, lost, strict=True)], dtype=object)

    lost = recurring_lines(docs, min_docs).select(F.col("doc_id").alias("_lost_from"), F.col("line_ids").alias("_lost"))
    joined = docs.join(lost, F.col("doc_id") == F.col("_lost_from"), "left")
    cut = joined.withColumn("text", cut_lines("text", "_lost"))
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("_lost").isNull(), F.col("n_chars")).otherwise(size))
    return cut.where(F.col("_lost").isNull() | F.col("text").rlike("[^\\x20\\x09-\\x0D]")).select(docs.columns)


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without the lines whose template recurs across documents."""
    return drop_recurring_lines(read_corpus(spark, data_dir))
