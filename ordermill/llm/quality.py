"""Quality rules: fixed limits and a learned verdict over statistics of whole texts.

Statistics are counted once per document. Documents beyond the fixed limits
fail; the rest is judged by gradient-boosted trees fitted to reviewed
documents. More repetition, symbols or repeated lines can never improve a
verdict: the trees are constrained to that.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.boosting import Trees, fit_trees
from ordermill.llm.corpus import read_corpus

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Words in a window that counts as repeated if the text has it twice.
REPEAT_WINDOW = 5
#: Reviewed documents that the trees are fitted to, at most.
TRAINING_ROWS = 20_000
#: A document is rejected if its probability of good quality is below this.
MIN_PROBABILITY = 0.5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Counts that only the trees use.
MORE_COUNTS = ["n_lines", "n_distinct_words", "n_upper", "n_digits", "n_marks", "top_word"]
#: The trees' features, each with how it may move the verdict: -1 only down, 0 either way.
FEATURES = {
    "words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "distinct_share": 0,
    "upper_share": 0,
    "digit_share": 0,
    "marks_per_word": 0,
    "words_per_line": 0,
    "top_word_share": -1,
}


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``window`` words that the list has twice or more, first occurrences included."""
    runs = list(zip(*(words[i:] for i in range(window)), strict=False))
    times = Counter(runs)
    if len(times) == len(runs):
        return 0
    total, covered = 0, 0
    for at, run in enumerate(runs):
        if times[run] > 1:
            total += at + window - max(at, covered)
            covered = at + window
    return total


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS and MORE_COUNTS for one text; zeros for null."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    octets, times = np.frombuffer(raw, np.uint8), Counter(words)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(times),
        int(np.count_nonzero((octets >= 65) & (octets <= 90))),
        int(np.count_nonzero((octets >= 48) & (octets <= 57))),
        sum(map(text.count, ".,;:!?")),
        max(times.values(), default=0),
    )


def tree_features(counts: pd.DataFrame) -> np.ndarray:
    """Counts as shares and averages, in the order of FEATURES."""
    c = counts.astype(float)
    words, chars, lines = c.n_words.clip(lower=1), c.word_chars.clip(lower=1), c.n_lines.clip(lower=1)
    columns = [
        np.log1p(c.n_words), c.word_chars / words, c.n_symbols / words, c.n_dup_lines / lines, c.n_repeat_words / words,
        c.n_distinct_words / words, c.n_upper / chars, c.n_digits / chars, c.n_marks / words, words / lines, c.top_word / words,
    ]
    return np.column_stack(columns)


def with_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and a struct ``counts`` of all counts of its text."""
    names = COUNTS + MORE_COUNTS

    @F.pandas_udf(", ".join(f"{n} long" for n in names))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=names)

    return docs.select("doc_id", count("text").alias("counts"))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Trees:
    """Trees fitted to reviewed documents (``labels``: ``doc_id``, ``quality`` 0 or 1).

    At most ``max_rows`` reviewed documents are used, picked by a hash of their
    id. Without usable labels every document gets the same verdict: kept.
    """
    picked = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    reviewed = with_counts(docs.join(F.broadcast(picked.select("doc_id")), "doc_id", "left_semi")).join(F.broadcast(picked), "doc_id")
    rows = reviewed.select("counts.*", "good").toPandas()
    if rows.empty:
        return fit_trees(np.zeros((0, len(FEATURES))), np.ones(0))
    return fit_trees(tree_features(rows), rows.good.to_numpy(float), {i: s for i, s in enumerate(FEATURES.values()) if s})


def judge_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """Per document: the counts, ``base_failed``, the trees' ``probability`` of good quality, and ``kept``.

    A null or empty text has no words and fails. Repeated rows get the same verdict.
    """
    @F.pandas_udf("double")
    def score(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(trees.probability(tree_features(counts)))

    counted = with_counts(docs)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        counted.select("doc_id", "counts.*", score("counts").alias("probability"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= MIN_PROBABILITY))
        .select("doc_id", *COUNTS, "base_failed", "kept", "probability")
    )


def keep_good_documents(docs: DataFrame, trees: Trees) -> DataFrame:
    """``docs`` without the documents that the rules or the trees reject."""
    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        counts = pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS + MORE_COUNTS)
        failed = (counts.n_words < MIN_WORDS) | (100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words)
        return ~failed & (trees.probability(tree_features(counts)) >= MIN_PROBABILITY)

    return docs.where(good("text"))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_corpus(spark, data_dir)
    return judge_quality(docs, fit_quality(docs, read_corpus(spark, data_dir, "labels")))
