"""From raw documents to a training mixture, in five stages.

Each stage takes all documents that the one before kept and returns the columns
of the documents table; the last adds how often the mixture takes each document.
``run`` writes every stage's result to the shared folder and reads it again, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.corpus import read_corpus
from ordermill.llm.decontamination import drop_contaminated
from ordermill.llm.line_templates import drop_recurring_lines
from ordermill.llm.mixing import mix_to_targets, reviewed_languages
from ordermill.llm.near_duplicates import keep_one_per_group
from ordermill.llm.quality import fit_quality, keep_good_documents
from ordermill.session import new_workspace


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return keep_good_documents(docs, fit_quality(docs, read_corpus(spark, data_dir, "labels")))


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that recur across documents."""
    return drop_recurring_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the rate and the number of copies that bring the languages to their target shares."""
    return mix_to_targets(docs, reviewed_languages(docs, read_corpus(spark, data_dir, "labels")))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mixture made from the documents table."""
    docs = read_corpus(spark, data_dir)
    folder = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, data_dir)
