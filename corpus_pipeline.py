"""A corpus pipeline: drop poor documents, near copies, repeated passages and benchmark leaks, then pack the rest.

Every stage takes (spark, docs, folder) and returns a DataFrame that is written and read again
before the next stage.  ``folder`` holds documents.parquet, labels.parquet and benchmark.parquet.
All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.llm.decontaminate import drop_leaks
from bidlens.llm.packing import pack
from bidlens.llm.quadratic_classifier import fit, keep_good
from bidlens.llm.queries import table, word_vocabulary
from bidlens.llm.simhash import keep_one_of_each_group
from bidlens.llm.suffix_dedup import remove_repeats
from bidlens.llm.text_stats import document_stats
from bidlens.session import stored


# Repeated passages of so many words and more are cut out.
PASSAGE_WORDS = 51


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, taught by all labels, does not reject."""
    # Stored first, so that no task runs the counting and the learning side by side.
    stats = stored(document_stats(docs), "document-stats")
    return keep_good(docs, fit(stats, table(spark, folder, "labels")))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of over 50 words that occur elsewhere too, however short their words."""
    return remove_repeats(docs, PASSAGE_WORDS, words=True)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_leaks(docs, table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of the documents' tokens."""
    return pack(docs, word_vocabulary(), remember=False)


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", one_of_near_copies),
    ("suffix-array dedup", without_repeated_strings),
    ("benchmark decontamination", without_benchmark_leaks),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of the documents that pass every stage."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
