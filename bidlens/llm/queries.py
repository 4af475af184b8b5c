"""The text operators as functions of (spark, folder); ``folder`` holds documents.parquet and the tables named here.

Token operators take their vocabulary from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bidlens.llm.decontaminate import find_leaks
from bidlens.llm.importance_sampling import resample
from bidlens.llm.language_model import score_with_held_out
from bidlens.llm.packing import pack
from bidlens.llm.quadratic_classifier import classify
from bidlens.llm.quality_rules import apply_rules
from bidlens.llm.rans_files import read_ids, write_ids
from bidlens.llm.sharding import assign_shards
from bidlens.llm.simhash import group_near_copies
from bidlens.llm.suffix_dedup import removal_report
from bidlens.llm.vector_search import nearest
from bidlens.session import run_folder

FIFTH = "crc32(cast(cast(doc_id as string) as binary)) % 5 = 0"
SEVENTH = "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is; a seventh of the documents trains nothing, to measure perplexity on."""
    return score_with_held_out(table(spark, folder, "documents"), SEVENTH)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the form limits and the boosted trees learned from all labels."""
    return apply_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in training sequences."""
    return pack(table(spark, folder, "documents"), word_vocabulary())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good; a fifth of the documents teaches nothing, to measure accuracy on."""
    return classify(table(spark, folder, "documents"), table(spark, folder, "labels"), FIFTH)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints link."""
    return group_near_copies(table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document goes when strings that repeat in the corpus are removed."""
    return removal_report(table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a place in it for every document, equal texts together."""
    return assign_shards(table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to compressed files and report what is read back from them."""
    path = run_folder(spark, "token-files")
    write_ids(table(spark, folder, "documents"), word_vocabulary(), path)
    return read_ids(spark, path)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, also with other numbers or names."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words are like those of the benchmark."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
