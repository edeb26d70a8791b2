"""Prepares the ``documents`` table for training: filter, deduplicate, decontaminate, encode.

Each stage takes a session, the documents its predecessor kept and the folder of the input
tables. Stages are written as Parquet and read again, so a failed run repeats one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm import bpe, decontamination, quality, set_join, storage, suffix_order, token_counts

# Passages of about 30 words and more count as repeats between documents.
REPEATED_BYTES = 200


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or leave their language's perplexity band."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return set_join.keep_one_per_group(docs, words=5, percent=80)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that stand in several places; texts without any stay as they are.

    A cut within a character takes the whole character.
    """
    cut = suffix_order.drop_repeated_bytes(docs, REPEATED_BYTES)
    left = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\N{REPLACEMENT CHARACTER}", "")
    text = F.when(F.col("n_removed") > 0, left).otherwise(F.col("text"))
    changed = cut.withColumn("text", text).withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return changed.select(*docs.columns)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts."""
    return bpe.encode(docs, token_counts.default_rank_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark passages", benchmark_passages),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
