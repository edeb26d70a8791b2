"""Reports over whole tables: each job takes a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmuration.llm import (
    bpe,
    decontamination,
    licenses,
    passage_index,
    quality,
    resharding,
    set_join,
    suffix_order,
    token_counts,
    warc,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def known_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words per document that stand in 13-word passages of earlier documents."""
    return passage_index.passage_report(_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices per document."""
    return licenses.license_report(_table(spark, folder, "documents"))


def tokenizer_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document encoded and decoded again."""
    ranks = token_counts.default_rank_file("byte_bpe_multi_50k.tiktoken")
    return bpe.round_trip(_table(spark, folder, "documents"), ranks)


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The capture index of all pages after a trip through WARC archives."""
    return warc.archive_pages(_table(spark, folder, "pages"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes per document inside 400-byte strings that stand in two places."""
    return suffix_order.repeated_bytes_report(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return decontamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules per document."""
    return quality.quality_report(_table(spark, folder, "documents"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by encoded length, with totals for every context limit."""
    ranks = token_counts.default_rank_file("byte_bpe_50k.tiktoken")
    return token_counts.token_histogram(_table(spark, folder, "documents"), ranks)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return set_join.near_duplicate_report(_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt to eight shards of near equal size."""
    return resharding.rebalanced_layout(_table(spark, folder, "documents"))
