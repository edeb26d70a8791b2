"""Shared loading for the jobs: tables, word lists and tracked terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmuration.operators.parallel import spread
from murmuration.operators.posts import filter_language
from murmuration.sources import tables, terms
from murmuration.sources.lexicon import Lexicon, LexiconTable, load_lexicon


def statuses(spark: SparkSession, folder: str, columns: list[str] | None = None,
             spread_out: bool = False) -> DataFrame:
    """Statuses, optionally pruned to ``columns`` and spread for per-row text work."""
    df = tables.statuses(spark, folder)
    if columns:
        df = df.select(*columns)
    return spread(df) if spread_out else df


def english(spark: SparkSession, folder: str, lang: str = "en", columns: list[str] | None = None,
            spread_out: bool = False) -> DataFrame:
    """Statuses in one language (pushed into the scan), optionally pruned and spread."""
    df = filter_language(tables.statuses(spark, folder), lang)
    if columns:
        df = df.select(*columns)
    return spread(df) if spread_out else df


def lexicon(spark: SparkSession, folder: str) -> Lexicon | LexiconTable:
    """The word lists: in-plan sets when they fit the bound, else a table."""
    return load_lexicon(tables.read_table(spark, folder, "lexicon_lines"))


def job_terms(spark: SparkSession, folder: str, job: str) -> list[str]:
    return terms.job_terms(tables.read_table(spark, folder, "tracked_terms"), job)


def all_terms(spark: SparkSession, folder: str) -> list[str]:
    return terms.all_terms(tables.read_table(spark, folder, "tracked_terms"))
