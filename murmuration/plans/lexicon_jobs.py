"""Word-list jobs: the loaded sets, the resolved polarity table, and overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators.lexicon_join import polarity_table
from murmuration.sources import tables
from murmuration.sources.lexicon import lexicon_entries


def lexicon_load(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct (list, word); lines kept exactly as stored."""
    return lexicon_entries(tables.read_table(spark, folder, "lexicon_lines"))


LEXICON_LOAD_SQL = "SELECT DISTINCT list, word FROM lexicon_lines"


def lexicon_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word of any list, with its stop flag and scoring polarity."""
    return polarity_table(lexicon_load(spark, folder))


LEXICON_POLARITY_SQL = """
SELECT word, bool_or(list = 'stop') AS is_stop,
       (CASE WHEN bool_or(list = 'positive') THEN 1 WHEN bool_or(list = 'negative') THEN -1 ELSE 0 END)::INTEGER AS polarity
FROM (SELECT DISTINCT list, word FROM lexicon_lines) GROUP BY word
"""


def lexicon_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words on two or more lists, with the list names in alphabetical order."""
    entries = lexicon_load(spark, folder)
    # At most three list names per word, so the collected array is bounded.
    grouped = entries.groupBy("word").agg(F.sort_array(F.collect_set("list")).alias("lists"))
    return grouped.where(F.size("lists") >= 2)


LEXICON_OVERLAP_SQL = """
SELECT word, list_sort(list(DISTINCT list)) AS lists FROM lexicon_lines GROUP BY word HAVING count(DISTINCT list) >= 2
"""
