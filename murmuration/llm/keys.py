"""A join key for document rows that also tells apart rows with the same or no id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows without an id sort before all others.
NO_ID = -(1 << 63)

KEY = ["key_id", "key_text"]


def keyed(documents: DataFrame, *columns: str) -> DataFrame:
    """The given columns after ``key_id`` (never null) and ``key_text`` (a hash of the text).

    Rows that agree in both are copies of one another and share every text-based result.
    """
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key_id"),
        F.xxhash64("text").alias("key_text"), *columns)
