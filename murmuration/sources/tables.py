"""Batch and streaming readers for the landed Parquet tables.

Tables live in one folder as ``<folder>/<name>.parquet``. Readers pass an explicit
schema so a streaming read never has to infer one, and select only what the
caller needs so column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmuration import schema as S

SCHEMAS = {
    "statuses": S.STATUS,
    "feed_lines": S.FEED_LINE,
    "lexicon_lines": S.LEXICON_LINE,
    "tracked_terms": S.TRACKED_TERM,
    "annotations": S.ANNOTATION,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table; known tables are read with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def statuses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "statuses")


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files landing in ``path`` with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
