"""Sinks that give exactly-once results on top of at-least-once delivery.

``foreachBatch`` may run a micro-batch again after a failure, with the same
batch id and the same input. Every writer here keys its output on the batch
id and overwrites only that batch's partitions, so a retry replaces what the
failed attempt wrote instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions.render import escape_line
from murmuration.functions.windows import MICROS, floor_to, micros

BATCH_ID = "batch_id"

# Partitions of tables keyed on post_id. Copies of a post share their creation time.
CREATED_DAY = "created_day"


def batch_ms(ts: str, interval_s: int) -> F.Column:
    """End of the ``interval_s`` interval holding ``ts``, in epoch milliseconds."""
    end_us = floor_to(micros(F.col(ts)), interval_s * MICROS) + F.lit(interval_s * MICROS)
    return (end_us / 1000).cast("long")


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch under ``path``, replacing any earlier attempt of it.

    Partitions are ``(*partition_by, batch_id)``; with dynamic partition
    overwrite only the partitions this batch produces are replaced.
    """
    out = df.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_ID)
        .format(fmt)
        .save(path)
    )


def unseen_posts(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The batch's posts that no earlier batch wrote to the table at ``path``, each once.

    Adds ``created_day``, by which that table must be partitioned: only the days that occur
    in the batch are read, and of them only the ids. Rows of the same batch don't count, so
    a retried batch finds the same posts again.
    """
    posts = batch.dropDuplicates(["post_id"]).withColumn(
        CREATED_DAY, F.coalesce(F.to_date("created_at"), F.lit("1970-01-01").cast("date")))
    if batch_id == 0:
        return posts
    days = [row[0] for row in posts.select(CREATED_DAY).distinct().collect()]
    held = batch.sparkSession.read.schema(f"post_id BIGINT, {CREATED_DAY} DATE, {BATCH_ID} BIGINT").parquet(path)
    held = held.where(F.col(CREATED_DAY).isin(days) & (F.col(BATCH_ID) < batch_id))
    return posts.join(held.select("post_id"), "post_id", "left_anti")


def write_lines(df: DataFrame, line: str, path: str, batch_id: int,
                partition_by: Sequence[str] = ()) -> None:
    """Write one record per line: backslash, CR and LF escaped."""
    write_batch(
        df.select(escape_line(F.col(line)).alias("value"), *partition_by),
        path, batch_id, fmt="text", partition_by=partition_by,
    )


def each_batch(*writers: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that caches the batch once and runs each writer."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for write in writers:
                write(batch, batch_id)
        finally:
            batch.unpersist()

    return run
