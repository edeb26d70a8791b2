"""Window counts that any later batch can still add to.

Streams add up rows per key and short pane of creation time; each micro-batch writes its own
counts. There is no watermark, so no post is too late to count. A window is reported once, when
the caller says that everything up to some time has arrived: after the day's last file, say.
``window_counts`` gives any window's counts so far, also those of posts that came after its report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.windows import MICROS
from murmuration.operators.window_counts import pane_counts, windows_of_panes
from murmuration.streaming import sinks

# Panes are stored by minute, so that a report only reads the minutes it covers.
MINUTE = "pane_minute"
REPORTS = "number BIGINT, until_us BIGINT, complete BOOLEAN"


def add_panes(rows: DataFrame, key: str, pane_s: int, path: str, batch_id: int) -> None:
    """Add a micro-batch's rows per pane of ``created_at`` and ``key``; a repeated batch replaces its own."""
    panes = pane_counts(rows, "created_at", key, pane_s).withColumn(
        MINUTE, F.floor(F.col("pane_us") / (60 * MICROS)).cast("long"))
    sinks.write_batch(panes, f"{path}/panes", batch_id, partition_by=[MINUTE])


def stored_panes(spark: SparkSession, path: str, key: str = "key") -> DataFrame:
    """All panes (``pane_us``, ``key``, ``n``) that batches wrote; a pane has a row for each batch."""
    schema = f"pane_us BIGINT, {key} STRING, n BIGINT, {MINUTE} BIGINT, {sinks.BATCH_ID} BIGINT"
    try:
        return spark.read.schema(schema).parquet(f"{path}/panes")
    except AnalysisException:  # nothing was written yet
        return spark.createDataFrame([], schema)


def window_counts(panes: DataFrame, key: str, size_s: int, slide_s: int, after_us: int | None = None,
                  until_us: int | None = None) -> DataFrame:
    """Counts per window and key, of the windows that end later than ``after_us`` and by ``until_us``."""
    size = size_s * MICROS
    if after_us is not None:
        panes = panes.where((F.col("pane_us") > after_us - size)
                            & (F.col(MINUTE) >= (after_us - size) // (60 * MICROS)))
    if until_us is not None:
        panes = panes.where((F.col("pane_us") < until_us) & (F.col(MINUTE) <= until_us // (60 * MICROS)))
    counts = windows_of_panes(panes, key, size_s, slide_s, "n")
    end = F.unix_micros("window_end")
    if after_us is not None:
        counts = counts.where(end > after_us)
    return counts if until_us is None else counts.where(end <= until_us)


def _note(spark: SparkSession, path: str, number: int, until_us: int, complete: bool) -> None:
    note = spark.createDataFrame([(number, until_us, complete)], REPORTS)
    note.coalesce(1).write.mode("append").parquet(f"{path}/reports")


def report_once(spark: SparkSession, path: str, until: dt.datetime | None, longest_s: int,
                write: Callable[[int | None, int, int], None]) -> None:
    """Run ``write(after_us, until_us, number)`` for the windows that end by ``until`` and had no report.

    ``until`` None means every window so far, of up to ``longest_s`` seconds. ``write`` must replace what
    an earlier call with the same number wrote: a report that was interrupted is made again first,
    up to the same time.
    """
    try:
        notes = spark.read.schema(REPORTS).parquet(f"{path}/reports").groupBy("number", "until_us").agg(
            F.bool_or("complete").alias("complete")).orderBy(F.desc("number")).limit(2).collect()
    except AnalysisException:  # no report yet
        notes = []
    if notes and not notes[0].complete:
        write(notes[1].until_us if len(notes) > 1 else None, notes[0].until_us, notes[0].number)
        _note(spark, path, notes[0].number, notes[0].until_us, True)
    after, number = (notes[0].until_us, notes[0].number + 1) if notes else (None, 0)
    if until is None:
        newest = stored_panes(spark, path).agg(F.max("pane_us")).first()[0]
        until_us = None if newest is None else newest + longest_s * MICROS
    else:
        until_us = int((until - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    if until_us is not None and (after is None or until_us > after):
        _note(spark, path, number, until_us, False)
        write(after, until_us, number)
        _note(spark, path, number, until_us, True)
