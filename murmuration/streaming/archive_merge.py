"""Merges the many small files of a streamed line archive into few large ones, hour by hour.

The archive goes on growing meanwhile. A merge writes the hours that gained lines anew and then
notes, in one small file, which folder holds each hour and which batches are merged. Readers take
merged hours from there and later batches from the archive itself, so they see every line once at
any moment. A merge that stops before its note leaves files that nobody reads.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.streaming.sinks import BATCH_ID

HOUR_MS = 3_600_000
FILE_BYTES = 128 << 20

NOTES = "version INT, merged_to BIGINT, hour BIGINT, folder STRING"
LINES = "batch_ms BIGINT, line STRING"
FILE = "_metadata.file_path AS file"


def _latest(spark: SparkSession, merged: str) -> DataFrame:
    """The notes of the last complete merge, one for each hour."""
    try:
        notes = spark.read.schema(NOTES).parquet(f"{merged}/notes")
    except AnalysisException:  # nothing was merged yet
        return spark.createDataFrame([], NOTES)
    return notes.where(F.col("version") == notes.agg(F.max("version")).first()[0])


def _note(spark: SparkSession, merged: str, hours: list[tuple]) -> None:
    spark.createDataFrame(hours, NOTES).coalesce(1).write.mode("append").parquet(f"{merged}/notes")


def _unmerged(spark: SparkSession, archive: str, merged_to: int) -> DataFrame:
    """Lines of later batches with their batch and file."""
    try:
        lines = spark.read.schema(f"value STRING, batch_ms BIGINT, {BATCH_ID} BIGINT").text(archive)
    except AnalysisException:  # no batch had any line yet
        return spark.createDataFrame([], f"{LINES}, {BATCH_ID} BIGINT, file STRING")
    return lines.where(F.col(BATCH_ID) > merged_to).select("batch_ms", F.col("value").alias("line"), BATCH_ID, F.expr(FILE))


def _merged_lines(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(LINES).parquet(*folders) if folders else spark.createDataFrame([], LINES)


def merge_archive(spark: SparkSession, archive: str, merged: str, stopped: bool = False) -> None:
    """Merge all batches of the text archive in ``archive`` that are complete into the folder ``merged``.

    The newest batch may still be under way and stays out unless the stream has ``stopped``. Lines keep
    their ``batch_ms``, whose hour decides on the file; an hour has one file for each started 128 MB.
    """
    notes = _latest(spark, merged).collect()  # one row for each hour
    merged_to = max((n.merged_to for n in notes), default=-1)
    found = _unmerged(spark, archive, merged_to)
    newest = found.agg(F.max(BATCH_ID)).first()[0]
    upto = -1 if newest is None else newest if stopped else newest - 1
    if upto <= merged_to:
        return
    hour = F.floor(F.col("batch_ms") / HOUR_MS).cast("long")
    new = found.where(F.col(BATCH_ID) <= upto).select("batch_ms", "line")
    gained = {row[0] for row in new.select(hour).distinct().collect()}
    old = _merged_lines(spark, [n.folder for n in notes if n.hour in gained])
    every = new.unionByName(old.select("batch_ms", "line")).withColumn("hour", hour)
    sizes = every.groupBy("hour").agg(F.ceil(F.sum(F.octet_length("line") + 1) / FILE_BYTES).alias("files")).collect()
    files = spark.createDataFrame([tuple(row) for row in sizes], "hour BIGINT, files BIGINT")
    n_files = sum(row.files for row in sizes)
    folder = f"{merged}/{uuid.uuid4().hex}"
    part = F.pmod(F.xxhash64("batch_ms", "line", F.monotonically_increasing_id()), F.col("files"))
    every.join(F.broadcast(files), "hour").withColumn("part", part).repartition(n_files, "hour", "part").select(
        "batch_ms", "line", "hour").write.partitionBy("hour").parquet(folder)
    version = max((n.version for n in notes), default=0) + 1
    kept = [(version, upto, n.hour, n.folder) for n in notes if n.hour not in gained]
    kept += [(version, upto, h, f"{folder}/hour={h}") for h in gained]
    _note(spark, merged, kept)


def read_archive(spark: SparkSession, archive: str, merged: str) -> DataFrame:
    """Every archived line once: ``batch_ms``, ``line`` (still escaped) and the ``file`` that holds it now."""
    notes = _latest(spark, merged).collect()
    recent = _unmerged(spark, archive, max((n.merged_to for n in notes), default=-1)).select("batch_ms", "line", "file")
    if not notes:
        return recent
    return _merged_lines(spark, [n.folder for n in notes]).select("batch_ms", "line", F.expr(FILE)).unionByName(recent)
