"""One table of current posts from streamed deliveries and feed files, without deleted posts.

Both streams append changes: posts, and notices that a post was deleted. ``publish`` merges
all changes by ``post_id`` into a new version of the table. A deletion wins over any copy of
its post and the best copy over the others, whatever order they arrive in, so late posts, late
notices, restarts and repeated input all lead to the same table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from murmuration.schema import POST, POST_COLUMNS
from murmuration.sources import feed
from murmuration.streaming import sinks
from murmuration.streaming.jobs import MONITOR_TRIGGER, _start

# ``rank`` orders copies of a post: deliveries first, then the last line of the last file.
CHANGE = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("rank", T.StructType([
        T.StructField("delivered", T.BooleanType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType())])),
    T.StructField("post", POST),
])
SOURCES = ("deliveries", "feed")


def delivered_changes(posts: DataFrame) -> DataFrame:
    """Changes from streamed posts."""
    rank = F.struct(F.lit(True).alias("delivered"), F.lit("").alias("file_name"), F.lit(0).cast("long").alias("line_no"))
    return posts.select("post_id", F.lit(False).alias("deleted"), rank.alias("rank"), F.struct(*POST_COLUMNS).alias("post"))


def feed_changes(lines: DataFrame) -> DataFrame:
    """Changes from feed lines: valid posts and deletion notices."""
    parsed = feed.classify(lines)
    deleted = F.when(F.col("reason") == "notice", feed.deleted_post(F.col("payload")))
    return parsed.select(
        F.when(F.col("reason").isNull(), F.col("post_id")).otherwise(deleted).alias("post_id"),
        F.col("reason").isNotNull().alias("deleted"),
        F.struct(F.lit(False).alias("delivered"), "file_name", "line_no").alias("rank"),
        F.struct(*POST_COLUMNS).alias("post")).where(F.col("post_id").isNotNull())


def merge_changes(changes: DataFrame) -> DataFrame:
    """One row per post that no change deletes."""
    merged = changes.groupBy("post_id").agg(F.bool_or("deleted").alias("deleted"), F.max_by("post", "rank").alias("post"))
    return merged.where(~F.col("deleted")).select("post.*")


def start_current_posts(posts: DataFrame, lines: DataFrame, out: str, checkpoint: str,
                        trigger: dict = MONITOR_TRIGGER) -> list[StreamingQuery]:
    """Append the changes of both streams below ``out``."""

    def writer(source: str):
        return lambda batch, batch_id: sinks.write_batch(batch, f"{out}/changes/{source}", batch_id)

    changes = dict(zip(SOURCES, (delivered_changes(posts), feed_changes(lines))))
    return [_start(rows, f"current_posts_{source}", checkpoint, trigger, writer(source)) for source, rows in changes.items()]


def _latest(spark: SparkSession, out: str) -> tuple[int, str | None]:
    """Number and folder of the latest complete version."""
    try:
        versions = spark.read.schema("version INT, folder STRING").parquet(f"{out}/versions")
    except AnalysisException:
        return 0, None
    return tuple(versions.orderBy(F.desc("version")).first())


def publish(spark: SparkSession, out: str) -> None:
    """Write a new version of the table; readers keep the old one until this is complete."""
    changes = None
    for source in SOURCES:
        try:
            found = spark.read.schema(CHANGE).parquet(f"{out}/changes/{source}")
        except AnalysisException:  # nothing arrived from there yet
            continue
        changes = found if changes is None else changes.unionByName(found)
    if changes is not None:
        folder = f"{out}/posts/{uuid.uuid4().hex}"
        merge_changes(changes).write.parquet(folder)
        version = spark.createDataFrame([(_latest(spark, out)[0] + 1, folder)], "version INT, folder STRING")
        version.coalesce(1).write.mode("append").parquet(f"{out}/versions")


def read(spark: SparkSession, out: str) -> DataFrame:
    """The posts of the latest version."""
    folder = _latest(spark, out)[1]
    return spark.read.schema(POST).parquet(folder) if folder else spark.createDataFrame([], POST)
