"""Stream landed feed files into a posts table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from murmuration.sources import feed
from murmuration.streaming import sinks


def start_ingest_feed(lines: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Parse streamed feed lines; valid posts to ``out/posts``, rejects to ``out/quarantine``.

    Each micro-batch writes both tables under its batch id, so a stop and
    restart handles every line once: none lost, none repeated.
    """
    classified = feed.classify(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(feed.to_posts(batch), f"{out}/posts", batch_id)
        sinks.write_batch(feed.rejects(batch), f"{out}/quarantine", batch_id)

    return (
        classified.writeStream.queryName("ingest_feed").outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/ingest_feed")
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .foreachBatch(sinks.each_batch(write))
        .start()
    )
