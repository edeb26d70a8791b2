"""Long-running jobs over a stream of posts.

Each ``start_*`` function takes a streaming DataFrame of posts (see
``sources.streams``), output and checkpoint folders, and a trigger, starts the
job's streaming queries and returns them. Restarting with the same checkpoint
folder resumes where the job stopped; outputs are keyed on batch id (see
``streaming.sinks``), so a stop at any point neither loses nor repeats output.

Windowed counts have two parts. The stream adds up short panes, to which posts
count however late they are. A ``report_*`` function then writes each window
once, up to a time by which the caller knows all posts to have arrived
(``streaming.panes``). Only ``start_label_counts_10s`` drops late posts.

Posts are scored inside each micro-batch, so word lists of any size work.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmuration.functions import render
from murmuration.operators import posts as P
from murmuration.operators import ranking, scoring
from murmuration.operators.rows import computed_once
from murmuration.operators.window_counts import tumbling_counts
from murmuration.sources.lexicon import Lexicon, LexiconTable
from murmuration.streaming import panes, sinks

# Micro-batch intervals of the original jobs: 2 s for the monitor and trends,
# 5 s for the archives.
MONITOR_TRIGGER = {"processingTime": "2 seconds"}
ARCHIVE_TRIGGER = {"processingTime": "5 seconds"}

# Length of the panes that sliding hashtag windows are made of.
SLIDE_S = 2

# Label counts have windows of 10 s and 30 s.
LABEL_PANE_S = 10

# State partitions for label counts. Their keys are (window, label): a few
# open windows times three labels, whatever the input volume, and rows are
# pre-aggregated before the shuffle. More partitions would only add per-batch
# state-store commits.
LABEL_STATE_PARTITIONS = 4


def _start(df: DataFrame, name: str, checkpoint: str, trigger: dict, batch_fn=None,
           mode: str = "append", state_partitions: int | None = None) -> StreamingQuery:
    """Start one query; ``state_partitions`` fixes its shuffle and state partitions.

    A streaming query keeps the partition count of its first start in the
    checkpoint, so the setting only applies to a new checkpoint.
    """
    writer = df.writeStream.queryName(name).outputMode(mode).option(
        "checkpointLocation", f"{checkpoint}/{name}"
    ).trigger(**trigger)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    if state_partitions is None:
        return writer.start()
    conf = df.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for every query (``availableNow`` runs end by themselves)."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def windowed_label_counts(labelled: DataFrame, size_s: int, delay: str) -> DataFrame:
    counted = (
        labelled.withWatermark("created_at", delay)
        .groupBy(F.window("created_at", f"{size_s} seconds"), "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "label", "n",
    )


def _count_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, f"{out}/rows", batch_id)
        lines = batch.select(
            render.pair(F.col("label"), F.col("n")).alias("line"),
            (F.unix_millis("window_end")).alias("window_end_ms"),
        )
        sinks.write_lines(lines, "line", f"{out}/lines", batch_id, ["window_end_ms"])

    return write


def start_sentiment_monitor(posts: DataFrame, lexicon: Lexicon | LexiconTable, terms: list[str], out: str,
                            checkpoint: str, trigger: dict = MONITOR_TRIGGER) -> StreamingQuery:
    """Label tracked English posts and add up their labels.

    Each post is scored once, for all outputs below ``out``: ``labelled/rows`` (post_id, text, label),
    ``labelled/lines`` ('(text,label)') and the panes that ``report_label_counts`` reads. A batch that
    fails between two outputs runs again and replaces all of them.
    """
    kept = P.keyword_track(P.filter_language(posts, "en"), terms).select("post_id", "created_at", "text")

    def write(batch: DataFrame, batch_id: int) -> None:
        labelled = scoring.with_lenient_label(batch, lexicon).persist()
        try:
            lines = labelled.select(
                render.pair(F.col("text"), F.col("label")).alias("line"),
                sinks.batch_ms("created_at", 2).alias("batch_ms"),
            )
            rows = labelled.select("post_id", "text", "label")
            with ThreadPoolExecutor(3) as pool:  # small batches spend most of their time on committing files
                outputs = [
                    pool.submit(sinks.write_batch, rows, f"{out}/labelled/rows", batch_id),
                    pool.submit(sinks.write_lines, lines, "line", f"{out}/labelled/lines", batch_id, ["batch_ms"]),
                    pool.submit(panes.add_panes, labelled, "label", LABEL_PANE_S, f"{out}/labels", batch_id),
                ]
            for output in outputs:
                output.result()
        finally:
            labelled.unpersist()

    return _start(kept, "sentiment_monitor", checkpoint, trigger, write)


def report_label_counts(spark: SparkSession, out: str, until: dt.datetime | None = None) -> None:
    """Write the monitor's label counts of 10 s and 30 s windows that end by ``until``, each once.

    Outputs below ``out``: ``counts_10s`` and ``counts_30s``, each with ``rows`` (window_start,
    window_end, label, n) and ``lines`` ('(label,count)', one folder per window end). Without
    ``until``, all windows with posts are complete.
    """
    stored = panes.stored_panes(spark, f"{out}/labels", "label")

    def write(after_us: int | None, until_us: int, number: int) -> None:
        for size_s in (10, 30):
            counts = panes.window_counts(stored, "label", size_s, size_s, after_us, until_us)
            sinks.each_batch(_count_writer(f"{out}/counts_{size_s}s"))(counts, number)

    panes.report_once(spark, f"{out}/labels", until, 30, write)


def start_label_counts_10s(posts: DataFrame, lexicon: Lexicon | LexiconTable, out: str, checkpoint: str,
                           trigger: dict = MONITOR_TRIGGER, delay: str = "5 seconds") -> StreamingQuery:
    """English label counts per 10 s window behind a short watermark.

    Posts later than ``delay`` behind the newest post are dropped; each closed
    window is appended once to a Parquet table at ``out``.
    """
    english = P.filter_language(posts, "en")
    if isinstance(lexicon, LexiconTable):
        write = _closing_label_counts(lexicon, out, f"{checkpoint}/label_panes", delay)
        return _start(english, "label_counts_10s", checkpoint, trigger, write)
    counts = windowed_label_counts(scoring.with_lenient_label(english, lexicon), 10, delay)
    return (
        counts.writeStream.queryName("label_counts_10s").outputMode("append")
        .format("parquet").option("path", out)
        .option("checkpointLocation", f"{checkpoint}/label_counts_10s")
        .trigger(**trigger).start()
    )


def _closing_label_counts(lexicon: LexiconTable, out: str, state: str, delay: str):
    """Counts behind a watermark for word lists kept as a table, which streaming plans can't join.

    The watermark after each batch is kept beside the panes: the newest post's time less ``delay``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, closed = batch.sparkSession, f"{state}/closed/{sinks.BATCH_ID}="
        after = spark.read.parquet(f"{closed}{batch_id - 1}").first()[0] if batch_id else None
        end = F.unix_micros(F.window("created_at", "10 seconds").end)
        labelled = scoring.with_lenient_label(batch.select("created_at", "text"), lexicon)
        panes.add_panes(labelled if after is None else labelled.where(end > after), "label", 10, state, batch_id)
        newest = batch.agg(F.unix_micros(F.max("created_at") - F.expr(f"INTERVAL {delay}"))).first()[0]
        until = max((x for x in (after, newest) if x is not None), default=0)
        stored = panes.stored_panes(spark, state, "label")
        sinks.write_batch(panes.window_counts(stored, "label", 10, 10, after, until), out, batch_id)
        spark.createDataFrame([(until,)], "until_us BIGINT").coalesce(1).write.mode("overwrite").parquet(
            f"{closed}{batch_id}")

    return sinks.each_batch(write)


def start_label_counts_processing_time(posts: DataFrame, lexicon: Lexicon | LexiconTable, out: str, checkpoint: str,
                                       trigger: dict = MONITOR_TRIGGER) -> StreamingQuery:
    """Label counts of English posts per 10 s window of the time each post is processed.

    Every post of a micro-batch gets the batch's processing time, so the results depend on
    when the job runs. Each batch writes its own counts; ``total_label_counts`` adds up those
    of batches that share a window.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        labelled = scoring.with_lenient_label(batch, lexicon).withColumn("processed_at", F.current_timestamp())
        sinks.write_batch(tumbling_counts(labelled, "processed_at", "label", 10), out, batch_id)

    return _start(P.filter_language(posts, "en"), "label_counts_processing_time", checkpoint, trigger, write)


def total_label_counts(written: DataFrame) -> DataFrame:
    """One row per window and label from the counts that single batches wrote."""
    return written.groupBy("window_start", "window_end", "label").agg(F.sum("n").alias("n"))


def trend_report(counts: DataFrame, span_s: int, k: int = 10) -> DataFrame:
    """Header row (rank 0, distinct tag total) plus the top-k tag rows per window.

    Both come from one pass over each window's counts: its first tag also brings the header.
    """
    window = Window.partitionBy("window_start", "window_end")
    ranked = counts.select("*", F.row_number().over(window.orderBy(F.col("n").desc(), F.col("tag").asc())).alias("rank"),
                           F.count(F.lit(1)).over(window).alias("total")).where(F.col("rank") <= k)
    row = F.struct("rank", "tag", "n", F.format_string("%s (%d tweets)", F.col("tag"), F.col("n")).alias("line"))
    header = F.struct(
        F.lit(0).alias("rank"), F.lit(None).cast("string").alias("tag"), F.col("total").alias("n"),
        F.format_string(f"Popular topics in last {span_s} seconds (%d total):", F.col("total")).alias("line"))
    rows = F.when(F.col("rank") == 1, F.array(header, row)).otherwise(F.array(row))
    return ranked.select("window_start", "window_end", F.inline(rows)).select(
        F.lit(span_s).alias("span_seconds"), "window_start", "window_end", "rank", "tag", "n", "line")


def _start_tag_panes(posts: DataFrame, name: str, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    tags = scoring.explode_hashtags(posts, "created_at")
    return _start(tags, name, checkpoint, trigger,
                  lambda batch, batch_id: panes.add_panes(batch, "tag", SLIDE_S, f"{out}/tags", batch_id))


def start_trending_tags(posts: DataFrame, terms: list[str], out: str, checkpoint: str,
                        trigger: dict = MONITOR_TRIGGER) -> StreamingQuery:
    """Add up the hashtags of tracked posts for ``report_trending_tags``."""
    return _start_tag_panes(P.keyword_track(posts, terms), "trending_tags", out, checkpoint, trigger)


def report_trending_tags(spark: SparkSession, out: str, until: dt.datetime | None = None,
                         spans: tuple[int, ...] = (60, 10), k: int = 10) -> None:
    """Write the top hashtags of every sliding window that ends by ``until``, each window once.

    Each span in seconds has ``report_<span>/rows`` and ``report_<span>/lines`` (one folder per
    window end) below ``out``. Without ``until``, all windows with posts are complete.
    """
    stored = panes.stored_panes(spark, f"{out}/tags", "tag")

    def write(after_us: int | None, until_us: int, number: int) -> None:
        for span in spans:
            counts = panes.window_counts(stored, "tag", span, SLIDE_S, after_us, until_us)
            sinks.each_batch(_report_writer(f"{out}/report_{span}"))(trend_report(counts, span, k), number)

    panes.report_once(spark, f"{out}/tags", until, max(spans), write)


def _report_writer(out: str):
    def write(report: DataFrame, number: int) -> None:
        sinks.write_batch(report, f"{out}/rows", number)
        lines = report.repartition("window_end").sortWithinPartitions("window_end", "rank").select(
            "line", F.unix_millis("window_end").alias("window_end_ms"))
        sinks.write_lines(lines, "line", f"{out}/lines", number, ["window_end_ms"])

    return write


def start_top_tags(posts: DataFrame, out: str, checkpoint: str, trigger: dict = MONITOR_TRIGGER) -> StreamingQuery:
    """Add up the hashtags of all posts for ``report_top_tags``."""
    return _start_tag_panes(posts, "top_tags", out, checkpoint, trigger)


def report_top_tags(spark: SparkSession, out: str, until: dt.datetime | None = None, size_s: int = 60,
                    k: int = 10) -> None:
    """Write the top-k hashtags of every sliding window that ends by ``until`` to ``out/ranked``, each once."""
    stored = panes.stored_panes(spark, f"{out}/tags", "tag")

    def write(after_us: int | None, until_us: int, number: int) -> None:
        counts = panes.window_counts(stored, "tag", size_s, SLIDE_S, after_us, until_us)
        ranked = ranking.top_k_per_group(counts, "window_start", [F.col("n").desc(), F.col("tag").asc()], k)
        sinks.write_batch(ranked.select("window_start", "window_end", "rank", "tag", "n"), f"{out}/ranked", number)

    panes.report_once(spark, f"{out}/tags", until, size_s, write)


def scored_lines(posts: DataFrame, lexicon: Lexicon | LexiconTable) -> DataFrame:
    """Non-neutral strict scores as readable lines: post_id, created_at, score, line."""
    scored = computed_once(scoring.with_strict(posts, lexicon))
    kept = scored.where((F.size("strict_tokens") > 0) & (F.col("score") != 0))
    return kept.select(
        "post_id", "created_at", "score",
        render.scored_line(F.col("score"), F.col("text")).alias("line"),
    )


def _archive_writer(out: str, line: str, columns: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch.select(*columns), f"{out}/rows", batch_id)
        lines = batch.select(line, sinks.batch_ms("created_at", 5).alias("batch_ms"))
        sinks.write_lines(lines, line, f"{out}/lines", batch_id, ["batch_ms"])

    return sinks.each_batch(write)


def start_scored_archive(posts: DataFrame, lexicon: Lexicon | LexiconTable, terms: list[str], out: str,
                         checkpoint: str, trigger: dict = ARCHIVE_TRIGGER) -> StreamingQuery:
    """Archive non-neutral strict scores of posts mentioning the archive terms.

    Lines go to ``out/lines``, partitioned by ``batch_ms`` (end of the post's
    5 s created_at interval); rows (post_id, score, line) to ``out/rows``.
    """
    archive = _archive_writer(out, "line", ["post_id", "score", "line"])
    return _start(P.keyword_track(posts, terms), "scored_archive", checkpoint, trigger,
                  lambda batch, batch_id: archive(scored_lines(batch, lexicon), batch_id))


def start_scored_preview(posts: DataFrame, lexicon: Lexicon | LexiconTable, out: str, checkpoint: str,
                         trigger: dict = ARCHIVE_TRIGGER, rows_shown: int = 10) -> StreamingQuery:
    """Show the first lines of each batch on the console, untruncated; keep all rows."""

    def write(lines: DataFrame, batch_id: int) -> None:
        print(f"-------- batch {batch_id} --------")
        lines.select("line").show(rows_shown, truncate=False)
        sinks.write_batch(lines.select("post_id", "score", "line"), out, batch_id)

    show = sinks.each_batch(write)
    return _start(posts, "scored_preview", checkpoint, trigger,
                  lambda batch, batch_id: show(scored_lines(batch, lexicon), batch_id))


def start_language_archive(posts: DataFrame, terms: list[str], out: str, checkpoint: str,
                           trigger: dict = ARCHIVE_TRIGGER, lang: str = "en") -> StreamingQuery:
    """Archive the raw text of posts in ``lang`` that mention the archive terms."""
    kept = P.keyword_track(P.filter_language(posts, lang), terms).select("post_id", "created_at", "text")
    return _start(kept, "language_archive", checkpoint, trigger,
                  _archive_writer(out, "text", ["post_id", "text"]))


def start_message_outbox(posts: DataFrame, terms: list[str], out: str, checkpoint: str,
                         trigger: dict = MONITOR_TRIGGER) -> StreamingQuery:
    """Outbox of UTF-8 messages for tracked English posts, keyed by batch id.

    A broker connector drains ``out`` batch by batch; a retried batch replaces
    its own rows, so each message is stored once.
    """
    kept = P.keyword_track(P.filter_language(posts, "en"), terms)
    messages = kept.select("post_id", F.encode(F.col("text"), "UTF-8").alias("payload"))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, out, batch_id)

    return _start(messages, "message_outbox", checkpoint, trigger, write)


def start_land_labelled_posts(posts: DataFrame, lexicon: Lexicon | LexiconTable, out: str, checkpoint: str,
                              trigger: dict = MONITOR_TRIGGER) -> StreamingQuery:
    """Land each English post once, however late, with its lenient tokens and label."""

    def write(batch: DataFrame, batch_id: int) -> None:
        new = sinks.unseen_posts(batch, out, batch_id)
        landed = scoring.with_lenient(new, lexicon).select(
            "post_id", "created_at", "text", F.col("lenient_tokens").alias("tokens"), "label", sinks.CREATED_DAY)
        sinks.write_batch(landed, out, batch_id, partition_by=[sinks.CREATED_DAY])

    return _start(P.filter_language(posts, "en"), "land_labelled_posts", checkpoint, trigger, sinks.each_batch(write))


def start_dedupe_posts(posts: DataFrame, out: str, checkpoint: str, trigger: dict = MONITOR_TRIGGER) -> StreamingQuery:
    """Keep a table of posts keyed on post_id; repeated deliveries add nothing, however late."""

    def write(batch: DataFrame, batch_id: int) -> None:
        new = sinks.unseen_posts(batch, out, batch_id)
        sinks.write_batch(new, out, batch_id, partition_by=[sinks.CREATED_DAY])

    return _start(posts, "dedupe_posts", checkpoint, trigger, sinks.each_batch(write))
