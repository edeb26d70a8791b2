"""Single-step jobs: sinks round-trip exactly, rankings and filters agree with the jobs."""

from pyspark.sql import functions as F

from murmuration.plans import common, steps, trends


def test_text_sink_round_trip(spark, data_dir):
    folder = f"{data_dir}/odd"
    written = sorted(r.text for r in steps.text_sink(spark, folder).collect())
    english = sorted(r.text for r in common.english(spark, folder).where(F.col("text").isNotNull()).collect())
    assert written == english


def test_preview_is_first_ten_non_neutral_lines(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    preview = steps.preview_sink(spark, folder).collect()
    lines = steps.format_scored_line(spark, folder).where(F.col("score") != 0).orderBy("post_id").limit(10).collect()
    assert [(r.post_id, r.line) for r in preview] == [(r.post_id, r.line) for r in lines]


def test_tags_sorted_order_and_content(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = steps.tags_sorted(spark, folder).collect()
    keys = [(r.window_start, -r.n, r.tag) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == trends.tag_counts_60s(spark, folder).count()
