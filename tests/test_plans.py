"""Physical plans: JVM-only evaluation, pushed-down filters, no needless shuffles."""

import pytest
from pyspark.sql import functions as F

from murmuration.operators import scoring
from murmuration.plans import (
    sentiment_reports,
    trends,
)
from murmuration.sources.lexicon import Lexicon
from murmuration.streaming import jobs
from tests.posts import WINDOW_POSTS, statuses


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_language_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(sentiment_reports.label_counts_10s(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)]" in plan


def test_sliding_counts_do_not_copy_rows_per_window(spark, data_dir):
    plan = _plan(trends.tag_counts_60s(spark, f"{data_dir}/sf0.001"))
    assert "Expand" not in plan


def test_archive_rows_need_no_shuffle(spark):
    lex = Lexicon.of(stop=["not"], positive=["good"], negative=["bad"])
    lines = jobs.scored_lines(statuses(spark, WINDOW_POSTS), lex)
    assert "Exchange" not in _plan(lines)


def test_top_k_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(trends.top_tags_60s(spark, f"{data_dir}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 1


def test_label_scoring_is_a_projection(spark):
    lex = Lexicon.of(stop=["not"], positive=["good"], negative=["bad"])
    df = statuses(spark, WINDOW_POSTS)
    plan = _plan(scoring.with_lenient_label(df, lex).select("post_id", F.col("label")))
    assert "Exchange" not in plan and "Join" not in plan
