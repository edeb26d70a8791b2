"""Window counts and rankings on the timed vectors, and against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from murmuration.operators import approx, ranking, scoring
from murmuration.operators.posts import filter_language
from murmuration.operators.window_counts import gapped_counts, sliding_counts, tumbling_counts
from murmuration.plans import sentiment_reports, trends
from murmuration.sources.lexicon import Lexicon
from tests.posts import WINDOW_POSTS, statuses

LEX = Lexicon.of(stop=["not"], positive=["good"], negative=["bad", "awful"])


def _secs(ts):
    return int(ts.timestamp())


def _by_window(df, key="label"):
    out = {}
    for r in df.collect():
        out.setdefault(_secs(r.window_start), {})[r[key]] = r.n
    return out


def test_label_counts_tumbling(spark):
    posts = scoring.with_lenient_label(filter_language(statuses(spark, WINDOW_POSTS), "en"), LEX)
    ten = _by_window(sentiment_reports.label_counts(posts, "created_at", 10))
    thirty = _by_window(sentiment_reports.label_counts(posts, "created_at", 30))
    base = 1704067200
    assert ten == {base: {"Positive": 2, "Negative": 1}, base + 10: {"Neutral": 1}, base + 30: {"Negative": 1}}
    assert thirty == {base: {"Positive": 2, "Negative": 1, "Neutral": 1}, base + 30: {"Negative": 1}}


def test_sliding_tag_counts(spark):
    posts = statuses(spark, WINDOW_POSTS)
    base = 1704067200
    ten = _by_window(trends.tag_counts(posts, 10), "tag")
    assert ten[base] == {"#a": 3, "#b": 2}
    assert ten[base + 2] == {"#c": 2, "#b": 1}
    top = trends.top_tags(posts, 60).where(F.col("window_start") == F.lit(base - 48).cast("timestamp"))
    assert [(r.rank, r.tag, r.n) for r in top.orderBy("rank").collect()] == [(1, "#a", 3), (2, "#b", 2), (3, "#c", 2)]


def test_gapped(spark):
    occ = scoring.explode_hashtags(statuses(spark, WINDOW_POSTS), "created_at")
    rows = gapped_counts(occ, "created_at", "tag", 5, 20).collect()
    assert [(_secs(r.window_start) - 1704067200, _secs(r.window_end) - 1704067200, r.tag, r.n) for r in rows] == [
        (15, 20, "#d", 1)
    ]


def _random_posts(n=400, seed=7):
    rnd = random.Random(seed)
    tags = ["#a", "#b", "#B", "#c,", "#", "#hot"]
    rows = []
    for i in range(n):
        # One hot tag holds about a third of all occurrences.
        picked = [rnd.choice(tags) for _ in range(rnd.randint(0, 3))] + (["#hot"] if i % 3 == 0 else [])
        rows.append((i, rnd.uniform(-30, 200), "en", " ".join(["w"] + picked)))
    return rows


@pytest.mark.parametrize("size, slide", [(60, 2), (10, 2), (6, 3)])
def test_pane_counts_equal_spark_windows(spark, size, slide):
    occ = scoring.explode_hashtags(statuses(spark, _random_posts()), "created_at")
    ours = sliding_counts(occ, "created_at", "tag", size, slide)
    brute = occ.groupBy(F.window("created_at", f"{size} seconds", f"{slide} seconds"), "tag").count().select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "tag", F.col("count").alias("n")
    )
    assert sorted(ours.collect()) == sorted(brute.collect())


def test_thirty_seconds_is_sum_of_three_tens(spark):
    posts = scoring.with_lenient_label(statuses(spark, _random_posts()), LEX)
    ten = tumbling_counts(posts, "created_at", "label", 10)
    thirty = tumbling_counts(posts, "created_at", "label", 30)
    summed = (
        ten.groupBy(F.window("window_start", "30 seconds").start.alias("window_start"), "label")
        .agg(F.sum("n").alias("n"))
    )
    assert sorted((r.window_start, r.label, r.n) for r in thirty.collect()) == sorted(
        (r.window_start, r.label, r.n) for r in summed.collect()
    )


def test_heavy_hitters_bounds(spark):
    occ = scoring.explode_hashtags(statuses(spark, _random_posts(2000, seed=3)), "created_at")
    exact = sliding_counts(occ, "created_at", "tag", 60, 2)
    totals = {r.window_start: r.t for r in exact.groupBy("window_start").agg(F.sum("n").alias("t")).collect()}
    counts = {(r.window_start, r.tag): r.n for r in exact.collect()}
    reported = {(r.window_start, r.tag): r.n_est for r in approx.sliding_heavy_hitters(occ, "created_at", "tag", 60, 2).collect()}
    for (w, tag), n in counts.items():
        if n >= 0.01 * totals[w]:
            assert (w, tag) in reported
        if n < 0.005 * totals[w]:
            assert (w, tag) not in reported
    for (w, tag), est in reported.items():
        assert abs(est - counts[(w, tag)]) <= 0.005 * totals[w]


def test_distinct_estimates_within_bounds(spark):
    occ = scoring.explode_hashtags(statuses(spark, _random_posts(2000, seed=5)), "created_at")
    exact = {r.window_start: r.d for r in sliding_counts(occ, "created_at", "tag", 60, 2)
             .groupBy("window_start").agg(F.count("tag").alias("d")).collect()}
    est = {r.window_start: r.e for r in approx.sliding_distinct(occ, "created_at", "tag", 60, 2, "e").collect()}
    assert set(est) == set(exact)
    for w, d in exact.items():
        assert abs(est[w] - d) <= 0.05 * d


def test_top_k_global_order(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, n long")
    got = ranking.top_k(df, [F.col("n").desc(), F.col("word").asc()], 3).collect()
    assert [(r.rank, r.word) for r in got] == [(1, "c"), (2, "a"), (3, "b")]


def test_thirty_second_law_on_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    ten = sentiment_reports.label_counts_10s(spark, folder)
    thirty = sentiment_reports.label_counts_30s(spark, folder)
    summed = ten.groupBy(F.window("window_start", "30 seconds").start.alias("window_start"), "label").agg(
        F.sum("n").alias("n")
    )
    assert sorted((r.window_start, r.label, r.n) for r in thirty.collect()) == sorted(
        (r.window_start, r.label, r.n) for r in summed.collect()
    )
