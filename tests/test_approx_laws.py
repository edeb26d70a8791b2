"""Approximate jobs stay within their error bounds on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from murmuration.plans import trends


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_tags_within_five_percent(spark, folder):
    est = {r.window_start: r.distinct_tags_est for r in trends.approx_distinct_tags_60s(spark, folder).collect()}
    exact = {r.window_start: r.distinct_tags for r in trends.window_distinct_tags(spark, folder).collect()}
    assert set(est) == set(exact)
    for w, d in exact.items():
        assert abs(est[w] - d) <= 0.05 * d


def test_heavy_hitters_within_bounds(spark, folder):
    counts = trends.tag_counts_60s(spark, folder)
    totals = {r.window_start: r.t for r in counts.groupBy("window_start").agg(F.sum("n").alias("t")).collect()}
    exact = {(r.window_start, r.tag): r.n for r in counts.collect()}
    reported = {(r.window_start, r.tag): r.n_est for r in trends.approx_top_tags_60s(spark, folder).collect()}
    for (w, tag), n in exact.items():
        if n >= 0.01 * totals[w]:
            assert (w, tag) in reported
        if n < 0.005 * totals[w]:
            assert (w, tag) not in reported
    for key, est in reported.items():
        assert abs(est - exact[key]) <= 0.005 * totals[key[0]]
