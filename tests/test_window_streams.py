"""Streams that count windows, score posts and hand on messages: late posts, stops, large word lists."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from murmuration.operators import scoring
from murmuration.plans import trends
from murmuration.sources.lexicon import Lexicon, LexiconTable
from murmuration.streaming import jobs, panes
from tests.posts import EPOCH, WINDOW_POSTS, statuses

LISTS = {"stop": ["not"], "positive": ["good"], "negative": ["bad", "awful"]}
LEX = Lexicon.of(**LISTS)
NOW = {"availableNow": True}
FIVE_HOURS = 5 * 3600
# Made-up posts that mention "term", in order of arrival; the second half starts with posts five hours late.
EARLY = [(i, FIVE_HOURS + i * 0.7, "en" if i % 4 else "fr",
          ["good x", "bad y", "plain", "good good bad"][i % 4] + f" Term #t{i % 5} #t{i % 3}") for i in range(60)]
LATE = [(100 + i, i * 3, "en", f"good term #late #t{i % 2}") for i in range(5)] + [(200, FIVE_HOURS + 90, "en", "bad term #t1")]


def rows(df, *drop):
    return sorted(map(tuple, df.drop("batch_id", *drop).collect()), key=repr)


def table_form(spark):
    entries = [(name, word) for name, words in LISTS.items() for word in words]
    return LexiconTable(spark.createDataFrame(entries, "list string, word string"))


def test_trend_report_rows(spark):
    counts = trends.tag_counts(statuses(spark, WINDOW_POSTS), 10).where(F.unix_seconds("window_start") == EPOCH.timestamp())
    found = [tuple(r)[3:] for r in jobs.trend_report(counts, 10, 1).orderBy("rank").collect()]
    assert found == [(0, None, 2, "Popular topics in last 10 seconds (2 total):"), (1, "#a", 3, "#a (3 tweets)")]
    plan = jobs.trend_report(counts, 10)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == trends.tag_counts(
        statuses(spark, WINDOW_POSTS), 10)._jdf.queryExecution().optimizedPlan().toString().count("Aggregate")


def test_interrupted_report_is_made_again(spark, scratch):
    posts = statuses(spark, [(1, 0, "en", "#a"), (2, 100, "en", "#b")])
    panes.add_panes(scoring.explode_hashtags(posts, "created_at"), "tag", 2, scratch, 0)
    seen = []

    def write(after, until, number):
        seen.append((after, until, number))
        if len(seen) == 1:
            raise OSError("made up for this test")

    until = [EPOCH + dt.timedelta(seconds=s) for s in (50, 20, 120)]
    micros = [int(t.timestamp() * 1e6) for t in until]
    with pytest.raises(OSError):
        panes.report_once(spark, scratch, until[0], 10, write)
    panes.report_once(spark, scratch, until[1], 10, write)  # already covered by the repeated one
    panes.report_once(spark, scratch, until[2], 10, write)
    assert seen == [(None, micros[0], 0), (None, micros[0], 0), (micros[0], micros[2], 1)]
