"""Streams that keep each post once: late posts, late copies and restarts."""

from murmuration.operators import scoring
from murmuration.plans import sentiment_reports
from murmuration.sources.lexicon import Lexicon
from tests.posts import at, statuses

LEX = Lexicon.of(stop=["not"], positive=["good"], negative=["bad"])
NOW = {"availableNow": True}
HOURS = 3600

# Arrivals in order: post 3 and a copy of post 1 come five hours after the newest post.
ARRIVALS = [
    [(1, 0, "en", "Good day"), (1, 0, "en", "Good day"), (2, 5 * HOURS, "en", "bad")],
    [(3, 1, "en", "not good!"), (1, 0, "en", "Good day"), (4, 2, "fr", "good")],
    [(5, 30 * HOURS, "en", "plain"), (2, 5 * HOURS, "en", "bad")],
]


def test_opinion_shifts_need_both_windows_and_more_than_the_limit(spark):
    texts = {"#up": [["bad"], ["good"]], "#gap": [["bad"], [], ["good"]],
             "#edge": [["bad"] * 4, ["good"] + ["bad"] * 3], "#down": [["good"], ["bad", "bad"]]}
    rows = [(0, 600 * window, "en", f"{word} {tag}")
            for tag, windows in texts.items() for window, words in enumerate(windows) for word in words]
    labelled = scoring.with_hashtags(scoring.with_lenient_label(statuses(spark, rows), LEX))
    counts = sentiment_reports.tumbling_counts(
        labelled.selectExpr("created_at", "label", "explode(tags) AS tag"), "created_at", ["tag", "label"], 600)
    shifts = sentiment_reports.positive_share_shifts(counts, 0.25).collect()
    assert sorted((r.tag, r.window_start.timestamp(), r.posts_before, r.posts, r.change) for r in shifts) == [
        ("#down", at(600).timestamp(), 1, 2, -1.0), ("#up", at(600).timestamp(), 1, 1, 1.0)]
