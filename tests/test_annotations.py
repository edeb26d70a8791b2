"""Consensus labels: latest label per rater, disagreeing raters, ties."""

import datetime as dt

from murmuration.operators import annotations as A


def _t(h):
    return dt.datetime(2025, 6, 22, h, tzinfo=dt.timezone.utc)


# Made-up annotations for the test.
ROWS = [
    # post 1: two raters agree, one disagrees -> Positive, 2/3
    (1, "r1", "Positive", _t(1)), (1, "r2", "Positive", _t(1)), (1, "r3", "Negative", _t(1)),
    # post 2: r1 changed its mind, the later label counts; tie with r2 -> null, 1/2
    (2, "r1", "Negative", _t(1)), (2, "r1", "Neutral", _t(5)), (2, "r2", "Positive", _t(2)),
    # post 3: r1's two latest rows disagree -> r1 ignored; r2 remains
    (3, "r1", "Negative", _t(4)), (3, "r1", "Positive", _t(4)), (3, "r2", "Neutral", _t(3)),
    # post 4: only skipped labels -> no row
    (4, "r1", None, _t(1)),
    # post 5: an exact repeated row counts once
    (5, "r1", "Negative", _t(1)), (5, "r1", "Negative", _t(1)), (5, "r2", "Negative", _t(2)),
]


def test_consensus(spark):
    df = spark.createDataFrame(ROWS, "post_id long, annotator string, label string, annotated_at timestamp")
    raters = A.rater_labels(df)
    got = {r.post_id: (r.raters, r.label, round(r.agreement, 6)) for r in A.consensus(raters).collect()}
    assert got == {
        1: (3, "Positive", round(2 / 3, 6)),
        2: (2, None, 0.5),
        3: (1, "Neutral", 1.0),
        5: (2, "Negative", 1.0),
    }
    agreement = {r.annotator: (r.posts, r.agree) for r in A.agreement_by_rater(raters, A.consensus(raters)).collect()}
    assert agreement == {"r1": (2, 2), "r2": (3, 3), "r3": (1, 0)}
