"""Small made-up post tables for tests."""

import datetime as dt

from murmuration.schema import STATUS

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


# (post_id, seconds after 2024-01-01 UTC, lang, text)
WINDOW_POSTS = [
    (1, 0, "en", "good #a"),
    (2, 1, "en", "bad #a #a #b"),
    (3, 9.999, "en", "good #b"),
    (4, 10, "en", "plain #c"),
    (5, 11, "fr", "good #c"),
    (6, 16, "fr", "#d"),
    (7, 31, "en", "awful"),
]


def statuses(spark, rows):
    """Rows (post_id, seconds, lang, text) as a statuses DataFrame."""
    data = [
        (pid, at(sec), at(sec + 0.5), text, lang, (pid % 3, f"user{pid % 3}"), None)
        for pid, sec, lang, text in rows
    ]
    return spark.createDataFrame(data, STATUS)
