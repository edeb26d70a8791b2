"""Feed line validation and parsing, on made-up feed lines."""

import datetime as dt

from murmuration.sources import feed

# Made-up feed lines covering each rejection reason and the valid forms.
LINES = [
    ("f", 1, '{"id": 10, "created_at": "2025-06-21T12:00:02.661Z", "text": "caf\\u00e9 \\ud83d\\ude00", "lang": "en",'
             ' "user": {"id": 7, "screen_name": "u7"}, "geo": {"latitude": 1.5, "longitude": null}}', None),
    ("f", 2, '{"id": 11, "created_at": "2025-06-21T12:00:03Z", "text": "", "geo": null}', None),
    ("f", 3, "", "empty"),
    ("f", 4, "   \t", "empty"),
    ("f", 5, '{"id": 12, "created_at": "2025-06-21T12:00:03Z", "te', "malformed"),
    ("f", 6, '{"id": 13, "created_at": "2025-06-21T12:00:03Z", "text": "a"} trailing', "malformed"),
    ("f", 7, "[1, 2]", "malformed"),
    ("f", 8, '{"delete": {"status": {"id": 5}}}', "notice"),
    ("f", 9, '{"limit": {"track": 4}}', "notice"),
    ("f", 10, '{"id": "14", "created_at": "2025-06-21T12:00:03Z", "text": "a"}', "bad_id"),
    ("f", 11, '{"id": 1.5, "created_at": "2025-06-21T12:00:03Z", "text": "a"}', "bad_id"),
    ("f", 12, '{"created_at": "2025-06-21T12:00:03Z", "text": "a"}', "bad_id"),
    ("f", 13, '{"id": 15, "created_at": "yesterday", "text": "a"}', "bad_time"),
    ("f", 14, '{"id": 16, "created_at": "2025-02-30T12:00:03Z", "text": "a"}', "bad_time"),
    ("f", 15, '{"id": 17, "created_at": "2025-06-21T12:00:60Z", "text": "a"}', "bad_time"),
    ("f", 16, '{"id": 18, "text": "a"}', "bad_time"),
    ("f", 17, '{"id": 19, "created_at": "2025-06-21T12:00:03Z", "text": null}', "bad_text"),
    ("f", 18, '{"id": 20, "created_at": "2025-06-21T12:00:03Z", "text": 5}', "bad_text"),
    ("f", 19, '{"id": 21, "created_at": "2025-06-21T12:00:03Z"}', "bad_text"),
    ("f", 20, '{"id": 22, "delete": 1, "created_at": "2025-06-21T12:00:03.1234567Z", "text": "kept"}', None),
]


def _lines(spark):
    return spark.createDataFrame([r[:3] for r in LINES], "file_name string, line_no long, payload string")


def test_reasons(spark):
    got = {r.line_no: r.reason for r in feed.classify(_lines(spark)).select("line_no", "reason").collect()}
    assert got == {r[1]: r[3] for r in LINES}


def test_valid_posts(spark):
    posts = {r.post_id: r for r in feed.to_posts(feed.classify(_lines(spark))).collect()}
    assert set(posts) == {10, 11, 22}
    p = posts[10]
    assert p.text == "café \U0001F600" and p.lang == "en"
    assert p.created_at.replace(tzinfo=dt.timezone.utc) == dt.datetime(2025, 6, 21, 12, 0, 2, 661000, tzinfo=dt.timezone.utc)
    assert (p.user.id, p.user.screen_name) == (7, "u7")
    assert (p.geo.latitude, p.geo.longitude) == (1.5, None)
    assert posts[11].geo is None and posts[11].lang is None and posts[11].text == ""
    assert posts[22].created_at.microsecond == 123456


def test_each_line_once(spark):
    classified = feed.classify(_lines(spark))
    assert feed.to_posts(classified).count() + feed.rejects(classified).count() == len(LINES)
