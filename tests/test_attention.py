"""Repost chains and author influence on small made-up posts."""

import pytest

from murmuration.plans import attention
from murmuration.schema import STATUS
from tests.posts import at


def _posts(spark, rows):
    """Rows (post_id, seconds, user id, name, text)."""
    return spark.createDataFrame([(i, at(s), at(s), text, "en", (user, name), None) for i, s, user, name, text in rows], STATUS)


def test_reposts_lead_back_to_the_first_post(spark):
    long = "x" * 139 + "éyz"
    rows = [(1, 0, 1, "ann", "hello\nall"), (2, 1, 2, "bob", "RT @ann: hello\nall"),
            (3, 500, 3, "cy", "RT @bob: RT @ann: hello\nall"), (4, 501, 1, "ann", "hello\nall"),
            (5, 502, 4, "di", "RT @ann: hello\nall"), (6, 503, 4, "di", "RT @Ann: hello\nall"),
            (7, 504, 1, "ann", long), (8, 505, 2, "bob", "RT @ann: " + long[:140]), (9, 506, 2, "bob", "RT @ann: " + long[:139]),
            (10, 507, 2, "bob", "RT @ann: "), (11, 508, 2, None, None), (12, 509, 3, "cy", "RT @di: RT @ann: hello\nall")]
    found = attention.follow_sources(attention.repost_sources(_posts(spark, rows)))
    assert sorted(map(tuple, found.select("post_id", "source_post_id", "root_post_id", "hops").collect())) == [
        (2, 1, 1, 1), (3, 2, 1, 2), (5, 4, 4, 1), (6, None, 6, 0), (8, 7, 7, 1), (9, None, 9, 0), (12, 5, 4, 2)]


def test_long_chains_are_followed_to_their_start(spark):
    sources = spark.range(40).selectExpr("id AS post_id", "nullif(id - 1, -1) AS source_post_id")
    found = attention.follow_sources(sources).collect()
    assert all(r.root_post_id == 0 and r.hops == r.post_id for r in found) and len(found) == 40


def _plain_influence(authors, links):
    score = dict.fromkeys(authors, 1 / len(authors))
    for _ in range(300):
        idle = sum(v for a, v in score.items() if not links.get(a))
        new = dict.fromkeys(authors, 0.15 / len(authors) + 0.85 * idle / len(authors))
        for author, others in links.items():
            for other in others:
                new[other] += 0.85 * score[author] / len(others)
        score = new
    return score


def test_influence_follows_mentions(spark):
    rows = [(1, 0, 1, "Ann", "RT @BOB: hi @cy, @cy!"), (2, 1, 2, "bob", "mail@ann and @nobody @bob"), (3, 2, 3, "cy", "@old"),
            (4, 3, 4, "old", "quiet"), (5, 4, 5, "old", None), (6, 5, 6, None, "@ann @bob_"), (7, 6, None, "zed", "@ann")]
    posts = _posts(spark, rows).where("user.id IS NOT NULL")
    links = attention.mention_links(posts)
    want = {1: {2, 3}, 2: {1}, 3: {5}, 6: {1}}
    assert sorted(map(tuple, links.collect())) == sorted((a, b) for a, others in want.items() for b in others)
    found = {r.user_id: r for r in attention.influence(posts.selectExpr("user.id AS user_id").distinct(), links).collect()}
    assert {a: r.influence for a, r in found.items()} == pytest.approx(_plain_influence(range(1, 7), want), abs=1e-9)
    assert {a: r.mentioned_by for a, r in found.items()} == {1: 2, 2: 1, 3: 1, 4: 0, 5: 1, 6: 0}


def test_weights_are_not_sent_to_one_process(spark, monkeypatch):
    plans, stored = [], attention.stored

    def noted(table, name):
        if name == "weights":
            plans.append(table._jdf.queryExecution().executedPlan().toString())
        return stored(table, name)

    monkeypatch.setattr(attention, "stored", noted)
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 1)], "author long, mentioned long")
    attention.influence(spark.range(1, 5).withColumnRenamed("id", "user_id"), links).collect()
    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans)
