"""Hashtags that people use together, grouped into topics."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions import text
from murmuration.operators.components import connected
from murmuration.plans import common
from murmuration.plans.sql_rules import TOKENS_EXPR
from murmuration.sources.stored import stored

# A tag's name: letters, digits and underscores of any script after '#'.
NAME = r"^#[\p{L}\p{Nd}_]+"


def tags_of_posts(posts: DataFrame) -> DataFrame:
    """(post_id, tags): the distinct lower-case hashtags, in order, of each post that has any."""
    names = F.transform(text.hashtags(text.tokenize(F.col("text"))), lambda tag: F.lower(F.regexp_extract(tag, NAME, 0)))
    tags = F.array_sort(F.array_distinct(F.filter(names, lambda name: name != "")))
    return posts.select("post_id", tags.alias("tags")).where(F.size("tags") > 0).dropDuplicates(["post_id"])


def linked_tags(tagged: DataFrame, counts: DataFrame, min_posts: int, min_share: float) -> DataFrame:
    """(a, b): tags that share at least ``min_posts`` posts and ``min_share`` of the posts with either.

    Pairs come from one post's tags at a time and are counted before they are shuffled.
    """
    share = Fraction(str(min_share))
    later = F.slice("tags", F.col("at") + 2, F.size("tags"))
    firsts = tagged.where(F.size("tags") > 1).select("tags", F.posexplode("tags").alias("at", "a"))
    pairs = firsts.select("a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))
    pairs = pairs.where(F.col("both") >= min_posts)
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("tag").alias(side), F.col("posts").alias(f"posts_{side}")), side)
    either = F.col("posts_a") + F.col("posts_b") - F.col("both")
    return pairs.where(F.col("both") * share.denominator >= either * share.numerator).select("a", "b")


def tag_topics(spark: SparkSession, folder: str, min_posts: int = 2, min_share: float = 0.1) -> DataFrame:
    """Every hashtag with its posts, its topic's most used tag and the posts of the whole topic.

    Tags linked directly or through others form a topic; a tag without links is one alone.
    Case and repeats within a post don't count, and each post id counts once.
    """
    posts = common.statuses(spark, folder, ["post_id", "text"], spread_out=True)
    tagged = stored(tags_of_posts(posts), "tagged-posts")
    counts = stored(tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("posts")), "tags")
    groups = connected(linked_tags(tagged, counts, min_posts, min_share)).withColumnRenamed("node", "tag")
    names = counts.join(groups, "tag").groupBy("component").agg(
        F.min(F.struct((-F.col("posts")).alias("order"), "tag")).alias("first")).select(
        "component", F.col("first.tag").alias("topic"))
    # Only linked tags can share posts with others of their topic.
    totals = tagged.select("post_id", F.explode("tags").alias("tag")).join(groups, "tag").select(
        "post_id", "component").distinct().groupBy("component").agg(F.count(F.lit(1)).alias("topic_posts"))
    topics = groups.join(names.join(totals, "component"), "component").drop("component")
    return counts.join(topics, "tag", "left").select(
        "tag", "posts", F.coalesce("topic", "tag").alias("topic"), F.coalesce("topic_posts", "posts").alias("topic_posts"))


TAG_TOPICS_SQL = rf"""
WITH RECURSIVE t AS (
  SELECT DISTINCT post_id, lower(regexp_extract(token, '^#[\p{{L}}\p{{Nd}}_]+')) AS tag
  FROM (SELECT post_id, unnest({TOKENS_EXPR}) AS token FROM statuses) WHERE regexp_matches(token, '^#[\p{{L}}\p{{Nd}}_]')),
n AS (SELECT tag, count(*) AS posts FROM t GROUP BY tag),
p AS (SELECT x.tag AS a, y.tag AS b, count(*) AS both_n FROM t x JOIN t y ON x.post_id = y.post_id AND x.tag <> y.tag GROUP BY ALL),
l AS (SELECT a, b FROM p JOIN n na ON na.tag = a JOIN n nb ON nb.tag = b
      WHERE both_n >= 2 AND 10 * both_n >= na.posts + nb.posts - both_n),
r AS (SELECT tag AS a, tag AS b FROM n UNION SELECT r.a, l.b FROM r JOIN l ON l.a = r.b),
c AS (SELECT a AS tag, min(b) AS component FROM r GROUP BY a),
m AS (SELECT component, first(tag ORDER BY posts DESC, tag) AS topic FROM c JOIN n USING (tag) GROUP BY component),
d AS (SELECT component, count(DISTINCT post_id) AS topic_posts FROM t JOIN c USING (tag) GROUP BY component)
SELECT tag, posts, topic, topic_posts FROM n JOIN c USING (tag) JOIN m USING (component) JOIN d USING (component)
"""
