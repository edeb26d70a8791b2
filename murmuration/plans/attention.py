"""Who the stream listens to: chains of reposts, and authors ranked by mentions."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.windows import micros
from murmuration.operators.ordered import with_max_before
from murmuration.operators.rows import computed_once, explode_kept
from murmuration.plans import common
from murmuration.sources.stored import stored

# 'RT @name: ' and the text that is passed on, line breaks included.
REPOST = r"(?s)\ART @([A-Za-z0-9_]+): (.+)\z"
# Reposts may cut the text to this many characters.
CUT_LENGTH = 140

MENTION = "@([A-Za-z0-9_]+)"

# Share of an author's influence that comes from those who mention them.
DAMPING = 0.85
# Steps between two written tables, and the mean change per author between them that ends the search.
STEPS, TOLERANCE = 5, 1e-11


def repost_sources(posts: DataFrame) -> DataFrame:
    """(post_id, source_post_id) of every repost; the source is null if no earlier post fits.

    ``posts`` holds each post once. Posts and reposts meet by author name and text. Where one
    text is posted and passed on very often, ``with_max_before`` splits its rows by time.
    """
    posts = posts.select("post_id", micros(F.col("created_at")).alias("created_us"), "text",
                         F.col("user.screen_name").alias("name"))

    def entries(df: DataFrame, name: Column, text: Column, original: bool) -> DataFrame:
        return df.select("post_id", "created_us", name.alias("name"), F.sha2(text, 256).alias("said"),
                         F.lit(original).alias("original"))

    parts = computed_once(posts.select(
        "post_id", "created_us", F.regexp_extract("text", REPOST, 1).alias("by"), F.regexp_extract("text", REPOST, 2).alias("body")))
    reposts = entries(parts.where(F.col("by") != ""), F.col("by"), F.col("body"), False)
    texts = posts.where(F.col("name").isNotNull() & F.col("text").isNotNull())
    cut = entries(texts.where(F.length("text") > CUT_LENGTH), F.col("name"), F.left("text", F.lit(CUT_LENGTH)), True)
    rows = entries(texts, F.col("name"), F.col("text"), True).unionByName(cut).unionByName(reposts).withColumn(
        "post", F.when(F.col("original"), F.struct("created_us", "post_id")))
    # A repost sorts before its own entries as an original, so it is never its own source.
    found = with_max_before(rows, "post", ["name", "said"], "created_us", ["created_us", "post_id", "original"], "source")
    return found.where(~F.col("original")).select("post_id", F.col("source.post_id").alias("source_post_id"))


def follow_sources(sources: DataFrame) -> DataFrame:
    """Adds ``root_post_id``, reached by going from source to source, and the number of ``hops``.

    Each round doubles the distance covered, so chains of n reposts take log2(n) rounds.
    """
    reached = stored(sources.withColumn("root_post_id", F.coalesce("source_post_id", "post_id")).withColumn(
        "hops", F.col("source_post_id").isNotNull().cast("int")), "reposts")
    while True:
        onward = reached.where("hops > 0").select(
            F.col("post_id").alias("root_post_id"), F.col("root_post_id").alias("next"), F.col("hops").alias("more"))
        further = reached.join(onward, "root_post_id", "left")
        if further.where("hops > 0 AND more IS NOT NULL").isEmpty():
            return reached
        reached = stored(further.select(
            "post_id", "source_post_id", F.when(F.col("hops") > 0, F.coalesce("next", "root_post_id")).otherwise(
                F.col("root_post_id")).alias("root_post_id"),
            F.when(F.col("hops") > 0, F.col("hops") + F.coalesce("more", F.lit(0))).otherwise(0).alias("hops")), "reposts")


def repost_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """Every repost with the post it passes on and the post that started the chain."""
    posts = common.statuses(spark, folder, ["post_id", "created_at", "text", "user"]).dropDuplicates(["post_id"])
    return follow_sources(repost_sources(posts))


REPOST_CASCADES_SQL = r"""
WITH RECURSIVE p AS (SELECT DISTINCT ON (post_id) post_id, created_at, text, "user".screen_name AS name FROM statuses),
r AS (SELECT post_id, created_at, regexp_extract(text, '(?s)^RT @([A-Za-z0-9_]+): (.+)$', 1) AS name,
             regexp_extract(text, '(?s)^RT @([A-Za-z0-9_]+): (.+)$', 2) AS body FROM p),
c AS (SELECT post_id, created_at, name, text AS said FROM p
      UNION ALL SELECT post_id, created_at, name, array_to_string(string_split(text, '')[1:140], '') FROM p
      WHERE len(string_split(text, '')) > 140),
s AS (SELECT r.post_id, arg_max(c.post_id, (c.created_at, c.post_id)) AS source_post_id
      FROM r LEFT JOIN c ON c.name = r.name AND c.said = r.body AND (c.created_at, c.post_id) < (r.created_at, r.post_id)
      WHERE r.name <> '' GROUP BY r.post_id),
w AS (SELECT post_id, post_id AS at, 0 AS hops FROM s
      UNION ALL SELECT w.post_id, s.source_post_id, w.hops + 1 FROM w JOIN s ON s.post_id = w.at
      WHERE s.source_post_id IS NOT NULL)
SELECT s.post_id, s.source_post_id, arg_max(w.at, w.hops) AS root_post_id, max(w.hops)::INTEGER AS hops
FROM s JOIN w USING (post_id) GROUP BY ALL
"""


def mention_links(posts: DataFrame) -> DataFrame:
    """(author, mentioned): each author once with each other author they mention.

    A name means the author who last posted under it, ignoring ASCII case.
    """
    lower = F.translate("user.screen_name", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    owners = posts.groupBy(lower.alias("name")).agg(
        F.max(F.struct("created_at", "post_id", F.col("user.id").alias("id"))).alias("last")).select(
        "name", F.col("last.id").alias("mentioned"))
    names = F.transform(F.regexp_extract_all("text", F.lit(MENTION), F.lit(1)), F.lower)
    named = explode_kept(posts, names, "name", F.col("user.id").alias("author")).distinct()
    return named.join(owners, "name").where("author <> mentioned").select("author", "mentioned").distinct()


def influence(authors: DataFrame, links: DataFrame) -> DataFrame:
    """(user_id, mentioned_by, influence) of all authors; influence sums to 1.

    Influence flows along mentions and, from authors who mention nobody, to all alike. That
    even part and the base share only scale the result, so each step adds up
    ``1 + 0.85 * inflow`` and the total is divided out at the end. Authors nobody mentions
    stay at 1 and need no row.
    """
    out = links.groupBy("author").agg(F.count(F.lit(1)).alias("links"))
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = stored(links.join(out, "author"), "mentions")
    # Mentions stay where they are in every step; only weights are sent, and never to one process.
    dealt = edges.repartition(parts, "author").persist(StorageLevel.DISK_ONLY)
    weights = stored(edges.groupBy(F.col("mentioned").alias("author")).agg(
        F.count(F.lit(1)).alias("mentioned_by"), F.lit(1.0).alias("weight")), "weights")
    n_authors, n_mentioned = authors.count(), weights.count()
    change = float("inf")
    while n_mentioned and change > TOLERANCE * n_authors:
        latest = weights
        for _ in range(STEPS):
            latest = dealt.join(latest.select("author", "weight").hint("shuffle_hash"), "author", "left").groupBy(
                F.col("mentioned").alias("author")).agg(F.count(F.lit(1)).alias("mentioned_by"), (
                    1 + DAMPING * F.sum(F.coalesce("weight", F.lit(1.0)) / F.col("links"))).alias("weight"))
        latest = stored(latest, "weights")
        before = weights.select("author", F.col("weight").alias("before"))
        change = latest.join(before.hint("shuffle_hash"), "author").agg(F.sum(F.abs(F.col("weight") - F.col("before")))).first()[0]
        weights = latest
    dealt.unpersist()
    total = n_authors - n_mentioned + (weights.agg(F.sum("weight")).first()[0] or 0.0)
    return authors.join(weights.withColumnRenamed("author", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("mentioned_by", F.lit(0)).cast("long").alias("mentioned_by"),
        (F.coalesce("weight", F.lit(1.0)) / F.lit(float(total or 1))).alias("influence"))


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Authors by the attention that mentions and reposts give them."""
    posts = common.statuses(spark, folder, ["post_id", "created_at", "text", "user"]).where("user.id IS NOT NULL")
    return influence(posts.select(F.col("user.id").alias("user_id")).distinct(), mention_links(posts))
