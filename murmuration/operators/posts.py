"""Row filters and projections over posts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions import keywords
from murmuration.operators.rows import explode_kept


def filter_language(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Keep posts whose language code equals ``lang`` exactly.

    Case-sensitive and untrimmed: 'EN', 'en-gb', '' and null do not match 'en'.
    A plain equality, so it is pushed into the Parquet scan.
    """
    return posts.where(F.col("lang") == F.lit(lang))


def keyword_track(posts: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Keep posts whose text mentions any term as a whole word, ignoring case.

    No terms keeps every row.
    """
    terms = list(terms)
    if not keywords.distinct_terms(terms):
        return posts
    return posts.where(keywords.mentions_any(F.col("text"), terms))


def explode_terms(posts: DataFrame, terms: Iterable[str], *keep: str) -> DataFrame:
    """One row per post and (lower-cased) ``term`` it mentions, with the ``keep`` columns.

    Posts meet terms by a term's first word, so each post is checked against few of them.
    """
    patterns = [(term, keywords.term_pattern([term])) for term in keywords.distinct_terms(terms)]
    found = keywords.words(F.col("term"))
    tracked = posts.sparkSession.createDataFrame(patterns, "term STRING, pattern STRING").select(
        "term", "pattern", F.coalesce(F.get(found, F.lit(1)), F.lit("")).alias("word"))
    worded = explode_kept(posts, keywords.words(F.col("text")), "word", "text", *keep)
    return worded.join(tracked, "word").where(F.rlike("text", F.col("pattern"))).select("term", *keep)


def project_text(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", "text")


def project_geo(posts: DataFrame) -> DataFrame:
    """post_id with latitude and longitude; a null location gives two nulls."""
    return posts.select(
        "post_id",
        F.col("geo.latitude").alias("latitude"),
        F.col("geo.longitude").alias("longitude"),
    )


def project_user(posts: DataFrame) -> DataFrame:
    """post_id with the author as delivered with that post."""
    return posts.select(
        "post_id",
        F.col("user.id").alias("user_id"),
        F.col("user.screen_name").alias("screen_name"),
    )


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """Keep each post_id once. Deliveries sharing a post_id are exact copies.

    One shuffle on post_id with a map-side pre-aggregation, so copies that land
    in the same input split collapse before they cross the network.
    """
    return posts.dropDuplicates(["post_id"])
