"""Attach tokens, scores, tallies and labels to posts.

Every operator adds columns and keeps the input's. With a ``Lexicon`` the word
lists travel inside the plan (see ``sources.lexicon``), so scoring is a narrow,
shuffle-free projection. With a ``LexiconTable`` (lists too large to embed)
the same columns come from the join-based scorer in ``operators.lexicon_join``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions import sentiment, text
from murmuration.operators.lexicon_join import polarity_table, score_by_join
from murmuration.operators.rows import explode_kept
from murmuration.sources.lexicon import Lexicon, LexiconTable

Lists = Lexicon | LexiconTable


def _joined(posts: DataFrame, lexicon: LexiconTable, **columns: str) -> DataFrame:
    """Posts plus the named join-scorer outputs, renamed as requested."""
    scored = score_by_join(posts, lexicon.entries, prefix="_scored_")
    kept = [c for c in posts.columns if c not in columns]
    return scored.select(*kept, *[F.col("_scored_" + src).alias(dst) for dst, src in columns.items()])


def with_tokens(posts: DataFrame, column: str = "tokens") -> DataFrame:
    return posts.withColumn(column, text.tokenize(F.col("text")))


def with_strict_tokens(posts: DataFrame, lexicon: Lists, column: str = "strict_tokens") -> DataFrame:
    if isinstance(lexicon, LexiconTable):
        return _joined(posts, lexicon, **{column: "strict_tokens"})
    return posts.withColumn(
        column, text.strict_tokens(text.tokenize(F.col("text")), lexicon.sorted("stop"))
    )


def with_lenient_tokens(posts: DataFrame, lexicon: Lists, column: str = "lenient_tokens") -> DataFrame:
    if isinstance(lexicon, LexiconTable):
        return _joined(posts, lexicon, **{column: "lenient_tokens"})
    return posts.withColumn(
        column, text.lenient_tokens(text.tokenize(F.col("text")), lexicon.sorted("stop"))
    )


def with_strict_score(posts: DataFrame, lexicon: Lists, column: str = "score") -> DataFrame:
    """Strict score: sum of word polarities over the strict tokens."""
    if isinstance(lexicon, LexiconTable):
        return _joined(posts, lexicon, **{column: "score"})
    strict = text.strict_tokens(text.tokenize(F.col("text")), lexicon.sorted("stop"))
    return posts.withColumn(
        column, sentiment.score(strict, lexicon.sorted("positive"), lexicon.sorted("negative"))
    )


def with_strict(posts: DataFrame, lexicon: Lists) -> DataFrame:
    """Adds strict_tokens and score."""
    if isinstance(lexicon, LexiconTable):
        return _joined(posts, lexicon, strict_tokens="strict_tokens", score="score")
    scored = with_strict_tokens(posts, lexicon)
    return scored.withColumn(
        "score",
        sentiment.score(F.col("strict_tokens"), lexicon.sorted("positive"), lexicon.sorted("negative")),
    )


def with_lenient_label(posts: DataFrame, lexicon: Lists, column: str = "label") -> DataFrame:
    """Lenient label: sign of positive minus negative lenient tokens."""
    if isinstance(lexicon, LexiconTable):
        return _joined(posts, lexicon, **{column: "label"})
    lenient = text.lenient_tokens(text.tokenize(F.col("text")), lexicon.sorted("stop"))
    return posts.withColumn(
        column, sentiment.label(lenient, lexicon.sorted("positive"), lexicon.sorted("negative"))
    )


def with_lenient(posts: DataFrame, lexicon: Lists) -> DataFrame:
    """Adds lenient_tokens and label."""
    if isinstance(lexicon, LexiconTable):
        return _joined(posts, lexicon, lenient_tokens="lenient_tokens", label="label")
    scored = with_lenient_tokens(posts, lexicon)
    return scored.withColumn(
        "label",
        sentiment.label(F.col("lenient_tokens"), lexicon.sorted("positive"), lexicon.sorted("negative")),
    )


def with_tally(posts: DataFrame, lexicon: Lists) -> DataFrame:
    """Adds positives, negatives and neutrals over the lenient tokens."""
    if isinstance(lexicon, LexiconTable):
        return _joined(posts, lexicon, positives="positives", negatives="negatives", neutrals="neutrals")
    lenient = text.lenient_tokens(text.tokenize(F.col("text")), lexicon.sorted("stop"))
    t = sentiment.tally(lenient, lexicon.sorted("positive"), lexicon.sorted("negative"))
    return posts.withColumn("_tally", t).select(
        "*", "_tally.positives", "_tally.negatives", "_tally.neutrals"
    ).drop("_tally")


def with_word_polarity(words: DataFrame, lexicon: Lists) -> DataFrame:
    """Adds the ``polarity`` of each row's ``word``."""
    if isinstance(lexicon, LexiconTable):
        listed = polarity_table(lexicon.entries).select("word", "polarity")
        return words.join(listed, "word", "left").withColumn("polarity", F.coalesce("polarity", F.lit(0)))
    return words.withColumn(
        "polarity", sentiment.polarity(F.col("word"), lexicon.sorted("positive"), lexicon.sorted("negative")))


def with_hashtags(posts: DataFrame, column: str = "tags") -> DataFrame:
    return posts.withColumn(column, text.hashtags(text.tokenize(F.col("text"))))


def explode_hashtags(posts: DataFrame, *keep: str) -> DataFrame:
    """One row per hashtag occurrence, with the requested post columns."""
    return explode_kept(posts, text.hashtags(text.tokenize(F.col("text"))), "tag", *keep)
