"""Single steps of the jobs, each runnable on the whole statuses table.

These expose the building blocks one at a time, for inspection and for
assembling new jobs: the source, each token step of the two normalisers,
word polarity, the row filters of the scoring jobs, rankings, readable lines
and the sinks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions import render, text
from murmuration.operators import ranking, scoring
from murmuration.operators.posts import project_text as _project_text
from murmuration.operators.rows import computed_once, posexplode_kept
from murmuration.plans import common, sentiment_reports, trends
from murmuration.plans.sql_rules import LISTS_CTE, SCORED_CTE, TOKENS_EXPR, window_bounds
from murmuration.schema import STATUS_COLUMNS
from murmuration.session import job_folder
from murmuration.streaming import jobs as stream_jobs
from murmuration.streaming import sinks


def _tokens(spark: SparkSession, folder: str) -> DataFrame:
    posts = common.statuses(spark, folder, ["post_id", "text"], spread_out=True)
    return posts.select("post_id", text.tokenize(F.col("text")).alias("tokens"))


def post_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered post, no keyword filter, with the explicit post schema."""
    return common.statuses(spark, folder).select(*STATUS_COLUMNS)


def project_text(spark: SparkSession, folder: str) -> DataFrame:
    return _project_text(common.statuses(spark, folder))


def tokens_lowercase(spark: SparkSession, folder: str) -> DataFrame:
    return _tokens(spark, folder).select("post_id", text.tokens_lowercase("tokens").alias("tokens"))


def tokens_alphabetic(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased tokens made wholly of a-z (the strict filter before stop words)."""
    return _tokens(spark, folder).select(
        "post_id", text.tokens_alphabetic(text.tokens_lowercase("tokens")).alias("tokens")
    )


def tokens_strip_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    return _tokens(spark, folder).select(
        "post_id", text.tokens_strip_punctuation(text.tokens_lowercase("tokens")).alias("tokens")
    )


def tokens_strip_edges(spark: SparkSession, folder: str) -> DataFrame:
    stripped = text.tokens_strip_edges(text.tokens_strip_punctuation(text.tokens_lowercase("tokens")))
    return _tokens(spark, folder).select("post_id", stripped.alias("tokens"))


def tokens_drop_empty(spark: SparkSession, folder: str) -> DataFrame:
    stripped = text.tokens_strip_edges(text.tokens_strip_punctuation(text.tokens_lowercase("tokens")))
    return _tokens(spark, folder).select("post_id", text.tokens_drop_empty(stripped).alias("tokens"))


def stopword_remove(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased a-z tokens without stop words: the strict tokens, step by step."""
    posts = common.statuses(spark, folder, ["post_id", "text"], spread_out=True)
    return scoring.with_strict_tokens(posts, common.lexicon(spark, folder), "tokens").select("post_id", "tokens")


def word_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """One row per strict token occurrence: post_id, position, word, polarity."""
    lex = common.lexicon(spark, folder)
    posts = scoring.with_strict_tokens(common.statuses(spark, folder, ["post_id", "text"], spread_out=True), lex)
    words = posexplode_kept(posts, F.col("strict_tokens"), "position", "word", "post_id")
    return scoring.with_word_polarity(words, lex).select("post_id", "position", "word", "polarity")


def sentiment_score(spark: SparkSession, folder: str) -> DataFrame:
    lex = common.lexicon(spark, folder)
    posts = common.statuses(spark, folder, ["post_id", "text"], spread_out=True)
    return scoring.with_strict_score(posts, lex).select("post_id", "score")


def sentiment_label(spark: SparkSession, folder: str) -> DataFrame:
    lex = common.lexicon(spark, folder)
    posts = common.statuses(spark, folder, ["post_id", "text"], spread_out=True)
    return scoring.with_lenient_label(posts, lex).select("post_id", "label")


def filter_has_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Posts with at least one strict token left."""
    lex = common.lexicon(spark, folder)
    posts = computed_once(scoring.with_strict_tokens(common.statuses(spark, folder, ["post_id", "text"],
                                                                      spread_out=True), lex))
    return posts.where(F.size("strict_tokens") > 0).select("post_id", "text", "strict_tokens")


def filter_non_neutral(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose strict score is not 0, words that cancel out included."""
    lex = common.lexicon(spark, folder)
    posts = computed_once(scoring.with_strict_score(common.statuses(spark, folder, ["post_id", "text"],
                                                                     spread_out=True), lex))
    return posts.where(F.col("score") != 0).select("post_id", "text", "score")


def tags_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Every tag of each 60 s window sliding every 2 s, ordered by window, count
    descending, then tag.

    A global sort with range partitioning: one window's tags may spread over
    several tasks, so no window, however many tags it has, is sorted by one task.
    """
    counts = trends.tag_counts_60s(spark, folder)
    return counts.orderBy("window_start", F.col("n").desc(), F.col("tag").asc()).select(
        "window_start", "window_end", "tag", "n"
    )


def tags_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return trends.top_tags(common.statuses(spark, folder, ["created_at", "text"], spread_out=True), 60, k)


def format_scored_line(spark: SparkSession, folder: str) -> DataFrame:
    """Every post's strict score as a readable line, colour codes off."""
    lex = common.lexicon(spark, folder)
    posts = scoring.with_strict_score(common.statuses(spark, folder, ["post_id", "text"], spread_out=True), lex)
    return posts.select("post_id", "score", render.scored_line(F.col("score"), F.col("text")).alias("line"))


def format_pair(spark: SparkSession, folder: str) -> DataFrame:
    """10 s window label counts as '(label,count)' lines."""
    counts = sentiment_reports.label_counts_10s(spark, folder)
    return counts.select("window_start", "window_end", render.pair(F.col("label"), F.col("n")).alias("line"))


def trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per 60 s window: a header with the distinct tag total, then the top ten tags."""
    counts = trends.tag_counts_60s(spark, folder)
    return stream_jobs.trend_report(counts, 60, 10)


def text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """English post texts written as escaped lines per 5 s interval, read back decoded."""
    out = job_folder(spark, "text-sink", uuid.uuid4().hex[:12])
    posts = common.english(spark, folder).select(
        F.col("text").alias("line"), sinks.batch_ms("created_at", 5).alias("batch_ms")
    ).where(F.col("line").isNotNull())
    sinks.write_lines(posts, "line", out, 0, ["batch_ms"])
    written = spark.read.text(out)
    return written.select(render.unescape_line(F.col("value")).alias("text"), "batch_ms")


def preview_sink(spark: SparkSession, folder: str, rows: int = 10) -> DataFrame:
    """The first ten scored lines by post id, as a console preview shows them."""
    lines = format_scored_line(spark, folder).where(F.col("score") != 0)
    return ranking.top_k(lines, [F.col("post_id").asc()], rows).select("post_id", "line")


POST_SOURCE_SQL = "SELECT * FROM statuses"
PROJECT_TEXT_SQL = "SELECT post_id, text FROM statuses"
_TOK = f"tok AS (SELECT post_id, {TOKENS_EXPR} AS tokens FROM statuses)"
_LOWER = "list_transform(tokens, lambda w: lower(w))"
_PUNCT = f"list_transform({_LOWER}, lambda w: regexp_replace(w, '[.,!?\"\\n]', '', 'g'))"
_EDGES = f"list_transform({_PUNCT}, lambda w: regexp_replace(w, '^\\W|\\W$', '', 'g'))"
TOKENS_LOWERCASE_SQL = f"WITH {_TOK} SELECT post_id, {_LOWER} AS tokens FROM tok"
TOKENS_ALPHABETIC_SQL = (
    f"WITH {_TOK} SELECT post_id, list_filter({_LOWER}, lambda w: regexp_full_match(w, '[a-z]+')) AS tokens FROM tok"
)
TOKENS_STRIP_PUNCTUATION_SQL = f"WITH {_TOK} SELECT post_id, {_PUNCT} AS tokens FROM tok"
TOKENS_STRIP_EDGES_SQL = f"WITH {_TOK} SELECT post_id, {_EDGES} AS tokens FROM tok"
TOKENS_DROP_EMPTY_SQL = f"WITH {_TOK} SELECT post_id, list_filter({_EDGES}, lambda w: w <> '') AS tokens FROM tok"
STOPWORD_REMOVE_SQL = f"""WITH {LISTS_CTE}, {_TOK}
SELECT post_id, list_filter({_LOWER}, lambda w: regexp_full_match(w, '[a-z]+') AND NOT list_contains(stop, w)) AS tokens
FROM tok CROSS JOIN lists"""
SENTIMENT_SCORE_SQL = f"WITH {SCORED_CTE} SELECT post_id, score FROM scored"
SENTIMENT_LABEL_SQL = f"WITH {SCORED_CTE} SELECT post_id, label FROM scored"
FILTER_HAS_TOKENS_SQL = f"WITH {SCORED_CTE} SELECT post_id, text, stoks AS strict_tokens FROM scored WHERE len(stoks) > 0"
FILTER_NON_NEUTRAL_SQL = f"WITH {SCORED_CTE} SELECT post_id, text, score FROM scored WHERE score <> 0"
FORMAT_PAIR_SQL = f"""WITH {SCORED_CTE},
c AS (SELECT {window_bounds('created_at', 10)}, label, count(*) AS n FROM scored WHERE lang = 'en' GROUP BY ALL)
SELECT window_start, window_end, '(' || label || ',' || n || ')' AS line FROM c"""
