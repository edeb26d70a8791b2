"""Sentiment reports: label counts per window, language, place, author, tag and
word, plus vocabulary reviews for keeping the word lists up to date.

Scoring is a narrow projection (word lists live in the plan), so every report
costs one scan plus the shuffle of its own grouping, with map-side partial
aggregation in front of each shuffle.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.functions import keywords, text
from murmuration.functions.membership import in_words
from murmuration.functions.sentiment import polarity
from murmuration.operators import ranking, scoring
from murmuration.operators.posts import explode_terms
from murmuration.operators.window_counts import tumbling_counts
from murmuration.plans import common
from murmuration.plans.sql_rules import SCORED_CTE, window_bounds
from murmuration.schema import NEGATIVE, NEUTRAL, POSITIVE
from murmuration.operators.lexicon_join import polarity_table
from murmuration.operators.rows import explode_kept, posexplode_kept
from murmuration.sources.lexicon import Lexicon, LexiconTable


def labelled_english(spark: SparkSession, folder: str, columns: list[str],
                     lexicon: Lexicon | None = None) -> DataFrame:
    """English posts pruned to ``columns`` (text included) with their lenient label."""
    lex = lexicon or common.lexicon(spark, folder)
    return scoring.with_lenient_label(common.english(spark, folder, columns=columns, spread_out=True), lex)


def label_counts(posts: DataFrame, ts: str, size_s: int) -> DataFrame:
    """Posts per label in tumbling windows of ``ts``; absent labels give no row."""
    return tumbling_counts(posts, ts, "label", size_s)


def label_counts_10s(spark: SparkSession, folder: str) -> DataFrame:
    """English posts per lenient label, tumbling 10 s windows of creation time."""
    return label_counts(labelled_english(spark, folder, ["created_at", "text"]), "created_at", 10)


def label_counts_30s(spark: SparkSession, folder: str) -> DataFrame:
    """English posts per lenient label, tumbling 30 s windows of creation time."""
    return label_counts(labelled_english(spark, folder, ["created_at", "text"]), "created_at", 30)


def label_counts_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """English posts per lenient label, tumbling 10 s windows of arrival time."""
    return label_counts(labelled_english(spark, folder, ["received_at", "text"]), "received_at", 10)


def _label_counts_sql(ts: str, size_s: int) -> str:
    return f"""
WITH {SCORED_CTE}
SELECT {window_bounds(ts, size_s)}, label, count(*) AS n
FROM scored WHERE lang = 'en' GROUP BY ALL
"""


LABEL_COUNTS_10S_SQL = _label_counts_sql("created_at", 10)
LABEL_COUNTS_30S_SQL = _label_counts_sql("created_at", 30)
LABEL_COUNTS_BY_ARRIVAL_SQL = _label_counts_sql("received_at", 10)


def _label_breakdown() -> list:
    return [
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("label") == POSITIVE).alias("positive"),
        F.count_if(F.col("label") == NEGATIVE).alias("negative"),
        F.count_if(F.col("label") == NEUTRAL).alias("neutral"),
    ]


def sentiment_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient labels per language code over all posts; null lang is its own group."""
    lex = common.lexicon(spark, folder)
    posts = scoring.with_lenient_label(common.statuses(spark, folder, ["lang", "text"], spread_out=True), lex)
    return posts.groupBy("lang", "label").agg(F.count(F.lit(1)).alias("n"))


SENTIMENT_BY_LANGUAGE_SQL = f"WITH {SCORED_CTE} SELECT lang, label, count(*) AS n FROM scored GROUP BY ALL"


def geo_cell_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient labels of geotagged English posts per one-degree grid cell."""
    english = common.english(spark, folder).where(
        F.col("geo.latitude").isNotNull() & F.col("geo.longitude").isNotNull()
    ).select("geo", "text")
    posts = scoring.with_lenient_label(english, common.lexicon(spark, folder))
    return posts.groupBy(
        F.floor("geo.latitude").cast("int").alias("cell_lat"),
        F.floor("geo.longitude").cast("int").alias("cell_lon"),
        "label",
    ).agg(F.count(F.lit(1)).alias("n"))


GEO_CELL_SENTIMENT_SQL = f"""
WITH {SCORED_CTE}
SELECT floor(geo.latitude)::INTEGER AS cell_lat, floor(geo.longitude)::INTEGER AS cell_lon, label, count(*) AS n
FROM scored WHERE lang = 'en' AND geo.latitude IS NOT NULL AND geo.longitude IS NOT NULL GROUP BY ALL
"""


def author_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per author (user.id): posts, lenient label counts and mean strict score.

    One prolific account can write a large share of all posts; the map-side
    partial aggregation reduces its rows to one per task before the shuffle.
    """
    lex = common.lexicon(spark, folder)
    english = common.english(spark, folder, columns=["user", "text"], spread_out=True)
    posts = scoring.with_strict_score(scoring.with_lenient_label(english, lex), lex)
    return posts.groupBy(F.col("user.id").alias("user_id")).agg(
        *_label_breakdown(), F.avg("score").alias("mean_score")
    )


AUTHOR_SENTIMENT_SQL = f"""
WITH {SCORED_CTE}
SELECT "user".id AS user_id, count(*) AS posts,
       count(*) FILTER (WHERE label = 'Positive') AS positive,
       count(*) FILTER (WHERE label = 'Negative') AS negative,
       count(*) FILTER (WHERE label = 'Neutral') AS neutral,
       avg(score) AS mean_score
FROM scored WHERE lang = 'en' GROUP BY 1
"""


def tag_sentiment(spark: SparkSession, folder: str, min_posts: int = 3) -> DataFrame:
    """Per hashtag: English posts carrying it (once per post) by lenient label."""
    posts = scoring.with_hashtags(labelled_english(spark, folder, ["text"]))
    per_tag = explode_kept(posts, F.array_distinct("tags"), "tag", "label")
    return (
        per_tag.groupBy("tag").agg(*_label_breakdown())
        .where(F.col("posts") >= min_posts)
    )


TAG_SENTIMENT_SQL = f"""
WITH {SCORED_CTE},
t AS (SELECT unnest(list_distinct(list_filter(tokens, lambda w: starts_with(w, '#')))) AS tag, label FROM scored WHERE lang = 'en')
SELECT tag, count(*) AS posts,
       count(*) FILTER (WHERE label = 'Positive') AS positive,
       count(*) FILTER (WHERE label = 'Negative') AS negative,
       count(*) FILTER (WHERE label = 'Neutral') AS neutral
FROM t GROUP BY tag HAVING count(*) >= 3
"""


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of English posts per strict score."""
    lex = common.lexicon(spark, folder)
    posts = scoring.with_strict_score(common.english(spark, folder, columns=["text"], spread_out=True), lex)
    return posts.groupBy("score").agg(F.count(F.lit(1)).alias("posts"))


SCORE_HISTOGRAM_SQL = f"WITH {SCORED_CTE} SELECT score, count(*) AS posts FROM scored WHERE lang = 'en' GROUP BY 1"


def english_words(spark: SparkSession, folder: str, lexicon: Lexicon) -> DataFrame:
    """One row per lenient token occurrence in English posts."""
    posts = scoring.with_lenient_tokens(common.english(spark, folder, columns=["text"], spread_out=True), lexicon)
    return explode_kept(posts, F.col("lenient_tokens"), "word")


def word_frequency(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most frequent lenient words in English posts."""
    lex = common.lexicon(spark, folder)
    counts = english_words(spark, folder, lex).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    top = ranking.top_k(counts, [F.col("n").desc(), F.col("word").asc()], k)
    return top.select("rank", "word", "n")


WORD_FREQUENCY_SQL = f"""
WITH {SCORED_CTE},
w AS (SELECT unnest(ltoks) AS word FROM scored WHERE lang = 'en'),
c AS (SELECT word, count(*) AS n FROM w GROUP BY word)
SELECT rank, word, n FROM (
  SELECT row_number() OVER (ORDER BY n DESC, word) :: INTEGER AS rank, word, n FROM c) WHERE rank <= 100
"""


def lexicon_word_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and posts of each positive or negative word in English posts.

    With in-plan lists, tokens are narrowed to list words inside each row
    before the explode; with a list table, exploded tokens are joined to the
    words with non-zero polarity. A word's first occurrence in a row marks the
    row once, so posts need no per-row grouping.
    """
    lex = common.lexicon(spark, folder)
    posts = scoring.with_lenient_tokens(common.english(spark, folder, columns=["text"], spread_out=True), lex)
    if isinstance(lex, LexiconTable):
        occurrences = posexplode_kept(posts, F.col("lenient_tokens"), "pos", "word", "lenient_tokens")
        polar = polarity_table(lex.entries).where(F.col("polarity") != 0).select("word", "polarity")
        occurrences = occurrences.join(polar, "word")
        hits = "lenient_tokens"
    else:
        polar = lex.polar_words
        narrowed = posts.select(
            F.filter("lenient_tokens", lambda w: in_words(w, polar)).alias("hits")
        )
        occurrences = posexplode_kept(narrowed, F.col("hits"), "pos", "word", "hits").withColumn(
            "polarity", polarity(F.col("word"), lex.sorted("positive"), lex.sorted("negative"))
        )
        hits = "hits"
    first = F.array_position(F.col(hits), F.col("word")) == F.col("pos") + 1
    return occurrences.groupBy("word", "polarity").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(first).alias("posts")
    ).select("word", "polarity", "n", "posts")


LEXICON_WORD_HITS_SQL = f"""
WITH {SCORED_CTE},
r AS (SELECT row_number() OVER () AS rid, ltoks, pos, neg FROM scored WHERE lang = 'en'),
w AS (SELECT rid, unnest(ltoks) AS word, pos, neg FROM r),
p AS (SELECT word, CASE WHEN list_contains(pos, word) THEN 1 WHEN list_contains(neg, word) THEN -1 ELSE 0 END::INTEGER AS polarity, rid FROM w)
SELECT word, polarity, count(*) AS n, count(DISTINCT rid) AS posts FROM p WHERE polarity <> 0 GROUP BY word, polarity
"""


def out_of_lexicon_words(spark: SparkSession, folder: str, min_count: int = 5) -> DataFrame:
    """Frequent a-z words of English posts that no word list covers."""
    lex = common.lexicon(spark, folder)
    posts = scoring.with_lenient_tokens(common.english(spark, folder, columns=["text"], spread_out=True), lex)
    alpha = F.filter("lenient_tokens", text.is_alpha_word)
    if isinstance(lex, LexiconTable):
        words = explode_kept(posts, alpha, "word").join(
            lex.entries.select("word").distinct(), "word", "left_anti"
        )
    else:
        known = lex.all_words
        unknown = F.filter(alpha, lambda w: ~in_words(w, known))
        words = explode_kept(posts, unknown, "word")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


OUT_OF_LEXICON_WORDS_SQL = f"""
WITH {SCORED_CTE},
w AS (SELECT unnest(ltoks) AS word FROM scored WHERE lang = 'en')
SELECT word, count(*) AS n FROM w
WHERE regexp_full_match(word, '[a-z]+') AND word NOT IN (SELECT word FROM lex)
GROUP BY word HAVING count(*) >= 5
"""


def term_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient labels per tracked term (any job, case-folded) in 30 s windows."""
    terms = common.all_terms(spark, folder)
    posts = common.english(spark, folder, columns=["created_at", "text"], spread_out=True)
    if terms:
        posts = posts.where(keywords.mentions_any(F.col("text"), terms))
    posts = scoring.with_lenient_label(posts, common.lexicon(spark, folder))
    per_term = explode_terms(posts, terms, "created_at", "label")
    counted = tumbling_counts(per_term, "created_at", ["term", "label"], 30)
    return counted.select("window_start", "window_end", "term", "label", "n")


TERM_LABEL_COUNTS_SQL = f"""
WITH {SCORED_CTE},
terms AS (SELECT DISTINCT lower(term) AS term FROM tracked_terms),
m AS (SELECT s.created_at, s.label, t.term FROM scored s JOIN terms t
      ON contains(lower(s.text), t.term) AND regexp_matches(s.text, '(?i)(^|[^\\p{{L}}\\p{{N}}_])(' || regexp_escape(t.term) || ')($|[^\\p{{L}}\\p{{N}}_])')
      WHERE s.lang = 'en')
SELECT {window_bounds('created_at', 30)}, term, label, count(*) AS n FROM m GROUP BY ALL
"""


def tag_sentiment_10min(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient labels of English posts per hashtag in tumbling 10-minute windows.

    A post carrying a tag twice counts once for it; tags compare exactly.
    """
    posts = scoring.with_hashtags(labelled_english(spark, folder, ["created_at", "text"]))
    per_tag = explode_kept(posts, F.array_distinct("tags"), "tag", "created_at", "label")
    counted = tumbling_counts(per_tag, "created_at", ["tag", "label"], 600)
    return counted.select("window_start", "window_end", "tag", "label", "n")


TAG_SENTIMENT_10MIN_SQL = f"""
WITH {SCORED_CTE},
t AS (SELECT created_at, unnest(list_distinct(list_filter(tokens, lambda w: starts_with(w, '#')))) AS tag, label
      FROM scored WHERE lang = 'en')
SELECT {window_bounds('created_at', 600)}, tag, label, count(*) AS n FROM t GROUP BY ALL
"""


def positive_share_shifts(counts: DataFrame, min_change: float) -> DataFrame:
    """Tags whose share of Positive posts moved by more than ``min_change`` since the window before.

    ``counts`` has posts per window, tag and label. A tag absent from either of two
    neighbouring windows gives no row. Shares are compared as exact fractions.
    """
    n = F.col("n")
    totals = counts.groupBy("tag", "window_start", "window_end").agg(
        F.sum(n).alias("posts"), F.sum(F.when(F.col("label") == POSITIVE, n).otherwise(0)).alias("positive"))
    by_time = Window.partitionBy("tag").orderBy("window_start")
    pairs = totals.select("*", *[F.lag(c).over(by_time).alias(f"{c}_before") for c in ("window_end", "posts", "positive")])
    limit = Fraction(str(min_change))
    moved = F.abs(F.col("positive") * F.col("posts_before") - F.col("positive_before") * F.col("posts"))
    shifts = pairs.where((F.col("window_end_before") == F.col("window_start")) & (
        moved * limit.denominator > F.col("posts") * F.col("posts_before") * limit.numerator))
    before, share = F.col("positive_before") / F.col("posts_before"), F.col("positive") / F.col("posts")
    return shifts.select("tag", "window_start", "window_end", "posts_before", "posts", before.alias("share_before"),
                         share.alias("share"), (share - before).alias("change"))


def tag_sentiment_shifts(spark: SparkSession, folder: str, min_change: float = 0.25) -> DataFrame:
    """Hashtags on which opinion turned from one 10-minute window to the next."""
    return positive_share_shifts(tag_sentiment_10min(spark, folder), min_change)


TAG_SENTIMENT_SHIFTS_SQL = f"""
WITH counts AS ({TAG_SENTIMENT_10MIN_SQL}),
w AS (SELECT tag, window_start, window_end, sum(n)::BIGINT AS posts,
             coalesce(sum(n) FILTER (WHERE label = 'Positive'), 0)::BIGINT AS positive FROM counts GROUP BY ALL)
SELECT b.tag, b.window_start, b.window_end, a.posts AS posts_before, b.posts, a.positive / a.posts AS share_before,
       b.positive / b.posts AS share, b.positive / b.posts - a.positive / a.posts AS change
FROM w a JOIN w b ON a.tag = b.tag AND a.window_end = b.window_start
WHERE 4 * abs(b.positive * a.posts - a.positive * b.posts) > a.posts * b.posts
"""
