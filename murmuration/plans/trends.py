"""Hashtag trends: occurrence counts over sliding and gapped windows, per-window
rankings and distinct totals, and bounded-memory estimates for large streams.

Tags are raw space-separated tokens starting with '#', compared exactly.
Sliding windows are counted through 2 s panes (``operators.window_counts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators import approx, ranking, scoring
from murmuration.operators.window_counts import (
    gapped_counts,
    sliding_counts,
    sliding_distinct,
)
from murmuration.plans import common
from murmuration.plans.sql_rules import TOKENS_EXPR

SLIDE_S = 2


def tag_occurrences(posts: DataFrame) -> DataFrame:
    """(created_at, tag) per hashtag occurrence."""
    return scoring.explode_hashtags(posts, "created_at")


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return common.statuses(spark, folder, ["created_at", "text"], spread_out=True)


def tag_counts(posts: DataFrame, size_s: int, slide_s: int = SLIDE_S) -> DataFrame:
    counts = sliding_counts(tag_occurrences(posts), "created_at", "tag", size_s, slide_s)
    return counts.select("window_start", "window_end", "tag", "n")


def top_tags(posts: DataFrame, size_s: int, k: int = 10, slide_s: int = SLIDE_S) -> DataFrame:
    """Per window, tags by count descending then tag ascending; first k ranked 1..k."""
    counts = tag_counts(posts, size_s, slide_s)
    ranked = ranking.top_k_per_group(counts, "window_start", [F.col("n").desc(), F.col("tag").asc()], k)
    return ranked.select("window_start", "window_end", "rank", "tag", "n")


def tag_counts_60s(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag occurrences in 60 s windows sliding every 2 s."""
    return tag_counts(_posts(spark, folder), 60)


def tag_counts_10s(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag occurrences in 10 s windows sliding every 2 s."""
    return tag_counts(_posts(spark, folder), 10)


def tag_counts_gapped(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag occurrences in 5 s windows taken every 20 s."""
    counts = gapped_counts(tag_occurrences(_posts(spark, folder)), "created_at", "tag", 5, 20)
    return counts.select("window_start", "window_end", "tag", "n")


def window_distinct_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct hashtags per 60 s window sliding every 2 s."""
    return sliding_distinct(tag_occurrences(_posts(spark, folder)), "created_at", "tag", 60, SLIDE_S, "distinct_tags")


def top_tags_60s(spark: SparkSession, folder: str) -> DataFrame:
    return top_tags(_posts(spark, folder), 60)


def top_tags_10s(spark: SparkSession, folder: str) -> DataFrame:
    return top_tags(_posts(spark, folder), 10)


def approx_distinct_tags_60s(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct hashtags per 60 s window sliding every 2 s.

    Each 2 s pane keeps one HyperLogLog sketch; a window unions its 30 pane
    sketches. Memory per window is fixed, whatever the number of tags.
    """
    occ = tag_occurrences(_posts(spark, folder))
    return approx.sliding_distinct(occ, "created_at", "tag", 60, SLIDE_S, "distinct_tags_est")


def approx_top_tags_60s(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter hashtags per 60 s sliding window, count error within 0.5% of the window total."""
    occ = tag_occurrences(_posts(spark, folder))
    return approx.sliding_heavy_hitters(occ, "created_at", "tag", 60, SLIDE_S)


def _tags_cte() -> str:
    return f"""tags AS (
  SELECT created_at, tag FROM (SELECT created_at, unnest({TOKENS_EXPR}) AS tag FROM statuses)
  WHERE starts_with(tag, '#'))"""


def _sliding_cte(size_s: int) -> str:
    steps = size_s // SLIDE_S
    return f"""WITH {_tags_cte()},
panes AS (SELECT floor(epoch_us(created_at) / {SLIDE_S * 1_000_000})::BIGINT * {SLIDE_S} AS pane, tag FROM tags),
win AS (SELECT pane - j * {SLIDE_S} AS ws, tag FROM panes, range({steps}) r(j)),
counts AS (SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + {size_s}) AS window_end, tag, count(*) AS n
           FROM win GROUP BY ws, tag)"""


TAG_COUNTS_60S_SQL = _sliding_cte(60) + "\nSELECT * FROM counts"
TAG_COUNTS_10S_SQL = _sliding_cte(10) + "\nSELECT * FROM counts"
WINDOW_DISTINCT_TAGS_SQL = _sliding_cte(60) + (
    "\nSELECT window_start, window_end, count(*) AS distinct_tags FROM counts GROUP BY ALL"
)
_TOP_SQL = """
SELECT window_start, window_end, rank, tag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag)::INTEGER AS rank FROM counts)
WHERE rank <= 10"""
TOP_TAGS_60S_SQL = _sliding_cte(60) + _TOP_SQL
TOP_TAGS_10S_SQL = _sliding_cte(10) + _TOP_SQL
TAG_COUNTS_GAPPED_SQL = f"""WITH {_tags_cte()},
g AS (SELECT epoch_us(created_at) AS us, tag FROM tags),
k AS (SELECT (us - (us % 20000000) + 20000000) // 1000000 AS we, tag FROM g WHERE us % 20000000 >= 15000000)
SELECT to_timestamp(we - 5) AS window_start, to_timestamp(we) AS window_end, tag, count(*) AS n FROM k GROUP BY ALL
"""
