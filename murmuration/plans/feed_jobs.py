"""Feed ingestion as batch jobs: valid posts, and the quarantine of the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmuration.operators.parallel import spread
from murmuration.sources import feed, tables


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return feed.classify(spread(tables.read_table(spark, folder, "feed_lines")))


def ingest_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid feed lines parsed into posts; repeated lines give repeated rows."""
    return feed.to_posts(_classified(spark, folder))


def feed_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid feed lines with the first reason that applies."""
    return feed.rejects(_classified(spark, folder))


_FEED_REASON_CTE = r"""
f AS (
  SELECT file_name, line_no, payload,
    CASE
      WHEN regexp_full_match(payload, '\s*') THEN 'empty'
      WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'malformed'
      WHEN (json_exists(payload, '$.delete') OR json_exists(payload, '$.limit'))
           AND NOT json_exists(payload, '$.id') THEN 'notice'
      WHEN NOT coalesce(json_type(payload, '$.id') IN ('UBIGINT', 'BIGINT')
                        AND TRY_CAST(payload->>'$.id' AS BIGINT) IS NOT NULL, false) THEN 'bad_id'
      WHEN NOT coalesce(json_type(payload, '$.created_at') = 'VARCHAR', false)
           OR NOT regexp_full_match(payload->>'$.created_at', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
           OR try_strptime(left(payload->>'$.created_at', 19), '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'bad_time'
      WHEN NOT coalesce(json_type(payload, '$.text') = 'VARCHAR', false) THEN 'bad_text'
    END AS reason
  FROM feed_lines)
"""

FEED_LINE_REJECTS_SQL = "WITH " + _FEED_REASON_CTE + """
SELECT file_name, line_no, payload, reason FROM f WHERE reason IS NOT NULL
"""

INGEST_FEED_LINES_SQL = "WITH " + _FEED_REASON_CTE + r"""
SELECT (payload->>'$.id')::BIGINT AS post_id,
       strptime(left(payload->>'$.created_at', 19) || '+00', '%Y-%m-%dT%H:%M:%S%z')
         + to_microseconds(coalesce(rpad(regexp_extract(payload->>'$.created_at', '\.(\d+)Z', 1)[1:6], 6, '0'), '0')::BIGINT)
         AS created_at,
       payload->>'$.text' AS text,
       payload->>'$.lang' AS lang,
       CASE WHEN json_type(payload, '$.user') = 'OBJECT' THEN
         {'id': TRY_CAST(payload->>'$.user.id' AS BIGINT), 'screen_name': payload->>'$.user.screen_name'} END AS "user",
       CASE WHEN json_type(payload, '$.geo') = 'OBJECT' THEN
         {'latitude': TRY_CAST(payload->>'$.geo.latitude' AS DOUBLE), 'longitude': TRY_CAST(payload->>'$.geo.longitude' AS DOUBLE)} END AS geo
FROM f WHERE reason IS NULL
"""
