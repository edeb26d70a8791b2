"""What a lateness allowance costs the window counts of a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.windows import MICROS, floor_to, micros
from murmuration.operators.ordered import with_max_before
from murmuration.plans import common

DELAYS_S = (5, 30, 60, 300, 600, 1800)


def late_post_losses(spark: SparkSession, folder: str, delays: tuple[int, ...] = DELAYS_S,
                     size_s: int = 10) -> DataFrame:
    """Posts that tumbling windows would lose at each lateness allowance (seconds).

    A post is lost when the newest post that arrived before it is at least the allowance past
    the end of its window. ``windows_short`` counts windows that lose a post. Every delivery
    counts. Without posts the share is null.
    """
    end = floor_to(micros(F.col("created_at")), size_s * MICROS) + F.lit(size_s * MICROS)
    posts = common.statuses(spark, folder, ["created_at", "received_at"]).select(
        micros(F.col("received_at")).alias("received_us"), micros(F.col("created_at")).alias("created_us"),
        end.alias("end_us"))
    arrivals = posts.groupBy("received_us").agg(F.max("created_us").alias("created_us"))
    newest = with_max_before(arrivals, "created_us", [], "received_us", ["received_us"], "newest_us")
    behind = posts.groupBy("received_us", "end_us").agg(F.count(F.lit(1)).alias("n")).join(
        newest, "received_us").withColumn("behind_us", F.col("newest_us") - F.col("end_us"))
    windows = behind.groupBy("end_us").agg(
        F.sum("n").alias("n"), F.max("behind_us").alias("behind_us"),
        *[F.sum(F.when(F.col("behind_us") >= d * MICROS, F.col("n")).otherwise(0)).alias(f"lost_{d}") for d in delays])
    totals = windows.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("posts"),
        *[F.coalesce(F.sum(f"lost_{d}"), F.lit(0)).alias(f"lost_{d}") for d in delays],
        *[F.count_if(F.col("behind_us") >= d * MICROS).alias(f"short_{d}") for d in delays])
    return totals.select(F.inline(F.array(*[F.struct(
        F.lit(d).alias("delay_seconds"), F.col("posts"), F.col(f"lost_{d}").alias("lost"),
        F.try_divide(f"lost_{d}", "posts").cast("double").alias("lost_share"),
        F.col(f"short_{d}").alias("windows_short")) for d in delays])))


LATE_POST_LOSSES_SQL = """
WITH p AS (SELECT epoch_us(created_at) AS c, (epoch_us(created_at) // 10000000 + 1) * 10000000 AS e,
                  max(epoch_us(created_at)) OVER (ORDER BY epoch_us(received_at)
                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM statuses),
d AS (SELECT unnest([5, 30, 60, 300, 600, 1800])::INTEGER AS delay_seconds)
SELECT delay_seconds, count(c) AS posts, count(*) FILTER (WHERE newest - delay_seconds * 1000000 >= e) AS lost,
       (count(*) FILTER (WHERE newest - delay_seconds * 1000000 >= e) / count(c))::DOUBLE AS lost_share,
       count(DISTINCT e) FILTER (WHERE newest - delay_seconds * 1000000 >= e) AS windows_short
FROM d CROSS JOIN p GROUP BY delay_seconds
"""
