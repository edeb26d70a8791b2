"""Bounded-memory estimates for very large streams.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``). Sketches are
  mergeable, so a sliding window is the union of its pane sketches and the input
  is read once, never expanded per window.
* Heavy hitters drop, per pane, every key below ``epsilon`` of that pane's total
  before panes are expanded to windows. A key's window estimate therefore misses
  less than ``epsilon`` of the window total, never over-counts, and at most
  ``1/epsilon`` keys per pane travel past the pane stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions.windows import MICROS, bounds, floor_to, micros
from murmuration.operators.window_counts import pane_counts, panes_to_windows

# log2 of HyperLogLog buckets: 2^14 gives about 0.8% relative standard error,
# 2^16 about 0.4%; sketches stay at most 16 KiB and 64 KiB.
LG_K_SLIDING = 14
LG_K_TUMBLING = 16


def tumbling_distinct(df: DataFrame, ts: str, key: str, size_s: int, out_col: str,
                      lg_k: int = LG_K_TUMBLING) -> DataFrame:
    start = floor_to(micros(F.col(ts)), size_s * MICROS)
    sketched = df.groupBy(start.alias("_start")).agg(F.hll_sketch_agg(F.col(key), lg_k).alias("_sk"))
    return sketched.select(
        *bounds(F.col("_start"), size_s),
        F.hll_sketch_estimate("_sk").cast("double").alias(out_col),
    )


def sliding_distinct(df: DataFrame, ts: str, key: str, size_s: int, slide_s: int, out_col: str,
                     lg_k: int = LG_K_SLIDING) -> DataFrame:
    pane = floor_to(micros(F.col(ts)), slide_s * MICROS)
    panes = df.groupBy(pane.alias("pane_us")).agg(F.hll_sketch_agg(F.col(key), lg_k).alias("_sk"))
    expanded = panes.select(F.explode(panes_to_windows(panes, size_s, slide_s)).alias("_start"), "_sk")
    merged = expanded.groupBy("_start").agg(F.hll_union_agg("_sk").alias("_sk"))
    return merged.select(
        *bounds(F.col("_start"), size_s),
        F.hll_sketch_estimate("_sk").cast("double").alias(out_col),
    )


def sliding_heavy_hitters(df: DataFrame, ts: str, key: str, size_s: int, slide_s: int,
                          epsilon_per_mille: int = 5) -> DataFrame:
    """Keys holding at least ``epsilon`` of a sliding window's occurrences.

    Every key with at least ``2 * epsilon`` of the window total is reported, no
    key below ``epsilon`` is, and each reported estimate is at most
    ``epsilon`` of the window total below the exact count.
    """
    panes = pane_counts(df, ts, key, slide_s, "n")
    # One row per pane; adaptive execution broadcasts it back to the pane counts.
    pane_totals = panes.groupBy("pane_us").agg(F.sum("n").alias("pane_total"))
    with_total = panes.join(pane_totals, "pane_us")
    kept = with_total.where(F.col("n") * 1000 >= F.col("pane_total") * epsilon_per_mille)

    starts = panes_to_windows(panes, size_s, slide_s)
    counts = (
        kept.select(F.explode(starts).alias("_start"), key, "n")
        .groupBy("_start", key).agg(F.sum("n").alias("n_est"))
    )
    totals = (
        pane_totals.select(F.explode(starts).alias("_start"), "pane_total")
        .groupBy("_start").agg(F.sum("pane_total").alias("window_total"))
    )
    reported = counts.join(totals, "_start").where(
        F.col("n_est") * 1000 >= F.col("window_total") * epsilon_per_mille
    )
    return reported.select(*bounds(F.col("_start"), size_s), key, F.col("n_est").cast("long"))
