"""Keyed counts over tumbling, sliding and gapped event-time windows.

Sliding windows are counted in two steps. Counting first per (pane, key), with
the pane as long as the slide, lets the map-side partial aggregation collapse
repeats before the shuffle. Each pane count is then added to the ``size/slide``
windows that hold the pane. Spark's own ``window(ts, size, slide)`` instead
copies every input row ``size/slide`` times (an Expand) before aggregating; at
60 s sliding by 2 s that is 30 copies of every row. The pane key also spreads a
hot key over many shuffle partitions, where grouping by key alone would not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmuration.functions.windows import MICROS, bounds, floor_to, gapped_end_us, micros

DAY = 86_400 * MICROS


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def tumbling_counts(df: DataFrame, ts: str, keys, size_s: int, count_col: str = "n") -> DataFrame:
    """Rows per window and key; windows [start, start + size) aligned to the epoch."""
    keys = _keys(keys)
    start = floor_to(micros(F.col(ts)), size_s * MICROS)
    counted = df.groupBy(start.alias("_start"), *keys).agg(F.count(F.lit(1)).alias(count_col))
    return counted.select(*bounds(F.col("_start"), size_s), *keys, count_col)


def pane_counts(df: DataFrame, ts: str, keys, slide_s: int, count_col: str = "n") -> DataFrame:
    """Rows per (pane start in microseconds, keys); panes are ``slide_s`` long."""
    keys = _keys(keys)
    pane = floor_to(micros(F.col(ts)), slide_s * MICROS)
    return df.groupBy(pane.alias("pane_us"), *keys).agg(F.count(F.lit(1)).alias(count_col))


def panes_to_windows(panes: DataFrame, size_s: int, slide_s: int) -> Column:
    """Start (microseconds) of every window that holds the pane, as an array.

    Panes may be shorter than the slide, if it is a multiple of their length.
    """
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    steps = size_s // slide_s
    last = floor_to(F.col("pane_us"), slide_s * MICROS)
    return F.transform(
        F.sequence(F.lit(0), F.lit(steps - 1)),
        lambda j: last - j.cast("long") * F.lit(slide_s * MICROS),
    )


def sliding_counts(df: DataFrame, ts: str, keys, size_s: int, slide_s: int,
                   count_col: str = "n") -> DataFrame:
    """Rows per sliding window and key, via per-pane pre-aggregation."""
    return windows_of_panes(pane_counts(df, ts, keys, slide_s, count_col), keys, size_s, slide_s, count_col)


def windows_of_panes(panes: DataFrame, keys, size_s: int, slide_s: int, count_col: str = "n") -> DataFrame:
    """Sums of pane counts per sliding window and key; a pane may have several rows."""
    keys = _keys(keys)
    expanded = panes.select(
        F.explode(panes_to_windows(panes, size_s, slide_s)).alias("_start"), *keys, count_col
    )
    summed = expanded.groupBy("_start", *keys).agg(F.sum(count_col).alias(count_col))
    return summed.select(*bounds(F.col("_start"), size_s), *keys, count_col)


def gapped_counts(df: DataFrame, ts: str, keys, size_s: int, every_s: int,
                  count_col: str = "n") -> DataFrame:
    """Counts in windows [end - size, end) for ends at multiples of ``every_s``.

    Rows outside every window are dropped before the shuffle.
    """
    keys = _keys(keys)
    end = gapped_end_us(F.col(ts), size_s, every_s)
    counted = (
        df.withColumn("_end", end)
        .where(F.col("_end").isNotNull())
        .groupBy("_end", *keys)
        .agg(F.count(F.lit(1)).alias(count_col))
    )
    start = F.col("_end") - F.lit(size_s * MICROS)
    return counted.select(*bounds(start, size_s), *keys, count_col)


def sliding_distinct(df: DataFrame, ts: str, key: str, size_s: int, slide_s: int, out_col: str) -> DataFrame:
    """Number of distinct keys in each sliding window that has any.

    A key counts in an unbroken row of windows around each stretch of its panes. It adds one where
    that row begins and takes one away after its end; running sums over window starts give the
    totals. Only these changes are shuffled, not a row for each key and window.
    """
    size, slide = size_s * MICROS, slide_s * MICROS
    pane = floor_to(micros(F.col(ts)), slide)
    panes = df.select(pane.alias("pane_us"), key).distinct()
    by_key = Window.partitionBy(key).orderBy("pane_us")
    nearby = panes.select("pane_us", F.lag("pane_us").over(by_key).alias("before"), F.lead("pane_us").over(by_key).alias("after"))
    begins = F.coalesce(F.col("pane_us") - F.col("before") > size, F.lit(True))
    ends = F.coalesce(F.col("after") - F.col("pane_us") > size, F.lit(True))
    changes = F.array_compact(F.array(
        F.when(begins, F.struct((F.col("pane_us") - size + slide).alias("start"), F.lit(1).alias("change"))),
        F.when(ends, F.struct((F.col("pane_us") + slide).alias("start"), F.lit(-1).alias("change")))))
    changed = nearby.where(begins | ends).select(F.inline(changes)).groupBy("start").agg(F.sum("change").alias("change"))

    # Sums run within days; a small table carries them from day to day.
    changed = changed.withColumn("day", floor_to(F.col("start"), DAY))
    in_day, all_days = Window.partitionBy("day").orderBy("start"), Window.orderBy("day")
    days = changed.groupBy("day").agg(F.sum("change").alias("change"), F.min("start").alias("first")).select(
        "day", (F.sum("change").over(all_days) - F.col("change")).alias("carried"), F.lead("first").over(all_days).alias("next_day"))
    totals = changed.select("day", "start", F.sum("change").over(in_day).alias("total"), F.lead("start").over(in_day).alias("next"))
    totals = totals.join(days, "day").withColumn("total", F.col("total") + F.col("carried")).where("total > 0")
    starts = F.sequence("start", F.coalesce("next", "next_day") - slide, F.lit(slide))
    windows = totals.select(F.explode(starts).alias("start"), F.col("total").cast("long").alias(out_col))
    return windows.select(*bounds(F.col("start"), size_s), out_col)


def tumbling_agg(df: DataFrame, ts: str, keys, size_s: int, *aggs: Column) -> DataFrame:
    """Aggregates per tumbling window and key, with window_start and window_end."""
    keys = _keys(keys)
    start = floor_to(micros(F.col(ts)), size_s * MICROS)
    grouped = df.groupBy(start.alias("_start"), *keys).agg(*aggs)
    names = [c for c in grouped.columns if c != "_start" and c not in keys]
    return grouped.select(*bounds(F.col("_start"), size_s), *keys, *names)
