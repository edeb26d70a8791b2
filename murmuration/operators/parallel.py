"""Spread under-split input over the cluster before CPU-heavy per-row work.

Text normalisation costs far more per row than reading. A large input arrives
in many splits and needs nothing; a small table stored as one Parquet row group
is a single split, and every regular expression would then run in one task.
``spread`` adds a round-robin exchange only in that case: the check is on the
planned number of input partitions, so at scale it is a no-op. After the
exchange the rows pass ``computed_once``, so later filters on text stay after
the exchange instead of being pushed down to the single scan task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from murmuration.operators.rows import computed_once


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return computed_once(df.repartition(target))
