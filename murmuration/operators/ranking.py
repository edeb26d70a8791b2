"""Top-k rankings, per group and over a whole table.

Per-group top-k uses ``row_number`` followed by a rank filter, which Spark plans
as a WindowGroupLimit: each task keeps only its k best rows per group before the
shuffle, so the exchange carries at most k rows per group per task.
A global top-k plans as TakeOrderedAndProject: every task keeps its own k best
and one final task merges k rows per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols, order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    group_cols = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order``, numbered 1..k.

    The limit runs first, so numbering sorts only k rows in one task.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
