"""Values of earlier rows, without sorting a whole key or table in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmuration.functions.windows import MICROS, floor_to


def with_max_before(rows: DataFrame, value: str, keys: Sequence[str], time_us: str, order: Sequence[str],
                    name: str, bucket_s: int = 60) -> DataFrame:
    """Adds ``name``: the largest ``value`` among rows of equal keys that come earlier (null: none).

    ``order`` starts with ``time_us`` and must tell rows of a key apart. Rows are sorted within
    time buckets only; what earlier buckets hold comes from one row per key and bucket. Rows
    without a key are left out.
    """
    rows = rows.withColumn("_bucket", floor_to(F.col(time_us), bucket_s * MICROS))
    tops = rows.groupBy(*keys, "_bucket").agg(F.max(value).alias("_top"))
    past = (Window.unboundedPreceding, -1)
    before = tops.select(*keys, "_bucket", F.max("_top").over(
        Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(*past)).alias("_before"))
    near = F.max(value).over(Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(*past))
    joined = rows.withColumn("_near", near).join(before, [*keys, "_bucket"])
    return joined.withColumn(name, F.greatest("_near", "_before")).drop("_bucket", "_near", "_before")
