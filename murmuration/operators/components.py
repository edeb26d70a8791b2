"""Groups of nodes that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.sources.stored import stored


def connected(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of ``links`` (a, b) can reach.

    Each round takes over the smallest component among the neighbours and then that
    component's own, so long chains shrink quickly. Rounds go through written tables.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    found = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components")
    while True:
        near = both.join(found.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        closer = found.join(near, "node").select("node", F.col("component").alias("before"),
                                                 F.least("component", "near").alias("component"))
        onward = found.select(F.col("node").alias("component"), F.col("component").alias("next"))
        found = stored(closer.join(onward, "component").select("node", "before", F.least("component", "next").alias("component")),
                       "components")
        if found.where("component <> before").isEmpty():
            return found.select("node", "component")
        found = found.drop("before")
