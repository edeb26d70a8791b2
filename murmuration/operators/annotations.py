"""Consensus labels from raters who may disagree.

All steps group by post first, so the annotations are hash-partitioned by
post_id once and every later aggregation and join reuses that partitioning:
one shuffle for the whole consensus, however many steps it takes.

Ties are found without collecting groups: the max and the min of
``struct(key, label)`` agree on the label exactly when a single label holds
the top key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rater_labels(annotations: DataFrame) -> DataFrame:
    """(post_id, annotator, label): each rater's latest label per post.

    Null labels are ignored. A rater whose latest labels for a post disagree
    (several rows at the same latest time) is dropped for that post. Exact
    repeated rows cannot change a max or a min, so they need no separate pass.
    """
    rows = annotations.where(F.col("label").isNotNull()).repartition("post_id")
    per_rater = rows.groupBy("post_id", "annotator").agg(
        F.max(F.struct("annotated_at", "label")).alias("hi"),
        F.min(F.struct((-F.unix_micros("annotated_at")).alias("t"), F.col("label"))).alias("lo"),
    )
    return per_rater.where(F.col("hi.label") == F.col("lo.label")).select(
        "post_id", "annotator", F.col("hi.label").alias("label")
    )


def consensus(raters: DataFrame) -> DataFrame:
    """(post_id, raters, label, agreement) from per-rater labels.

    label is the most common label, null when two labels tie for most;
    agreement is the share of raters giving the most common label.
    """
    votes = raters.groupBy("post_id", "label").agg(F.count(F.lit(1)).alias("votes"))
    per_post = votes.groupBy("post_id").agg(
        F.sum("votes").cast("int").alias("raters"),
        F.max(F.struct("votes", "label")).alias("hi"),
        F.min(F.struct((-F.col("votes")).alias("v"), F.col("label"))).alias("lo"),
    )
    return per_post.select(
        "post_id",
        "raters",
        F.when(F.col("hi.label") == F.col("lo.label"), F.col("hi.label")).alias("label"),
        (F.col("hi.votes") / F.col("raters")).cast("double").alias("agreement"),
    )


def agreement_by_rater(raters: DataFrame, consensus_labels: DataFrame) -> DataFrame:
    """Per annotator: posts with a consensus label, how many they matched, and the rate."""
    gold = consensus_labels.where(F.col("label").isNotNull()).select(
        "post_id", F.col("label").alias("gold")
    )
    joined = raters.join(gold, "post_id")
    return joined.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("label") == F.col("gold")).alias("agree"),
    ).withColumn("rate", (F.col("agree") / F.col("posts")).cast("double"))
