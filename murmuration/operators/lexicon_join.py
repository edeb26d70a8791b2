"""Scoring with word lists too large to embed in a plan.

Tokens are exploded to one row per token, joined to the resolved word table
(word, is_stop, polarity) and regrouped per post. Adaptive execution measures
the word table at run time: a small table is broadcast, a large one is joined
by shuffle, and skewed words (a few words carry most tokens) are split across
tasks by the skew-join handling. Post columns ride along with the tokens, so
the regrouping is the only other shuffle and nothing is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions import text
from murmuration.functions.sentiment import label_from_balance


def polarity_table(entries: DataFrame) -> DataFrame:
    """word, is_stop, polarity (positive beats negative) from (list, word) entries."""
    grouped = entries.groupBy("word").agg(
        F.max(F.col("list") == "stop").alias("is_stop"),
        F.max(F.col("list") == "positive").alias("_pos"),
        F.max(F.col("list") == "negative").alias("_neg"),
    )
    polarity = F.when(F.col("_pos"), F.lit(1)).when(F.col("_neg"), F.lit(-1)).otherwise(F.lit(0))
    return grouped.select("word", "is_stop", polarity.alias("polarity"))


def _ordered_words(flag, word) -> F.Column:
    """Words in token order from (position, word) structs of kept tokens."""
    kept = F.collect_list(F.when(flag, F.struct(F.col("_pos"), word.alias("w"))))
    return F.transform(F.array_sort(kept), lambda s: s["w"])


def score_by_join(posts: DataFrame, entries: DataFrame, keep: list[str] | None = None,
                  prefix: str = "") -> DataFrame:
    """Per input row: ``keep`` columns (default: all, ``text`` included) plus
    lenient_tokens, strict_tokens, positives, negatives, neutrals, score and
    label (each name after ``prefix``), computed by joins."""
    keep = list(posts.columns) if keep is None else list(keep)
    words = polarity_table(entries)
    rows = posts.select(*keep, *([] if "text" in keep else ["text"])).withColumn(
        "_rid", F.monotonically_increasing_id()
    )
    tokens = rows.select(
        "_rid", *keep, F.posexplode_outer(text.tokenize(F.col("text"))).alias("_pos", "_tok")
    )
    tokens = tokens.select(
        "*",
        text.lenient_word(F.col("_tok")).alias("_lw"),
        F.lower(F.col("_tok")).alias("_sw"),
    )
    lenient = words.select(F.col("word").alias("_lw"), F.col("is_stop").alias("_lstop"),
                           F.col("polarity").alias("_lpol"))
    strict = words.select(F.col("word").alias("_sw"), F.col("is_stop").alias("_sstop"),
                          F.col("polarity").alias("_spol"))
    joined = tokens.join(lenient, "_lw", "left").join(strict, "_sw", "left")

    lenient_kept = (F.col("_lw") != "") & ~F.coalesce(F.col("_lstop"), F.lit(False))
    strict_kept = F.col("_sw").rlike(text.ALPHA) & ~F.coalesce(F.col("_sstop"), F.lit(False))
    per_row = joined.groupBy("_rid").agg(
        *[F.first(c).alias(c) for c in keep],
        _ordered_words(lenient_kept, F.col("_lw")).alias("_lenient_tokens"),
        _ordered_words(strict_kept, F.col("_sw")).alias("_strict_tokens"),
        F.count_if(lenient_kept & (F.col("_lpol") == 1)).cast("int").alias("_positives"),
        F.count_if(lenient_kept & (F.col("_lpol") == -1)).cast("int").alias("_negatives"),
        F.count_if(lenient_kept).cast("int").alias("_n"),
        F.coalesce(F.sum(F.when(strict_kept, F.col("_spol"))), F.lit(0)).cast("int").alias("_score"),
    )
    balance = F.col("_positives") - F.col("_negatives")
    return per_row.select(
        *keep,
        F.col("_lenient_tokens").alias(prefix + "lenient_tokens"),
        F.col("_strict_tokens").alias(prefix + "strict_tokens"),
        F.col("_positives").alias(prefix + "positives"),
        F.col("_negatives").alias(prefix + "negatives"),
        (F.col("_n") - F.col("_positives") - F.col("_negatives")).alias(prefix + "neutrals"),
        F.col("_score").alias(prefix + "score"),
        label_from_balance(balance).alias(prefix + "label"),
    )
