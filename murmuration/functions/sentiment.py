"""Word polarity, scores, tallies and labels as column expressions.

Word lists arrive as plain Python sequences (see ``sources.lexicon.Lexicon``) and
are embedded in the plan, where the optimizer turns each membership test into a
hash-set lookup. Precedence matches the scoring rules: a word on both the
positive and the negative list counts as positive.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from murmuration.functions.membership import in_words
from murmuration.schema import NEGATIVE, NEUTRAL, POSITIVE


def polarity(word: Column, positive: Iterable[str], negative: Iterable[str]) -> Column:
    """1 for a positive-list word, else -1 for a negative-list word, else 0."""
    return (
        F.when(in_words(word, positive), F.lit(1))
        .when(in_words(word, negative), F.lit(-1))
        .otherwise(F.lit(0))
    )


def score(tokens: Column, positive: Iterable[str], negative: Iterable[str]) -> Column:
    """Sum of word polarities; repeats count, no tokens give 0."""
    positive, negative = list(positive), list(negative)
    return F.aggregate(
        tokens, F.lit(0), lambda acc, w: acc + polarity(w, positive, negative)
    )


def count_positive(tokens: Column, positive: Iterable[str]) -> Column:
    positive = list(positive)
    return F.size(F.filter(tokens, lambda w: in_words(w, positive))).cast("int")


def count_negative(tokens: Column, positive: Iterable[str], negative: Iterable[str]) -> Column:
    """Tokens on the negative list but not on the positive list."""
    positive, negative = list(positive), list(negative)
    return F.size(
        F.filter(tokens, lambda w: in_words(w, negative) & ~in_words(w, positive))
    ).cast("int")


def tally(tokens: Column, positive: Iterable[str], negative: Iterable[str]) -> Column:
    """struct(positives, negatives, neutrals); the three add up to the token count."""
    pos = count_positive(tokens, positive)
    neg = count_negative(tokens, positive, negative)
    return F.struct(
        pos.alias("positives"),
        neg.alias("negatives"),
        (F.size(tokens).cast("int") - pos - neg).alias("neutrals"),
    )


def label_from_balance(balance: Column) -> Column:
    """Positive above 0, Negative below 0, Neutral otherwise."""
    return (
        F.when(balance > 0, F.lit(POSITIVE))
        .when(balance < 0, F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def label(tokens: Column, positive: Iterable[str], negative: Iterable[str]) -> Column:
    """Sign of positive minus negative token counts. Same sign as the score."""
    return label_from_balance(score(tokens, positive, negative))
