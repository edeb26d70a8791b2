"""Membership tests against word lists of thousands of entries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_words(word: Column, words: Iterable[str]) -> Column:
    """Whether the word is in the list (null for a null word; an empty list holds nothing).

    The list reaches the planner as one SQL text. ``isin`` sends every entry by itself,
    which takes seconds for lists of this size. The optimizer makes a hash set of either.
    """
    listed = ", ".join("'" + entry.replace("\\", "\\\\").replace("'", "\\'") + "'" for entry in words)
    if not listed:
        return F.lit(False)
    return F.call_function("exists", F.array(word), F.expr(f"listed_word -> listed_word IN ({listed})"))
