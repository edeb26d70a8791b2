"""Word lists: stop, positive and negative.

Lists arrive as lines of text files (``lexicon_lines``: list, line_no, word).
An entry is the line exactly as stored: no trimming, no case folding, and
comment or blank lines are entries like any other. Repeated lines count once.

Scoring embeds the lists in the query plan, where membership tests become hash
lookups inside each task: no shuffle, no per-token join. That is only sound
for a list of bounded size, so ``Lexicon.load`` fetches at most ``max_entries``
entries and refuses larger lists instead of pulling them through the driver.
Larger lists stay a table (``LexiconTable``) and go through the join-based
scorer in ``operators.lexicon_join``; ``load_lexicon`` picks the form.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIST_NAMES = ("stop", "positive", "negative")

# Entries above which the lists are no longer embedded in the plan. Each entry
# costs a few dozen bytes in every task's hash set; 200k entries is a few MB.
MAX_INLINE_ENTRIES = 200_000


class LexiconTooLarge(ValueError):
    """The word lists exceed the size that may be embedded in a plan."""


def lexicon_entries(lines: DataFrame) -> DataFrame:
    """One row per distinct (list, word) pair: the sets the jobs load."""
    return (
        lines.where(F.col("list").isin(*LIST_NAMES))
        .select("list", "word")
        .where(F.col("word").isNotNull())
        .distinct()
    )


@dataclass(frozen=True)
class Lexicon:
    stop: frozenset
    positive: frozenset
    negative: frozenset

    @classmethod
    def of(cls, stop=(), positive=(), negative=()) -> "Lexicon":
        return cls(frozenset(stop), frozenset(positive), frozenset(negative))

    @classmethod
    def load(cls, lines: DataFrame, max_entries: int = MAX_INLINE_ENTRIES) -> "Lexicon":
        """Fetch the three sets, refusing lists of more than ``max_entries`` lines."""
        # Raw lines, bounded; repeats collapse in the sets below, so no shuffle.
        wanted = lines.where(F.col("list").isin(*LIST_NAMES) & F.col("word").isNotNull())
        rows = wanted.select("list", "word").limit(max_entries + 1).collect()
        if len(rows) > max_entries:
            raise LexiconTooLarge(
                f"word lists hold more than {max_entries} entries; use the join-based scorer"
            )
        sets = {name: set() for name in LIST_NAMES}
        for row in rows:
            sets[row["list"]].add(row["word"])
        return cls.of(sets["stop"], sets["positive"], sets["negative"])

    @property
    def size(self) -> int:
        return len(self.stop) + len(self.positive) + len(self.negative)

    def sorted(self, name: str) -> list[str]:
        return sorted(getattr(self, name))

    @property
    def all_words(self) -> list[str]:
        return sorted(self.stop | self.positive | self.negative)

    @property
    def polar_words(self) -> list[str]:
        return sorted(self.positive | self.negative)


@dataclass(frozen=True)
class LexiconTable:
    """Word lists kept as a distributed table of (list, word) entries."""

    entries: DataFrame


def load_lexicon(lines: DataFrame, max_entries: int = MAX_INLINE_ENTRIES) -> "Lexicon | LexiconTable":
    """In-plan sets when the lists fit the bound, else the entries table."""
    try:
        return Lexicon.load(lines, max_entries)
    except LexiconTooLarge:
        return LexiconTable(lexicon_entries(lines))
