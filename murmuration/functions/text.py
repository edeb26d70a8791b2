"""Tokenising and the two text normalisers.

All functions return ``Column`` expressions made of built-in functions, so they
run inside the JVM and work the same on batch and streaming DataFrames.

The two normalisers disagree on purpose:

* strict keeps a lower-cased token only when it is made wholly of ``a``-``z``;
  anything else (``GREAT!``, ``#happy``, ``don't``) discards the whole token;
* lenient repairs tokens: it deletes sentence punctuation anywhere, then at most
  one character that is not an ASCII word character from each end.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from murmuration.functions.membership import in_words

# Characters the lenient normaliser deletes anywhere in a token:
# full stop, comma, exclamation mark, question mark, double quote, line feed.
PUNCTUATION = r'[.,!?"\n]'

# One non-word character (ASCII word = letter, digit, underscore) at either end.
# ``\z`` rather than ``$``: Java's ``$`` also matches before a final CR, which
# would strip a second character.
EDGE = r"^\W|\W\z"

# A token made wholly of one or more letters a-z.
ALPHA = r"\A[a-z]+\z"

def _empty() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Split at every U+0020 space, keeping order.

    Empty strings from leading or doubled spaces stay; empty strings at the end
    are removed. ``''`` gives ``['']``, all-space text gives ``[]`` and null text
    gives ``[]``. Tabs, newlines and other white space stay inside tokens.
    """
    text = _col(text)
    trimmed = F.rtrim(text)  # trims U+0020 only
    return (
        F.when(text.isNull(), _empty())
        .when(text == "", F.array(F.lit("")))
        .when(trimmed == "", _empty())
        .otherwise(F.split(trimmed, " ", -1))
    )


def tokens_lowercase(tokens: Column | str) -> Column:
    """Lower-case every token (Unicode default lower-casing)."""
    return F.transform(_col(tokens), lambda w: F.lower(w))


def tokens_alphabetic(tokens: Column | str) -> Column:
    """Keep tokens made wholly of one or more letters a-z."""
    return F.filter(_col(tokens), lambda w: w.rlike(ALPHA))


def strip_punctuation(token: Column) -> Column:
    """Delete every '.', ',', '!', '?', '"' and line feed in the token."""
    return F.regexp_replace(token, PUNCTUATION, "")


def strip_edges(token: Column) -> Column:
    """Delete the first and the last character when not an ASCII word character."""
    return F.regexp_replace(token, EDGE, "")


def tokens_strip_punctuation(tokens: Column | str) -> Column:
    return F.transform(_col(tokens), strip_punctuation)


def tokens_strip_edges(tokens: Column | str) -> Column:
    return F.transform(_col(tokens), strip_edges)


def tokens_drop_empty(tokens: Column | str) -> Column:
    return F.filter(_col(tokens), lambda w: w != "")


def remove_stopwords(tokens: Column | str, stop: Iterable[str]) -> Column:
    """Drop tokens equal to a stop-list entry; order and repeats kept."""
    stop = list(stop)
    return F.filter(_col(tokens), lambda w: ~in_words(w, stop))


def strict_tokens(tokens: Column | str, stop: Iterable[str]) -> Column:
    """Lower-case, keep tokens made wholly of a-z, drop stop words (one pass)."""
    stop = list(stop)
    return F.filter(
        tokens_lowercase(tokens),
        lambda w: w.rlike(ALPHA) & ~in_words(w, stop),
    )


def lenient_word(token: Column) -> Column:
    """Repair one token: lower-case, delete punctuation, strip one edge char each side."""
    return strip_edges(strip_punctuation(F.lower(token)))


def lenient_tokens(tokens: Column | str, stop: Iterable[str]) -> Column:
    """Repair every token, then drop empty tokens and stop words (one pass)."""
    stop = list(stop)
    return F.filter(
        F.transform(_col(tokens), lenient_word),
        lambda w: (w != "") & ~in_words(w, stop),
    )


def hashtags(tokens: Column | str) -> Column:
    """Raw tokens starting with '#', unchanged: case, punctuation and a bare '#' kept."""
    return F.filter(_col(tokens), lambda w: w.startswith("#"))


def is_alpha_word(word: Column) -> Column:
    """True when the word is one or more letters a-z and nothing else."""
    return word.rlike(ALPHA)
