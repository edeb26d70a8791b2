"""Row-generating steps that keep per-row text work where it is planned.

A plain ``explode`` lets the optimizer infer a ``size(array) > 0`` filter and
push it below earlier exchanges, down to the scan. For arrays computed from
text (tokens, tags, matched terms) that evaluates the whole normalisation a
second time, before the input has been spread over the cluster. The outer
form infers nothing; a null filter above the generator drops the rows of
empty arrays instead. The arrays used here never hold null elements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_kept(df: DataFrame, array: Column, alias: str, *keep) -> DataFrame:
    """One row per element of ``array``, with the ``keep`` columns."""
    return df.select(*keep, F.explode_outer(array).alias(alias)).where(F.col(alias).isNotNull())


def posexplode_kept(df: DataFrame, array: Column, pos: str, alias: str, *keep) -> DataFrame:
    """One row per element of ``array`` with its position, with the ``keep`` columns."""
    return df.select(*keep, F.posexplode_outer(array).alias(pos, alias)).where(F.col(pos).isNotNull())


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column evaluated once per row before later steps.

    Filters are pushed below projections by substituting the projected
    expressions, so a filter on a computed score would compute it again, and
    a filter above an exchange would move below it. Columns produced by a
    generator cannot be substituted: ``inline`` of a one-element array of the
    row keeps later filters where they are written.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
