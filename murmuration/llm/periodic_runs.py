"""Finds word sequences that repeat over and over, such as looping or garbled output, with a grammar.

Re-Pair replaces frequent pairs of words by rules until no pair recurs. What is left of each text
is then joined in halves, so that every text is a binary tree of rules. A run that lies within a
rule but in neither of its parts crosses the boundary between them. Boundaries are searched once
per rule, and the runs found there hold at every place where the rule stands. Runs that reach a
rule's edge are found longer in a larger rule; overlapping finds are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.llm import texts

MIN_LENGTH, MIN_PERIODS = 6, 4

# Boundaries and periods compared at once.
BLOCK = 1 << 20


class Rules(NamedTuple):
    """Rules longer than any shortest run, by their first place, and all places of each."""

    start: np.ndarray
    middle: np.ndarray  # where the second part begins
    end: np.ndarray
    rule: np.ndarray
    place: np.ndarray


class Runs(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def _may_recur(pairs: np.ndarray) -> np.ndarray:
    """The places of all values that occur twice, and of few others."""
    slot = texts.mix(pairs.view(np.uint64)) >> np.uint64(62 - len(pairs).bit_length())
    return np.flatnonzero(np.bincount(slot.view(np.int64))[slot] > 1)


def _ranks(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair: how often it occurs, and its rank by that; equal pairs share a rank."""
    _, kind, count = np.unique(pairs, return_inverse=True, return_counts=True)
    order = np.lexsort((texts.mix(np.arange(len(count), dtype=np.uint64)), count))
    rank = np.empty(len(count), np.int64)
    rank[order] = np.arange(len(count))
    return count[kind], rank[kind]


def grammar(words: np.ndarray, ends: np.ndarray) -> Rules:
    """A grammar of numbered words; ``ends`` has the place after each text, where a unique number stands.

    In each step all pairs that recur are ranked by frequency, and a pair is replaced wherever it
    outranks the pairs that overlap it.
    """
    symbol, total = words.copy(), len(words)
    following, before = np.arange(1, total + 1), np.arange(-1, total - 1)
    alive, rank = np.ones(total, bool), np.full(total + 1, -1)
    fresh = int(words.max(initial=0)) + 1
    made = []
    active = np.arange(total - 1)
    while len(active):
        pairs = symbol[active] << 32 | symbol[following[active]]
        maybe = _may_recur(pairs)
        count, own = _ranks(pairs[maybe])
        active, own = active[maybe][count > 1], own[count > 1]
        rank[active] = own
        left, right = rank[before[active]], rank[following[active]]
        rank[active] = -1
        # Of overlapping equal pairs (one word over and over), every second is taken.
        index = np.arange(len(active))
        index -= np.maximum.accumulate(np.where(left != own, index, 0))
        chosen = (index % 2 == 0) & (left <= own) & (right <= own)
        place = active[chosen]
        second = following[place]
        after = following[second]
        _, first, rule = np.unique(own[chosen], return_index=True, return_inverse=True)
        made.append((fresh + rule, place, second, after))
        symbol[place] = fresh + rule
        fresh += len(first)
        following[place], before[after], alive[second] = after, place, False
        changed = np.concatenate([active[~chosen], place, before[place]])
        active = np.unique(changed[(changed >= 0)])
        active = active[alive[active]]
    alive[ends] = False
    left = np.flatnonzero(alive)
    while True:
        row = np.searchsorted(ends, left)
        index = np.arange(len(left)) - np.searchsorted(row, row)
        paired = np.flatnonzero((index[:-1] % 2 == 0) & (row[:-1] == row[1:]))
        if not len(paired):
            break
        place, second = left[paired], left[paired + 1]
        made.append((fresh + np.arange(len(place)), place, second, following[second]))
        fresh += len(place)
        following[place] = following[second]
        left = np.delete(left, paired + 1)
    if not made:
        return Rules(*[np.zeros(0, np.int64)] * 5)
    rule, place, middle, end = map(np.concatenate, zip(*made))
    long = end - place >= MIN_LENGTH
    rule, first, number = np.unique(rule[long], return_index=True, return_inverse=True)
    place, middle, end = place[long], middle[long], end[long]
    return Rules(place[first], middle[first], end[first], number, place)


class Comparer:
    """Tells how far two places of a sequence of numbers agree."""

    def __init__(self, words: np.ndarray):
        self.hashes = texts.SpanHasher(words.astype("<u4").view(np.uint8))

    def same(self, one: np.ndarray, other: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from both places on are the same."""
        return self.hashes(4 * one, 4 * (one + length)) == self.hashes(4 * other, 4 * (other + length))

    def agreement(self, one: np.ndarray, shift: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``one`` on, or before it (``step`` -1), equal those ``shift`` later."""
        found = np.zeros(len(one), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            more = np.flatnonzero(found + (1 << bit) <= limit)
            begin = one[more] + found[more] if step > 0 else one[more] - found[more] - (1 << bit)
            found[more] += self.same(begin, begin + shift[more], np.full(len(more), 1 << bit)) * (1 << bit)
        return found


def _squares(words: np.ndarray, compare: Comparer, rules: Rules) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rules, periods and places: a sequence of one period's length begins there and follows itself.

    A run of four periods has two of them on one side of the boundary that it crosses.
    """
    most = (rules.end - rules.start) // MIN_PERIODS
    for sign, room in ((-1, rules.middle - rules.start), (1, rules.end - rules.middle)):
        periods = np.minimum(most, room // 2)
        edges = np.append(0, np.cumsum(periods))
        for at in range(0, int(edges[-1]), BLOCK):
            pair = np.arange(at, min(at + BLOCK, int(edges[-1])))
            rule = _owners(edges, pair[0], len(pair))
            period = pair - edges[rule] + 1
            near = rules.middle[rule] - (sign < 0)
            for depth in (0, 1):  # most periods fail at the first words
                fits = (period <= depth) | (words[near + sign * depth] == words[near + sign * (depth + period)])
                rule, period, near = rule[fits], period[fits], near[fits]
            begin = rules.middle[rule] - 2 * period * (sign < 0)
            fits = compare.same(begin, begin + period, period)
            yield rule[fits], period[fits], begin[fits]


def _owners(edges: np.ndarray, at: int, count: int) -> np.ndarray:
    """The index of the range between ``edges`` that holds each of ``count`` numbers from ``at`` on."""
    first, last = np.searchsorted(edges, [at, at + count - 1], "right") - 1
    inner = np.clip(edges[first:last + 2], at, at + count)
    return np.repeat(np.arange(first, last + 1), np.diff(inner))


def find_runs(words: np.ndarray, ends: np.ndarray) -> Runs:
    """All maximal runs of at least four periods and six words, by start and period.

    ``words`` are numbers below 2**31, with a number of its own at each place in ``ends``.
    """
    rules, compare = grammar(words, ends), Comparer(words)
    rule, period, begin = map(np.concatenate, zip(*_squares(words, compare, rules), [np.zeros(0, np.int64)] * 3))
    start = begin - compare.agreement(begin, period, begin - rules.start[rule], -1)
    last = begin + period
    end = last + period + compare.agreement(last, period, rules.end[rule] - last - period, 1)
    long = end - start >= np.maximum(MIN_LENGTH, MIN_PERIODS * period)
    rule, period, start, end = rule[long], period[long], start[long], end[long]
    # Multiples of the smallest period give the same run again.
    order = np.lexsort((period, end, start, rule))
    same = np.all([np.diff(x[order], prepend=-1) == 0 for x in (rule, start, end)], axis=0)
    rule, period, start, end = (x[order[~same]] for x in (rule, period, start, end))

    # The runs of each rule at all its places.
    edges = np.searchsorted(rule, np.arange(len(rules.start) + 1))
    count = np.diff(edges)[rules.rule]
    places = np.flatnonzero(count)
    count = count[places]
    run = np.arange(count.sum()) + np.repeat(edges[rules.rule[places]] - np.cumsum(count) + count, count)
    moved = np.repeat(rules.place[places], count) - rules.start[rule[run]]
    return _merged(Runs(start[run] + moved, end[run] + moved, period[run]))


def _merged(runs: Runs) -> Runs:
    """Joins runs of one period that overlap by a period: parts of the same run."""
    if not len(runs.start):
        return runs
    order = np.lexsort((runs.start, runs.period))
    start, end, period = (x[order] for x in runs)
    base = period * (int(end.max()) + 1)
    reach = np.maximum.accumulate(base + end)
    new = np.ones(len(start), bool)
    new[1:] = base[1:] + start[1:] + period[1:] > reach[:-1]
    first = np.flatnonzero(new)
    end = reach[np.append(first[1:], len(start)) - 1] - base[first]
    start, period = start[first], period[first]
    order = np.lexsort((period, start))
    return Runs(start[order], end[order], period[order])


def with_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_words``, ``runs`` and ``collapsed``; columns of these names are replaced.

    Words are runs of characters other than ASCII white space, numbered from 0. ``runs`` lists
    ``start``, ``length`` and ``period`` by start, then period. ``collapsed`` joins the words by
    single spaces after each run is cut to its first period. Null and empty texts have no words
    and no runs, and their ``collapsed`` is empty. Each row is treated by itself, also repeated ones.
    """
    added = ("n_words", "runs", "collapsed")
    kept = documents.select(*[c for c in documents.columns if c.lower() not in added])
    fields = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in texts.chunks(batches):
            words = texts.spans(texts.NOT_BLANK[chunk.data], chunk.offsets)
            rows = np.arange(len(words.first) - 1)
            # Words are numbered for each text by itself: pairs that only recur elsewhere need no rules.
            hashes = texts.SpanHasher(chunk.data)(words.start, words.end) + words.row.astype(np.uint64) * np.uint64(texts.BASE)
            numbers = np.unique(texts.mix(hashes), return_inverse=True)[1]
            ends = words.first[1:] + rows
            runs = find_runs(np.insert(numbers, words.first[1:], len(numbers) + rows), ends)
            row = np.searchsorted(ends, runs.start)
            again = texts.covered(runs.start + runs.period - row, runs.end - runs.start - runs.period, len(words.start))
            found = pa.StructArray.from_arrays(
                [pa.array(x) for x in (runs.start - row - words.first[row], runs.end - runs.start, runs.period)],
                fields=list(fields))
            edges = pa.array(np.searchsorted(row, np.arange(len(rows) + 1)), pa.int32())
            yield texts.with_columns(chunk.rows, n_words=words.counts.astype(np.int64),
                                     runs=pa.ListArray.from_arrays(edges, found),
                                     collapsed=pa.array(texts.without_words(chunk, words, again)))

    schema = ", ".join(["n_words long", "runs array<struct<start: long, length: long, period: long>>", "collapsed string"])
    result = documents.sparkSession.createDataFrame([], schema).schema
    return kept.mapInArrow(find, type(result)(kept.schema.fields + result.fields))


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    found = with_runs(documents.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(
        ",", r["start"].cast("string"), r["length"].cast("string"), F.concat(r["period"].cast("string"), F.lit("\n")))), "")
    found = found.withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", "n_words", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
