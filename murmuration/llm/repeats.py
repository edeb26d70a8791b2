"""Finds passages that stand in several places, for matchers that index parts of a corpus.

A window is a fixed number of units (words or bytes). Its anchor is the smallest hash among
the short seeds inside it, so equal windows have equal anchors wherever they stand. Runs of
windows that share an anchor form a segment. Work is dealt out by anchor, in two passes:

1. Only anchors travel. One that stands in a single place can't belong to a repeat.
2. The text of the other segments goes to the task of its anchor, where a matcher indexes
   them all and tells which windows are repeats.

Segments that agree completely within a few megabytes of text are settled there and only one of
them is sent on, so a passage with very many copies isn't sent once per copy.

A header that very many documents share before different texts gives them all one anchor, though
their windows differ. At such crowded anchors, only windows whose hash occurs again take part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.llm import texts
from murmuration.llm.keys import KEY
from murmuration.llm.storage import stored

# Segments at one anchor that a task matches without effort: some 15 MB of text.
CROWDED_SEGMENTS = 20_000
# Text whose equal values or segments are settled together. Its chunks are cut one after another, and
# only what was found in them is held.
SETTLED_BYTES = 2 << 20
# Values settled at once, where a text has one per window.
SETTLED_VALUES = 1 << 19
# Text matched at once in a task, unless one anchor has more. Small pieces sort faster.
MATCHED_BYTES = 350_000


class Units(NamedTuple):
    """Byte spans of a chunk's units, each row's first unit, and the hash of the seed at each unit."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    hasher: texts.SpanHasher  # of the chunk's bytes


class Matcher(Protocol):
    """What counts as a unit and which windows are repeats."""

    window: int
    seed: int
    earlier_only: bool  # only places in documents with a smaller id count

    def units(self, chunk: texts.Chunk) -> Units: ...

    def contents(self, units: Units, at: np.ndarray) -> np.ndarray:
        """Hashes of the windows that start at the given units."""

    def repeats(self, offsets: np.ndarray, data: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window edges per segment, and a flag for each window of these segments."""


class Segments(NamedTuple):
    row: np.ndarray
    start: np.ndarray  # first unit in the chunk
    windows: np.ndarray
    anchor: np.ndarray


def segments(units: Units, window: int, seed: int) -> Segments:
    """Cut each row's windows into runs with the anchor at one place.

    Half of a seed's hash decides; of equal ones, the leftmost. A text that repeats itself
    has many segments, but equal ones, which are settled before anything is sent.
    """
    places = np.arange(len(units.seeds), dtype=np.uint64)
    low = units.seeds >> np.uint64(32) << np.uint64(32) | places
    span, width = window - seed + 1, 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:]) if len(low) > width else low[:0]
        width *= 2
    rest = span - width
    low = np.minimum(low[:len(low) - rest], low[rest:]) if len(low) > rest else low[:0]
    at = np.flatnonzero(texts.whole_windows(units.first, window, len(units.start))[:len(low)])
    anchor = units.seeds[(low[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    place = low[at]
    breaks = np.ones(len(at), bool)
    breaks[1:] = (np.diff(at) != 1) | (place[1:] != place[:-1])
    # A window start in the next row always follows a gap, as windows don't cross rows.
    first = np.flatnonzero(breaks)
    start = at[first]
    return Segments(np.searchsorted(units.first, start, "right") - 1, start,
                    np.diff(np.append(first, len(at))), anchor[first])


def _first_of_equal(values: np.ndarray, then: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: the index of the first equal one by ``then``, and how many there are."""
    order = np.lexsort((then, values))
    begins = np.ones(len(order), bool)
    begins[1:] = values[order][1:] != values[order][:-1]
    group = np.cumsum(begins) - 1
    first, size = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    first[order] = order[np.flatnonzero(begins)][group]
    size[order] = np.bincount(group)[group] if len(group) else 0
    return first, size


def _packed(bucket: np.ndarray, **columns) -> pa.RecordBatch:
    """One row per bucket with lists of its entries."""
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    edges = pa.array(np.append(first, len(order)), pa.int32())
    lists = [pa.ListArray.from_arrays(edges, (v if isinstance(v, pa.Array) else pa.array(v)).take(pa.array(order)))
             for v in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *lists], names=["bucket", *columns])


def _flat(table: pa.Table, name: str):
    return pc.list_flatten(table.column(name)).combine_chunks()


def _per_key(ids: np.ndarray, hashes: np.ndarray, **columns) -> pa.Table:
    """One row per document key with lists of its entries."""
    order = np.lexsort((hashes, ids))
    begins = np.ones(len(order), bool)
    begins[1:] = (np.diff(ids[order]) != 0) | (np.diff(hashes[order]) != 0)
    first = np.flatnonzero(begins)
    edges = pa.array(np.append(first, len(order)), pa.int32())
    return pa.table({"key_id": ids[order][first], "key_text": hashes[order][first],
                     **{k: pa.ListArray.from_arrays(edges, pa.array(v[order])) for k, v in columns.items()}})


def _gather(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Binary values from byte spans, which may overlap."""
    edges = np.append(0, np.cumsum(end - start))
    places = np.arange(edges[-1]) + np.repeat(start - edges[:-1], end - start)
    return pa.Array.from_buffers(pa.large_binary(), len(start),
                                 [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data[places])])


def _keys(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray]:
    return tuple(chunk.rows.column(name).to_numpy() for name in KEY)


def _listed(values: np.ndarray, row: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Flags of the values that stand in their row's list."""
    owner = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    salt = np.uint64(texts.BASE)
    known = texts.mix(pc.list_flatten(lists).to_numpy().view(np.uint64) + owner.astype(np.uint64) * salt)
    return np.isin(texts.mix(values + row.astype(np.uint64) * salt), known)


def _each_window(found: Segments) -> tuple[np.ndarray, np.ndarray]:
    """The segment and the first unit of every window."""
    segment = np.repeat(np.arange(len(found.row)), found.windows)
    before = np.cumsum(found.windows) - found.windows
    return segment, np.arange(len(segment)) + (found.start - before)[segment]


def _runs_of(found: Segments, segment: np.ndarray, at: np.ndarray) -> Segments:
    """Segments cut down to some of their windows."""
    breaks = np.ones(len(at), bool)
    breaks[1:] = (np.diff(at) != 1) | (np.diff(segment) != 0)
    first = np.flatnonzero(breaks)
    owner = segment[first]
    return Segments(found.row[owner], at[first], np.diff(np.append(first, len(at))), found.anchor[owner])


def _gathered(batches: Iterator[pa.RecordBatch], find: Callable[[texts.Chunk], tuple]) -> Iterator[list]:
    """What ``find`` returns for chunk after chunk, put together for every ``SETTLED_BYTES`` of text."""
    held, size, found = [], 0, 0
    for chunk in texts.chunks(batches):
        held.append(find(chunk))
        size, found = size + len(chunk.data), found + len(held[-1][0])
        if size >= SETTLED_BYTES or found >= SETTLED_VALUES:
            yield _joined(held)
            held, size, found = [], 0, 0
    if held:
        yield _joined(held)


def _joined(parts: list[tuple]) -> list:
    return [pa.concat_arrays(v) if isinstance(v[0], pa.Array) else np.concatenate(v) for v in zip(*parts)]


def shared_values(source: DataFrame, values: Callable[[texts.Chunk], tuple], buckets: int) -> DataFrame:
    """Per owner (``key_id``, ``key_text``): those of its values that occur elsewhere too.

    ``values`` gives a chunk's values and the two parts of their owners. Equal values of one
    task are settled there, and one of them is sent on to meet those of other tasks.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, ids, hashes in _gathered(batches, values):
            first, size = _first_of_equal(found, ids)
            sent = first == np.arange(len(first))
            # Settled entries need no particular task, so they are spread by owner.
            place = np.where(sent, found, texts.mix(found + hashes.view(np.uint64)))
            yield _packed(place % np.uint64(buckets), anchors=found.view(np.int64), ids=ids, hashes=hashes,
                          settled=size > 1, sent=sent)

    def pick(table: pa.Table) -> pa.Table:
        anchor, ids, hashes = (_flat(table, name).to_numpy() for name in ("anchors", "ids", "hashes"))
        settled, sent = (_flat(table, name).to_numpy(zero_copy_only=False) for name in ("settled", "sent"))
        repeated = settled.copy()
        repeated[sent] |= _first_of_equal(anchor[sent], ids[sent])[1] > 1
        return _per_key(ids[repeated], hashes[repeated], anchors=anchor[repeated])

    packed = source.mapInArrow(emit, "bucket int, anchors array<long>, ids array<long>, hashes array<long>, "
                                     "settled array<boolean>, sent array<boolean>")
    found = packed.groupBy("bucket").applyInArrow(pick, "key_id long, key_text long, anchors array<long>")
    return found.groupBy(*KEY).agg(F.flatten(F.collect_list("anchors")).alias("anchors"))


def shared_anchors(source: DataFrame, matcher: Matcher, buckets: int) -> DataFrame:
    """Per document key: the anchors of its segments that also stand elsewhere."""

    def anchors(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = segments(matcher.units(chunk), matcher.window, matcher.seed)
        return found.anchor, *(k[found.row] for k in _keys(chunk))

    return shared_values(source.select(*KEY, "text"), anchors, buckets)


def crowded_anchors(anchors: DataFrame, buckets: int) -> np.ndarray:
    """Anchors with more segments than a task's fair share of all; there are fewer than ``buckets``."""
    total = anchors.agg(F.sum(F.size("anchors"))).first()[0] or 0
    counts = anchors.select(F.explode("anchors").alias("anchor")).groupBy("anchor").count()
    crowded = counts.where(F.col("count") > max(CROWDED_SEGMENTS, total // buckets)).collect()
    return np.array([row.anchor for row in crowded], np.int64).view(np.uint64)


def recurring_windows(source: DataFrame, matcher: Matcher, crowded: np.ndarray, buckets: int) -> DataFrame:
    """Per document key: hashes of its windows at ``crowded`` anchors that stand elsewhere too."""

    def contents(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        units = matcher.units(chunk)
        found = segments(units, matcher.window, matcher.seed)
        found = Segments(*(values[np.isin(found.anchor, crowded)] for values in found))
        segment, at = _each_window(found)
        return matcher.contents(units, at), *(k[found.row[segment]] for k in _keys(chunk))

    return shared_values(source.select(*KEY, "text"), contents, buckets).withColumnRenamed("anchors", "recurring")


def _pieces(entries: np.ndarray, parts: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Cut entries that are in order of their part into pieces of about ``MATCHED_BYTES``; parts stay whole."""
    if not len(entries):
        return []
    begins = np.append(0, np.flatnonzero(np.diff(parts)) + 1)
    piece = (np.cumsum(sizes) - sizes)[begins] // MATCHED_BYTES
    return np.split(entries, begins[1:][np.diff(piece) != 0])


def repeated_spans(source: DataFrame, matcher: Matcher) -> DataFrame:
    """Per document key: ``starts`` and ``lengths`` (in units) that repeated windows cover.

    ``source`` is keyed and has ``text``. Joining the result to the same frame by key uses the
    shuffled texts a second time. Documents without repeats have no row. Empty and null texts
    have no windows.
    """
    buckets = 4 * int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    window, columns = matcher.window, "starts array<int>, lengths array<int>"

    def settled(content: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flags of segments that are repeats as a whole, and of those whose text must be sent."""
        first, size = _first_of_equal(content, ids)
        if matcher.earlier_only:
            whole = ids > ids[first]
            return whole, ~whole
        return size > 1, first == np.arange(len(first))

    def shared(chunk: texts.Chunk) -> tuple:
        units = matcher.units(chunk)
        found = segments(units, window, matcher.seed)
        known = _listed(found.anchor, found.row, chunk.rows.column("anchors"))
        found = Segments(*(values[known] for values in found))
        if len(crowded):
            hot = np.isin(found.anchor, crowded)
            segment, at = _each_window(Segments(*(values[hot] for values in found)))
            segment = np.flatnonzero(hot)[segment]
            again = _listed(matcher.contents(units, at), found.row[segment], chunk.rows.column("recurring"))
            left = _runs_of(found, segment[again], at[again])
            found = Segments(*(np.append(values[~hot], more) for values, more in zip(found, left)))
        begin, end = units.start[found.start], units.end[found.start + found.windows + window - 2]
        content, (ids, hashes) = units.hasher(begin, end), (k[found.row] for k in _keys(chunk))
        end = np.where(settled(content, ids)[1], end, begin)
        return (found.anchor, ids, hashes, (found.start - units.first[found.row]).astype(np.int32),
                found.windows.astype(np.int32), content, _gather(chunk.data, begin, end))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchor, ids, hashes, starts, windows, content, passages in _gathered(batches, shared):
            if not len(anchor):
                continue
            whole, sent = settled(content, ids)
            place = np.where(sent, anchor, texts.mix(anchor + hashes.view(np.uint64)))
            yield _packed(place % np.uint64(buckets), ids=ids, hashes=hashes, starts=starts, windows=windows, whole=whole,
                          parts=(texts.mix(anchor) >> np.uint64(33)).astype(np.int32),
                          passages=pc.if_else(pa.array(sent), passages, pa.scalar(b"", pa.large_binary())).cast(pa.binary()))

    def match(table: pa.Table) -> pa.Table:
        ids, hashes, starts, windows = (_flat(table, n).to_numpy() for n in ("ids", "hashes", "starts", "windows"))
        settled = np.flatnonzero(_flat(table, "whole").to_numpy(zero_copy_only=False))
        passages, parts = _flat(table, "passages"), _flat(table, "parts").to_numpy()
        sizes = pc.binary_length(passages).to_numpy()
        sent = np.flatnonzero(sizes)
        sent = sent[np.argsort(parts[sent], kind="stable")]
        found = [(settled, starts[settled], windows[settled])]
        for some in _pieces(sent, parts[sent], sizes[sent]):
            edges, flags = matcher.repeats(*texts.buffers(passages.take(pa.array(some))), ids[some])
            # Flagged windows that follow each other become one span.
            at = np.flatnonzero(flags)
            segment = np.searchsorted(edges, at, "right") - 1
            breaks = np.ones(len(at), bool)
            breaks[1:] = (np.diff(at) != 1) | (np.diff(segment) != 0)
            first = np.flatnonzero(breaks)
            owner = some[segment[first]]
            found.append((owner, starts[owner] + at[first] - edges[segment[first]], np.diff(np.append(first, len(at)))))
        owner, start, run = (np.concatenate(values) for values in zip(*found))
        return _per_key(ids[owner], hashes[owner], starts=start.astype(np.int32),
                        lengths=(run + window - 1).astype(np.int32))

    anchors = stored(shared_anchors(source, matcher, buckets), "shared-anchors")
    crowded = crowded_anchors(anchors, buckets)
    anchored = source.join(anchors, KEY)
    if len(crowded):
        anchored = anchored.join(recurring_windows(source, matcher, crowded, buckets), KEY, "left")
    packed = anchored.mapInArrow(emit, "bucket int, ids array<long>, hashes array<long>, starts array<int>, "
                                       "windows array<int>, whole array<boolean>, parts array<int>, "
                                       "passages array<binary>")
    spans = packed.groupBy("bucket").applyInArrow(match, f"key_id long, key_text long, {columns}")
    return spans.groupBy(*KEY).agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "lengths")])


def with_cover(chunk: texts.Chunk, first: np.ndarray) -> np.ndarray:
    """Flags of the units that the row's ``starts`` and ``lengths`` cover (null: none)."""
    starts, lengths = chunk.rows.column("starts"), chunk.rows.column("lengths")
    owner = np.repeat(np.arange(len(starts)), pc.fill_null(pc.list_value_length(starts), 0).to_numpy())
    return texts.covered(pc.list_flatten(starts).to_numpy() + first[owner], pc.list_flatten(lengths).to_numpy(),
                         int(first[-1]))
