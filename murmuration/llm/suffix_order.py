"""Removes long byte strings that stand in several places, by prefix-free parsing.

A shard's text is cut into phrases where a rolling hash of eight bytes triggers; each phrase
keeps the trigger of the next one, so no phrase's end is the start of another's. The suffixes
of the distinct phrases are sorted once, the sequence of phrases is sorted as a short text of
its own, and both orders together give the order of all places of the shard. Copies add to
the phrase sequence only, which keeps repetitive text cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.llm import texts
from murmuration.llm.keys import KEY, keyed
from murmuration.llm.repeats import Units, repeated_spans, with_cover

TRIGGER_BYTES, PHRASE_BYTES = 8, 32
PACKED_SYMBOLS = 5


def _order(first: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
    """Places by one or two columns of numbers from 0 on, equal ones from left to right.

    Where numbers and place fit into 64 bits together they are sorted as one, which takes a
    fraction of the time.
    """
    columns = [first] if second is None else [first, second]
    widths = [int(values.max(initial=0)).bit_length() for values in columns]
    place = len(first).bit_length()
    if sum(widths) + place > 64:
        return np.lexsort(columns[::-1])
    packed = np.arange(len(first), dtype=np.uint64)
    for values, shift in zip(columns[::-1], (place, place + widths[-1])):
        packed |= values.astype(np.uint64) << np.uint64(shift)
    packed.sort()
    return (packed & np.uint64((1 << place) - 1)).astype(np.int64)


def _dense(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _suffix_ranks(ranks: np.ndarray, width: int, reach: int) -> np.ndarray:
    """Ranks of suffixes by their first ``reach`` symbols, from ranks by ``width`` symbols."""
    while width < reach:
        top = int(ranks.max(initial=0)) + 2
        if top > len(ranks):
            break
        second = np.zeros_like(ranks)
        second[:max(0, len(ranks) - width)] = ranks[width:] + 1
        ranks, width = _dense(ranks * top + second), 2 * width
    return ranks


def _refined(keys: np.ndarray, left: np.ndarray, width: int, reach: int) -> np.ndarray:
    """Suffix ranks from keys of the first ``width`` symbols, given the symbols left at each place.

    A rank is the number of smaller suffixes. Each round doubles the width and sorts only
    the places that still share a rank and have more to compare.
    """
    order = _order(keys)
    begins = np.append(True, np.diff(keys[order]) != 0)
    start = np.flatnonzero(begins)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = start[np.cumsum(begins) - 1]
    open_yet = order[~(begins & np.append(begins[1:], True))]
    while width < reach and len(open_yet):
        open_yet = open_yet[left[open_yet] > width]
        rank, second = ranks[open_yet], ranks[open_yet + width]
        # Open places are in order of their rank; numbering the ranks anew keeps the keys short.
        order = _order(np.cumsum(np.append(False, np.diff(rank) != 0)[:len(rank)]), second)
        open_yet, rank, second = open_yet[order], rank[order], second[order]
        old = np.append(True, np.diff(rank) != 0)[:len(rank)]
        new = old | np.append(True, np.diff(second) != 0)[:len(rank)]
        place = np.arange(len(rank))
        group = np.maximum.accumulate(np.where(old, place, 0))
        ranks[open_yet] = rank + np.maximum.accumulate(np.where(new, place, 0)) - group
        open_yet = open_yet[~(new & np.append(new[1:], True)[:len(new)])]
        width *= 2
    return ranks


def corpus_order(hasher: texts.SpanHasher, reach: int) -> np.ndarray:
    """Ranks of all places of the hasher's bytes by what follows there, exact for ``reach`` bytes."""
    data = hasher.data
    trigger = np.flatnonzero(hasher.every(TRIGGER_BYTES) % np.uint64(PHRASE_BYTES) == 0)
    begin = np.append(0, trigger[trigger > 0])
    end = np.minimum(np.append(begin[1:] + TRIGGER_BYTES, len(data)), len(data))
    _, sample, phrase = np.unique(hasher(begin, end), return_index=True, return_inverse=True)

    # The dictionary: each distinct phrase once, with an end mark below all bytes.
    size = (end - begin)[sample] + 1
    edges = np.append(0, np.cumsum(size))
    text = np.arange(edges[-1]) + np.repeat(begin[sample] - edges[:-1], size)
    symbols = data[np.minimum(text, len(data) - 1)].astype(np.int64) + 1
    symbols[edges[1:] - 1] = 0
    # Five symbols fit into one number beside a place, which saves the first sorting rounds.
    # Nothing after an end mark counts.
    packed, open_yet = np.zeros(len(symbols), np.int64), np.ones(len(symbols), bool)
    padded = np.append(symbols, np.zeros(PACKED_SYMBOLS, np.int64))
    for step in range(PACKED_SYMBOLS):
        following = padded[step:step + len(symbols)]
        packed = packed * 257 + np.where(open_yet, following, 0)
        open_yet &= following > 0
    left = np.repeat(edges[1:], size) - np.arange(edges[-1])
    ranks = _refined(packed, left, PACKED_SYMBOLS, min(reach, int(size.max())))

    # The parse: phrase after phrase, ranked by the dictionary and then by what follows.
    parse = _suffix_ranks(_dense(ranks[edges[:-1]])[phrase], 1, reach)
    following = np.append(parse[1:] + 1, 0)
    number = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(data))))
    inner = ranks[edges[phrase[number]] + np.arange(len(data)) - begin[number]]
    return inner * (len(begin) + 2) + following[number]


class RepeatedBytes:
    """Windows of bytes that also start at any other place."""

    earlier_only = False

    def __init__(self, window: int = 400, seed: int = 32):
        self.window, self.seed = window, seed

    def units(self, chunk: texts.Chunk) -> Units:
        place = np.arange(len(chunk.data))
        hasher = texts.SpanHasher(chunk.data)
        return Units(place, place + 1, chunk.offsets, hasher.every(self.seed), hasher)

    def contents(self, units: Units, at: np.ndarray) -> np.ndarray:
        return units.hasher(at, at + self.window)

    def repeats(self, offsets: np.ndarray, data: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        windows = np.maximum(np.diff(offsets) - self.window + 1, 0)
        edges = np.append(0, np.cumsum(windows))
        flags = np.zeros(edges[-1], bool)
        if not len(flags):
            return edges, flags
        place = np.arange(edges[-1]) + np.repeat(offsets[:-1] - edges[:-1], windows)
        hasher = texts.SpanHasher(data)
        order = _order(corpus_order(hasher, self.window)[place])
        # Neighbours in order share all bytes of the window; cheap hashes tell who needs the full ones.
        start = place[order]
        for hashes in (hasher.plain, hasher):
            content = hashes(start, start + self.window)
            same = content[1:] == content[:-1]
            alike = np.zeros(len(content), bool)
            alike[1:] |= same
            alike[:-1] |= same
            order, start = order[alike], start[alike]
        flags[order] = True
        return edges, flags


def drop_repeated_bytes(documents: DataFrame, window: int = 400) -> DataFrame:
    """The documents with ``kept``, their bytes outside repeated strings, and counts.

    Every occurrence of a string of at least ``window`` bytes that stands in two places goes,
    the first included. ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed) count bytes
    of UTF-8. Cuts may fall inside a character, so ``kept`` is binary. Null text is empty.
    """
    added = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary"}
    columns = [c for c in documents.columns if c.lower() not in added]
    others = F.struct(*[c for c in columns if c != "text"]).alias("document")
    source = keyed(documents, others, "text")
    spans = repeated_spans(source, RepeatedBytes(window))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in texts.chunks(batches):
            removed = with_cover(chunk, chunk.offsets)
            runs = texts.spans(removed, chunk.offsets)
            sizes = texts.by_row(~removed, chunk.offsets)
            edges = np.append(0, np.cumsum(sizes)).astype(np.int64)
            kept = pa.Array.from_buffers(pa.large_binary(), len(sizes), [
                None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(chunk.data[~removed]))]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column("document"), chunk.rows.column("text"), pa.array(np.diff(chunk.offsets)),
                 pa.array(np.diff(chunk.offsets) - sizes), pa.array(runs.counts.astype(np.int64)), kept],
                names=["document", "text", *added])

    schema = source.select("document", "text").schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    cut_texts = source.join(spans, KEY, "left").mapInArrow(cut, schema)
    return cut_texts.select("document.*", "text", *added).select(*columns, *added)


def repeated_bytes_report(documents: DataFrame) -> DataFrame:
    """Counts of bytes and removed runs per document, and a digest of the bytes left."""
    cut = drop_repeated_bytes(documents.select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
