"""Removes passages that an earlier document already has, with compressed FM-indexes.

Each shard's segments are indexed by their Burrows-Wheeler transform in a wavelet matrix.
Segments are then streamed through the index from their last word to their first. Each
backward step narrows the interval of places that go on with the words read so far; kept at
one window's length, the interval holds exactly the places of that window.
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


class WaveletMatrix:
    """Symbol ranks in a sequence, from one packed bit array per bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            bits = (symbols >> level & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            packed = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)).astype(np.int32)
            self.levels.append((level, packed, before, len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def descend(self, symbols: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where a place ends up when followed along a symbol's bits."""
        for level, packed, before, zeros in self.levels:
            word = place >> 6
            mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & mask)
            place = np.where(symbols >> level & 1, zeros + ones, place - ones)
        return place


def _pair_ranks(ranks: np.ndarray, shift: int) -> np.ndarray:
    """Ranks of strings made of two shorter ones, the second ``shift`` places later."""
    second = np.zeros_like(ranks)
    second[:len(ranks) - shift] = ranks[shift:]
    return np.unique(ranks * (int(ranks.max(initial=0)) + 1) + second, return_inverse=True)[1]


class PassageIndex:
    """An FM-index of texts made of word numbers from 1 and ended by 0, for windows of one length."""

    def __init__(self, symbols: np.ndarray, window: int):
        ranks, width = symbols.astype(np.int64), 1
        while 2 * width < window:
            ranks, width = _pair_ranks(ranks, width), 2 * width
        shorter, full = (_pair_ranks(ranks, length - width) if length > width else ranks
                         for length in (window - 1, window))
        # Sorting by the first ``window`` words is enough for searches of that length.
        self.order = np.argsort(full, kind="stable")
        self.tree = WaveletMatrix(symbols[self.order - 1])
        counts = np.bincount(symbols)
        every = np.arange(len(counts))
        self.shift = np.cumsum(counts) - counts - self.tree.descend(every, np.zeros(len(counts), np.int64))
        self.groups = np.append(0, np.cumsum(np.diff(full[self.order]) != 0))
        edges = np.flatnonzero(np.append(True, np.diff(shorter[self.order]) != 0))
        group = np.cumsum(np.isin(np.arange(len(symbols)), edges)) - 1
        self.widened = edges[group], np.append(edges[1:], len(symbols))[group]

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of each string with one more symbol in front."""
        return tuple(self.shift[symbols] + self.tree.descend(symbols, bound) for bound in (low, high))

    def first_owner(self, owners: np.ndarray) -> np.ndarray:
        """The smallest owner among the places of each group of equal windows."""
        return np.minimum.reduceat(owners[self.order], np.flatnonzero(np.append(True, np.diff(self.groups) > 0)))


class EarlierPassages:
    """Windows of words that also start in a document with a smaller id."""

    earlier_only = True

    def __init__(self, window: int = 13, seed: int = 4):
        self.window, self.seed = window, seed

    def units(self, chunk: texts.Chunk) -> Units:
        words = texts.spans(texts.NOT_BLANK[chunk.data], chunk.offsets)
        hasher = texts.SpanHasher(chunk.data)
        hashes = hasher(words.start, words.end)
        return Units(words.start, words.end, words.first, texts.shingles(hashes, self.seed), hasher)

    def contents(self, units: Units, at: np.ndarray) -> np.ndarray:
        return texts.shingles(units.hasher(units.start, units.end), self.window)[at]

    def repeats(self, offsets: np.ndarray, data: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = texts.spans(texts.NOT_BLANK[data], offsets)
        windows = np.maximum(words.counts - self.window + 1, 0)
        edges = np.append(0, np.cumsum(windows))
        if not edges[-1]:
            return edges, np.zeros(0, bool)
        numbers = np.unique(texts.SpanHasher(data)(words.start, words.end), return_inverse=True)[1] + 1
        symbols = np.insert(numbers, words.first[1:], 0)  # a 0 after each segment
        index = PassageIndex(symbols, self.window)
        first = index.first_owner(np.repeat(ids, words.counts + 1))
        flags = np.zeros(edges[-1], bool)
        low, high = np.zeros(len(ids), np.int64), np.full(len(ids), len(symbols))
        for step in range(1, int(words.counts.max()) + 1):
            active = np.flatnonzero(words.counts >= step)
            symbol = numbers[words.first[active + 1] - step]
            low[active], high[active] = index.extend(symbol, low[active], high[active])
            if step >= self.window:
                place = edges[active] + words.counts[active] - step
                flags[place] = first[index.groups[low[active]]] < ids[active]
            if step >= self.window - 1:
                low[active], high[active] = (bound[low[active]] for bound in index.widened)
        return edges, flags


def drop_known_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Per document: words, words removed because an earlier document has them, and what is left.

    Words are runs of characters other than ASCII white space. ``kept`` joins the remaining
    ones by single spaces. Rows with equal ids don't count as earlier than one another; a
    missing id is earlier than all others. Null text has no words.
    """
    source = keyed(documents, F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = repeated_spans(source, EarlierPassages(window))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in texts.chunks(batches):
            words = texts.spans(texts.NOT_BLANK[chunk.data], chunk.offsets)
            removed = with_cover(chunk, words.first)
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column("doc_id"), pa.array(words.counts.astype(np.int64)),
                 pa.array(texts.by_row(removed, words.first)),
                 pa.array(texts.without_words(chunk, words, removed))],
                names=["doc_id", "n_words", "n_removed", "kept"])

    return source.join(spans, KEY, "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def passage_report(documents: DataFrame) -> DataFrame:
    """Counts of words and removed words per document, and a digest of the text left."""
    return drop_known_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
