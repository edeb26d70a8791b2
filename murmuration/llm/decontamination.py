"""Finds benchmark passages in documents by a prefix-filtered set join.

Each item gives windows of ten consecutive words (a shorter item is one window). A
window's three-word shingles are ordered by how often the corpus holds them. A document
that contains the window must contain its rarest shingle, so only that one is looked up.
A hit's place in the window then fixes where the window would start; if it fits into
the text there, all its words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.llm import texts
from murmuration.llm.keys import KEY, keyed

WINDOW, SHINGLE = 10, 3

# Windows sent to tasks at once (about 120 bytes each); more are matched in several passes.
WINDOWS_PER_PASS = 500_000


class WindowIndex(NamedTuple):
    """Windows sorted by their rarest shingle."""

    shingle: np.ndarray
    place: np.ndarray  # of the shingle in the window
    length: np.ndarray
    words: np.ndarray  # word hashes, one row per window, zero beyond its length
    item: np.ndarray


def _hashed_words(chunk: texts.Chunk) -> tuple[texts.Words, np.ndarray]:
    words = texts.spans(texts.WORD_CHARACTER[chunk.data], chunk.offsets)
    return words, texts.SpanHasher(chunk.data, lower=True)(words.start, words.end)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """All windows of all items: ``item`` (id as text) and ``words`` (hashes)."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in texts.chunks(batches):
            words, hashes = _hashed_words(chunk)
            starts = np.flatnonzero(texts.whole_windows(words.first, WINDOW, len(hashes)))
            row = words.row[starts]
            short = np.flatnonzero((words.counts > 0) & (words.counts < WINDOW))
            starts, row = np.append(starts, words.first[short]), np.append(row, short)
            length = np.minimum(words.counts[row], WINDOW)
            edges = np.append(0, np.cumsum(length))
            places = np.arange(edges[-1]) - np.repeat(edges[:-1] - starts, length)
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column(0).take(pa.array(row)),
                 pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(hashes[places].view(np.int64)))],
                names=["item", "words"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    return items.mapInArrow(windows, "item string, words array<long>").distinct()


def _matrix(words: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    length = words.str.len().to_numpy(np.int64)
    matrix = np.zeros((len(words), WINDOW), np.uint64)
    if len(words):
        matrix[np.arange(WINDOW) < length[:, None]] = np.concatenate(words.to_numpy()).astype(np.int64).view(np.uint64)
    return matrix, length


def _window_shingles(matrix: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Shingle hashes by place; a window of under three words has shorter ones at place 0."""
    places = np.zeros((len(matrix), WINDOW - SHINGLE + 1), np.uint64)
    for place in range(places.shape[1]):
        padded = np.where((np.arange(SHINGLE) + place < length[:, None]), matrix[:, place:place + SHINGLE], 0)
        whole = (length >= place + SHINGLE) | (place == 0)
        places[whole, place] = _joined(padded[whole])
    return places


def _joined(rows: np.ndarray) -> np.ndarray:
    return texts.shingles(np.ascontiguousarray(rows).ravel(), SHINGLE)[::SHINGLE] if len(rows) else np.zeros(0, np.uint64)


def _text_shingles(words: texts.Words, hashes: np.ndarray, sizes: set[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and hashes of the shingles of each size that the windows use."""
    for size in sizes:
        starts = np.flatnonzero(texts.whole_windows(words.first, size, len(hashes)))
        if size == SHINGLE:
            yield starts, texts.shingles(hashes, SHINGLE)[starts]
        else:
            rows = np.zeros((len(starts), SHINGLE), np.uint64)
            for place in range(size):
                rows[:, place] = hashes[starts + place]
            yield starts, _joined(rows)


class _Lookup:
    """Finds values in a sorted array; a bit table settles most misses at once."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = np.zeros(1 << 22, bool)
        self.bits[keys & np.uint64((1 << 22) - 1)] = True

    def __call__(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the found values and of their first equal keys."""
        maybe = np.flatnonzero(self.bits[values & np.uint64((1 << 22) - 1)])
        at = np.searchsorted(self.keys, values[maybe])
        found = self.keys[np.minimum(at, len(self.keys) - 1)] == values[maybe]
        return maybe[found], at[found]


def _shingle_counts(documents: DataFrame, wanted: np.ndarray, sizes: set[int]) -> np.ndarray:
    """How often all documents hold each wanted shingle."""
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, total = _Lookup(shared.value), np.zeros(len(shared.value), np.int64)
        for chunk in texts.chunks(batches):
            words, hashes = _hashed_words(chunk)
            for _, values in _text_shingles(words, hashes, sizes):
                total += np.bincount(find(values)[1], minlength=len(total))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], names=["place", "n"])

    counted = documents.select("text").mapInArrow(counts, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    counted = counted.toPandas()
    total = np.zeros(len(wanted), np.int64)
    total[counted["place"].to_numpy(np.int64)] = counted["n"]
    return total


def _index(documents: DataFrame, windows: pd.DataFrame) -> tuple[WindowIndex, set[int]]:
    matrix, length = _matrix(windows["words"])
    sizes = {int(n) for n in np.unique(np.minimum(length, SHINGLE))}
    by_place = _window_shingles(matrix, length)
    wanted = np.unique(by_place[by_place > 0])
    counts = _shingle_counts(documents, wanted, sizes)
    rarity = np.where(by_place > 0, counts[np.minimum(np.searchsorted(wanted, by_place), len(wanted) - 1)],
                      np.iinfo(np.int64).max)
    place = rarity.argmin(1)
    rarest = by_place[np.arange(len(place)), place]
    order = np.argsort(rarest, kind="stable")
    items = windows["item"].to_numpy(object)
    return WindowIndex(rarest[order], place[order], length[order], matrix[order], items[order]), sizes


def find_windows(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per key of a document with hits: ``starts`` and ``lengths`` of hit windows (in words) and ``items``.

    Empty or null texts have no words. Items without words never occur; hits of an item
    without an id count as hits and name no item.
    """
    windows = benchmark_windows(benchmark)
    passes = max(1, -(-windows.count() // WINDOWS_PER_PASS))
    source = keyed(documents, "text")
    found = []
    for number in range(passes):
        block = windows.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == number).toPandas()
        if len(block):
            found.append(_match(source, *_index(documents, block)))
    schema = "key_id long, key_text long, starts array<int>, lengths array<int>, items array<string>"
    if not found:
        return documents.sparkSession.createDataFrame([], schema)
    merged = reduce(DataFrame.unionAll, found).groupBy(*KEY)
    return merged.agg(*[F.flatten(F.collect_set(c)).alias(c) for c in ("spans", "items")]).select(
        *KEY, F.expr("transform(spans, s -> s.start)").alias("starts"),
        F.expr("transform(spans, s -> s.length)").alias("lengths"), F.array_distinct("items").alias("items"))


def _match(source: DataFrame, index: WindowIndex, sizes: set[int]) -> DataFrame:
    shared = source.sparkSession.sparkContext.broadcast(index)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, find = shared.value, _Lookup(shared.value.shingle)
        for chunk in texts.chunks(batches):
            words, hashes = _hashed_words(chunk)
            padded, row = np.append(hashes, np.zeros(WINDOW, np.uint64)), words.row
            hits = []
            for starts, values in _text_shingles(words, hashes, sizes):
                at, first = find(values)
                copies = np.searchsorted(index.shingle, values[at], "right") - first
                window = np.repeat(first, copies) + np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                word = np.repeat(starts[at], copies)
                start = word - index.place[window]
                length = index.length[window]
                fits = (start >= words.first[row[word]]) & (start + length <= words.first[row[word] + 1])
                start, window, length = start[fits], window[fits], length[fits]
                same = np.ones(len(start), bool)
                for place in range(WINDOW):
                    same &= (place >= length) | (padded[start + place] == index.words[window, place])
                hits.append((start[same], window[same]))
            start, window = (np.concatenate(x) for x in zip(*hits))
            for number in np.unique(row[start]):
                own = row[start] == number
                spans = {(int(s - words.first[number]), int(index.length[w])) for s, w in zip(start[own], window[own])}
                items = {index.item[w] for w in window[own]} - {None}
                key = [chunk.rows.column(c)[int(number)].as_py() for c in (0, 1)]
                yield pa.RecordBatch.from_pylist(
                    [{"key_id": key[0], "key_text": key[1], "items": sorted(items),
                      "spans": [{"start": s, "length": n} for s, n in sorted(spans)]}],
                    schema=pa.schema([("key_id", pa.int64()), ("key_text", pa.int64()),
                                      ("spans", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
                                      ("items", pa.list_(pa.string()))]))

    return source.mapInArrow(
        match, "key_id long, key_text long, spans array<struct<start: int, length: int>>, items array<string>")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, words inside benchmark windows, and the items found."""
    hits = find_windows(documents, benchmark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in texts.chunks(batches):
            words = texts.spans(texts.WORD_CHARACTER[chunk.data], chunk.offsets)
            yield texts.with_columns(chunk.rows, n_words=words.counts.astype(np.int64)).select(
                [*KEY, "doc_id", "n_words"])

    source = keyed(documents, F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = source.mapInArrow(count, "key_id long, key_text long, doc_id long, n_words long")
    positions = F.expr("size(array_distinct(flatten(transform(arrays_zip(starts, lengths), "
                       "s -> sequence(s.starts, s.starts + s.lengths - 1)))))")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hits, KEY, "left").select(
        "doc_id", "n_words", F.when(F.col("starts").isNull(), 0).otherwise(positions).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(items)), 256).alias("items_sha256"),
        F.col("starts").isNotNull().alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with their own columns."""
    hits = find_windows(documents, benchmark).select(*KEY)
    return keyed(documents, F.struct(*documents.columns).alias("document"), "text").join(
        hits, KEY, "left_anti").select("document.*")
