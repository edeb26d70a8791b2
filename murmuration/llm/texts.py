"""Vectorised views of text columns: words, lines, n-grams and their 64-bit hashes.

Arrow batches arrive in Python tasks with the UTF-8 bytes of all texts in one
buffer. Word rules here only treat ASCII bytes as separators, so working on
bytes is exact for any text, and no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once in a task; one longer document is a chunk of its own. Matchers of single
# bytes hold over a hundred bytes of memory for each of these meanwhile.
CHUNK_BYTES = 1 << 19

BLANKS = b" \t\n\x0b\x0c\r"


class Chunk(NamedTuple):
    """Some rows of a batch with the bytes of their texts (null: none)."""

    rows: pa.RecordBatch
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]
    data: np.ndarray


class Words(NamedTuple):
    """Byte spans of all words of a chunk; row i owns words first[i]:first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def buffers(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string or binary column; nulls count as empty."""
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    text = pc.fill_null(text.cast(pa.large_binary()), b"")
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut batches into runs of rows with about ``limit`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets, data = buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield Chunk(batch.slice(at, stop - at), offsets[at:stop + 1] - offsets[at],
                        data[offsets[at]:offsets[stop]])
            at = stop


def byte_set(members: bytes) -> np.ndarray:
    """A table of 256 flags, true for the given bytes."""
    flags = np.zeros(256, bool)
    flags[np.frombuffer(members, np.uint8)] = True
    return flags


# Words between white space, and words of letters, digits and non-ASCII characters.
NOT_BLANK = ~byte_set(BLANKS)
WORD_CHARACTER = byte_set(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)))


def spans(inside: np.ndarray, offsets: np.ndarray) -> Words:
    """Maximal runs of flagged bytes that stay within one text."""
    size = len(inside)
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < size)]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one map)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LOWER = np.arange(256)
LOWER[65:91] += 32


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    forward = np.full(size, BASE, np.uint64)
    backward = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    forward[0] = backward[0] = 1
    return np.multiply.accumulate(forward), np.multiply.accumulate(backward)


# Sums that wrap around at 64 bits agree for some pairs of long, patterned spans, whatever the
# base. Spans longer than this also get sums modulo a prime, for two bases.
PLAIN_SPAN = 64
PRIME = (1 << 31) - 1
PRIME_BASES = (0x2545F491, 0x5851F42D)


def _reduced(values: np.ndarray) -> np.ndarray:
    """Values below 2**63 modulo the prime."""
    values = (values & np.uint64(PRIME)) + (values >> np.uint64(31))
    values = (values & np.uint64(PRIME)) + (values >> np.uint64(31))
    return np.where(values >= PRIME, values - np.uint64(PRIME), values)


@lru_cache(maxsize=4)
def _prime_powers(base: int, size: int) -> np.ndarray:
    found = np.ones(1, np.uint64)
    while len(found) < size:
        found = np.append(found, _reduced(found * np.uint64(pow(base, len(found), PRIME))))
    return found


class SpanHasher:
    """64-bit hashes of any spans of a byte array, from running sums."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        self.size = max(CHUNK_BYTES, 1 << int(len(data)).bit_length())
        forward, self.back = _powers(self.size)
        self.data, self.codes = data, BYTE_CODES[LOWER] if lower else BYTE_CODES
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * forward[:len(data)], out=self.sums[1:])
        self.prime_sums: list[np.ndarray] = []

    def plain(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Cheaper hashes: equal for equal spans, but also for some long, patterned ones that differ."""
        return mix((self.sums[end] - self.sums[start]) * self.back[start])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = self.plain(start, end)
        long = np.flatnonzero(end - start > PLAIN_SPAN)
        if len(long):
            found[long] = mix(found[long] ^ self._modulo_prime(start[long], end[long]))
        return found

    def _modulo_prime(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Two sums modulo the prime as one number; made when the first long span is met."""
        if not self.prime_sums:
            codes = self.codes >> np.uint64(33)
            for base in PRIME_BASES:
                terms = codes[self.data] * _prime_powers(base, self.size)[:len(self.data)]
                terms = (terms & np.uint64(PRIME)) + (terms >> np.uint64(31))
                self.prime_sums.append(np.append(np.uint64(0), np.cumsum(terms, dtype=np.uint64)))
        found = np.zeros(len(start), np.uint64)
        for base, sums in zip(PRIME_BASES, self.prime_sums):
            back = _prime_powers(pow(base, -1, PRIME), self.size)[start]
            found = found << np.uint64(32) | _reduced(_reduced(sums[end] - sums[start]) * back)
        return found

    def every(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length, by start."""
        count = max(0, len(self.sums) - length)
        if length > PLAIN_SPAN:
            start = np.arange(count)
            return self(start, start + length)
        return mix((self.sums[length:] - self.sums[:count]) * self.back[:count])


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` consecutive values, by start."""
    count = max(0, len(hashes) - size + 1)
    total = hashes[:count].copy()
    for step in range(1, size):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += hashes[step:step + count]
    return mix(total)


def whole_windows(first: np.ndarray, size: int, total: int) -> np.ndarray:
    """Flags, by start, of windows of ``size`` units that lie within one row."""
    left = np.repeat(first[1:], np.diff(first))[:max(0, total - size + 1)]
    return np.arange(len(left)) + size <= left


def covered(starts: np.ndarray, length: int | np.ndarray, total: int) -> np.ndarray:
    """Flags of the units that any span covers."""
    edge = np.bincount(starts, minlength=total + 1)[:total + 1]
    edge = edge - np.bincount(np.minimum(starts + length, total), minlength=total + 1)
    return np.cumsum(edge[:total]) > 0


def without_words(chunk: Chunk, words: Words, removed: np.ndarray) -> list[str]:
    """The texts without the flagged words, the others joined by single spaces."""
    # Blank out removed words and split again: what is left needs no Python per word.
    edge = np.zeros(len(chunk.data) + 1, np.int8)
    edge[words.start[removed]] += 1
    edge[words.end[removed]] -= 1
    left = np.where(np.cumsum(edge[:-1]) > 0, ord(" "), chunk.data).astype(np.uint8).tobytes()
    return [b" ".join(left[a:b].split()).decode() for a, b in zip(chunk.offsets, chunk.offsets[1:])]


def by_row(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of a flag or number per row, given each row's edges."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[edges[1:]] - sums[edges[:-1]]


def with_columns(rows: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """The batch with columns added or replaced."""
    arrays = dict(zip(rows.schema.names, rows.columns))
    arrays.update({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})
    return pa.RecordBatch.from_arrays(list(arrays.values()), names=list(arrays))
