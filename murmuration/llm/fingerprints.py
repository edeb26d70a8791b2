"""Document fingerprints that tell how alike two texts are (MinHash).

A text's set has its distinct runs of five words. Each of many universal hash functions orders all
such runs at random; the fingerprint keeps the first run of the set in every order. Two sets
agree at a place as often as their runs agree, so the share of equal places estimates their
similarity. Texts that agree in a band of places are candidates for near copies, which the real
sets then confirm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmuration.llm import texts
from murmuration.llm.storage import stored

SHINGLE_WORDS = 5
PLACES = 64
# Four places in a band: of texts that are 80 % alike, two in ten thousand share none of 16 bands.
BAND_PLACES = 4


def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and summands of the hash functions x -> a * x + b modulo 2**64."""
    numbers = texts.mix(np.arange(1, 2 * PLACES + 1, dtype=np.uint64) * np.uint64(texts.BASE))
    return numbers[:PLACES] | np.uint64(1), numbers[PLACES:]


def shingle_sets(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word runs, and the edges of each row's.

    Words are separated by ASCII white space, A-Z count as a-z. A shorter text is one run; one
    without words has none.
    """
    words = texts.spans(texts.NOT_BLANK[chunk.data], chunk.offsets)
    hashes = texts.SpanHasher(chunk.data, lower=True)(words.start, words.end)
    found = np.zeros(len(hashes), np.uint64)
    long = texts.shingles(hashes, SHINGLE_WORDS)
    found[:len(long)] = long
    wanted = np.zeros(len(hashes), bool)
    wanted[:len(long)] = texts.whole_windows(words.first, SHINGLE_WORDS, len(hashes))
    for size in range(1, SHINGLE_WORDS):
        start = words.first[:-1][words.counts == size]
        found[start] = texts.shingles(hashes[start[:, None] + np.arange(size)].ravel(), size)[::size]
        wanted[start] = True
    return found[wanted], np.append(0, np.cumsum(wanted))[words.first]


def minima(shingles: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A row of ``PLACES`` 16-bit numbers for each set."""
    filled = np.flatnonzero(np.diff(edges))
    lowest = np.full((PLACES, len(edges) - 1), np.uint64(2**64 - 1))
    if len(filled):
        ordered = np.empty_like(shingles)
        for place, (factor, summand) in enumerate(zip(*_multipliers())):
            np.multiply(shingles, factor, out=ordered)
            np.add(ordered, summand, out=ordered)
            lowest[place, filled] = np.minimum.reduceat(ordered, edges[filled])
    return (texts.mix(lowest) >> np.uint64(48)).astype(np.int32).T


def with_fingerprints(table: DataFrame, *columns: str) -> DataFrame:
    """``table`` with the texts in ``columns`` replaced by their fingerprints (arrays of numbers).

    Equal texts have equal fingerprints. Null texts count as empty; texts without words are alike.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for column in columns:
                parts = [minima(*shingle_sets(chunk)) for chunk in texts.chunks([batch], column)]
                values = np.concatenate(parts) if parts else np.zeros((0, PLACES), np.int32)
                edges = np.arange(len(values) + 1, dtype=np.int32) * PLACES
                found[column] = pa.ListArray.from_arrays(pa.array(edges), pa.array(values.ravel()))
            yield texts.with_columns(batch, **found)

    schema = T.StructType([T.StructField(f.name, T.ArrayType(T.IntegerType())) if f.name in columns else f
                           for f in table.schema.fields])
    return table.mapInArrow(add, schema)


def likeness(one: str, other: str) -> Column:
    """The estimated similarity of two fingerprints, 0 to 1."""
    equal = F.zip_with(one, other, lambda a, b: (a == b).cast("int"))
    return F.aggregate(equal, F.lit(0), lambda total, same: total + same) / PLACES


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal digits, four for each place."""
    return F.array_join(F.transform(fingerprint, lambda value: F.lpad(F.lower(F.hex(value)), 4, "0")), "")


def near_copies(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of different texts with equal five-word runs of at least ``percent`` of all their runs.

    Returns ``text_id`` and ``near_id`` (the smallest doc_id of each text; null ids sort first) and
    ``similarity``. Copies count as one text. In each band's bucket a text is compared with the
    bucket's first text and with the one before it, so a bucket of any size gives few pairs and
    its texts stay connected. Texts without words have no near copies.
    """
    different = stored(documents.where(F.col("text").isNotNull()).groupBy(F.sha2("text", 256).alias("digest")).agg(
        F.min("doc_id").alias("text_id"), F.first("text").alias("text")), "different-texts")
    prints = with_fingerprints(different.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")), "text")
    bands = [F.xxhash64(F.lit(at), F.slice("text", at + 1, BAND_PLACES)) for at in range(0, PLACES, BAND_PLACES)]
    buckets = prints.select("digest", F.explode(F.array(*bands)).alias("bucket"))
    ordered = Window.partitionBy("bucket").orderBy("digest")
    partners = F.array(F.first("digest").over(ordered), F.lag("digest").over(ordered))
    pairs = buckets.select("digest", partners.alias("partners")).select(
        "digest", F.explode("partners").alias("other")).where("other < digest").distinct()

    def side(name: str) -> DataFrame:
        return different.select(*[F.col(c).alias(f"{name}_{c}") for c in different.columns])

    joined = pairs.join(side("one"), F.col("digest") == F.col("one_digest")).join(
        side("other"), F.col("other") == F.col("other_digest"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[np.unique(found[a:b]) for chunk in texts.chunks([batch], column)
                     for found, edges in [shingle_sets(chunk)] for a, b in zip(edges, edges[1:])]
                    for column in ("one_text", "other_text")]
            common = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets)], float)
            every = np.array([len(a) + len(b) for a, b in zip(*sets)]) - common
            yield pa.RecordBatch.from_arrays(
                [batch.column("one_text_id"), batch.column("other_text_id"), pa.array(common / every)],
                names=["text_id", "near_id", "similarity"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = joined.select("one_text_id", "one_text", "other_text_id", "other_text").mapInArrow(
        compare, f"text_id {kind}, near_id {kind}, similarity double")
    return found.where(100 * F.col("similarity") >= percent)
