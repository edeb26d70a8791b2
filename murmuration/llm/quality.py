"""Quality rules: text statistics and a language model's perplexity bands.

Spark counts every sequence of five characters in the texts. A modified Kneser-Ney model of these
counts has one entry per sequence, so it grows with the corpus. Tasks get it as sorted arrays of
hashes and look up each character of the whole text after the four before it. Each language has an
upper and a lower bound on the mean surprise per word: garbled text, shuffled words and words strewn
with marks lie above, filler of a few common words below.

Every sequence is scored as if its own place had not been counted. Otherwise a text without
sense would know itself by heart. For the same reason the model is fitted on different passages:
those of copied texts count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.llm import texts
from murmuration.llm.hash_flags import Flags
from murmuration.llm.storage import stored

MIN_WORDS, MAX_REPEATED_PERCENT, REPEAT_WINDOW = 20, 30, 8
SYMBOL_BYTES = b"#*$%&|<>"

# A band reaches this many interquartile ranges beyond a language's quartiles.
BAND_WIDTH = 3.0
# Texts with fewer characters get a wider band.
SHORT_TEXT = 1000

# Characters as numbers of ten bits: ASCII in lower case, others in hashed classes.
SYMBOL_BITS = 10
# Characters in the longest sequences of the model.
ORDER = 5
CHARACTERS = np.where(texts.NOT_BLANK, texts.LOWER, ord(" "))
# Stands before a text's first character. A tab counts as a space, so no text has this number.
BEGIN = ord("\t")

# Texts are cut where five characters have a hash divisible by this power of two, so copies are cut alike.
PASSAGE_LENGTH = 128
# Different sequences that a task counts before it sends them.
COUNTED_AT_ONCE = 1 << 20
# Sequences (12 bytes each) that a task holds at once; a larger model is applied in slices.
GRAMS_PER_SLICE = 1 << 24
# Bytes of text handled at once; each takes over a hundred bytes of memory meanwhile.
TEXT_AT_ONCE = 1 << 19
# Surprise is added up in whole numbers of this many per bit.
STEPS = 1024

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def symbols(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all characters, white space being one of them, and each row's first."""
    data = CHARACTERS[chunk.data]
    if not len(data) or data.max() < 128:
        return data, chunk.offsets
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    found = data[begins]
    wide = np.flatnonzero(found >= 128)
    size = np.diff(np.append(begins, len(data)))[wide]
    code, padded = found[wide], np.append(data, [0, 0, 0])
    for step in (1, 2, 3):
        code = code * 256 + np.where(step < size, padded[begins[wide] + step], 0)
    classes = np.uint64((1 << SYMBOL_BITS) - 128)
    found[wide] = 128 + (texts.mix(code.astype(np.uint64)) % classes).astype(np.int64)
    return found, np.searchsorted(begins, chunk.offsets)


def _at_place(first: np.ndarray, place: int) -> np.ndarray:
    """The characters at one place of their texts."""
    return first[:-1][np.diff(first) > place] + place


def sequences(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Every character with the four before it as one number, and the edges of each row's characters."""
    codes, first = symbols(chunk)
    grams = codes.astype(np.int64)
    for back in range(1, ORDER):
        grams[back:] |= codes[:-back] << back * SYMBOL_BITS
    for place in range(ORDER - 1):
        at = _at_place(first, place)
        before = sum(BEGIN << back * SYMBOL_BITS for back in range(place + 1, ORDER))
        grams[at] = grams[at] & ((1 << (place + 1) * SYMBOL_BITS) - 1) | before
    return grams, first


def _word_starts(grams: np.ndarray) -> np.ndarray:
    """Flags of runs whose last character is the first letter of a word."""
    last, before = (grams >> shift & ((1 << SYMBOL_BITS) - 1) for shift in (0, SYMBOL_BITS))
    letter, after_letter = ((c >= 128) | ((c >= ord("a")) & (c <= ord("z"))) for c in (last, before))
    return letter & ~after_letter


class Passages(NamedTuple):
    """Passages of a chunk: number i has the sequences from start[i] to start[i + 1]."""

    grams: np.ndarray
    start: np.ndarray
    opens: np.ndarray  # flags of those that open a text
    hashes: np.ndarray  # equal for copies, but also for some others


def _cut(chunk: texts.Chunk) -> Passages:
    grams, first = sequences(chunk)
    mixed = texts.mix(grams.view(np.uint64))
    cuts = mixed & np.uint64(PASSAGE_LENGTH - 1) == 0
    for place in range(1, ORDER - 1):
        cuts[_at_place(first, place)] = False
    begins = _at_place(first, 0)
    cuts[begins] = True
    start = np.flatnonzero(cuts)
    opens = np.zeros(len(start), bool)
    opens[np.searchsorted(start, begins)] = True
    return Passages(grams, start, opens, texts.mix(np.add.reduceat(mixed, start)) if len(start) else mixed)


def _copied(documents: DataFrame) -> Flags:
    """Flags for the hashes of all passages that stand in several places."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in texts.chunks(batches, limit=TEXT_AT_ONCE):
            yield pa.RecordBatch.from_arrays([pa.array(_cut(chunk).hashes.view(np.int64))], names=["hash"])

    places = documents.select("text").mapInArrow(hashes, "hash long").groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
    return Flags(stored(places.where("n > 1").select("hash"), "copied-passages"))


def _added_up(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different sequence once, with the sum of its counts."""
    order = np.argsort(grams)
    grams = grams[order]
    begins = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
    return grams[begins], np.add.reduceat(n[order], begins) if len(begins) else n


def _counted(found: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """``gram`` and ``n`` for the sequences of a task, added up as far as memory allows."""

    def row_batch(grams: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], names=["gram", "n"])

    held, size = [], 0
    for grams in found:
        held.append(np.unique(grams, return_counts=True))
        size += len(held[-1][0])
        if size > COUNTED_AT_ONCE:
            held = [_added_up(*map(np.concatenate, zip(*held)))]
            size = len(held[0][0])
            if size > COUNTED_AT_ONCE // 2:
                yield row_batch(*held[0])
                held, size = [], 0
    if held:
        yield row_batch(*_added_up(*map(np.concatenate, zip(*held))))


def _occurrences(documents: DataFrame) -> DataFrame:
    """``gram`` and ``n``: how often each sequence of five characters occurs in all texts.

    A passage that stands in several places counts once. Only such passages are sent between
    tasks; the others are counted where they are read.
    """
    copied = documents.sparkSession.sparkContext.broadcast(_copied(documents))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[texts.Chunk, Passages, np.ndarray]]:
        for chunk in texts.chunks(batches, limit=TEXT_AT_ONCE):
            found = _cut(chunk)
            yield chunk, found, copied.value(found.hashes)

    def count_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted(found.grams[np.repeat(~several, np.diff(np.append(found.start, len(found.grams))))]
                        for _, found, several in cut(batches))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, found, several in cut(batches):
            # They start with the four characters before them, unless they open a text.
            at = np.append(np.flatnonzero((chunk.data & 0xC0) != 0x80), len(chunk.data))
            begin = at[np.where(found.opens, found.start, found.start - (ORDER - 1))][several]
            end = at[np.append(found.start[1:], len(found.grams))[:len(found.start)]][several]
            edges = np.append(0, np.cumsum(end - begin))
            data = chunk.data[np.arange(edges[-1]) + np.repeat(begin - edges[:-1], end - begin)]
            passage = pa.Array.from_buffers(
                pa.binary(), len(begin), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([passage, pa.array(found.opens[several])], names=["passage", "opens"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def own(chunk: texts.Chunk) -> np.ndarray:
            grams, first = sequences(chunk)
            kept = np.ones(len(grams), bool)
            later = first[:-1][~chunk.rows.column("opens").to_numpy(zero_copy_only=False)]
            kept[(later[:, None] + np.arange(ORDER - 1)).ravel()] = False
            return grams[kept]

        return _counted(map(own, texts.chunks(batches, "passage", TEXT_AT_ONCE)))

    read = documents.select("text")
    once = read.mapInArrow(passages, "passage binary, opens boolean").distinct()
    parts = read.mapInArrow(count_others, "gram long, n long").union(once.mapInArrow(count, "gram long, n long"))
    return parts.groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(n: dict[int, int]) -> list[float]:
    """What to take off counts of 0, 1, 2 and at least 3, from the counts of counts."""
    if not all(n.get(k) for k in range(1, 5)):
        return [0, 0.5, 0.75, 0.9]
    share = n[1] / (n[1] + 2 * n[2])
    found = [k - (k + 1) * share * n[k + 1] / n[k] for k in (1, 2, 3)]
    return [0, *(min(max(x, 0.05), k - 0.05) for k, x in enumerate(found, 1))]


def _last(column: str, length: int) -> Column:
    """The last characters of a sequence."""
    return F.col(column).bitwiseAND(F.lit((1 << length * SYMBOL_BITS) - 1))


def _padded(length: int) -> Column:
    """Whether the last characters of ``gram``, as many as given, begin before a text's first."""
    first = F.shiftright("gram", (length - 1) * SYMBOL_BITS).bitwiseAND(F.lit((1 << SYMBOL_BITS) - 1))
    return first == BEGIN


def _estimates(counts: DataFrame, length: int, lower: DataFrame | None) -> DataFrame:
    """``chance`` of each sequence's last character after the others, and ``unseen``, without one count of it.

    ``counts`` has ``gram`` and ``n``, ``lower`` the estimates of sequences shorter by one. The
    mass that discounts take off goes to the lower estimate. A sequence counted once is gone
    without that count, and the shorter one then has a count less too. At a text's start it always has.
    """
    sizes = counts.groupBy(F.least("n", F.lit(5)).alias("k")).agg(F.count(F.lit(1)).alias("rows")).collect()
    discounts = F.array(*map(F.lit, map(float, _discounts({row["k"]: row["rows"] for row in sizes}))))

    def off(count: Column) -> Column:
        return discounts[F.least(count, F.lit(3)).cast("int")]

    n, context = F.col("n"), F.shiftright("gram", SYMBOL_BITS)
    contexts = counts.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum(off(n)).alias("taken"))
    if lower is None:
        even = F.lit(1 / (1 << SYMBOL_BITS))
        rows = counts.select("*", even.alias("lower"), even.alias("below"))
    else:
        shorter = lower.select(F.col("gram").alias("shorter"), F.col("chance").alias("lower"),
                               F.col("unseen").alias("lower unseen"))
        below = F.when((F.col("n") > 1) & ~_padded(length - 1), F.col("lower")).otherwise(F.col("lower unseen"))
        rows = counts.join(shorter, _last("gram", length - 1) == F.col("shorter")).withColumn("below", below)
    chance = (n - off(n) + F.col("taken") * F.col("lower")) / F.col("total")
    rest, left = F.col("total") - 1, F.col("taken") - off(n) + off(n - 1)
    below = F.col("below")
    unseen = F.when(rest > 0, (n - 1 - off(n - 1) + left * below) / rest).otherwise(below)
    return rows.join(contexts, context == F.col("context")).select("gram", chance.alias("chance"), unseen.alias("unseen"))


def fit_model(documents: DataFrame) -> DataFrame:
    """``gram`` (five characters as a number) and ``surprise``, the last one's in steps, for all that occur.

    The longest sequences have their numbers of occurrences, shorter ones the numbers of
    different characters that stand before them. Nothing stands before a text's start, so
    sequences from there have their occurrences at every length.
    """
    counts = {ORDER: stored(_occurrences(documents), "sequences")}
    for length in range(ORDER - 1, 0, -1):
        shorter = counts[length + 1].groupBy(_last("gram", length).alias("gram"))
        number = F.when(_padded(length), F.col("n")).otherwise(1)
        counts[length] = stored(shorter.agg(F.sum(number).alias("n")), "sequences")
    found = None
    for length in range(1, ORDER + 1):
        found = _estimates(counts[length], length, found)
    return stored(found.select("gram", F.round(-F.log2("unseen") * STEPS).cast("int").alias("surprise")), "surprises")


class Surprises:
    """A part of the model: sorted hashes of sequences, and an index by their first bits."""

    def __init__(self, grams: np.ndarray, surprise: np.ndarray):
        hashes = texts.mix(grams.view(np.uint64))
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.surprise = np.append(surprise[order], np.int32(0))
        bits = max(8, len(grams).bit_length())
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.hashes[:-1], np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        """The surprise of each sequence, 0 for those in other parts."""
        hashes = texts.mix(grams.view(np.uint64))
        at = self.first[(hashes >> self.shift).view(np.int64)]
        before = np.flatnonzero(self.hashes[at] < hashes)
        while len(before):
            at[before] += 1
            before = before[self.hashes[at[before]] < hashes[before]]
        return np.where(self.hashes[at] == hashes, self.surprise[at], 0)


def _parts(model: DataFrame, grams_per_slice: int) -> Iterator[Surprises]:
    slices = -(-model.count() // grams_per_slice)
    for number in range(slices):
        rows = model.where(F.pmod(F.xxhash64("gram"), F.lit(slices)) == number).toArrow()
        yield Surprises(*(rows.column(name).to_numpy() for name in ("gram", "surprise")))


def text_statistics(chunk: texts.Chunk) -> dict[str, np.ndarray]:
    """The rule statistics of each text."""
    data, offsets = chunk.data, chunk.offsets
    inside = texts.NOT_BLANK[data]
    words = texts.spans(inside, offsets)
    hasher = texts.SpanHasher(data)
    rows = len(offsets) - 1

    windows = texts.shingles(hasher(words.start, words.end), REPEAT_WINDOW)
    whole = np.flatnonzero(texts.whole_windows(words.first, REPEAT_WINDOW, len(words.start)))
    repeated = whole[_duplicates(windows[whole], words.row[whole])[0]]
    in_repeats = texts.covered(repeated, REPEAT_WINDOW, len(words.start))

    lines = texts.spans(data != ord("\n"), offsets)
    worded = np.diff(np.searchsorted(words.start, np.stack([lines.start, lines.end]), "left"), axis=0)[0] > 0
    row = lines.row[worded]
    later = _duplicates(hasher(lines.start[worded], lines.end[worded]), row)[1]
    return {
        "n_words": words.counts,
        "word_chars": texts.by_row(inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": texts.by_row(texts.byte_set(SYMBOL_BYTES)[data], offsets),
        "n_dup_lines": np.bincount(row[later], minlength=rows),
        "n_repeat_words": texts.by_row(in_repeats, words.first),
    }


def _duplicates(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of values found twice or more in their row, and of all but the first of each."""
    key = texts.mix(hashes + row.astype(np.uint64) * np.uint64(texts.BASE))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    every, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    every[order[1:][same]] = True
    every[order[:-1][same]] = True
    return every, later


def _in_turn(first: Callable, second: Callable) -> Callable:
    """Both steps in one pass over the batches."""
    return lambda batches: second(first(batches))


def measure(documents: DataFrame, grams_per_slice: int = GRAMS_PER_SLICE) -> DataFrame:
    """``documents`` with the rule statistics and ``surprise``, the mean bits per word.

    Fits the model on all texts first. Perplexity is ``2 ** surprise``. Marks and white space
    count towards the words beside them; a text without words is taken as one. An empty text
    has no surprise (null). Columns of the same names are replaced.
    """
    added = [*STATISTICS, "surprise"]
    kept = [c for c in documents.columns if c.lower() not in (*added, "steps")]
    context = documents.sparkSession.sparkContext
    measured = documents.select(*kept)
    schema = documents.select(*kept).schema
    for name in STATISTICS:
        schema.add(name, "long")

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in texts.chunks(batches, limit=TEXT_AT_ONCE):
            found = {k: v.astype(np.int64) for k, v in text_statistics(chunk).items()}
            empty = np.diff(chunk.offsets) == 0
            yield texts.with_columns(chunk.rows, **found, steps=pa.array(np.zeros(len(empty)), mask=empty))

    def surprises(part) -> Callable:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in texts.chunks(batches, limit=TEXT_AT_ONCE):
                grams, edges = sequences(chunk)
                total = texts.by_row(part.value(grams), edges)
                words = np.maximum(texts.by_row(_word_starts(grams), edges), 1)
                steps = pc.add(chunk.rows.column("steps"), pa.array(total / words))
                yield texts.with_columns(chunk.rows, steps=steps)

        return add

    schema.add("steps", "double")
    step = statistics
    for number, part in enumerate(_parts(fit_model(documents), grams_per_slice)):
        score = surprises(context.broadcast(part))
        if number:  # a written table keeps tasks from holding several parts at once
            measured, step = stored(measured.mapInArrow(step, schema), "partly-measured"), score
        else:
            step = _in_turn(statistics, score)
    measured = measured.mapInArrow(step, schema)
    return measured.select(*kept, *STATISTICS, (F.col("steps") / STEPS).alias("surprise"))


def judge(measured: DataFrame, band_width: float = BAND_WIDTH) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to measured documents.

    A text fails outright with under 20 words, or when over 30 % of its words lie in
    repeated eight-word windows. Others are kept inside their language's band, which is
    fitted on the documents that pass; those without a language use the band of all.
    """
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    measured = measured.withColumn("base_failed", failed)
    quartiles = F.percentile_approx("surprise", [0.25, 0.75], 10000).alias("band quartiles")
    # The row over all languages has the null language.
    bands = measured.where(~F.col("base_failed")).rollup("lang").agg(
        quartiles, F.grouping("lang").alias("every")).where("every = 1 or lang is not null").drop("every")
    bands = bands.withColumnRenamed("lang", "band lang")
    judged = measured.join(F.broadcast(bands), F.col("lang").eqNullSafe(F.col("band lang")), "left")
    # Means over few words scatter more.
    reach = band_width * F.sqrt(F.greatest(F.lit(1.0), SHORT_TEXT / F.greatest("word_chars", F.lit(1))))
    low, high = F.col("band quartiles")[0], F.col("band quartiles")[1]
    inside = F.col("surprise").between(low - reach * (high - low), high + reach * (high - low))
    return judged.withColumn("kept", ~F.col("base_failed") & inside).drop(*bands.columns)


def quality_report(documents: DataFrame) -> DataFrame:
    """Per document: its rule statistics, surprise, outright failure and final verdict."""
    judged = judge(stored(measure(documents.select("doc_id", "lang", "text")).drop("text"), "measured"))
    return judged.select("doc_id", *STATISTICS, "base_failed", F.coalesce("kept", F.lit(False)).alias("kept"),
                         "surprise")


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    judged = judge(stored(measure(documents), "measured"))
    return judged.where("kept").select(*documents.columns)
