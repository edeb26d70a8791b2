"""Joins documents whose word shingles overlap strongly, and finds the groups they form.

Documents with the same shingles are one set. Shingles are ordered by how often the corpus
holds them, and an index lists, per shingle, the sets that have it among their first few:
two similar sets always meet in such a list. Entries carry the shingle's place in their set, the
set's size and a bitmap of it. Pairs are skipped if sizes or bitmaps show that they differ too much,
or if too few shingles follow the common one: the first that two similar sets share has enough.

Where lists are long, answers are reused instead of comparing all their members. Each round
compares a list's sets with a few leaders. Sets similar to one join its group and take over its
answers; they are not compared with each other any more. Pairs of different groups that are
left in the end are all compared, so no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.llm import texts
from murmuration.llm.hash_flags import possible_partners
from murmuration.llm.keys import KEY, keyed
from murmuration.llm.repeats import shared_values
from murmuration.llm.storage import stored

# Counters for shingle frequencies; shingles that share one count together, which can
# change the order of shingles but no result.
COUNTERS, COUNTER_PARTS = 1 << 20, 64

# Bits of a set's bitmap, held as numbers of 64 bits. A shingle flips one bit, so two bitmaps
# differ in at most as many bits as there are shingles in only one of the two sets.
BITMAP_BITS = 256

# Sets of a list that the others are compared with in one round; the first round has one,
# the same for all lists that hold it.
LEADERS = 6

# After the first round with leaders, all remaining pairs are compared once lists hold at most
# this many per entry, or when a round had no pairs or less than a tenth of them were similar.
PAIRS_PER_ENTRY = 2


def shingle_sets(chunk: texts.Chunk, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, row after row, and their rows.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    found = texts.spans(texts.NOT_BLANK[chunk.data], chunk.offsets)
    hashes = texts.SpanHasher(chunk.data, lower=True)(found.start, found.end)
    at = np.flatnonzero(texts.whole_windows(found.first, words, len(hashes)))
    row, values = found.row[at], texts.shingles(hashes, words)[at]
    for size in range(1, words):
        short = np.flatnonzero(found.counts == size)
        row = np.append(row, short)
        values = np.append(values, texts.shingles(hashes, size)[found.first[short]] if len(short) else values[:0])
    order = np.lexsort((values, row))
    row, values = row[order], values[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (values[1:] != values[:-1])
    return values[new], row[new]


def _signatures(values: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each row's set, and its size."""
    edges = np.searchsorted(row, np.arange(rows + 1))
    sums = np.append(np.uint64(0), np.cumsum(texts.mix(values ^ np.uint64(texts.BASE)), dtype=np.uint64))
    size = np.diff(edges)
    return texts.mix(sums[edges[1:]] - sums[edges[:-1]] + size.astype(np.uint64)).view(np.int64), size


def _bitmaps(values: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """The bitmap of each row's set."""
    bit = (texts.mix(values) % np.uint64(BITMAP_BITS)).astype(np.int64)
    flips = np.bincount(row * BITMAP_BITS + bit, minlength=rows * BITMAP_BITS).astype(np.uint8) & 1
    numbers = pa.array(np.packbits(flips).view(np.int64))
    return pa.ListArray.from_arrays(pa.array(range(0, len(numbers) + 1, BITMAP_BITS // 64), pa.int32()), numbers)


def _set_table(source: DataFrame, words: int) -> DataFrame:
    """The set (``set_id``), ``n_shingles`` and ``bitmap`` of every document."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in texts.chunks(batches):
            found = *shingle_sets(chunk, words), chunk.rows.num_rows
            signature, size = _signatures(*found)
            yield texts.with_columns(chunk.rows, set_id=signature, n_shingles=size.astype(np.int64),
                                     bitmap=_bitmaps(*found)).select([*KEY, "set_id", "n_shingles", "bitmap"])

    return source.mapInArrow(sets, "key_id long, key_text long, set_id long, n_shingles long, bitmap array<long>")


def _frequencies(source: DataFrame, words: int) -> np.ndarray:
    """Occurrences by counter over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for chunk in texts.chunks(batches):
            values = shingle_sets(chunk, words)[0]
            total += np.bincount((values % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        parts = np.arange(0, COUNTERS + 1, COUNTERS // COUNTER_PARTS)
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_PARTS), pa.int32()), pa.ListArray.from_arrays(
            pa.array(parts, pa.int32()), pa.array(total))], names=["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum(table.column("counts").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1), axis=0)
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([total.tolist()], pa.list_(pa.int64()))})

    schema = "part int, counts array<long>"
    rows = source.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    total = np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS), np.int64)
    for row in rows:  # 64 rows of fixed size
        total[row["part"]] = row["counts"]
    return total.ravel()


def _index_lists(source: DataFrame, words: int, percent: int) -> DataFrame:
    """Entries of the index: ``token``, ``set_id``, its ``size`` and the token's ``place``; lists of one set are left out."""
    spark = source.sparkSession
    frequency = spark.sparkContext.broadcast(np.minimum(_frequencies(source, words), 2**31 - 1).astype(np.int32))

    def first_tokens(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values, row = shingle_sets(chunk, words)
        signature, size = _signatures(values, row, chunk.rows.num_rows)
        # Copies within the chunk would only repeat the entries.
        single = np.zeros(len(size), bool)
        single[np.unique(signature, return_index=True)[1]] = True
        values, row = values[single[row]], row[single[row]]
        count = frequency.value[(values % np.uint64(COUNTERS)).astype(np.int64)]
        order = np.lexsort((values, count, row))
        first = np.searchsorted(row, np.arange(len(size)))
        place = np.arange(len(row)) - first[row]
        needed = size - -(-size * percent // 100) + 1
        early = place < needed[row]
        values, row, place = values[order][early], row[early], place[early]
        return values, signature[row], size[row].astype(np.int64) << 32 | place

    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = shared_values(source, first_tokens, buckets)
    return found.select(F.col("key_id").alias("set_id"), F.shiftright("key_text", 32).alias("size"),
                        F.col("key_text").bitwiseAND(F.lit(2**32 - 1)).alias("place"),
                        F.explode(F.array_distinct("anchors")).alias("token"))


def _texts_of(pairs: DataFrame, source: DataFrame) -> DataFrame:
    """The texts that pairs name on either side. Most others are left out, so they aren't sent to join the pairs."""
    one, other = (pairs.select(*[F.col(f"{k}_{side}").alias(k) for k in KEY]) for side in ("a", "b"))
    return possible_partners(source.select(*KEY, "text"), KEY, one.unionByName(other))


def _compare(pairs: DataFrame, source: DataFrame, owners: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose texts are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in texts.chunks(iter([batch]), "text_a"):
                rows = chunk.rows.num_rows
                offsets, data = texts.buffers(chunk.rows.column("text_b"))
                sides = [shingle_sets(c, words) for c in (chunk, texts.Chunk(chunk.rows, offsets, data))]
                keys = [texts.mix(values + row.astype(np.uint64) * np.uint64(texts.BASE)) for values, row in sides]
                sizes = sum(np.bincount(row, minlength=rows) for _, row in sides)
                common = np.bincount(sides[0][1][np.isin(keys[0], keys[1])], minlength=rows)
                yield chunk.rows.select(["a", "b"]).filter(pa.array(100 * common >= percent * (sizes - common)))

    for side in ("a", "b"):
        named = owners.select(F.col("set_id").alias(side), *[F.col(k).alias(f"{k}_{side}") for k in KEY])
        pairs = pairs.join(named, side)
    pairs = stored(pairs, "keyed-pairs")
    compared = _texts_of(pairs, source)
    for side in ("a", "b"):
        held = compared.select(*[F.col(k).alias(f"{k}_{side}") for k in KEY], F.col("text").alias(f"text_{side}"))
        pairs = pairs.join(held, [f"{k}_{side}" for k in KEY])
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its connected component, for all linked nodes.

    Each step takes the smallest root among neighbours, then the root's root, and writes the
    result to the shared folder.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, F.col("node") == F.col("a")).select("node", F.least("root", "near").alias("root"),
                                                                     F.col("root").alias("before"))
        jump = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = stored(lower.join(jump, "root", "left").select(
            "node", F.least("root", "next").alias("root"), "before"), "roots")
        if moved.where("root < before").isEmpty():
            return moved.select("node", "root")
        roots = moved.select("node", "root")


def _with_groups(lists: DataFrame, groups: DataFrame | None) -> DataFrame:
    if groups is None:
        return lists.withColumn("root", F.col("set_id"))
    return lists.join(groups, F.col("set_id") == F.col("node"), "left").select(
        *lists.columns, F.coalesce("root", "set_id").alias("root"))


def _fitting(one: str, other: str, percent: int) -> Column:
    """Whether sizes and bitmaps of two sets (given by column name patterns) allow a link."""
    size, size_other = (F.col(side.format("size")) for side in (one, other))
    bits, bits_other = (F.col(side.format("bitmap")) for side in (one, other))
    differing = sum((F.bit_count(bits[n].bitwiseXOR(bits_other[n])) for n in range(BITMAP_BITS // 64)), F.lit(0))
    return ((100 * F.least(size, size_other) >= percent * F.greatest(size, size_other))
            & ((100 + percent) * differing <= (100 - percent) * (size + size_other)))


def similar_groups(documents: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Per document key: ``n_shingles`` and ``root``, equal for documents that links connect.

    Two documents link when their distinct shingles agree by ``percent`` of the union. ``root``
    is null for documents without words, which link with nothing.
    """
    source = keyed(documents, "text")
    sets = stored(_set_table(source, words), "sets")
    owners = stored(sets.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct(*KEY, "bitmap")).alias("k")).select("set_id", "k.*"), "set-owners")
    lists = stored(_index_lists(source, words, percent).join(owners.select("set_id", "bitmap"), "set_id"), "index-lists")
    n_entries = lists.count()
    links = checked = groups = None
    turn, fruitful = 0, True
    while n_entries:
        grouped = stored(_with_groups(lists, groups), "grouped-lists")
        sizes = grouped.groupBy("token", "root").agg(F.count(F.lit(1)).cast("double").alias("n")).groupBy("token").agg(
            ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"))
        left = sizes.agg(F.sum("pairs")).first()[0] or 0
        last = turn > 0 and (left <= PAIRS_PER_ENTRY * n_entries or not fruitful)
        if last:
            mixed = grouped.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
            other = grouped.select("token", *[F.col(c).alias(f"{c}_b") for c in ("set_id", "size", "place", "bitmap", "root")])
            following = F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b"))
            pairs = grouped.join(mixed.select("token"), "token").join(other, "token").where(
                (F.col("set_id") < F.col("set_id_b")) & (F.col("root") != F.col("root_b"))
                & ((100 + percent) * following >= percent * (F.col("size") + F.col("size_b")))
                & _fitting("{}", "{}_b", percent)).select("set_id", F.col("set_id_b").alias("other"))
        else:
            part = F.pmod(F.xxhash64("set_id"), F.lit(LEADERS if turn else 1))
            leaders = grouped.groupBy("token", part.alias("part")).agg(F.min(F.struct(
                F.xxhash64("set_id", *["token"] * (turn > 0), F.lit(turn)), "set_id", "size", "bitmap", "root")).alias("leader"))
            pairs = grouped.join(leaders, "token").where(
                (F.col("root") != F.col("leader.root")) & _fitting("{}", "leader.{}", percent)).select(
                "set_id", F.col("leader.set_id").alias("other"))
        pairs = pairs.select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct()
        if checked is not None:
            pairs = pairs.join(checked, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        found = stored(_compare(pairs, source, owners, words, percent), "found-links")
        checked = pairs if checked is None else checked.unionByName(pairs)
        links = found if links is None else links.unionByName(found)
        n_pairs, n_found = pairs.count(), found.count()
        if n_found:
            groups = stored(connected(links), "groups")
        fruitful = n_pairs > 0 and 10 * n_found >= n_pairs
        if last:
            break
        turn += 1
    labelled = _with_groups(sets, groups) if groups is not None else sets.withColumn("root", F.col("set_id"))
    return labelled.withColumn("root", F.when(F.col("n_shingles") > 0, F.col("root")))


def near_duplicate_report(documents: DataFrame) -> DataFrame:
    """Per document: its number of shingles and the smallest id among documents it is linked with."""
    members = stored(similar_groups(documents), "members")
    own = F.when(F.col("key_id") != -(1 << 63), F.col("key_id"))
    smallest = members.where("root is not null").groupBy("root").agg(F.min(own).alias("component_id"))
    return members.join(smallest, "root", "left").select(
        own.alias("doc_id"), "n_shingles", F.when(F.col("root").isNull(), own).otherwise(F.col("component_id"))
        .alias("component_id"))


def keep_one_per_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Documents without words all stay. Of fully equal rows one stays.
    """
    members = similar_groups(documents, words, percent)
    best = members.where("root is not null").groupBy("root").agg(F.min(F.struct(*KEY)).alias("k")).select("k.*")
    alone = members.where("root is null").select(*KEY)
    chosen = best.unionByName(alone).distinct()
    rows = keyed(documents, F.struct(*documents.columns).alias("document"))
    return rows.join(chosen, KEY, "left_semi").dropDuplicates(KEY).select("document.*")
