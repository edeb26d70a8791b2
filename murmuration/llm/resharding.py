"""Moves a sharded corpus to new shard capacities while moving the fewest bytes.

The sizes of the old shards and the capacities of the new ones form a small transport
network; a minimum-cost flow says how many bytes go from each shard to each other. Each
old shard is then cut at these byte positions. Documents above a thousandth of a shard
are placed first and the small ones then fill what is left, so that shards end up equal
to within a few small documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmuration.llm.storage import new_folder

LARGE_SHARE = 0.001


def cheapest_flow(supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Amounts from each source to each sink that ship all supply at the least total cost.

    Ships one source after the other along cheapest paths, which may take back and
    redirect earlier shipments.
    """
    supply, capacity = np.array(supply, np.int64), np.array(capacity, np.int64)
    if capacity.sum() < supply.sum():
        raise ValueError("the new shards hold less than the old ones")
    flow = np.zeros(cost.shape, np.int64)
    while supply.any():
        source = np.full(len(supply), np.inf)
        source[supply.argmax()] = 0
        via = np.full(len(supply), -1)
        sink, feeder = np.full(len(capacity), np.inf), np.full(len(capacity), -1)
        while True:
            reach = source[:, None] + cost
            nearer = reach.min(0) < sink - 1e-9
            sink[nearer], feeder[nearer] = reach.min(0)[nearer], reach.argmin(0)[nearer]
            back = np.where(flow > 0, sink - cost, np.inf)
            better = back.min(1) < source - 1e-9
            if not better.any():
                break
            source[better], via[better] = back.min(1)[better], back.argmin(1)[better]
        end = int(np.where(capacity > 0, sink, np.inf).argmin())
        path, at = [], end
        while True:
            start = int(feeder[at])
            path.append((start, at, 1))
            if via[start] < 0:
                break
            at = int(via[start])
            path.append((start, at, -1))
        amount = min([supply[start], capacity[end], *(flow[i, j] for i, j, sign in path if sign < 0)])
        for i, j, sign in path:
            flow[i, j] += sign * amount
        supply[start] -= amount
        capacity[end] -= amount
    return flow


def _cuts(flow: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(old shard, first byte, end byte, new shard); what stays comes first."""
    rows = []
    for old, amounts in enumerate(flow.tolist()):
        order = sorted((j for j, n in enumerate(amounts) if n), key=lambda j: (j != old, j))
        at = 0
        for new in order:
            last = new == order[-1]
            rows.append((old, at, (1 << 62) if last else at + amounts[new], new))
            at += amounts[new]
    return rows


def _placed(rows: DataFrame, cuts: list, blocks: int) -> DataFrame:
    """Add ``shard``: where the middle byte of each row falls in its old shard's cuts.

    Byte positions are running sums within hashed blocks, after a sum over the blocks
    before, so no task sorts a whole shard.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "checksum"), F.lit(blocks)))
    before = Window.partitionBy("old_shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("old_shard", "block").agg(F.sum("size").alias("bytes"))
    sums = sums.select("old_shard", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("old_shard", "block").orderBy("doc_id", "checksum", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum("size").over(within)).join(F.broadcast(sums), ["old_shard", "block"])
    table = F.broadcast(spark.createDataFrame(cuts, "cut_shard int, first long, stop long, shard int"))
    middle = F.col("offset") + F.col("end") - F.expr("size div 2") - 1
    return rows.join(table, (F.col("old_shard") == F.col("cut_shard")) & (middle >= F.col("first"))
                     & (middle < F.col("stop"))).drop("cut_shard", "first", "stop", "offset", "end", "block")


def reshard(documents: DataFrame, old_shard: Column, old_shards: int, new_shards: int) -> DataFrame:
    """``doc_id``, ``text``, ``size`` and ``old_shard`` of every row with its new ``shard``.

    A row's size is its text's UTF-8 bytes plus one (null text: one). All new shards get
    the same capacity; staying costs nothing and each byte moved costs one. Repeated rows
    are placed one by one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", "text", (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("checksum"), old_shard.cast("int").alias("old_shard"))
    light = rows.drop("text")
    total = light.agg(F.sum("size")).first()[0] or 0
    limit = max(1, int(total * LARGE_SHARE / new_shards))
    blocks = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    capacity = total // new_shards + (np.arange(new_shards) < total % new_shards)
    cost = 1.0 - np.eye(old_shards, new_shards)

    def supply(part: DataFrame) -> np.ndarray:
        sizes = np.zeros(old_shards, np.int64)
        for shard, size in part.groupBy("old_shard").agg(F.sum("size")).collect():  # one row per shard
            sizes[shard] = size
        return sizes

    large, small = F.col("size") > limit, F.col("size") <= limit
    heavy = supply(light.where(large))
    # Each shard takes large rows up to their share of all bytes.
    share = -(-capacity * heavy.sum() // max(1, total)) + 1
    cuts = _cuts(cheapest_flow(heavy, share, cost))
    taken = np.zeros(new_shards, np.int64)
    if cuts:
        for shard, size in _placed(light.where(large), cuts, blocks).groupBy("shard").agg(F.sum("size")).collect():
            taken[shard] = size
    light_bytes = supply(light.where(small))
    room = np.maximum(capacity - taken, 0)
    room[room.argmax()] += max(0, int(light_bytes.sum() - room.sum()))
    rest = _cuts(cheapest_flow(light_bytes, room, cost))
    parts = [_placed(rows.where(which), found, blocks) for which, found in ((large, cuts), (small, rest)) if found]
    if not parts:
        return rows.where("false").withColumn("shard", F.lit(0)).drop("checksum")
    return (parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])).drop("checksum")


def rewrite_shards(placed: DataFrame, folder: str) -> None:
    """Write the shards that lose or gain rows, one ``shard=N`` folder each.

    A shard whose rows all stay keeps its old files and gets no new ones.
    """
    moved = placed.where(F.col("shard") != F.col("old_shard"))
    touched = {n for row in moved.select("old_shard", "shard").distinct().collect() for n in row}  # pairs of shards
    placed.where(F.col("shard").isin(*touched)).write.partitionBy("shard").parquet(folder)


def with_slots(rows: DataFrame, blocks: int) -> DataFrame:
    """Add ``slot``: places without gaps from 0 within each shard."""
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    return rows.withColumn("place", F.row_number().over(within)).join(F.broadcast(counts), ["shard", "block"]).withColumn(
        "slot", F.col("offset") + F.col("place") - 1).drop("offset", "place", "block")


def rebalanced_layout(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Rebalance a corpus that is sharded by source, write it, and list what the files hold.

    Shards by source are as uneven as the sources; the new ones are near equal in bytes.
    """
    spark = documents.sparkSession
    placed = reshard(documents, F.pmod(F.xxhash64("source"), F.lit(shards)), shards, shards)
    everywhere = placed.withColumn("old_shard", F.lit(-1))  # the source table has no shard files to keep
    folder = new_folder(spark, "shards")
    everywhere.write.partitionBy("shard").parquet(folder)
    written = spark.read.schema("doc_id long, text string, shard int").parquet(folder)
    text = F.coalesce("text", F.lit(""))
    read = written.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard")
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return with_slots(read, blocks).select("doc_id", "size", "text_crc32", "law", "shard", "slot",
                                           F.lit(None).cast("int").alias("grown_shard"))
