"""Repairs chat conversations with the fewest edits, so that roles follow one another as in training data.

A repaired conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted, or inserted without text. All
ways to do so are paths through a lattice with one layer per turn and one node per role before it.

The auction algorithm finds the cheapest path. Every node has a price, at most its distance from
the end. A path grows from a node along the arc whose cost and next price are least; where even
that exceeds the node's own price, the price goes up and the path steps back. Layers are taken
from the last to the first, so a path ends where it meets the next layer. In the end prices are
distances, and an arc lies on a cheapest path if its cost is the difference of its prices.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmuration.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

# What stands before a turn: nothing, a system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEXT_ROLE = (USER, USER, ASSISTANT, USER)

# A turn as one byte: its role's place in this text (3 if none) and two flags.
INITIALS = "sua"
IS_TRUNCATED, IS_USELESS = 4, 8

EDIT = "position long, step long, edit string, new_role string, cost long"


def _arcs(turn: int | None, state: int) -> list[tuple[str, int, int, int]]:
    """Edits before or of a turn (none: after the last): letter, cost, layers passed and state after, by letter."""
    after = NEXT_ROLE[state]
    insert = (INSERT, COSTS[INSERT], 0, after)
    if turn is None:
        return [insert]
    delete = (DELETE, COSTS[DELETE], 1, state)
    if turn & IS_USELESS:
        return [delete, insert]
    extra = TRUNCATED_COST if turn & IS_TRUNCATED else 0
    role = (turn & 3) + 1
    kept = [(KEEP, COSTS[KEEP] + extra, 1, role)] if role == after or (state, role) == (NOTHING, SYSTEM) else []
    return [delete, insert, *kept, (REROLE, COSTS[REROLE] + extra, 1, after)]


ARCS = [[_arcs(turn, state) for state in range(4)] for turn in range(16)]
LAST_ARCS = [_arcs(None, state) for state in range(4)]


def node_prices(turns: bytes) -> array:
    """The distance of every node from the end, four per layer, by auction."""
    price = array("q", bytes(8 * 4 * (len(turns) + 1)))
    for layer in range(len(turns), -1, -1):
        arcs = ARCS[turns[layer]] if layer < len(turns) else LAST_ARCS
        # Conversations may end before any turn or after an assistant's.
        settled = {NOTHING, ASSISTANT} if layer == len(turns) else set()
        base = 4 * layer
        for origin in range(4):
            path = [origin]
            while path[-1] not in settled:
                state = path[-1]
                best, passed, after = min((cost + price[base + 4 * passed + after], passed, after)
                                          for _, cost, passed, after in arcs[state])
                if price[base + state] < best:
                    price[base + state] = best
                    if len(path) > 1:
                        path.pop()
                elif passed:  # the next layer's prices are distances already
                    break
                else:
                    path.append(after)
            settled.update(path)
    return price


def cheapest_edits(turns: bytes) -> Iterator[tuple[int, str, str | None, int]]:
    """Layer, letter, new role and cost of each edit; of equally cheap ones, the first by letters."""
    price = node_prices(turns)
    layer, state = 0, NOTHING
    while layer < len(turns) or state not in (NOTHING, ASSISTANT):
        arcs = ARCS[turns[layer]][state] if layer < len(turns) else LAST_ARCS[state]
        here = price[4 * layer + state]
        letter, cost, passed, after = next(
            arc for arc in arcs if arc[1] + price[4 * (layer + arc[2]) + arc[3]] == here)
        yield layer, letter, ROLES[after] if letter in (INSERT, REROLE) else None, cost
        layer, state = layer + passed, after


def flagged_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` with ``position`` (from 0) and the turn's first ``fault``.

    Turns are ordered by ``turn`` (nulls first), then role and text. Null roles and texts count as
    one space. Faults: ``blank`` text, ``duplicate`` of an earlier turn's role and text, and
    ``truncated``, where no sentence ends. ``illegal`` tells that the role can't follow the one before.
    """
    space = F.lit(" ")
    rows = conversations.select("conv_id", "turn", *[F.coalesce(c, space).alias(c) for c in ("role", "text")])
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(ordered), initial)
    rows = rows.select("*", (F.row_number().over(ordered) - 1).cast("long").alias("position"),
                       (~F.coalesce(pair, F.lit("su")).isin("su", "ua", "au")).alias("illegal"))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
             .when(F.row_number().over(copies) > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return rows.withColumn("fault", fault)


def _conversations(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Rows of sorted batches, grouped by conversation also across batches."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", *columns))))
    return groupby(rows, key=lambda row: row[0])


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def plan_edits(turns: DataFrame, rows_per_batch: int = 10_000) -> DataFrame:
    """The edits of each conversation, from the rows of ``flagged_turns``.

    Only a byte per turn is held at a time, and its prices. ``position`` is that of the turn
    edited or following; insertions after the last turn have the last one's.
    """
    place = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    code = (F.when(F.length("role") > 0, F.pmod(place - 1, F.lit(4))).otherwise(3)
            + F.when(F.col("fault").isin("blank", "duplicate"), IS_USELESS)
            .when(F.col("fault") == "truncated", IS_TRUNCATED).otherwise(0))
    kind = turns.schema["conv_id"].dataType.simpleString()
    codes = _in_order(turns.select("conv_id", "position", code.cast("int").alias("code")), "position")

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, rows in _conversations(batches, "code"):
            coded = bytes(code for _, code in rows)
            for step, (layer, letter, role, cost) in enumerate(cheapest_edits(coded)):
                yield conversation, min(layer, len(coded) - 1), step, letter, role, cost

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, schema, held = ["conv_id", "position", "step", "edit", "new_role", "cost"], None, []
        types = [None, pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

        def peeked() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                types[0] = batch.schema.field("conv_id").type
                yield batch

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), types)], names=names)

        for edit in edits(peeked()):
            held.append(edit)
            if len(held) == rows_per_batch:
                yield packed()
                held.clear()
        if held:
            yield packed()

    return codes.mapInArrow(write, f"conv_id {kind}, {EDIT}")


def repair(turns: DataFrame) -> DataFrame:
    """Every edit in order: ``conv_id``, ``step``, ``edit``, ``cost``, and the ``role`` and ``text`` it leaves.

    ``turns`` comes from ``flagged_turns``. Deleted turns have null role and text.
    """
    edits = plan_edits(turns)
    gone, added = F.col("edit") == DELETE, F.col("edit") == INSERT
    return edits.join(turns.select("conv_id", "position", "role", "text"), ["conv_id", "position"]).select(
        "conv_id", "step", "edit", "cost",
        F.when(~gone, F.coalesce("new_role", "role")).alias("role"),
        F.when(added, "").when(~gone, F.col("text")).alias("text"))


def repair_report(conversations: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults, the edits and their cost, and a digest of the result.

    Needs no null ``conv_id``. A conversation's texts pass through one task, as its digest needs them in
    order, but aren't held there.
    """
    turns = stored(flagged_turns(conversations), "turns")
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = turns.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *faults,
                                          F.count_if("illegal").alias("illegal"))
    line = F.concat("role", F.lit(":"), "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, rows in _conversations(batches, "edit", "cost", "line"):
            audit, total, found, between = [], 0, hashlib.sha256(), b""
            for _, edit, cost, text in rows:
                audit.append(edit)
                total += cost
                if text is not None:
                    found.update(between + text.encode())
                    between = b"\n"
            yield pa.RecordBatch.from_pylist([{"conv_id": conversation, "cost": total, "audit": "".join(audit),
                                               "repaired_sha256": found.hexdigest()}])

    kind = turns.schema["conv_id"].dataType.simpleString()
    lines = _in_order(repair(turns).select("conv_id", "step", "edit", "cost", line.alias("line")), "step")
    digests = lines.mapInArrow(digest, f"conv_id {kind}, cost long, audit string, repaired_sha256 string")
    return counts.join(digests, "conv_id")
