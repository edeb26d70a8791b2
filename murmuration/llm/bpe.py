"""Byte-level BPE encoding and decoding with SQL in each partition.

Texts are split into pieces by a pattern. For pieces not met before in the Python worker, a
recursive DuckDB query joins neighbouring tokens with the merge table and contracts each
piece's leftmost pair of the lowest rank until no pair is left. Decoding looks up every id in
the vocabulary and strings the bytes together in order.

The query takes as many steps as its longest piece has merges, and each step reads the whole
piece. Pieces of over ``LONG_PIECE`` bytes (encoded images, sequences) would take quadratic
time, so a heap of pairs contracts them in the same order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from murmuration.llm import texts
from murmuration.llm.token_counts import SPLIT_PATTERN, read_ranks

# Pieces remembered per worker, about 200 bytes each; beyond it the memory starts afresh.
REMEMBERED_PIECES = 1_000_000

LONG_PIECE = 256

# ``best`` holds a rank in its upper half and a place in its lower half, so the smallest one is
# the leftmost pair of the lowest rank.
MERGE_SQL = """
WITH RECURSIVE states AS (
    SELECT piece, ids, false AS done FROM symbols
    UNION ALL
    SELECT piece, CASE WHEN best IS NULL THEN ids
                  ELSE ids[:(best & 4294967295) - 1] || [(best >> 32)::INTEGER] || ids[(best & 4294967295) + 2:] END,
           best IS NULL
    FROM (SELECT piece, ids FROM states WHERE NOT done) LEFT JOIN (
        SELECT piece, min((rank::BIGINT << 32) | place) AS best
        FROM (SELECT piece, unnest(ids) AS token, unnest(ids[2:]) AS following, generate_subscripts(ids, 1) AS place
              FROM states WHERE NOT done)
        JOIN merges ON pair = (token::BIGINT << 32) | following GROUP BY piece
    ) USING (piece)
)
SELECT piece, ids FROM states WHERE done
"""

# Bytes travel as characters of the same code, since text aggregates need text.
DECODE_SQL = """
SELECT coalesce(list_aggregate(list_select(getvariable('vocabulary'), places), 'string_agg', ''), '') FROM encoded
"""

IDS_DIGEST_SQL = "SELECT sha256(coalesce(array_to_string(ids, ','), '')) FROM encoded"


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens whose bytes together are a token, with that token's rank."""
    rows = [(ranks[token[:cut]], ranks[token[cut:]], rank) for token, rank in ranks.items()
            for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
    return pa.table({name: pa.array(values, pa.int32()) for name, values in zip(("first", "second", "rank"), zip(*rows))})


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> np.ndarray:
    """The ids of one piece, in time that grows little faster than its length."""
    # A token is known by its first byte's place; ``end`` says where it ends (0: absorbed).
    end = list(range(1, len(piece) + 1))
    before = list(range(-1, len(piece) - 1))

    def pair(at: int) -> tuple[int, int, int] | None:
        middle = end[at]
        rank = ranks.get(piece[at:end[middle]]) if middle < len(piece) else None
        return None if rank is None else (rank, at, end[middle])

    pairs = [found for at in range(len(piece)) if (found := pair(at))]
    heapify(pairs)
    while pairs:
        found = heappop(pairs)
        at = found[1]
        if not end[at] or pair(at) != found:
            continue  # one of its tokens has changed since
        end[end[at]], end[at] = 0, found[2]
        if found[2] < len(piece):
            before[found[2]] = at
        for changed in (before[at], at):
            if changed >= 0 and (new := pair(changed)):
                heappush(pairs, new)
    return np.array([ranks[piece[at:stop]] for at, stop in enumerate(end) if stop], np.int32)


class Codec:
    """Encodes and decodes texts with one DuckDB connection."""

    def __init__(self, ranks: dict[bytes, int], merges: pa.Table):
        import duckdb
        import regex

        self.split = regex.compile(SPLIT_PATTERN).findall
        self.sql = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self.sql.register("merge_rows", merges)
        self.sql.execute("CREATE TABLE merges AS SELECT (first::BIGINT << 32) | second AS pair, rank FROM merge_rows")
        tokens = [""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token.decode("latin-1")
        self.sql.register("vocabulary_rows", pa.table({"tokens": [tokens]}))
        self.sql.execute("SET VARIABLE vocabulary = (SELECT tokens FROM vocabulary_rows)")
        self.ranks = ranks
        self.single = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        self.known: dict[str, bytes] = {}  # ids as 32-bit numbers

    def encode(self, batch: list[str]) -> pa.ListArray:
        pieces = [self.split(text) for text in batch]
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        new = list(set(chain.from_iterable(pieces)).difference(self.known))
        raw = [piece.encode() for piece in new]
        self.known.update((piece, merge_long(held, self.ranks).tobytes()) for piece, held in zip(new, raw) if len(held) > LONG_PIECE)
        short = [(piece, held) for piece, held in zip(new, raw) if len(held) <= LONG_PIECE]
        if short:
            new, raw = zip(*short)
            edges = np.cumsum([0, *map(len, raw)])
            symbols = self.single[np.frombuffer(b"".join(raw), np.uint8)]
            self.sql.register("symbols", pa.table({
                "piece": np.arange(len(raw), dtype=np.int32),
                "ids": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(symbols))}))
            merged = self.sql.sql(MERGE_SQL).to_arrow_table().combine_chunks()
            lists = merged.column("ids").combine_chunks()
            ids, ends = lists.flatten().to_numpy().tobytes(), np.cumsum(lists.value_lengths().to_numpy()) * 4
            self.known.update((new[number], ids[start:end]) for number, start, end in zip(
                merged.column("piece").to_pylist(), [0, *ends[:-1].tolist()], ends.tolist()))
        encoded = [b"".join(map(self.known.__getitem__, parts)) for parts in pieces]
        offsets = np.cumsum([0, *map(len, encoded)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))

    def decode(self, encoded: pa.ListArray) -> list[bytes]:
        places = pa.ListArray.from_arrays(encoded.offsets, pc.add(encoded.values, 1))  # lists count from 1
        self.sql.register("encoded", pa.table({"places": places}))
        return [text.encode("latin-1") for text, in self.sql.execute(DECODE_SQL).fetchall()]

    def ids_digests(self, encoded: pa.ListArray) -> list[str]:
        """SHA-256 of each text's ids in decimal, joined by commas."""
        self.sql.register("encoded", pa.table({"ids": encoded}))
        return [digest for digest, in self.sql.execute(IDS_DIGEST_SQL).fetchall()]


@lru_cache(maxsize=1)
def _codec(shared: Broadcast) -> Codec:
    """The worker's codec; later tasks of the same job find it with the pieces it knows."""
    return Codec(*shared.value)


def _with_codec(documents: DataFrame, rank_file: str, row, schema: str) -> DataFrame:
    ranks = read_ranks(rank_file)
    shared = documents.sparkSession.sparkContext.broadcast((ranks, merge_table(ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for chunk in texts.chunks(batches):
            batch = [text or "" for text in chunk.rows.column("text").to_pylist()]
            yield row(chunk, codec, codec.encode(batch))

    return documents.mapInArrow(run, schema)


def encode(documents: DataFrame, rank_file: str) -> DataFrame:
    """The documents with ``ids``, their tokens under the vocabulary (null or empty text: none).

    Columns named ``ids`` are replaced. Repeated rows are encoded alike.
    """
    kept = [c for c in documents.columns if c.lower() != "ids"]
    schema = documents.select(*kept).schema.add("ids", ArrayType(IntegerType()))

    def row(chunk: texts.Chunk, _: Codec, encoded: pa.ListArray) -> pa.RecordBatch:
        return texts.with_columns(chunk.rows.select(kept), ids=encoded)

    return _with_codec(documents, rank_file, row, schema)


def round_trip(documents: DataFrame, rank_file: str) -> DataFrame:
    """Per document: token count and digests of its ids and of the bytes they decode to."""

    def row(chunk: texts.Chunk, codec: Codec, encoded: pa.ListArray) -> pa.RecordBatch:
        digests = codec.ids_digests(encoded)
        decoded = [hashlib.sha256(text).hexdigest() for text in codec.decode(encoded)]
        return pa.RecordBatch.from_arrays(
            [chunk.rows.column("doc_id"), encoded.value_lengths().cast(pa.int64()), pa.array(digests), pa.array(decoded)],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _with_codec(documents.select("doc_id", "text"), rank_file, row,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
