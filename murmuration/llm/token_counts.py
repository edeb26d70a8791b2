"""Token counts of a corpus for every context limit, from one exact length histogram.

Documents are counted by encoded length. Sums over the histogram then answer, for
any context limit, how many documents fit, how many tokens the corpus has, and how
many remain when longer documents are cut at the limit.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Pieces a text is split into before merging: contractions, words, numbers,
# other characters (each with a leading space), and white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (base64 token, space, rank)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_rank_file(name: str) -> str:
    """A rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(documents: DataFrame, rank_file: str, column: str = "text") -> DataFrame:
    """One ``n_tokens`` value per row: the encoded length of its whole text (null: 0)."""
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        for batch in batches:
            lengths = [len(encoder.encode_ordinary(text.as_py() or "")) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], names=["n_tokens"])

    return documents.select(column).mapInArrow(counts, "n_tokens long")


def length_histogram(counts: DataFrame) -> DataFrame:
    """Per distinct length: documents of that length, of at most it, and token totals.

    ``n_fitting`` and ``fitting_tokens`` cover documents that a limit of ``n_tokens``
    leaves whole; ``truncated_tokens`` is the corpus size when all longer ones are cut
    there; ``quantile`` is the share of documents that fit. An empty corpus has no rows.
    The running sums pass over distinct lengths only, never over documents.
    """
    lengths = counts.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_documents"))
    shorter = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    longer = Window.orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    n_longer = F.coalesce(F.sum("n_documents").over(longer), F.lit(0))
    fitting = F.sum(F.col("n_tokens") * F.col("n_documents")).over(shorter)
    n_fitting = F.sum("n_documents").over(shorter)
    return lengths.select(
        "n_tokens", "n_documents", n_fitting.alias("n_fitting"), fitting.alias("fitting_tokens"),
        (fitting + n_longer * F.col("n_tokens")).alias("truncated_tokens"),
        (n_fitting / (n_fitting + n_longer)).alias("quantile"))


def token_histogram(documents: DataFrame, rank_file: str) -> DataFrame:
    """The length histogram of ``documents.text`` under the given vocabulary."""
    return length_histogram(count_tokens(documents, rank_file))
