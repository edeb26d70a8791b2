"""Writes pages as WARC archives, reads them back, and merges their capture indexes.

Pages with the same payload are stored once; the others point to it. Each archive file
gives a sorted run of index entries. Entries are dealt to tasks by range of URL key and
time, and each task merges its parts of the runs with a loser tree, so the index is in
global order and any URL's history can be read in one place.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmuration.llm.storage import new_folder, stored

# Two line ends close each record; Spark's text writer puts them after every row.
RECORD_END = "\r\n\r\n"
PAGES_PER_FILE = 2000
LAST_ID = (1 << 63) - 1

ENTRY = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
         "record_type string, refers_to long, archive string, offset long")
NAMES = [column.split()[0] for column in ENTRY.split(", ")]


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest as 32 base32 characters, made of four groups of ten hex digits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 10 * n, 10), 16, 32), 8, "0") for n in range(4)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(*fields: tuple[str, Column]) -> Column:
    return F.concat(*[F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in fields])


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Write one record per page: the payload is ``html`` in UTF-8 (null: empty).

    Of pages with equal payloads of at least ``min_bytes``, the one with the smallest id
    carries it; the others are revisits without a body. If that id has several equal rows,
    one of them carries it. A missing id counts as the largest and is written as ``none``.
    Pages have no capture time of their own; ids count seconds from 1970, so that captures
    follow id order.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.coalesce(F.col("page_id").cast("long"), F.lit(LAST_ID)).alias("id"),
                        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
                        html.alias("html"), F.octet_length(html).alias("bytes"),
                        base32_sha1(html.cast("binary")).alias("digest"))
    light = rows.select("id", "digest", "bytes").where(F.col("bytes") >= min_bytes)
    first = light.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = light.join(first, "digest").groupBy("id", "digest").agg(F.max("first").alias("first"))
    same = Window.partitionBy("id", "digest").orderBy("url")
    rows = rows.join(links, ["id", "digest"], "left").withColumn("copy", F.row_number().over(same))
    revisit = F.col("first").isNotNull() & ((F.col("first") < F.col("id")) | (F.col("copy") > 1))
    name = lambda column: F.when(F.col(column) == LAST_ID, "none").otherwise(F.col(column).cast("string"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _header(("Content-Length", F.col("bytes"))), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    seconds = F.when(F.col("id").between(0, 1 << 37), F.col("id")).otherwise(0)
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header(("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
                ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), name("id"), F.lit(">"))),
                ("WARC-Target-URI", F.col("url")),
                ("WARC-Date", F.date_format(F.timestamp_seconds(seconds), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
                ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))),
        F.when(revisit, _header(("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                                ("WARC-Refers-To", F.concat(F.lit("<urn:page:"), name("first"), F.lit(">"))))).otherwise(""),
        _header(("Content-Type", F.lit("application/http; msgtype=response")), ("Content-Length", F.octet_length(block))),
        F.lit("\r\n"), block)
    rows.select(record.alias("value")).write.option("maxRecordsPerFile", PAGES_PER_FILE).text(
        folder, compression="gzip", lineSep=RECORD_END)


def url_key(url: str) -> str:
    """Host parts in reverse order, then path and query, so that one site's pages sort together."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path}{'?' + parts.query if parts.query else ''}"


def read_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each record of an uncompressed archive."""
    at = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        lines = data[at:head_end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        start, length = head_end + 4, int(fields["Content-Length"])
        yield at, fields, data[start:start + length]
        at = start + length + len(RECORD_END)


def _entry(archive: str, offset: int, fields: dict[str, str], block: bytes) -> tuple:
    head, _, payload = block.partition(b"\r\n\r\n")
    number = lambda field: int(m[0]) if (m := re.search(r"-?\d+", fields.get(field, ""))) else None
    if fields["WARC-Type"] == "response":
        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
        if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
            raise ValueError(f"damaged record at byte {offset} of {archive}")
    else:
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
    return (url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], number("WARC-Record-ID"), size, digest,
            fields["WARC-Type"], number("WARC-Refers-To"), archive, offset)


def order_of(entry: tuple) -> tuple:
    """Index order: URL key, time, then id with missing ones last."""
    return entry[0], entry[1], LAST_ID if entry[2] is None else entry[2]


def _batch(entries: list[tuple]) -> pa.RecordBatch:
    types = {"string": pa.string(), "long": pa.int64()}
    columns = zip(*entries) if entries else [[]] * len(NAMES)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, types[column.split()[1]]) for column, values in zip(ENTRY.split(", "), columns)], names=NAMES)


def index_runs(archives: DataFrame) -> DataFrame:
    """Entries of each archive file (``path``, ``content``), sorted within the file."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = zlib.decompress(content.as_buffer(), wbits=47)
                name = path.rsplit("/", 1)[-1]
                yield _batch(sorted((_entry(name, *record) for record in read_records(data)), key=order_of))

    return archives.select("path", "content").mapInArrow(read, ENTRY)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison per level for each entry.

    Inner nodes keep the run that lost there; the winner at the top is the next entry.
    """
    count = len(runs)
    if not count:
        return
    heads = [(False, order_of(run[0]), n) if run else (True, (), n) for n, run in enumerate(runs)]
    places = [0] * count
    losers = [-1] * count

    def settle(run: int) -> int:
        node = (run + count) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if heads[losers[node]] < heads[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    for run in range(count):
        winner = settle(run)
    while not heads[winner][0]:
        run = runs[winner]
        yield run[places[winner]]
        places[winner] += 1
        at = places[winner]
        heads[winner] = (False, order_of(run[at]), winner) if at < len(run) else (True, (), winner)
        winner = settle(winner)


def capture_index(runs: DataFrame) -> DataFrame:
    """All entries in global order of URL key, time and id; partitions hold consecutive ranges."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[tuple]] = {}
        for batch in batches:
            for entry in zip(*(column.to_pylist() for column in batch.columns)):
                parts.setdefault(entry[7], []).append(entry)
        for part in parts.values():
            part.sort(key=order_of)  # one pass when the shuffle kept the run's order
        entries = []
        for entry in merge_runs(list(parts.values())):
            entries.append(entry)
            if len(entries) == 10_000:
                yield _batch(entries)
                entries = []
        yield _batch(entries)

    ranges = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartitionByRange(ranges, "url_key", "captured_at", F.coalesce("page_id", F.lit(LAST_ID))).mapInArrow(
        merge, ENTRY)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages, read the archives back, and return their merged capture index."""
    spark = pages.sparkSession
    folder = new_folder(spark, "archives")
    write_archives(pages, folder)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    index = capture_index(stored(index_runs(archives), "capture-runs"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
