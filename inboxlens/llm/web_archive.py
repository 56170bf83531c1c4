"""Web archives: writes pages as WARC records, reads them back, and merges their indexes.

Spark's text writer puts the records into gzipped files, with a record's end as
the line separator, so any store that Spark can write to will do. Each archive
yields a run of captures sorted by URL key and time. Runs are dealt by key range
and merged with a loser tree into capture histories in global order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.tables import read_table
from inboxlens.session import new_output_dir

RECORD_END = "\r\n\r\n"
PAGES_A_FILE = 4000
CAPTURES = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
            "record_type string, refers_to long, archive string, position long")
TYPES = {"string": pa.string(), "long": pa.int64()}


def with_first_copies(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the smallest page_id with an equal payload, null for that page itself.

    Only digests and ids are grouped, so a payload that many pages share stays spread out.
    """
    digests = pages.select("page_id", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copies = (digests.join(first, "digest").where("page_id > first_id")
              .select(F.col("page_id").alias("copy_id"), F.col("first_id").alias("refers_to")))
    return pages.drop("refers_to").join(copies, F.col("page_id") == F.col("copy_id"), "left").drop("copy_id")


def warc_record(captured_at: Column) -> Column:
    """A page's record up to its end: headers, and for a response the HTTP message with the payload."""
    payload = F.coalesce("html", F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"))
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.lit("")).otherwise(F.concat(http, payload))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    return F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        field("WARC-Target-URI", url), field("WARC-Date", captured_at),
        F.when(revisit, field("WARC-Refers-To", F.format_string("<urn:page:%d>", "refers_to"))).otherwise(""),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1-hex:"), F.sha1(payload))),
        field("X-Payload-Length", F.octet_length(payload).cast("string")),
        field("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, path: str, captured_at: Column) -> None:
    (with_first_copies(pages).select(warc_record(captured_at).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", PAGES_A_FILE).text(path))


def url_key(url: str) -> str:
    """Host labels in reverse order, then the rest, so that a site's captures sort together."""
    host, rest = re.match(r"(?:[^:/?#]*://)?([^/?#]*)(.*)", url, re.DOTALL).groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + rest


def read_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, headers and block of each record; blocks are taken by their length, whatever they hold."""
    at = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        lines = data[at:head_end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        begin = head_end + 4
        end = begin + int(headers["Content-Length"])
        yield at, headers, data[begin:end]
        at = end + len(RECORD_END)


def _page(reference: str | None) -> int | None:
    return int(reference[len("<urn:page:"):-1]) if reference else None


def capture_run(archive: str, packed: bytes) -> list[tuple]:
    """An archive's captures, sorted by URL key and time. A response's digest is worked out from its payload."""
    run = []
    for at, headers, block in read_records(gzip.decompress(packed)):
        if headers["WARC-Type"] == "response":
            payload = block[block.index(b"\r\n\r\n") + 4:]
            digest, size = hashlib.sha1(payload).digest(), len(payload)
        else:
            digest, size = bytes.fromhex(headers["WARC-Payload-Digest"][len("sha1-hex:"):]), int(headers["X-Payload-Length"])
        run.append((url_key(headers["WARC-Target-URI"]), headers["WARC-Date"], _page(headers["WARC-Record-ID"]), size,
                    base64.b32encode(digest).decode(), headers["WARC-Type"], _page(headers.get("WARC-Refers-To")), archive, at))
    return sorted(run, key=lambda capture: capture[:3])


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so the next row costs one path."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)
        self.winner = -1
        for leaf in range(len(runs)):
            self._play(leaf)

    def _beats(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and self.heads[a] is not None
        return (self.heads[a][:3], a) < (self.heads[b][:3], b)

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            if self.losers[node] < 0:  # still waiting for its other side
                self.losers[node] = run
                return
            if self._beats(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.winner = run

    def __iter__(self) -> Iterator[tuple]:
        while self.winner >= 0 and self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run]
            self.heads[run] = next(self.runs[run], None)
            self._play(run)


def _batches(rows: Iterator[tuple], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    names, kinds = zip(*(x.split() for x in CAPTURES.split(", ")), strict=True)
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, TYPES[k]) for c, k in zip(zip(*held), kinds, strict=True)], names=names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, TYPES[k]) for c, k in zip(zip(*held), kinds, strict=True)], names=names)


def capture_histories(spark: SparkSession, path: str) -> DataFrame:
    """All captures in the archives under ``path``, in order of URL key, time and page_id."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1), strict=True):
                yield from _batches(iter(capture_run(archive.as_py(), content.as_py())))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                runs.setdefault(row[7], []).append(row)
        # A shuffle keeps no order between its blocks; a sorted run costs one pass here.
        yield from _batches(iter(LoserTree([iter(sorted(run, key=lambda r: r[:3])) for run in runs.values()])))

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return (archives.mapInArrow(index, CAPTURES)
            .repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, CAPTURES))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the shared folder and return what the archives hold.

    The pages carry no capture time, so each is dated by its id, in seconds from the start of 2024.
    """
    path = new_output_dir(spark, "archives")
    captured_at = F.date_format(F.timestamp_seconds(F.lit(1704067200) + F.col("page_id")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    write_archives(read_table(spark, folder, "pages").select("page_id", "url", "html"), path, captured_at)
    return capture_histories(spark, path)
