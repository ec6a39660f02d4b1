"""Web pages as WARC archives, and the merged index of what the archives hold."""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Equal payloads shorter than this are stored each time.
REVISIT_BYTES = 100
RECORD_ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_KINDS = {
    "url_key": pa.string(), "captured_at": pa.string(), "page_id": pa.int64(), "record_type": pa.string(),
    "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
    "archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
INDEX = ("url_key string, captured_at string, page_id bigint, record_type string, refers_to bigint, "
         "payload_bytes bigint, payload_digest string, archive string, offset bigint, length bigint")


def _records(pages: DataFrame, captured_at: str) -> DataFrame:
    """One WARC record per page, without the blank lines that end it."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("bigint"), payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("digest"),
        F.octet_length(payload).alias("bytes"),
        # A header is one line, and a URL has no blanks.
        F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"[\x00-\x20]", "%20").alias("url"))
    repeated = (pages.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest")
                .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
                .where("copies > 1").drop("copies"))
    pages = pages.join(repeated, "digest", "left")
    revisit = F.coalesce(F.col("original") < F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    identity = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    return pages.select(F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{RECORD_ID}"), identity,
        F.lit(f">\r\nWARC-Date: {captured_at}\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: <{RECORD_ID}"),
                                 F.col("original"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block), F.lit("\r\n\r\n"), block).alias("record"))


def write_archives(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z",
                   records_per_file: int = 4000) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as gzipped WARC files into the new folder ``path``.

    Of pages with equal payloads of at least 100 bytes, only the one with the
    smallest id is stored as a response; the others become revisits of it.
    Null pages are stored with an empty payload.
    """
    (_records(pages, captured_at).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def url_key(url: str) -> str:
    """A sort key that keeps a site's pages together: ``com,example)/path``."""
    rest = url.partition("://")[2] or url
    host = rest.split("/")[0].split("?")[0].split("#")[0]
    return ",".join(reversed(host.lower().split("."))) + ")" + rest[len(host):]


def _page_of(identity: str) -> int | None:
    number = identity.strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def parse_archive(data: bytes, archive: str) -> Iterator[tuple]:
    """The index entries of an archive's records, with offsets in the unpacked archive.

    Raises ValueError for a response whose payload does not match its digest.
    """
    at = 0
    while at < len(data):
        blank = data.index(b"\r\n\r\n", at)
        lines = data[at:blank].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at {at} in {archive}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        end = blank + 4 + int(fields["Content-Length"])
        http_end = data.index(b"\r\n\r\n", blank + 4) + 4
        size = int(data[blank + 4:http_end].rpartition(b"Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        kind, origin = fields["WARC-Type"], fields.get("WARC-Refers-To")
        if kind == "response" and (end - http_end != size or hashlib.sha256(data[http_end:end]).hexdigest() != digest):
            raise ValueError(f"damaged payload at {at} in {archive}")
        yield (url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], _page_of(fields["WARC-Record-ID"]), kind,
               _page_of(origin) if origin else None, size, digest, archive, at, end - at)
        at = end + 4


def _order(entry: tuple) -> tuple:
    """URL key, then time, then page; a missing page id comes first."""
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0, entry[7], entry[8]


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of index entries with a tree of losers.

    Each inner node remembers the run that lost there, so the next entry costs
    one comparison per level.
    """
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    keys = [head and _order(head) for head in heads]

    def beats(a: int, b: int) -> bool:
        return keys[b] is None or keys[a] is not None and keys[a] <= keys[b]

    count = len(sources)
    losers = [0] * count
    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if count > 1 else 0
    while count and keys[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        keys[winner] = heads[winner] and _order(heads[winner])
        node = (winner + count) // 2
        while node:
            if not beats(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


def _batch(entries: list[tuple]) -> pa.RecordBatch:
    columns = zip(*entries) if entries else [[] for _ in INDEX_KINDS]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, INDEX_KINDS.values())], list(INDEX_KINDS))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back and index them: one locally sorted run of entries per archive."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                archive = name.as_py().rpartition("/")[2]
                yield _batch(sorted(parse_archive(gzip.decompress(content.as_py()), archive), key=_order))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInArrow(parse, INDEX)


def merge_index(runs: DataFrame) -> DataFrame:
    """Merge the runs into capture histories in the global order of URL key, time and page.

    Rows are dealt to tasks by ranges of that order, so even a single URL's
    long history spreads over tasks; each task merges its share of every run.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [entry for batch in batches for entry in zip(*(column.to_pylist() for column in batch.columns))]
        by_archive = groupby(sorted(entries, key=lambda entry: entry[7]), key=lambda entry: entry[7])
        merged = list(merge_runs(sorted(run, key=_order) for _, run in by_archive))
        for start in range(0, len(merged), 10_000):
            yield _batch(merged[start:start + 10_000])

    return runs.repartitionByRange("url_key", "captured_at", "page_id", "archive", "offset").mapInArrow(merge, INDEX)
