"""Web archives: pages written as WARC records, and records put together again from segments.

Large records are split into segments, as the WARC standard lays down. Each record is compressed
by itself, so that readers can start at any of them. Spark's own writer commits the files, so that
a lost task leaves nothing behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import saved, shared_path, table
from tripflow.sources.fs import rename_endings

SEGMENT = 32 << 10  # bytes of a record's block from which it is split
CHUNK = 8 << 10  # bytes of an HTTP chunk
FILE_RECORDS = 2_000  # pages in a file, which one task reads as a whole
KNOWN = 200_000  # repeated pages that are sent to every task; more are joined
END = b"\r\n\r\n"  # after every record

RECORD = "record_id string, type string, refers_to string, digest string, origin_id string, number int, total_length long, block binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    chunks = (payload[at : at + CHUNK] for at in range(0, len(payload), CHUNK))
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; raises ValueError if it is cut short."""
    found, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(found)
        at = line + 2
        if body[at + size : at + size + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        found.append(body[at : at + size])
        at += size + 2


def record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> Iterator[bytes]:
    """The records of one page: a response, in segments if large, or a revisit of page ``first``."""
    fields = {
        "WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response",
    }
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first is not None:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield record(fields, f"{http}Content-Length: {len(payload)}\r\n\r\n".encode())
        return
    block = f"{http}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload)
    if len(block) <= SEGMENT:
        yield record(fields, block)
        return
    yield record(fields | {"WARC-Segment-Number": 1}, block[:SEGMENT])
    for number, at in enumerate(range(SEGMENT, len(block), SEGMENT), 2):
        more = {
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:{number}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"], "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if at + SEGMENT >= len(block) else None,
        }
        yield record(more, block[at : at + SEGMENT])


def compressed(record: bytes) -> bytes:
    """The record as a gzip member of its own, which ends in a zero byte.

    A member ends in its length, whose last byte is 0 below 16 MB. An empty member follows a longer one.
    """
    member = gzip.compress(record + END, 6, mtime=0)
    return member if not member[-1] else member + gzip.compress(b"", mtime=0)


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = [(html.as_py() or "").encode() for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), pa.array([payload_digest(p) for p in payloads], pa.string())], ["page_id", "digest"]
        )


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) to ``.warc.gz`` files in the new folder ``path``.

    Of pages with equal payloads the one with the smallest page_id is a response and the others
    revisit it. Null html is an empty payload. Each page_id should stand for one page; rows that
    repeat one are written each, and a null page_id never is a revisit.
    """
    digests = saved(pages.select("page_id", "html").mapInArrow(_digested, "page_id long, digest string"))
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = saved(digests.join(shared, "digest").where("page_id <> first").select("page_id", "first").distinct())
    repeated = F.broadcast(repeated) if repeated.count() <= KNOWN else repeated

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                found = []
                for row in batch.slice(at, 200).to_pylist():
                    payload = (row["html"] or "").encode()
                    own = page_records(row["page_id"], row["url"], payload, payload_digest(payload), row["first"], date)
                    found += [compressed(r)[:-1] for r in own]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    written = pages.select("page_id", "url", "html").join(repeated, "page_id", "left").mapInArrow(records, "record binary")
    # Spark ends each value with the separator, here the zero byte that every member ends in.
    options = {"lineSep": "\0", "maxRecordsPerFile": FILE_RECORDS}
    written.select(F.col("record").cast("string")).write.options(**options).text(path)
    rename_endings(written.sparkSession, path, ".txt", ".warc.gz")


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, in lower case, and the block of each record of a WARC file."""
    file = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block = file.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, block


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RECORD.split(", ")]
    types = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary()]
    for batch in batches:
        rows: list[tuple] = []
        for content in batch.column("content"):
            for fields, block in parse_records(content.as_py()):
                number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
                own = fields["warc-record-id"]
                rows.append((
                    own, fields["warc-type"], fields.get("warc-refers-to"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                    fields.get("warc-segment-origin-id", own), int(number) if number else None, int(total) if total else None, block,
                ))
                if len(rows) == 500:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in ``path``: record_id, type, refers_to, digest, block, complete.

    Segments are grouped by the record that they continue and joined in order. ``complete`` is
    false if segments are missing or their total length is not the one given. The files are
    unpacked once, to a table in the shared folder.
    """
    unpacked = shared_path(spark, "warc-records")
    spark.read.format("binaryFile").load(path).select("content").mapInArrow(_records, RECORD).write.parquet(unpacked)
    records = spark.read.schema(RECORD).parquet(unpacked)
    columns = ["record_id", "type", "refers_to", "digest", "block"]
    whole = records.where("number is null").select(*columns, F.lit(True).alias("complete"))
    parts = F.array_sort(F.collect_list(F.struct("number", "block")))
    first = lambda column: F.max(F.when(F.col("number") == 1, F.col(column))).alias(column)
    joined = (
        records.where("number is not null").groupBy("origin_id")
        .agg(first("type"), first("refers_to"), first("digest"), F.max("total_length").alias("total"), F.max("number").alias("last"), parts.alias("parts"))
        .withColumn("block", F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["block"])))
        .select(
            F.col("origin_id").alias("record_id"), "type", "refers_to", "digest", "block",
            F.coalesce((F.col("total") == F.length("block")) & (F.size("parts") == F.col("last")), F.lit(False)).alias("complete"),
        )
    )
    return whole.union(joined)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests = [], []
        for row in batch.select(["record_id", "type", "digest", "block", "complete"]).to_pylist():
            if not row["complete"]:
                raise ValueError(f"segments of {row['record_id']} are missing")
            head, _, body = row["block"].partition(b"\r\n\r\n")
            fields = {name.lower(): value.strip() for name, _, value in (line.partition(b":") for line in head.split(b"\r\n"))}
            if row["type"] == "revisit":
                sizes.append(int(fields[b"content-length"]))
                digests.append(row["digest"])
                continue
            payload = unchunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
            sizes.append(len(payload))
            digests.append(payload_digest(payload))
        yield pa.RecordBatch.from_arrays(
            [batch.column("record_id"), batch.column("type"), batch.column("refers_to"), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
            ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest"],
        )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and report the payload of every page."""
    path = shared_path(spark, "warc")
    write_archives(table(spark, folder, "pages", "page_id", "url", "html"), path)
    found = read_archives(spark, path).mapInArrow(
        _payloads, "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string"
    )
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return found.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
