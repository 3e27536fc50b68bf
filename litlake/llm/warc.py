"""Writing web pages to WARC archives and reading archives back.

Long records are split: the first segment is followed by continuation
records that name it as their origin.  The reader groups the segments by
origin, orders them by number, verifies the total length and decodes the
chunked transfer framing of the HTTP response inside.  Pages that repeat the
payload of another are stored as revisits, without the payload.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.common import row_keyed, scratch_path, stored

SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
REVISIT_BYTES = 1_000
RECORDS_PER_FILE = 4_096
RECORD_END = "\r\n\r\n"
_FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")


def _header(fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return ("\r\n".join(["WARC/1.1", *lines]) + RECORD_END).encode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in HTTP's chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload inside chunked transfer framing; None if the framing is broken or cut short."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or line + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def http_payload(block: bytes) -> tuple[bytes | None, int | None]:
    """The decoded payload of an HTTP response and the length that its header states."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value.strip() for name, value in _FIELD.findall(head + b"\r\n")}
    stated = fields.get(b"content-length", b"")
    if b"chunked" in fields.get(b"transfer-encoding", b"").lower():
        body = unchunked(body)
    return body, int(stated) if stated.isdigit() else None


def _records(date: str, segment_bytes: int):
    def records(key: int, page: int | None, url: str | None, payload: bytes, digest: str, of: int | None, of_page: int | None):
        common = {
            "WARC-Date": date, "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(), "X-Page-ID": page,
            "Content-Type": "application/http;msgtype=response"}
        name = "<urn:page:{}>".format
        answer = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        if of is not None:
            block = answer + b"Content-Length: %d\r\n\r\n" % len(payload)
            yield _header({"WARC-Type": "revisit", "WARC-Record-ID": name(key), **common, "WARC-Refers-To": name(of),
                           "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                           "X-Refers-To-Page-ID": of_page, "Content-Length": len(block)}) + block
            return
        block = answer + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
        parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
        first = {"WARC-Type": "response", "WARC-Record-ID": name(key), **common}
        if len(parts) > 1:
            first["WARC-Segment-Number"] = 1
        yield _header({**first, "Content-Length": len(parts[0])}) + parts[0]
        for number, part in enumerate(parts[1:], 2):
            yield _header({
                "WARC-Type": "continuation", "WARC-Record-ID": name(f"{key}:{number}"), "WARC-Date": date,
                "WARC-Segment-Origin-ID": name(key), "WARC-Segment-Number": number,
                "WARC-Segment-Total-Length": len(block) if number == len(parts) else None, "Content-Length": len(part)}) + part

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = zip(*(c.to_pylist() for c in batch.slice(start, 500).columns))
                yield pa.record_batch({"record": pa.array([r for row in rows for r in records(*row)], pa.binary())})

    return run


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                   segment_bytes: int = SEGMENT_BYTES, date: datetime | None = None) -> None:
    """Write one WARC record per page, its payload the page in UTF-8 (a null page: empty).

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest key holds it and the others are revisits of it.  ``key`` is a
    whole number that may be null or repeated.  A file has at most 4096
    records of one segment each, so its size is bounded.
    """
    rows = row_keyed(pages, key, [key, url, html]).select(
        "key", F.col(f"c_{key}").alias("page"), F.col(f"c_{url}").alias("url"),
        F.coalesce(F.col(f"c_{html}").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = stored(
        rows.where(F.length("payload") >= REVISIT_BYTES).groupBy("digest")
        .agg(F.max(F.struct("page", "key")).alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1")
        .select("digest", F.col("last.key").alias("of"), F.col("last.page").alias("of_page")), "shared-payloads")
    revisit = F.col("of") != F.col("key")
    linked = rows.join(shared, "digest", "left").select(
        "key", "page", "url", "payload", "digest", F.when(revisit, F.col("of")), F.when(revisit, F.col("of_page")))
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = linked.mapInArrow(_records(stamp, segment_bytes), "record binary")
    # The text writer puts down the bytes as they are and ends each record as the format asks.
    (records.select(F.col("record").cast("string")).write.option("lineSep", RECORD_END)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "none").text(path))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of every record in an uncompressed archive."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at) + 4
        fields = {name.decode().lower(): value.decode("utf-8", "replace").strip() for name, value in _FIELD.findall(data, at, end)}
        at = end + int(fields["content-length"])
        yield fields, data[end:at]


_META = "record_id string, type string, page long, url string, refers_to string, refers_to_page long, header_digest string"
_SEGMENT = "origin string, number int, total long"


def _number(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def _hex_digest(value: str | None) -> str | None:
    name, _, digest = (value or "").partition(":")
    if name.lower() != "sha1":
        return None
    return base64.b32decode(digest.upper()).hex() if len(digest) == 32 else digest.lower()


def _parsed(segmented: bool):
    """The records that are whole, decoded, or the segments of those that are not."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in parse_records(content.as_py()):
                    if ("warc-segment-number" in fields) != segmented:
                        continue
                    row = {
                        "record_id": fields.get("warc-record-id"), "type": fields.get("warc-type"),
                        "page": _number(fields, "x-page-id"), "url": fields.get("warc-target-uri"),
                        "refers_to": fields.get("warc-refers-to"), "refers_to_page": _number(fields, "x-refers-to-page-id"),
                        "header_digest": _hex_digest(fields.get("warc-payload-digest"))}
                    if segmented:
                        origin = fields.get("warc-segment-origin-id", fields.get("warc-record-id"))
                        row |= {"origin": origin, "number": _number(fields, "warc-segment-number"),
                                "total": _number(fields, "warc-segment-total-length"), "block": block}
                    else:
                        row["payload"], row["stated_bytes"] = http_payload(block)
                        if row["type"] == "revisit":
                            row["payload"] = None
                    rows.append(row)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema(segmented))
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema(segmented))

    def schema(segmented: bool) -> pa.Schema:
        kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
        columns = f"{_META}, {_SEGMENT}, block binary" if segmented else f"{_META}, payload binary, stated_bytes long"
        return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])

    return run


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the ordered segments of each record together and decode them; the payload is null if any is missing."""
    for batch in batches:
        payloads = []
        for parts in batch.column(0):
            parts = parts.as_py()
            block = b"".join(p["block"] for p in parts)
            whole = [p["number"] for p in parts] == list(range(1, len(parts) + 1)) and parts[-1]["total"] == len(block)
            payloads.append(http_payload(block)[0] if whole else None)
        yield pa.record_batch({"payload": pa.array(payloads, pa.binary()), **dict(zip(batch.schema.names[1:], batch.columns[1:]))})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, segments put together and payloads decoded.

    Columns: ``record_id``, ``type``, ``page``, ``url``, ``refers_to``,
    ``refers_to_page``, ``header_digest`` (hexadecimal SHA-1), ``payload``
    and ``stated_bytes``.  A revisit has no payload.  Nor has a record whose
    segments are incomplete or do not add up to the stated total, or whose
    framing is broken.  A segment delivered twice counts once.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    whole = files.mapInArrow(_parsed(False), f"{_META}, payload binary, stated_bytes long")
    segments = files.mapInArrow(_parsed(True), f"{_META}, {_SEGMENT}, block binary")
    names = [c.split()[0] for c in _META.split(", ")]
    grouped = segments.groupBy("origin").agg(
        F.sort_array(F.collect_set(F.struct("number", "total", "block"))).alias("parts"),
        *[F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in names])
    joined = grouped.select("parts", *names).mapInArrow(_joined, f"payload binary, {_META}")
    return whole.unionByName(joined.withColumn("stated_bytes", F.lit(None).cast("long")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives and report, from the archives, each page's payload and record type."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    records = read_archives(spark, path)
    return records.select(
        F.col("page").alias("page_id"),
        F.coalesce(F.length("payload").cast("long"), "stated_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "header_digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to_page").alias("refers_to"))
