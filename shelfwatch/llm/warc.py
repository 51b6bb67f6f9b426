"""Write web pages to WARC archives and read archives back.

Responses are stored as HTTP messages in chunked transfer framing; a message longer
than a segment goes on in continuation records.  A page whose payload was stored before
becomes a revisit record that names the first one.  Reading brings continuation
records together by the identifier of their first record, orders them by
segment number, checks the total length and removes the chunked framing.

Spark's own text writer stores the bytes, so archives land in any file system that
Spark reaches.  Each record is a gzip member, as WARC asks.  A member ends with its size
in four bytes, of which the last is 0 below 16 MB; that byte serves as line separator.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.session import StoredCopy, settled, work_dir
from shelfwatch.sources.tables import table_path

SEGMENT_BYTES = 256 << 10
CHUNK_BYTES = 8 << 10
#: Records per archive file; with the segment size this bounds what a reading task holds.
FILE_RECORDS = 2000
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_CHUNKED = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload):
    """SHA-1 of a binary column as 32 base32 characters."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    out = io.BytesIO()
    for at in range(0, len(payload), size):
        part = payload[at:at + size]
        out.write(b"%x\r\n%b\r\n" % (len(part), part))
    out.write(b"0\r\n\r\n")
    return out.getvalue()


def dechunked(body: bytes) -> bytes | None:
    """The payload in chunked framing, or None if the framing is broken or cut short."""
    out, at = io.BytesIO(), 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size < 0 or end + 2 + size > len(body):
            return None
        if not size:
            return out.getvalue()
        out.write(body[end + 2:end + 2 + size])
        at = end + 4 + size


def _record(kind: str, name: str, block: bytes, **fields: object) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", "WARC-Date: 1970-01-01T00:00:00Z",
             *(f"{key.replace('_', '-')}: {value}" for key, value in fields.items() if value is not None),
             f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _page_records(name: str, url: str, payload: bytes, digest: str, refers_to: str | None,
                  segment: int) -> Iterator[bytes]:
    common = {"WARC_Target_URI": " ".join((url or "about:blank").split()), "WARC_Payload_Digest": f"sha1:{digest}",
              "Content_Type": "application/http;msgtype=response"}
    if refers_to:
        yield _record("revisit", name, _HTTP + b"\r\n", WARC_Refers_To=f"<{refers_to}>", WARC_Profile=_PROFILE, **common)
        return
    block = _CHUNKED + chunked(payload)
    parts = [block[at:at + segment] for at in range(0, len(block), segment)]
    yield _record("response", name, parts[0], WARC_Segment_Number=1 if parts[1:] else None, **common)
    for number, part in enumerate(parts[1:], 2):
        yield _record("continuation", f"{name}:{number}", part, WARC_Segment_Number=number,
                      WARC_Segment_Origin_ID=f"<{name}>",
                      WARC_Segment_Total_Length=len(block) if number == len(parts) else None)


def _members(segment: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                for record in _page_records(*row, segment):
                    member = gzip.compress(record, 6, mtime=0)
                    held.append(member[:-1])
                    size += len(member)
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])

    return run


def write_archives(records: DataFrame, path: str, segment: int = SEGMENT_BYTES) -> None:
    """Write ``records`` (name, url, payload, digest, refers_to) as gzipped WARC files under ``path``.

    ``name`` is a record's URI.  A row with ``refers_to`` becomes a revisit of the record
    of that name.  A null payload is stored as an empty one, a null url as about:blank.
    """
    if not 0 < segment < 15 << 20:
        raise ValueError("a segment takes 1 byte to 15 MB")
    rows = records.select("name", "url", F.coalesce("payload", F.lit(b"")).alias("payload"), "digest", "refers_to")
    (rows.mapInArrow(_members(segment), "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def _parse(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    stream = gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    while line := stream.readline():
        if not line.strip():
            continue
        head = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            head[key.strip().lower()] = value.strip()
        yield head, stream.read(int(head.get("content-length", 0)))


def _body(block: bytes) -> bytes | None:
    head, _, body = block.partition(b"\r\n\r\n")
    return dechunked(body) if b"transfer-encoding: chunked" in head.lower() else body


_COLUMNS = ["name", "url", "record_type", "digest", "refers_to", "segment", "total", "payload"]
_SCHEMA = "name string, url string, record_type string, digest string, refers_to string, segment int, total long, payload binary"


def _records(segmented: bool):
    """Whole records with their payload, or the segments of the others with their block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary()]
        for batch in batches:
            for data in batch.column("content"):
                rows = []
                for head, block in _parse(data.as_py()):
                    number, kind = head.get("warc-segment-number"), head.get("warc-type")
                    if kind not in ("response", "revisit", "continuation") or (number is not None) != segmented:
                        continue
                    total = head.get("warc-segment-total-length")
                    name = head.get("warc-segment-origin-id") or head.get("warc-record-id")
                    payload = block if segmented else _body(block) if kind == "response" else None
                    rows.append((name.strip("<>"), head.get("warc-target-uri"), kind,
                                 head.get("warc-payload-digest", "").removeprefix("sha1:"),
                                 head.get("warc-refers-to", "").strip("<>") or None,
                                 int(number) if number else None, int(total) if total else None, payload))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], _COLUMNS)

    return run


def _assembled(parts: pd.DataFrame) -> pd.DataFrame:
    """One record from its segments; its payload is null if a segment is missing or the length is wrong."""
    parts = parts.sort_values("segment").drop_duplicates("segment")
    block, total = b"".join(parts["payload"]), parts["total"].dropna()
    whole = list(parts["segment"]) == list(range(1, len(parts) + 1)) and len(total) and int(total.iloc[-1]) == len(block)
    return parts.head(1).assign(payload=[_body(block) if whole else None], total=len(block))[_COLUMNS]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits in the WARC files under ``path``, gzipped or not, with whole payloads.

    A response's payload is null if a segment is missing, the total length is wrong or the
    chunked framing is broken; a revisit has none.  Segments stored twice count once.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    whole = files.mapInArrow(_records(False), _SCHEMA)
    parts = files.mapInArrow(_records(True), _SCHEMA).groupBy("name").applyInPandas(_assembled, _SCHEMA)
    return whole.union(parts).select("name", "url", "record_type", "digest", "refers_to", "payload")


def archive_pages(pages: DataFrame, path: str, revisit_from: int = 0) -> None:
    """Archive ``pages`` (page_id, url, html) under ``path``.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with the
    smallest page_id is stored and the others revisit it.  Null html is an empty payload.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "utf-8")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("digest", payload_digest(F.col("payload")))
    stored = rows.where(F.octet_length("payload") >= revisit_from).select("page_id", "digest")
    first = stored.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    again = stored.join(first, "digest").where("page_id > first").select("page_id", "first").distinct()
    name = F.concat(F.lit("urn:page:"), F.col("page_id").cast("string"))
    refers = F.concat(F.lit("urn:page:"), F.col("first").cast("string"))
    write_archives(rows.join(again, "page_id", "left").select(
        F.coalesce(name, F.lit("urn:page:")).alias("name"), "url", "payload", "digest", refers.alias("refers_to")), path)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive the ``pages`` table and list what the archives hold for each page."""
    path = work_dir(spark, "warc")
    archive_pages(spark.read.parquet(table_path(base, "pages")), path)
    read = read_archives(spark, path).select(
        "name", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"))
    records = StoredCopy(read)
    page = lambda column: F.nullif(F.substring_index(column, ":", -1), F.lit("")).cast("long")
    held = (records.df.where("record_type = 'response'").dropDuplicates(["name"])
            .select(F.col("name").alias("refers_to"), F.col("payload_bytes").alias("b"), F.col("payload_digest").alias("d")))
    again = records.df.where("record_type = 'revisit'").join(held, "refers_to", "left").select(
        "name", F.col("b").alias("payload_bytes"), F.col("d").alias("payload_digest"), "record_type", "refers_to")
    rows = records.df.where("record_type = 'response'").select(again.columns).union(again)
    return settled(rows.select(page("name").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                               page("refers_to").alias("refers_to")), records)
