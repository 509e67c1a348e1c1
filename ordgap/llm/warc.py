"""WARC archives of web pages: records split into segments, repeated payloads as revisits.

A page is an HTTP response with a chunked body. A response longer than `segment_bytes` becomes a
first segment and continuation records that name the first one as their origin and carry their
number; the last also states the total length. A page whose payload equals that of a page with a
smaller id is a revisit record: HTTP headers only, with the digest and length of the payload and
the record it refers to.

Files are written by Spark's text writer with the record separator as line end, so they appear
whole or not at all, and retried tasks leave no parts behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordgap.llm.tokens import small_batches

CRLF = b"\r\n"
CHUNK_BYTES = 8192
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, record_type string, payload_digest string, refers_to string, "
          "segment int, total_length long, length long, content binary")


def _headers(first: bytes, fields: list[tuple[str, object]]) -> bytes:
    return first + CRLF + b"".join(f"{k}: {v}\r\n".encode() for k, v in fields if v is not None) + CRLF


def chunked(payload: bytes) -> bytes:
    """Payload in HTTP chunked transfer framing."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Payload of a body in chunked framing; chunk extensions and trailers are ignored."""
    parts, at = [], 0
    while True:
        end = body.index(CRLF, at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        if len(parts[-1]) != size or body[end + 2 + size:end + 4 + size] != CRLF:
            raise ValueError("broken chunk")
        at = end + 4 + size


def http_payload(block: bytes) -> tuple[bytes, int]:
    """(payload, stated length or -1) of an HTTP response."""
    head, _, body = block.partition(CRLF + CRLF)
    fields = dict(x.split(b":", 1) for x in head.lower().split(CRLF)[1:])
    if fields.get(b"transfer-encoding", b"").strip() == b"chunked":
        body = unchunked(body)
    return body, int(fields.get(b"content-length", b"-1"))


def page_records(page_id: int | None, url: str | None, payload: bytes, original: int | None, is_revisit: bool,
                 date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of a page, each without its closing separator."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    name = f"urn:page:{page_id}:{digest}"
    uri = "".join(url.split()) if url else None
    common = [("WARC-Date", date), ("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response")]
    if is_revisit:
        block = _headers(b"HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"),
                                              ("Content-Length", len(payload))])
        yield _headers(b"WARC/1.1", [("WARC-Type", "revisit"), ("WARC-Record-ID", f"<{name}>"), *common,
                                     ("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:page:{original}:{digest}>"),
                                     ("Content-Length", len(block))]) + block
        return
    block = _headers(b"HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"),
                                          ("Transfer-Encoding", "chunked")]) + chunked(payload)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for number, part in enumerate(parts, 1):
        kind = [("WARC-Type", "response"), ("WARC-Record-ID", f"<{name}>"), *common]
        if number > 1:
            kind = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{name}:{number}>"), ("WARC-Date", date),
                    ("WARC-Segment-Origin-ID", f"<{name}>"),
                    ("WARC-Segment-Total-Length", len(block) if number == len(parts) else None)]
        yield _headers(b"WARC/1.1", [*kind, ("WARC-Segment-Number", number if len(parts) > 1 else None),
                                     ("Content-Length", len(part))]) + part


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
               segment_bytes: int = 65_536, records_per_file: int = 1_000) -> None:
    """Write a record, or the segments of one, for every page row as gzipped WARC files under `path`.

    Null payloads are empty; a null url is left out; null ids are kept and never the original of
    another page unless no copy has an id. Repeated rows of an original are responses again.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    digests = rows.select("id", F.sha1("payload").alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("original")).withColumnRenamed("digest", "of")
    revisits = (digests.join(firsts, F.col("digest") == F.col("of")).where(~F.col("id").eqNullSafe(F.col("original")))
                .select(F.col("id").alias("again"), "of", "original").distinct())
    told = rows.join(revisits, F.col("id").eqNullSafe(F.col("again")) & (F.sha1("payload") == F.col("of")), "left")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                columns = [c.to_pylist() for c in part.columns]
                made = [r for i, url, text, original, again in zip(*columns)
                        for r in page_records(i, url, text.encode(), original, again, date, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["record"])

    (told.select("id", "url", "payload", "original", F.col("of").isNotNull().alias("again"))
     .mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of a WARC file, by the stated lengths."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    at = 0
    while at < len(data):
        end = data.index(CRLF + CRLF, at)
        lines = data[at:end].decode().split("\r\n")
        fields = {k.lower(): v.strip() for k, v in (x.split(":", 1) for x in lines[1:])}
        start, size = end + 4, int(fields["content-length"])
        if not lines[0].startswith("WARC/") or data[start + size:start + size + 4] != CRLF + CRLF:
            raise ValueError("broken WARC record")
        yield fields, data[start:start + size]
        at = start + size + 4


def _scan(files: DataFrame, segments: bool) -> DataFrame:
    """Records of the files: either whole ones with their payload, or the segments of split ones."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for fields, block in parse_records(data.as_py()):
                    number = int(fields.get("warc-segment-number", 0))
                    if (number > 0) != segments or fields["warc-type"] not in ("response", "revisit", "continuation"):
                        continue
                    payload, stated = (block, -1) if segments else http_payload(block)
                    rows.append((fields.get("warc-segment-origin-id", fields["warc-record-id"]), fields["warc-type"],
                                 fields.get("warc-payload-digest"), fields.get("warc-refers-to"), number,
                                 int(fields.get("warc-segment-total-length", 0)),
                                 stated if fields["warc-type"] == "revisit" else len(payload), payload))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, types)], names=names)

    names = [x.split()[0] for x in RECORD.split(", ")]
    types = [pa.string()] * 4 + [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return files.select("content").mapInArrow(scan, RECORD)


def _join_segments(segments: DataFrame) -> DataFrame:
    """Whole records from segments: by origin, in order of their number, checked by total length.

    An origin that stands in the archive several times gives as many equal records.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, 50):
                payloads = [http_payload(b)[0] for b in part.column(3).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(map(len, payloads), pa.int64()), pa.array(payloads, pa.binary())],
                    names=["record_id", "record_type", "payload_digest", "length", "content"])

    pieces = F.array_sort(F.collect_set(F.struct("segment", F.col("content").alias("part"))))
    whole = segments.groupBy("record_id").agg(
        F.max("payload_digest").alias("payload_digest"), F.max("total_length").alias("total"),
        F.sum((F.col("segment") == 1).cast("int")).alias("copies"), pieces.alias("pieces"))
    content = F.aggregate("pieces", F.lit(b""), lambda a, p: F.concat(a, p["part"]))
    checked = F.when(F.octet_length("content") == F.col("total"), F.col("content")).otherwise(
        F.raise_error(F.concat(F.lit("segments missing of "), "record_id")))
    return (whole.withColumn("content", content)
            .select("record_id", F.lit("response").alias("record_type"), "payload_digest", checked.alias("content"),
                    F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")
            .mapInArrow(decode, "record_id string, record_type string, payload_digest string, length long, content binary"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, record_type, payload_digest, payload_bytes, refers_to, payload), a row per page record.

    A revisit has the digest and length of the payload it refers to, and no payload of its own.
    Whole records are decoded where their file is read; only segments are brought together.
    """
    files = spark.read.format("binaryFile").load(path)
    columns = ["record_id", "record_type", "payload_digest", "length", "content"]
    whole = _scan(files, segments=False).select(*columns, "refers_to")
    joined = _join_segments(_scan(files, segments=True)).select(*columns, F.lit(None).cast("string").alias("refers_to"))
    return whole.unionByName(joined).select(
        F.expr("try_cast(regexp_extract(record_id, '^<urn:page:(-?[0-9]+):', 1) as long)").alias("page_id"), "record_type",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), F.col("length").alias("payload_bytes"),
        F.expr("try_cast(regexp_extract(refers_to, '^<urn:page:(-?[0-9]+):', 1) as long)").alias("refers_to"),
        F.when(F.col("record_type") == "response", F.col("content")).alias("payload"))
