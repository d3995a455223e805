"""Write web pages as WARC archives and read archives back, damaged ones included.

Pages are written by Spark's text writer: a record's fixed ending (two empty
lines) is the line separator, so the files are plain WARC 1.1 and Spark's commit
protocol covers them. Of records with equal payloads one is stored in full and
the others only refer to it.

The reader accepts plain and gzipped archives. After a record that fails its
checks (version line, length, ending, payload digest, gzip member) it searches
for the next version line or gzip member that starts a valid record, goes on
from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.tables import stored

END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
LEAST_SHARED_BYTES = 100
RECORDS_PER_FILE = 4_000
SHORT_PAGE_BYTES = 16_000
PIECE_BYTES = 1 << 16
BATCH_BYTES = 16_000_000
_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_RECORD_URI = re.compile(r"<urn:page:(-?\d+)>")


def revisits(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """page_id, digest and refers_to of pages whose payload an earlier page (by page_id) already has."""
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    digests = digests.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull()).drop("size")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    first = stored(first.where("n > 1").drop("n"), "repeated-payloads")
    return digests.join(first, "digest").where("page_id <> refers_to").distinct()


def write(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write page_id, url and html as archives in ``folder``; ``date`` is the crawl time in the records.

    A null html is an empty payload. A page without an id is written without
    sharing its payload; a page without an url has no target line. Line breaks in an url are escaped.

    Pages are written by size, the longer the fewer to a file, so a file stays
    below ``RECORDS_PER_FILE`` times ``SHORT_PAGE_BYTES`` unless a single page is longer.
    """
    later = stored(revisits(pages), "revisits")  # if it turns out small, the pages need no shuffle
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256)).join(later, ["page_id", "digest"], "left")
    full = F.col("refers_to").isNull()
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    block = F.when(full, F.concat(F.lit(HTTP_HEAD), F.col("html"))).otherwise(F.lit(HTTP_HEAD))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(full, "response").otherwise("revisit")),
        line("WARC-Record-ID", urn("page_id")),
        F.lit(f"WARC-Date: {date}"),
        line("WARC-Target-URI", url),
        F.when(~full, line("WARC-Refers-To", urn("refers_to"))),
        F.when(~full, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("X-Payload-Length", F.octet_length("html")),
        F.lit("Content-Type: application/http;msgtype=response"),
        line("Content-Length", F.octet_length(block)),
    )
    largest = pages.agg(F.max(F.octet_length("html"))).first()[0] or 0
    longest, per_file = SHORT_PAGE_BYTES, RECORDS_PER_FILE
    some = F.octet_length("html") <= longest
    while True:
        records = pages.where(some).select(F.concat(head, F.lit(END), block).alias("value"))
        records.write.mode("append").option("lineSep", END).option("maxRecordsPerFile", per_file).text(folder)
        if largest <= longest or per_file == 1:
            return
        shorter, longest, per_file = longest, longest * 16, max(1, per_file // 16)
        some = (F.octet_length("html") > shorter) & (F.lit(per_file == 1) | (F.octet_length("html") <= longest))


@dataclass
class Record:
    """A valid record, or a gap if it has no headers; start and end are bytes of the archive."""

    start: int
    end: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""


def _parse(data: memoryview | bytes, start: int) -> Record | None:
    """The plain record at ``start``, or None if it is damaged."""
    data = memoryview(data)
    head_end, size = -1, 1 << 12
    while head_end < 0:
        piece = bytes(data[start : start + size])
        head_end = piece.find(b"\r\n\r\n")
        if head_end < 0 and (start + size >= len(data) or size > 1 << 20):
            return None
        size *= 4
    version, *lines = piece[:head_end].decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not re.fullmatch(r"WARC/1\.[01]", version) or not length.isdecimal() or "warc-type" not in headers:
        return None
    first = start + head_end + 4
    end = first + int(length)
    if bytes(data[end : end + 4]) != b"\r\n\r\n":
        return None
    block = bytes(data[first:end])
    payload = block.partition(b"\r\n\r\n")[2] if "application/http" in headers.get("content-type", "") else block
    digest = headers.get("warc-payload-digest", "")
    if headers["warc-type"] != "revisit" and digest.startswith("sha256:"):
        if hashlib.sha256(payload).hexdigest() != digest[7:]:
            return None
    return Record(start, end + 4, headers, payload)


def _record_at(data: bytes, start: int) -> Record | None:
    if data[start : start + 2] != b"\x1f\x8b":
        return _parse(data, start)
    member, plain, at = zlib.decompressobj(wbits=31), [], start
    try:
        while not member.eof and at < len(data):  # in pieces, as the member copies what lies behind its end
            plain.append(member.decompress(data[at : at + PIECE_BYTES]))
            at += PIECE_BYTES
    except zlib.error:
        return None
    whole = b"".join(plain)
    record = _parse(whole, 0) if member.eof else None
    if record is None or record.end != len(whole):
        return None
    return Record(start, min(at, len(data)) - len(member.unused_data), record.headers, record.payload)


def salvage(data: bytes) -> Iterator[Record]:
    """Every valid record of an archive, and a gap for each damaged stretch, in order."""
    at = 0
    while at < len(data):
        record = _record_at(data, at)
        if record is None:
            lost, record = at, None
            for found in _START.finditer(data, at + 1):
                record = _record_at(data, found.start())
                if record:
                    break
            yield Record(lost, record.start if record else len(data))
            if record is None:
                return
        yield record
        at = record.end


RECORDS = (
    "file string, start long, end long, record_type string, page_id long, refers_to long, url string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def read(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records of all archives in ``folder``; a damaged stretch is a row with record_type ``gap``.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-256) describe the full
    payload; a revisit takes them from its headers. ``payload`` is null for
    revisits, for gaps and where ``payloads`` is off.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for record in salvage(content.as_py()):
                    rows.append(_row(path.as_py(), record, payloads))
                    held += len(record.payload) if payloads else 0
                    if len(rows) == 1000 or held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(run, RECORDS)


_ARROW = pa.schema(
    [("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("record_type", pa.string()), ("page_id", pa.int64()),
     ("refers_to", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def _row(path: str, record: Record, payloads: bool) -> dict:
    row = {"file": path, "start": record.start, "end": record.end, "record_type": "gap"}
    if not record.headers:
        return row
    headers, full = record.headers, record.headers["warc-type"] != "revisit"
    page, other = (_RECORD_URI.fullmatch(headers.get(name, "")) for name in ("warc-record-id", "warc-refers-to"))
    row |= {"record_type": headers["warc-type"], "url": headers.get("warc-target-uri"), "page_id": page and int(page[1]), "refers_to": other and int(other[1])}
    if full:
        row |= {"payload_bytes": len(record.payload), "payload_digest": hashlib.sha256(record.payload).hexdigest()}
        return row | ({"payload": record.payload} if payloads else {})
    size = headers.get("x-payload-length", "")
    return row | {"payload_bytes": int(size) if size.isdecimal() else None, "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha256:")}
