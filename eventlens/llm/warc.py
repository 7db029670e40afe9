"""WARC archives on shared storage: writing pages as response and revisit records, and a reader that salvages damage.

The reader checks every record: its gzip member, version line, header and
length, and the digest of its block. Where a check fails it searches on for
the next gzip member or version line that opens a valid record, keeps all
records after it, and reports the bytes in between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.files import new_folder, write_file
from eventlens.session import table_path

ARCHIVE_BYTES = 1 << 24

_READ = 1 << 14
_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_UUID = "urn:page:"

Batches = Iterator[pa.RecordBatch]


def digest(data: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, page: int, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One gzip member: a response with its payload, or a revisit whose HTTP header alone tells of the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if kind == "response" else http
    header = [("WARC-Type", kind), ("WARC-Record-ID", f"<{_UUID}{page}>"),
              ("WARC-Target-URI", re.sub(r"[\r\n]+", " ", url or "")),
              ("Content-Type", "application/http; msgtype=response"), ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
              ("WARC-Block-Digest", f"sha1:{digest(block)}"), ("Content-Length", str(len(block)))]
    if refers_to is not None:
        header += [("WARC-Refers-To", f"<{_UUID}{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    text = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in header) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def _parse(data: bytes, start: int) -> tuple[dict[str, str], bytes, int] | None:
    """The header, block and end of the record at ``start``, or None if any of its checks fails."""
    found = _VERSION.match(data, start)
    end = data.find(b"\r\n\r\n", start)
    if not found or end < 0:
        return None
    header = {}
    for line in data[found.end():end].decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            return None
        header[name.strip().lower()] = value.strip()
    length = header.get("content-length", "")
    if not (length.isascii() and length.isdigit()) or "warc-type" not in header:
        return None
    block, after = data[end + 4:end + 4 + int(length)], end + 4 + int(length)
    expected = header.get("warc-block-digest", "")
    if data[after:after + 4] != b"\r\n\r\n" or expected.startswith("sha1:") and expected[5:] != digest(block):
        return None
    return header, block, after + 4


def _plain(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """Every valid record of uncompressed bytes, and the gaps between them with their bytes."""
    at = gap = 0
    while at < len(data):
        found = _parse(data, at)
        if found:
            if gap < at:
                yield gap, at, None, data[gap:at]
            header, block, end = found
            yield at, end, header, block
            at = gap = end
        else:
            version = _VERSION.search(data, at + 1)
            at = version.start() if version else len(data)
    if gap < len(data):
        yield gap, len(data), None, data[gap:]


def _member(data: bytes, start: int) -> tuple[bytes, int, bool]:
    """What the gzip member at ``start`` unpacks to, where that ends, and whether the member is whole."""
    unpacker, parts, at = zlib.decompressobj(31), [], start
    while not unpacker.eof and at < len(data):
        before = unpacker.copy()
        try:
            parts.append(unpacker.decompress(data[at:at + _READ]))
        except zlib.error:
            # Byte by byte up to the damage.
            try:
                while True:
                    parts.append(before.decompress(data[at:at + 1]))
                    at += 1
            except zlib.error:
                return b"".join(parts), at, False
        at += _READ
    return b"".join(parts), min(at, len(data)) - len(unpacker.unused_data), unpacker.eof


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """Every valid record of an archive as start, end, header and block; gaps between them have no header.

    Compressed and plain records may follow each other in any order. Records
    and gaps inside a gzip member have the member's start and end, and such a
    gap has its unpacked bytes as block. Of a damaged member, the records that
    another one follows are kept, and its bytes are a gap as well.
    """
    at = gap = 0
    while at < len(data):
        if data.startswith(_MEMBER, at):
            unpacked, end, whole = _member(data, at)
            found = [(at, end, header, block) for _, after, header, block in _plain(unpacked)
                     if whole or header and _VERSION.match(unpacked, after)]
            whole = whole and any(header for _, _, header, _ in found)
        else:
            record_at = _parse(data, at)
            whole = record_at is not None
            found = [(at, end := record_at[2], *record_at[:2])] if whole else []
        if whole and gap < at:
            yield gap, at, None, b""
        if whole:
            yield from found
            at = gap = end
        else:
            yield from (x for x in found if x[2])
            version = _VERSION.search(data, at + 1)
            starts = [x for x in (data.find(_MEMBER, at + 1), version.start() if version else -1) if x >= 0]
            at = min(starts, default=len(data))
    if gap < len(data):
        yield gap, len(data), None, b""


def _writer(folder: str, archive_bytes: int) -> Callable[[Batches], Batches]:
    def write(batches: Batches) -> Batches:
        files, held, size = [], [], 0
        for batch in batches:
            for page, url, html, response in zip(*batch.columns):
                payload = html.as_buffer().to_pybytes() if html.is_valid else b""
                page, url, response = page.as_py(), url.as_py(), response.as_py()
                revisit = response is not None and response != page
                held.append(record("revisit" if revisit else "response", page, url, payload,
                                   response if revisit else None))
                size += len(held[-1])
                if size >= archive_bytes:
                    files.append(write_file(folder, "pages.warc.gz", *held))
                    held, size = [], 0
        if held:
            files.append(write_file(folder, "pages.warc.gz", *held))
        yield pa.RecordBatch.from_pydict({"file": pa.array(files, pa.string())})
    return write


def write_archives(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                   revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> list[str]:
    """Write one record per page to new gzip archives and return their URIs, one for some ``archive_bytes``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the largest id is a response and the others are revisits of it. A null
    payload is empty and a null URL blank. Pages with a null id are left out.
    Rows that repeat an id give a record each. Other columns are ignored.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(html_column, F.lit("")).alias("html")).where("id is not null")
    rows = rows.withColumn("sha", F.sha1("html"))
    shared = (rows.where(F.octet_length("html") >= revisit_bytes).groupBy("sha")
              .agg(F.max("id").alias("response"), F.count("*").alias("n")).where("n > 1").select("sha", "response"))
    folder = new_folder(pages.sparkSession, "warc")
    files = (rows.join(shared, "sha", "left").select("id", "url", "html", "response")
             .mapInArrow(_writer(folder, archive_bytes), "file string"))
    return [row.file for row in files.collect()]


def _reader(batches: Batches) -> Batches:
    for batch in batches:
        for path, content in zip(*batch.columns):
            rows = []
            for start, end, header, block in salvage(content.as_buffer().to_pybytes()):
                left_out = len(block) or None if header is None else None
                header = header or {}
                http, _, payload = block.partition(b"\r\n\r\n")
                length = re.search(rb"(?i)^content-length: *(\d+)", http, re.M)
                rows.append({
                    "archive": path.as_py(), "start": start, "end": end, "record_type": header.get("warc-type"),
                    "record_id": header.get("warc-record-id"), "refers_to": header.get("warc-refers-to"),
                    "url": header.get("warc-target-uri"), "payload_digest": header.get("warc-payload-digest"),
                    "payload_bytes": int(length[1]) if header and length else left_out,
                    "payload": payload if header.get("warc-type") == "response" else None})
            yield pa.RecordBatch.from_pylist(rows, _RECORD)


_RECORD = pa.schema([("archive", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                     ("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                     ("url", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload", pa.binary())])


def read_archives(spark: SparkSession, files: list[str]) -> DataFrame:
    """All records of the archives, one row each, and the gaps between them.

    A gap is a row without ``record_type``: the bytes ``start`` to ``end`` of
    ``archive`` hold bytes that pass no check; inside a gzip member these are the
    member's, and ``payload_bytes`` counts the unpacked bytes left out. Revisits have no
    ``payload``; their ``payload_bytes`` and ``payload_digest`` are those of the
    page they refer to. An archive is read whole by one task.
    """
    schema = ("archive string, start long, end long, record_type string, record_id string, refers_to string, "
              "url string, payload_digest string, payload_bytes long, payload binary")
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.format("binaryFile").load(files).select("path", "content").mapInArrow(_reader, schema)


def quarantined(records: DataFrame) -> DataFrame:
    """The byte gaps that a read of archives left out."""
    return records.where("record_type is null").select("archive", "start", "end")


def run_page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives and read back, with their digests and what revisits refer to."""
    files = write_archives(spark.read.parquet(table_path(tables_dir, "pages")))
    page = lambda column: F.regexp_extract(column, _UUID + r"(-?\d+)", 1).cast("long")
    return read_archives(spark, files).where("record_type is not null").select(
        page("record_id").alias("page_id"), "payload_bytes", F.substring("payload_digest", 6, 32).alias("payload_digest"),
        "record_type", F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))
