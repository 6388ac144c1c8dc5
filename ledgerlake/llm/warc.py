"""Web archives: pages written as gzip-compressed WARC files, and a reader that splits such files.

Each record is a gzip member of its own, so reading can begin at any of them. The reader deals byte ranges of the files
over the tasks. A task looks for the first bytes of a gzip member from the start of its range on. They also occur by
chance inside compressed data, so it decodes what follows, and takes it for a record only if that starts like one and a
member or the end of the file comes next. From there record follows record. A task owns those that start in its range
and reads the last one to its end, wherever that is; so each record is read once, whatever the ranges.

A page whose payload another one has already is written as a ``revisit`` record, without payload, that refers to it.

Files are opened on the executors by their URI (local and network folders, S3, GCS, Azure, HDFS). Each attempt of a task
writes files of its own; only those of attempts that succeeded are listed in the result, and only listed files are read.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha256

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import shared_root, stage, table_path

ARCHIVE_BYTES = 1 << 30
SPLIT_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
LEAST_SHARED = 100

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URI = "tag:ledgerlake,2026:page/"

RECORDS = ("record_id string, record_type string, url string, refers_to string, payload_bytes bigint, "
           "payload_digest string, payload binary")
_RECORD_TYPE = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                          ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _fields(*pairs: tuple[str, str | None]) -> bytes:
    """Named header fields; characters that would break a line or the field are percent-encoded."""
    safe = lambda value: re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", value)
    return "".join(f"{name}: {safe(value)}\r\n" for name, value in pairs if value is not None).encode()


def _member(record_type: str, date: str, record_id: str, content_type: str, block: bytes, *fields: tuple[str, str | None]) -> bytes:
    head = b"WARC/1.1\r\n" + _fields(
        ("WARC-Type", record_type), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date), *fields,
        ("Content-Type", content_type), ("Content-Length", str(len(block))))
    return zlib.compress(head + b"\r\n" + block + b"\r\n\r\n", 5, GZIP_WBITS)


def page_member(row: dict, date: str) -> bytes:
    """Compressed record of one page: its payload with HTTP headers, or the headers alone if it refers to another one."""
    payload = row["payload"] or b""
    http = b"HTTP/1.1 200 OK\r\n" + _fields(("Content-Type", "text/html"), ("Content-Length", str(len(payload)))) + b"\r\n"
    revisit = row["refers_to"] is not None
    return _member(
        "revisit" if revisit else "response", date, row["record_id"], "application/http", http if revisit else http + payload,
        ("WARC-Target-URI", row["url"]), ("WARC-Payload-Digest", "sha256:" + sha256(payload).hexdigest()),
        ("WARC-Refers-To", f"<{row['refers_to']}>" if revisit else None), ("WARC-Profile", SAME_PAYLOAD if revisit else None))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``record_id, url, payload, refers_to`` as archives under ``folder``; returns their ``path`` and ``size``.

    Each task starts a new file once ``archive_bytes`` are reached. Null payloads are written as empty ones.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        system, root = FileSystem.from_uri(folder)
        system.create_dir(root)
        name, out, size = "", None, 0
        for batch in batches:
            for at in range(batch.num_rows):
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                    size += out.write(_member("warcinfo", date, f"urn:uuid:{uuid.uuid4()}", "application/warc-fields",
                                              b"format: WARC File Format 1.1\r\n", ("WARC-Filename", name)))
                size += out.write(page_member(batch.slice(at, 1).to_pylist()[0], date))
                if size >= archive_bytes:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": pa.array([size], pa.int64())})
                    out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": pa.array([size], pa.int64())})

    rows = pages.select("record_id", "url", F.col("payload").cast("binary").alias("payload"), "refers_to")
    return stage(rows.mapInArrow(write, "path string, size bigint"), "archives")


def _decode(file: io.BufferedReader, at: int) -> tuple[bytes, int] | None:
    """The record whose gzip member begins at ``at``, and where the member ends; None if there is no record."""
    file.seek(at)
    gzip, parts, read = zlib.decompressobj(GZIP_WBITS), [], 0
    try:
        while not gzip.eof:
            data = file.read(16 << 10)
            if not data:
                return None
            read += len(data)
            parts.append(gzip.decompress(data))
            if len(parts[0]) < 5 and not gzip.eof:
                parts = [b"".join(parts)]
            elif not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return b"".join(parts), at + read - len(gzip.unused_data)


def _starts_member(file: io.BufferedReader, at: int, size: int) -> bool:
    file.seek(at)
    return at == size or file.read(len(GZIP_MAGIC)) == GZIP_MAGIC


def scan_range(file: io.BufferedReader, size: int, start: int, end: int) -> Iterator[bytes]:
    """Every record that begins from ``start`` to just before ``end`` in a file of ``size`` bytes."""
    at = start
    while at < end:
        file.seek(at)
        window = file.read(min(1 << 20, end - at + len(GZIP_MAGIC) - 1))
        found = window.find(GZIP_MAGIC)
        if found < 0:
            at += max(1, len(window) - len(GZIP_MAGIC) + 1)
            continue
        at += found
        record = _decode(file, at)
        if record and at and not _starts_member(file, record[1], size):
            record = None
        while record:
            yield record[0]
            at = record[1]
            record = _decode(file, at) if at < end else None
        at += 1


def parse_record(record: bytes) -> dict:
    """Columns of ``RECORDS``. The payload of an HTTP block is its body; a revisit gives size and digest of the one it refers to."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    payload: bytes | None = block[:int(fields["content-length"])]
    size, digest = len(payload), None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = len(payload)
        if fields["warc-type"] == "revisit":
            length = re.search(rb"(?im)^content-length:[ \t]*(\d+)", http)
            size, payload = int(length[1]) if length else None, None
            digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    bare = lambda value: value and value.strip("<>")
    return {"record_id": bare(fields.get("warc-record-id")), "record_type": fields["warc-type"], "url": fields.get("warc-target-uri"),
            "refers_to": bare(fields.get("warc-refers-to")), "payload_bytes": size,
            "payload_digest": digest if payload is None else sha256(payload).hexdigest(), "payload": payload}


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives at ``path`` with ``size`` bytes, in ranges of ``split_bytes``. See ``RECORDS``.

    Digests of payloads are computed from what was read. An archive inside a record can be taken for records of its own
    if it was stored there uncompressed and a range begins in it.
    """
    ranges = archives.filter("size > 0").select("path", "size", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(split_bytes).cast("bigint"))).alias("start"))

    def read(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            system, path = FileSystem.from_uri(row["path"])
            with system.open_input_file(path) as opened:
                held, size = [], 0
                for record in scan_range(io.BufferedReader(opened, 1 << 20), row["size"], row["start"],
                                         min(row["size"], row["start"] + split_bytes)):
                    held.append(parse_record(record))
                    size += len(record)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, _RECORD_TYPE)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, _RECORD_TYPE)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORDS)


def page_records(pages: DataFrame) -> DataFrame:
    """Records for ``page_id, url, html``, ready to be written.

    Pages with equal payloads of at least ``LEAST_SHARED`` bytes refer to the one of smallest id. Rows that share this id
    are all written with their payload, and a row without id refers to the others. Null html is an empty payload.
    """
    uri = lambda page: F.concat(F.lit(PAGE_URI), F.url_encode(page.cast("string")))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn(
        "digest", F.when(F.octet_length("payload") >= LEAST_SHARED, F.sha2("payload", 256)))
    first = rows.filter("digest is not null").groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    other = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    return rows.join(first, "digest", "left").select(
        F.coalesce(uri(F.col("page_id")), F.lit(PAGE_URI)).alias("record_id"), "url", "payload",
        F.when(other, uri(F.col("first"))).alias("refers_to"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page and read the archives back: size, digest and kind of record of each page."""
    pages = spark.read.parquet(table_path(source_dir, "pages"))
    archives = write_archives(page_records(pages), f"{shared_root(spark)}/ledgerlake/archives-{uuid.uuid4().hex}")
    kind = dict(pages.dtypes)["page_id"]
    page = lambda uri: F.url_decode(F.nullif(F.substring_index(uri, "/", -1), F.lit(""))).cast(kind)
    return read_archives(archives).filter("record_type in ('response', 'revisit')").select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page(F.col("refers_to")).alias("refers_to"))
