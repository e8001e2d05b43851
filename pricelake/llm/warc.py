"""Web archives: pages to sharded WARC files and back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "file string, records long, bytes long, first_page long, last_page long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
RECORD_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str) -> int | None:
    number = urn.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit has headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": _urn(refers_to) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None) + "\r\n"
    member = zlib.compressobj(5, wbits=31)
    return member.compress(head.encode() + block + b"\r\n\r\n") + member.flush()


class ShardWriter:
    """Files ``<first page>-<digest>.warc.gz`` of about ``roll_bytes`` each.

    A file is written under a temporary name of its own and renamed when whole.
    Its final name follows from its content, so a repeated task only replaces
    files by equal ones.
    """

    def __init__(self, folder: str, roll_bytes: int):
        self._store, self._folder = FileSystem.from_uri(folder)
        self._roll_bytes = roll_bytes
        self._open = None

    def write(self, page_id: int | None, data: bytes) -> tuple | None:
        """Add a record; returns the manifest row of a file that became full."""
        if self._open is None:
            self._temporary = f"{self._folder}/.{uuid.uuid4().hex}.tmp"
            self._open, self._sum = self._store.open_output_stream(self._temporary, compression=None), hashlib.sha256()
            self._records, self._bytes, self._first = 0, 0, page_id
        self._open.write(data)
        self._sum.update(data)
        self._records, self._bytes, self._last = self._records + 1, self._bytes + len(data), page_id
        return self.close() if self._bytes >= self._roll_bytes else None

    def close(self) -> tuple | None:
        if self._open is None:
            return None
        self._open.close()
        self._open = None
        name = f"{self._first or 0:020d}-{self._sum.hexdigest()[:16]}.warc.gz"
        self._store.move(self._temporary, f"{self._folder}/{name}")
        return name, self._records, self._bytes, self._first, self._last


def _write_shards(folder: str, roll_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, files = ShardWriter(folder, roll_bytes), []
        current, copies = None, {}
        for batch in batches:
            for page_id, is_page, url, payload, refers_to, sha1 in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current != (page_id,):
                    current, copies = (page_id,), {}
                if not is_page:  # sorts before the page's own row
                    copies[sha1] = refers_to
                    continue
                key = hashlib.sha1(payload).hexdigest()
                files.append(shards.write(page_id, record(page_id, url, payload, copies.get(key), key in copies, date)))
                copies.setdefault(key, page_id)  # a repeated row revisits the first
        files = [file for file in [*files, shards.close()] if file]
        yield pa.RecordBatch.from_pylist([dict(zip(("file", "records", "bytes", "first_page", "last_page"), file, strict=True)) for file in files], schema=pa.schema([("file", pa.string()), *((name, pa.int64()) for name in ("records", "bytes", "first_page", "last_page"))]))

    return write


def write_archive(pages: DataFrame, folder: str, roll_bytes: int = 1 << 28, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write every row of ``pages`` (``page_id, url, html``) as a WARC record under ``folder``.

    Records are range-sorted by ``page_id`` over the tasks.  Of pages with equal
    payloads the one with the largest ``page_id`` is a response; the others
    revisit it and carry no payload.  Only files that ``folder/manifest`` lists
    belong to the archive; it is committed last.  ``folder`` must be open to
    all executors.  ``date`` stamps all records, so equal pages give equal files.

    A null ``html`` is an empty payload and a null ``url`` leaves its header
    out.  Pages without id come first; they revisit a page with an id if any has
    their payload.  Rows that repeat both id and payload revisit the first of
    them.  Other columns are ignored; an empty table gives an empty manifest.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    source = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    digests = source.select("page_id", F.sha1("payload").alias("sha1"))
    kept = digests.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    revisits = digests.join(kept, "sha1").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct()
    nothing = F.lit(None)
    rows = revisits.select("page_id", F.lit(False).alias("is_page"), nothing.cast("string").alias("url"), nothing.cast("binary").alias("payload"), "refers_to", "sha1").unionByName(
        source.select("page_id", F.lit(True).alias("is_page"), "url", "payload", nothing.cast("long").alias("refers_to"), nothing.cast("string").alias("sha1"))
    )
    ordered = rows.repartitionByRange("page_id").sortWithinPartitions("page_id", "is_page", "url")
    ordered.mapInArrow(_write_shards(folder, roll_bytes, date), MANIFEST).write.parquet(f"{folder.rstrip('/')}/manifest")


def _read_record(stream: gzip.GzipFile) -> tuple | None:
    if not stream.readline():
        return None
    headers = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(": ")
        headers[name] = value
    block = stream.read(int(headers["Content-Length"]))
    stream.read(4)
    http, _, payload = block.partition(b"\r\n\r\n")
    size, stated = int(http.rpartition(b": ")[2]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and digest(payload) != stated:
        raise ValueError(f"damaged payload of record {headers['WARC-Record-ID']}")
    return _page_id(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"], _page_id(headers["WARC-Refers-To"]) if revisit else None, size, stated, None if revisit else payload


def _read_shards(folder: str, batch_bytes: int = 1 << 24):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{file}", compression=None, buffer_size=1 << 20) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    while row := _read_record(stream):
                        rows.append(row)
                        size += row[4]
                        if size >= batch_bytes:
                            yield _records(rows)
                            rows, size = [], 0
                if rows:
                    yield _records(rows)

    return read


def _records(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), RECORD_SCHEMA, strict=True)], schema=RECORD_SCHEMA)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload``.

    Size and SHA-1 (base 32) are those of the full payload, also for revisits,
    whose ``payload`` is null.  A payload that does not match its digest fails
    the read.
    """
    files = spark.read.schema(MANIFEST).parquet(f"{folder.rstrip('/')}/manifest").select("file")
    # An explicit number of partitions is kept, however little the file names weigh.
    return files.repartition(max(1, files.count()), "file").mapInArrow(_read_shards(folder), RECORDS)
