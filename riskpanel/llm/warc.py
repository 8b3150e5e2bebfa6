"""WARC archives: one gzip member per record, written and read one after another.

The reader decompresses member by member as bytes arrive, cuts records by their
content length and verifies their digests, so it holds one record at a time
however long an archive is.

* Null payloads are written as empty ones, null URLs without a target.
* Equal payloads from ``LEAST_REVISIT`` bytes on are stored once, under the
  largest id; the others refer to it.  Repeated rows with that id are stored again.
* Rows without an id are stored in full and come back without an id.
* A damaged or truncated archive raises ``ValueError``.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.session import scratch_path, stored

LEAST_REVISIT = 1_000
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
DATE = "1970-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(name: str, url: str | None, payload: bytes, refers_to: str | None = None, date: str = DATE) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else None,
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "WARC-Profile": REVISIT if refers_to else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


@dataclass
class Record:
    """A record read back: its headers, HTTP headers and payload."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The decompressed chunks of each gzip member."""
    waiting = stream.read(READ_BYTES)

    def chunks() -> Iterator[bytes]:
        nonlocal waiting
        unpacker = zlib.decompressobj(wbits=31)
        while not unpacker.eof:
            if not waiting:
                raise ValueError("the archive ends within a record")
            try:
                yield unpacker.decompress(waiting)
            except zlib.error as error:
                raise ValueError(f"damaged gzip member: {error}") from error
            waiting = unpacker.unused_data or stream.read(READ_BYTES)

    while waiting:
        yield chunks()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Records of an archive in order, each checked against its length and digests."""
    for chunks in _members(stream):
        data = bytearray()
        for chunk in chunks:
            data += chunk
        head, found, rest = bytes(data).partition(b"\r\n\r\n")
        headers = _fields(head)
        length = int(headers.get("Content-Length", -1))
        if not found or not head.startswith(b"WARC/") or length < 0 or rest[length:] != b"\r\n\r\n":
            raise ValueError("a record's length does not match its header")
        block = rest[:length]
        if _digest(block) != headers["WARC-Block-Digest"]:
            raise ValueError(f"wrong digest in {headers['WARC-Record-ID']}")
        http, _, payload = block.partition(b"\r\n\r\n")
        if headers["WARC-Type"] == "response" and _digest(payload) != headers["WARC-Payload-Digest"]:
            raise ValueError(f"wrong payload digest in {headers['WARC-Record-ID']}")
        yield Record(headers, _fields(http), payload)


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``name``, ``url``, ``payload`` and ``refers_to`` to archives in a shared folder.

    Returns their paths.  A repeated task writes under new names, so only the
    files in the result belong to the run.
    """
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        paths, out = [], None
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                name, url, payload, refers_to = (x.as_py() for x in row)
                if out is None or out.tell() > archive_bytes:
                    if out:
                        out.close()
                    paths.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = system.open_output_stream(f"{root}/{paths[-1]}", compression=None)
                out.write(record_bytes(name or "", url, payload or b"", refers_to))
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{p}" for p in paths], pa.string())], ["path"])

    return stored(pages.select("name", "url", "payload", "refers_to").mapInArrow(write, "path string"), "archives")


RECORD = "name string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def read_archives(paths: DataFrame) -> DataFrame:
    """One row for each record of the archives: ids, type, and size and SHA-1 of the full payload."""

    def name(value: str | None) -> str | None:
        return (value or "").removeprefix("<urn:page:").removesuffix(">") or None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, at = fs.FileSystem.from_uri(path)
                rows = []
                with system.open_input_stream(at, compression=None) as stream:
                    for record in read_records(stream):
                        h = record.headers
                        digest = base64.b32decode(h["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        rows.append((name(h["WARC-Record-ID"]), h.get("WARC-Target-URI"), h["WARC-Type"], name(h.get("WARC-Refers-To")), int(record.http["Content-Length"]), digest))
                        if len(rows) == 10_000:
                            yield table(rows)
                            rows = []
                if rows:
                    yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 4 + [pa.int64(), pa.string()]
        columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["name", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"])

    # The rows are tiny but stand for whole files; a stated number keeps them apart.
    return paths.repartition(max(1, paths.count()), "path").mapInArrow(read, RECORD)


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``refers_to`` to ``page_id``, ``url`` and ``payload``: the page that holds an equal payload, if another does."""
    digest = F.sha1("payload")
    sizable = pages.where((F.octet_length("payload") >= LEAST_REVISIT) & F.col("page_id").isNotNull())
    sizable = sizable.select("page_id", digest.alias("digest"))
    holders = sizable.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    revisits = sizable.join(holders.where("refers_to > least").drop("least"), "digest").where("page_id < refers_to").distinct()
    return pages.withColumn("digest", digest).join(revisits, ["page_id", "digest"], "left").drop("digest")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and read them back.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    pages = with_revisits(pages.select("page_id", "url", payload))
    named = pages.select(F.col("page_id").cast("string").alias("name"), "url", "payload", F.col("refers_to").cast("string").alias("refers_to"))
    found = read_archives(write_archives(named, scratch_path(spark, "warc")))
    return found.select(F.col("name").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
