"""Web archives (WARC 1.1): written by tasks, read back sequentially.

Every record is a gzip member of its own. The reader inflates the stream piece by piece,
frames records by their content length and verifies their digests.
"""

from __future__ import annotations

import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.files import locate
from pluvio.session import scratch_dir, stored

READ_BYTES = 1 << 18
# A new archive file is begun once this many compressed bytes are written.
FILE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"

READ_SCHEMA = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


@dataclass
class Record:
    """One archived record: its named fields (lower-case names) and its block."""

    fields: dict[str, str]
    block: bytes


def _digest(content: bytes) -> str:
    return "sha1:" + b32encode(sha1(content).digest()).decode()


def format_record(fields: dict[str, str], block: bytes) -> bytes:
    """A record as one gzip member. Adds block digest and content length."""
    named = fields | {"WARC-Block-Digest": _digest(block), "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in named.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 16 + zlib.MAX_WBITS)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The inflated pieces of each gzip member. A member must be used up before the next."""
    rest = stream.read(READ_BYTES)

    def pieces() -> Iterator[bytes]:
        nonlocal rest
        inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        while not inflater.eof:
            if not rest and not (rest := stream.read(READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            piece = inflater.decompress(rest, READ_BYTES)
            rest = inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            if piece:
                yield piece
        rest = rest or stream.read(READ_BYTES)

    while rest:
        yield pieces()


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode().split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an archive, one in memory at a time.

    Raises ValueError for a record that is cut short, too long, or doesn't match its block
    or payload digest. An empty stream has no records.
    """
    for pieces in _members(stream):
        data = bytearray()
        for piece in pieces:
            data += piece
        head, found, rest = bytes(data).partition(b"\r\n\r\n")
        if not found or not head.startswith(b"WARC/"):
            raise ValueError("a gzip member doesn't hold a record")
        fields = _fields(head)
        length = int(fields["content-length"])
        if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"{fields.get('warc-record-id')}: the block isn't {length} bytes long")
        record = Record(fields, rest[:length])
        if fields.get("warc-block-digest", own := _digest(record.block)) != own:
            raise ValueError(f"{fields.get('warc-record-id')}: the block digest differs")
        if fields["warc-type"] == "response" and fields["warc-payload-digest"] != _digest(http_parts(record)[1]):
            raise ValueError(f"{fields.get('warc-record-id')}: the payload digest differs")
        yield record


def http_parts(record: Record) -> tuple[dict[str, str], bytes]:
    """The HTTP fields of a record's block and the payload that follows them."""
    head, _, payload = record.block.partition(b"\r\n\r\n")
    return _fields(head), payload


def _page_record(page_id: int | None, url: str | None, payload: bytes, holder: int | None, date: str) -> bytes:
    revisit = holder is not None and holder != page_id
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": _digest(payload),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{PAGE_URN}{holder}>"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(fields, http.encode() + (b"" if revisit else payload))


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write this task's pages; one row for each finished file.

    File names are random, so a task that runs again never touches the files of its first
    attempt, and only files of the attempt that succeeds are listed.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    files, out, size = [], None, 0
    store, path = locate(folder)
    for batch in batches:
        for page_id, url, payload, holder in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "holder"))):
            if out is None or size > FILE_BYTES:
                if out:
                    out.close()
                name = f"pages-{uuid4().hex}.warc.gz"
                files.append(f"{folder}/{name}")
                out, size = store.open_output_stream(f"{path}/{name}", compression=None), 0
            record = _page_record(page_id.as_py(), url.as_py(), payload.as_py() or b"", holder.as_py(), date)
            out.write(record)
            size += len(record)
    if out:
        out.close()
    yield pa.RecordBatch.from_arrays([pa.array(files, pa.string())], ["file"])


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 1000) -> DataFrame:
    """Archive pages (page_id, url, html) under `folder`; returns the list of files.

    Of pages with equal payloads of at least `revisit_bytes` bytes, the one with the largest
    page_id holds the payload and the others are revisits of it. Repeated rows of that page
    hold it too. A null html is an empty payload. A null url is left out of the record. Pages
    without page_id are revisits if another page holds their payload. Other columns are
    ignored.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.when(F.length("payload") >= revisit_bytes, F.sha1("payload")))
    holders = (
        rows.where("digest is not null").groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    store, path = locate(folder)
    store.create_dir(path)
    shared = rows.join(holders, "digest", "left").select("page_id", "url", "payload", "holder")
    return stored(shared.mapInArrow(partial(_write, folder=folder), "file string"), "archive-list")


def _page_id(field: str | None) -> int | None:
    number = (field or "").strip("<>").removeprefix(PAGE_URN)
    return int(number) if number else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = [c.split()[0] for c in READ_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)

    for files in batches:
        for uri in files.column("file").to_pylist():
            store, path = locate(uri)
            rows = []
            with store.open_input_stream(path, compression=None) as stream:
                for record in read_records(stream):
                    fields, (http, _) = record.fields, http_parts(record)
                    digest = b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                    ids = _page_id(fields["warc-record-id"]), _page_id(fields.get("warc-refers-to"))
                    rows.append((ids[0], fields.get("warc-target-uri"), int(http["content-length"]), digest, fields["warc-type"], ids[1]))
                    if len(rows) == 10_000:
                        yield batch(rows)
                        rows = []
            yield batch(rows)


def read_archives(files: DataFrame) -> DataFrame:
    """One row per record of the listed files, each file read by one task."""
    return files.repartition(max(1, files.count())).mapInArrow(_read, READ_SCHEMA)


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Archive pages in the session's shared folder and read the records back."""
    return read_archives(write_archives(pages, scratch_dir(pages.sparkSession, "archives")))
