"""Web archives (WARC 1.1): writing pages as records and reading records back as chunks.

Payloads pass in chunks in both directions: a record is read as rows of record
id and chunk number, each with the digest of all bytes so far, so no step has
to hold a whole decompressed record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import checkpoint

CHUNK_BYTES = 1 << 20
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_ID = "urn:page:"
CHUNK_ROW = (
    "page_id long, chunk_no int, last boolean, data binary, bytes_so_far long, digest_so_far string, "
    "record_type string, refers_to long, payload_digest string, payload_bytes long"
)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _head(page: int, url: str | None, date: str, digest: str, size: int, refers_to: int | None) -> bytes:
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{page}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {size}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(_HTTP_HEAD) + (size if refers_to is None else 0)}",
    ]
    if url:
        lines.append("WARC-Target-URI: " + " ".join(url.split()))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_ID}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, n = f"{root}/pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page, url, html, refers_to in zip(*batch.columns, strict=True):
                    payload = memoryview(html.as_buffer() or b"") if html.is_valid else memoryview(b"")
                    digest = hashlib.sha1(payload)
                    head = _head(page.as_py(), url.as_py(), date, _base32(digest.digest()), len(payload), refers_to.as_py())
                    member = zlib.compressobj(1, wbits=31)  # each record is a gzip member of its own
                    out.write(member.compress(head + _HTTP_HEAD))
                    if not refers_to.is_valid:
                        for at in range(0, len(payload), CHUNK_BYTES):
                            out.write(member.compress(payload[at : at + CHUNK_BYTES]))
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    n += 1
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n])], names=["path", "records"])

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each page and return the archives: (path, records).

    ``pages`` needs page_id (unique, not null), url and html; a null html is an
    empty payload. Of pages with equal payloads of at least
    ``min_revisit_bytes`` bytes, the one with the smallest id is a response and
    the others are revisits that refer to it. ``folder`` must be shared by all
    executors. Every attempt of a task writes a file of its own, and only files
    of attempts that succeeded are returned.
    """
    payload = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("digest"))
    first = digested.where(F.octet_length(payload) >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    records = digested.join(first, "digest", "left").select(
        "page_id", "url", F.col("html").cast("binary").alias("html"), F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    )
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    return checkpoint(records.mapInArrow(_writer(folder, date), "path string, records long"))


def _members(stream) -> Iterator[tuple[bytes, bool]]:
    """Decompressed pieces of a gzip file, each with whether its member ends there."""
    inflate, rest = zlib.decompressobj(31), b""
    while rest or (rest := stream.read(CHUNK_BYTES)):
        piece = inflate.decompress(rest, CHUNK_BYTES)
        rest = inflate.unconsumed_tail
        ended = inflate.eof
        if ended:
            rest, inflate = inflate.unused_data, zlib.decompressobj(31)
        yield piece, ended


def _records(stream) -> Iterator[tuple]:
    """Chunk rows of an archive whose records are gzip members."""
    head, fields, left, chunk, digest, done = b"", None, 0, 0, hashlib.sha1(), 0
    for piece, ended in _members(stream):
        if fields is None:
            head += piece
            block = head.find(b"\r\n\r\n")
            body = head.find(b"\r\n\r\n", block + 4) if block >= 0 else -1
            if body < 0:
                continue
            lines = head[:block].decode().split("\r\n")[1:]
            fields = {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}
            left = int(fields["content-length"]) - (body - block)
            piece, digest, chunk, done = head[body + 4 :], hashlib.sha1(), 0, 0
        data = piece[:left]
        left, done = left - len(data), done + len(data)
        digest.update(data)
        if data or ended:
            refers_to = fields.get("warc-refers-to")
            yield (
                int(fields["warc-record-id"][len(_ID) + 1 : -1]), chunk, ended, data, done, _base32(digest.digest()), fields["warc-type"],
                refers_to and int(refers_to[len(_ID) + 1 : -1]), fields["warc-payload-digest"].removeprefix("sha1:"), int(fields["x-payload-length"]),
            )
            chunk += 1
        if ended:
            head, fields = b"", None


def _reader(folder: str, with_data: bool):
    types = [pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = [c.split()[0] for c in CHUNK_ROW.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        for paths in batches:
            for path in paths.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for row in _records(stream):
                        size += len(row[3])
                        rows.append(row if with_data else (*row[:3], None, *row[4:]))
                        if size >= 4 * CHUNK_BYTES:
                            yield batch(rows)
                            rows, size = [], 0
                if rows:
                    yield batch(rows)

    return run


def read_archives(archives: DataFrame, folder: str, with_data: bool = True) -> DataFrame:
    """The chunk table of ``archives`` (path): a row for each record and chunk, in columns CHUNK_ROW.

    ``digest_so_far`` and ``bytes_so_far`` cover the payload up to and with the
    chunk, so those of the last chunk are the payload's. A record without
    payload has one empty chunk. Without ``with_data`` the bytes are dropped
    after they are digested.
    """
    paths = archives.select("path")
    spread = paths.repartition(max(1, min(archives.count(), 10_000)), "path")
    return spread.mapInArrow(_reader(folder, with_data), CHUNK_ROW)
