"""Web archives (WARC): writing pages as records, and a sequential reader.

Every record is a gzip member of its own.  The reader decompresses an archive piece
by piece, frames each record by its content length and checks the digests that it
states, so it holds one record at a time however long the archive is.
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
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.joins import bounded_broadcast

#: Compressed bytes read at a time.
CHUNK = 1 << 20
#: Payloads that occur several times up to which their table is sent to every task.
MAX_SHARED = 500_000
_END = b"\r\n"


class ArchiveError(ValueError):
    """An archive that is cut short, malformed or does not match its digests."""


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The body of the HTTP message in the block; empty for a revisit."""
        return self.block.partition(_END * 2)[2]

    @property
    def http_headers(self) -> dict[str, str]:
        return _fields(self.block.partition(_END * 2)[0].split(_END)[1:])


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8").partition(":") for line in lines if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def write_record(page_id: int | None, url: str | None, payload: bytes, response: int | None, date: str) -> bytes:
    """One compressed record: a response, or a revisit of the page ``response`` with the same payload.

    A revisit keeps the HTTP headers, and with them the payload's length, but not the payload.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = response is not None
    block = http if revisit else http + payload
    # Header values must stay on their line.
    target = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"urn:page:{page_id}"
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        headers["WARC-Refers-To"] = f"<urn:page:{response}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = b"WARC/1.1\r\n" + b"".join(f"{name}: {value}\r\n".encode() for name, value in headers.items())
    return zlib.compress(head + _END + block + _END * 2, wbits=31)


def _members(archive: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of an archive, each as pieces of its decompressed bytes."""
    data = archive.read(CHUNK)

    def pieces(inflate) -> Iterator[bytes]:
        nonlocal data
        while not inflate.eof:
            if not data and not (data := archive.read(CHUNK)):
                raise ArchiveError("the archive ends inside a record")
            try:
                yield inflate.decompress(data, CHUNK)
            except zlib.error as error:
                raise ArchiveError(f"a record cannot be decompressed: {error}") from error
            data = inflate.unused_data if inflate.eof else inflate.unconsumed_tail

    while data or (data := archive.read(CHUNK)):
        yield pieces(zlib.decompressobj(wbits=31))


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """All records of an archive in order.

    Raises :class:`ArchiveError` for a record that is cut short, whose length is not
    what it states, or whose block or payload does not match its digest.
    """
    for member in _members(archive):
        data, size = bytearray(), None
        for piece in member:
            data += piece
            if size is None and (end := data.find(_END * 2)) >= 0:
                first, *lines = bytes(data[:end]).split(_END)
                headers = _fields(lines)
                if not first.startswith(b"WARC/1.") or not headers.get("content-length", "").isdigit():
                    raise ArchiveError("a record has no valid header")
                start, size = end + 4, int(headers["content-length"])
        if size is None or len(data) != start + size + 4 or not data.endswith(_END * 2):
            raise ArchiveError("a record is not as long as it states")
        record = Record(headers, bytes(data[start : start + size]))
        checks = {"warc-block-digest": record.block}
        if headers.get("warc-type") != "revisit":
            checks["warc-payload-digest"] = record.payload
        for name, content in checks.items():
            if name in headers and headers[name] != f"sha1:{digest(content)}":
                raise ArchiveError(f"{name} of {headers.get('warc-record-id')} does not match")
        yield record


def _page_id(urn: str | None) -> int | None:
    text = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(text) if text not in ("", "None") else None


def write_archives(
    pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0
) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``.

    Of pages with the same payload of at least ``min_revisit_bytes`` the one with the
    largest id becomes a response and the others revisit it; a page without an id is
    a revisit if any of them has one.  Null html is an empty payload.  Every task
    writes an archive of its own straight to ``folder``, a URI that pyarrow can
    open (``file``, ``hdfs``, ``s3``, ``gs``).  Returns ``path`` and ``records`` of the archives, which are
    fixed once that table is written: what a lost or repeated task leaves is not in it.
    """
    html = F.coalesce(pages["html"], F.lit(""))
    rows = pages.select(pages["page_id"].alias("page_id"), pages["url"].alias("url"), html.alias("html"), F.unhex(F.sha1(html)).alias("sha1"))
    long_enough = rows.where(F.octet_length("html") >= min_revisit_bytes)
    shared = long_enough.groupBy("sha1").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1 and response is not null")
    placed = rows.join(bounded_broadcast(shared.drop("n"), MAX_SHARED), "sha1", "left").drop("sha1")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        system.create_dir(root, recursive=True)
        with system.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page_id, url, html, response in zip(*(c for c in batch.columns), strict=True):
                    own, other = page_id.as_py(), response.as_py()
                    out.write(write_record(own, url.as_py(), html.as_py().encode(), None if own == other else other, date))
                records += batch.num_rows
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return placed.select("page_id", "url", "html", "response").mapInArrow(write, "path string, records long")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read archives (a table with ``path``) back, one task each: a row per record.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type``
    and, for revisits, ``refers_to``.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with system.open_input_stream(path, compression=None) as archive:
                    rows = []
                    for record in read_records(archive):
                        h = record.headers
                        payload = h["warc-payload-digest"].removeprefix("sha1:")
                        size = int(record.http_headers["content-length"])
                        rows.append((_page_id(h["warc-record-id"]), size, payload, h["warc-type"], _page_id(h.get("warc-refers-to"))))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                columns = zip(*rows, strict=True) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
