"""Web archives: an exact round trip, and archives that must be refused."""

import base64
import hashlib
import io
import uuid
import zlib

import pytest

from tripflow.llm import warc
from tripflow.plans.store import new_work_dir

PAGES = [
    (1, "http://a.example/x?y=1", "<p>one</p>"),
    (2, None, None),
    (3, "http://a.example/\r\nX: 1", "<p>one</p>"),
    (4, "http://ä.example/ b", "é中🙂" * 40_000),
    (5, "u", "<p>one</p>"),
    (6, "u", ""),
    (6, "u", ""),
    (None, "u", "<p>one</p>"),
    (None, None, "alone\r\n\r\nWARC/1.1\r\n"),
]


def expected(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        alike = [p for p, _, h in pages if (h or "") == (html or "") and p is not None]
        response = max(alike, default=None)
        revisit = response is not None and page_id != response
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield (page_id, len(payload), digest, "revisit" if revisit else "response", response if revisit else None)


def test_pages_come_back_as_written(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, response string").repartition(3)
    folder = new_work_dir(spark, f"warc-{uuid.uuid4().hex[:6]}")
    warc.write_archives(pages, folder).write.parquet(f"{folder}-list")
    archives = spark.read.parquet(f"{folder}-list")
    found = [tuple(r) for r in warc.read_archives(archives, folder).collect()]
    assert sorted(found, key=repr) == sorted(expected(PAGES), key=repr)
    assert warc.write_archives(pages.limit(0), folder).agg({"records": "sum"}).first()[0] in (0, None)


def record(payload=b"body", **changes):
    data = zlib.decompress(warc.write_record(1, "u", payload, None, "2024-01-01T00:00:00Z"), wbits=31)
    for old, new in changes.values():
        data = data.replace(old, new)
    return zlib.compress(data, wbits=31)


def test_records_are_read_in_order_and_payloads_kept():
    archive = record(b"x" * 3_000_000) + record(b"") + record(b"a\r\n\r\nb")
    assert [r.payload for r in warc.read_records(io.BytesIO(archive))] == [b"x" * 3_000_000, b"", b"a\r\n\r\nb"]


@pytest.mark.parametrize(
    "archive",
    [
        record()[:-9],
        record(body=(b"body", b"bodY")),
        record(length=(b"\r\nContent-Length: ", b"\r\nContent-Length: 1")),
        record(version=(b"WARC/1.1", b"WORC/1.1")),
        record() + b"not gzip",
    ],
    ids=["cut short", "changed", "wrong length", "no header", "trailing bytes"],
)
def test_damaged_archives_are_refused(archive):
    with pytest.raises(warc.ArchiveError):
        list(warc.read_records(io.BytesIO(archive)))
