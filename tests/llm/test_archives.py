"""Pages come back from archives byte for byte, however their records are cut."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from toponorm.llm.archives import chunked, read_archives, unchunked, write_archives

PAGES = "page_id long, url string, html string, digest string"


def test_chunks():
    for size in (1, 7, 4096):
        for payload in (b"", b"x", b"0\r\n\r\n" * 9, bytes(range(256)) * 40):
            assert unchunked(chunked(payload, size)) == (payload, True)
    assert unchunked(b"3;name=x\r\nabc\r\n0\r\nTrailer: y\r\n\r\n") == (b"abc", True)
    assert unchunked(b"5\r\nabc") == (b"abc", False)
    assert unchunked(b"-5\r\nabc\r\n") == (b"", False)
    assert unchunked(b"") == (b"", False)


@pytest.mark.parametrize("segment_bytes", [50, 1 << 13])
def test_round_trip(spark, scratch, segment_bytes):
    long = "é" * 9000 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "z" * 300
    texts = {1: long, 2: long, 3: None, 4: "", 5: "short", 6: "short", 7: "a" * 100, 9: "a" * 100, 8: "a" * 100, -4: "\r\n\r\n" * 30,
             11: "\r\n\r\nWARC/1.0\r\nContent-Length: 0\r\n\r\n"}
    rows = [(i, f"http://host.test/{i}\n", text, "?") for i, text in texts.items()] + [(None, None, "b" * 200, "?")]
    write_archives(spark.createDataFrame(rows, PAGES).repartition(3), f"{scratch}/warc", "2026-01-01T00:00:00Z", segment_bytes)
    got = {r.record_id.split(":")[2]: r for r in read_archives(spark, f"{scratch}/warc").collect()}
    assert len(got) == len(rows) and all(r.complete for r in got.values())
    first = {2: 1, 8: 7, 9: 7}
    for i, _, text, _ in rows:
        r, payload = got["-" if i is None else str(i)], (text or "").encode()
        assert r.payload_digest == "sha256:" + hashlib.sha256(payload).hexdigest()
        if i in first:
            assert (r.record_type, r.refers_to.split(":")[2], r.declared_bytes) == ("revisit", str(first[i]), len(payload))
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("response", None, payload)


def test_repeated_rows_and_empty_tables(spark, scratch):
    rows = [(1, "u", "abc" * 99, "?")] * 2
    write_archives(spark.createDataFrame(rows, PAGES), f"{scratch}/twice", "2026-01-01T00:00:00Z", 64)
    assert [(r.record_type, r.payload) for r in read_archives(spark, f"{scratch}/twice").collect()] == [("response", b"abc" * 99)] * 2
    write_archives(spark.createDataFrame([], PAGES), f"{scratch}/none", "2026-01-01T00:00:00Z")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def test_archives_of_others(spark, scratch):
    """Made-up archives: segments in two files, one member a record, and damage that is told."""
    def record(block: bytes, *fields: str) -> bytes:
        return "\r\n".join(["WARC/1.0", *fields, f"content-length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"

    os.makedirs(f"{scratch}/own")
    one = [record(b"software: x\r\n", "WARC-Type: warcinfo", "WARC-Record-ID: <i>"),
           record(b"HTTP/1.1 200 OK\r\n\r\nab", "WARC-Type: response", "WARC-Record-ID: <r>", "WARC-Segment-Number: 1"),
           record(b"HTTP/1.1 200 OK\r\n\r\nab", "WARC-Type: response", "WARC-Record-ID: <gap>", "WARC-Segment-Number: 1")]
    two = [record(b"ef", "WARC-Type: continuation", "WARC-Record-ID: <3>", "WARC-Segment-Origin-ID: <r>", "WARC-Segment-Number: 3",
                  "WARC-Segment-Total-Length: 25"),
           record(b"ef", "WARC-Type: continuation", "WARC-Record-ID: <4>", "WARC-Segment-Origin-ID: <gap>", "WARC-Segment-Number: 3",
                  "WARC-Segment-Total-Length: 25"),
           record(b"cd", "WARC-Type: continuation", "WARC-Record-ID: <2>", "WARC-Segment-Origin-ID:", " <r>", "WARC-Segment-Number: 2"),
           record(b"cut off here", "WARC-Type: resource", "WARC-Record-ID: <c>")[:-9]]
    for name, records in (("one", one), ("two", two)):
        with open(f"{scratch}/own/{name}.warc.gz", "wb") as file:
            file.write(b"".join(map(gzip.compress, records)))
    got = {r.record_id: (r.record_type, r.payload, r.complete) for r in read_archives(spark, f"{scratch}/own").collect()}
    assert got == {"<i>": ("warcinfo", b"software: x\r\n", True), "<r>": ("response", b"abcdef", True),
                   "<gap>": ("response", b"abef", False), "<c>": ("resource", b"cut off", False)}
