"""Web archives: exact round trips, and records of other writers joined into captures. All pages are made up."""

import base64
import gzip
import hashlib
import os
import tempfile

import pytest

from tickscope.llm.archives import read_captures, read_records, write_archives

PAGES = [
    (1, "http://a.example/x y", "<p>one\r\n\r\nWARC/1.1\r\n</p>"), (2, None, "same"), (3, "http://b.example", "same"),
    (9, "http://c.example", "same"), (4, "http://d.example", None), (5, "http://e.example", ""),
    (6, "http://f.example/\r\nX: y", "é\U0001f600\n" * 50000), (None, "http://g.example", "same"), (7, "u", "tiny"), (7, "u", "tiny")]
SCHEMA = "page_id long, url string, html string, payload string, digest string, id int"


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def number(record_id):
    found = record_id.removeprefix("<urn:capture:").removesuffix(">") if record_id else None
    return None if found in (None, "none") else int(found)


@pytest.mark.parametrize("compression, least", [("none", 0), ("gzip", 5)])
def test_round_trip(spark, compression, least):
    folder = os.path.join(tempfile.mkdtemp(), "warc")
    write_archives(spark.createDataFrame([(*p, "x", "y", 0) for p in PAGES], SCHEMA), folder, least, compression)
    rows = read_captures(spark, folder).collect()
    owner = {"same": 9, "": 5}
    expected = []
    for page_id, _, html in PAGES:
        text = html or ""
        first = owner.get(text) if len(text) >= least else None
        revisit = page_id is not None and first is not None and page_id < first
        expected.append((page_id, len(text.encode()), digest(text), "revisit" if revisit else "response",
                         first if revisit else None, None if revisit else text.encode()))
    got = [(number(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, number(r.refers_to),
            None if r.payload is None else bytes(r.payload)) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert all(r.request.startswith("GET ") and r.metadata and r.intact in (True, None) for r in rows)


def record(kind, name, block, *headers):
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *headers, f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def test_records_meet_across_files_whichever_names_the_other(spark):
    folder = tempfile.mkdtemp()
    http = "Content-Type: application/http"
    parts = {
        "a.warc.gz": [record("warcinfo", "i", b"software: x"), record("request", "q1", b"GET /1", "WARC-Concurrent-To: <r1>"),
                      record("response", "r2", b"HTTP/1.1 200\r\n\r\nbody", http, "WARC-Concurrent-To: <q2>", "WARC-Payload-Digest: sha1:BAD")],
        "b.warc.gz": [record("response", "r1", b"HTTP/1.1 200\r\n\r\n", http), record("request", "q2", b"GET /2"),
                      record("metadata", "m2", b"seed: 1", "warc-concurrent-to:", " <q2>"), record("resource", "r3", b"plain")]}
    for name, records in parts.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.writelines(map(gzip.compress, records))
    assert read_records(spark, folder).count() == 7
    rows = {r.record_id: r for r in read_captures(spark, folder).collect()}
    assert {k: (r.request, r.metadata, bytes(r.payload), r.intact) for k, r in rows.items()} == {
        "<r1>": ("GET /1", [], b"", True), "<r2>": ("GET /2", ["seed: 1"], b"body", False), "<r3>": (None, None, b"plain", True)}


def test_no_pages(spark):
    folder = os.path.join(tempfile.mkdtemp(), "warc")
    write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert read_captures(spark, folder).count() == 0
