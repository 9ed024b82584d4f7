"""Archived pages come back byte for byte, and only first copies keep a payload."""

from __future__ import annotations

import base64
import hashlib

from opskpi.llm import queries, warc

PAGES = [  # made-up pages
    (5, "http://a.example/x", "<p>same</p>"), (2, "http://b.example/", "<p>same</p>"), (9, None, "<p>same</p>"),
    (3, "http://c.example/ü", "é漢🙂\r\n\r\n"), (4, "http://d.example/", None), (6, "http://e.example/", ""), (7, "u", "x" * 100_000),
]
SCHEMA = "page_id long, url string, html string"


def _archive(spark, work_dir, pages, **options):
    warc.write_archive(spark.createDataFrame(pages, SCHEMA), f"{work_dir}/archive", **options)
    return warc.read_archive(spark, f"{work_dir}/archive")


def test_digests_types_and_references(spark, work_dir):
    found = {r.page_id: r for r in _archive(spark, work_dir, PAGES).collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first = min(i for i, _, other in PAGES if (other or "") == (html or ""))
        row = found[page_id]
        assert bytes(row.payload) == payload and row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if first == page_id else ("revisit", first))
    assert spark.read.parquet(f"{work_dir}/archive/payloads").count() == len({html or "" for _, _, html in PAGES})


def test_record_lengths_match_their_headers(spark, work_dir):
    for row in warc.with_record(_archive(spark, work_dir, PAGES)).collect():
        head, block = bytes(row.record).split(b"\r\n\r\n", 1)
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert head.startswith(b"WARC/1.1\r\n")
        assert int(fields[b"Content-Length"]) == len(block) - 4
        assert block.endswith(b"\r\n\r\n")


def test_short_payloads_stay_responses_and_nothing_stays_nothing(spark, tmp_path):
    small = _archive(spark, tmp_path / "a", PAGES, min_revisit_bytes=100)
    assert small.filter("record_type = 'revisit'").count() == 0
    assert _archive(spark, tmp_path / "b", []).count() == 0


def _record(pages, page_id: int, url: str | None, html: str | None) -> bytes:
    """A page's WARC record, built in plain Python."""
    def identity(i: int) -> str:
        h = hashlib.md5(f"page:{i}".encode()).hexdigest()
        return f"<urn:uuid:{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}>"

    payload = (html or "").encode()
    first = min(i for i, _, other in pages if (other or "") == (html or ""))
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first == page_id else b"")
    fields = ["WARC/1.1", f"WARC-Type: {'response' if first == page_id else 'revisit'}", f"WARC-Record-ID: {identity(page_id)}",
              "WARC-Date: 1970-01-01T00:00:00Z", *([f"WARC-Target-URI: {url}"] if url is not None else []),
              f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"]
    if first != page_id:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {identity(first)}"]
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_the_query_rebuilds_every_record(spark, work_dir):
    """Most of the made-up pages share one payload; clashing columns are ignored."""
    pages = PAGES + [(i, f"http://m.example/{i}", "<b>everywhere</b>") for i in range(100, 400)]
    table = spark.createDataFrame([(*p, "x", 1) for p in pages], f"{SCHEMA}, payload string, record_type int")
    table.write.parquet(f"{work_dir}/pages.parquet")
    found = {r.page_id: r for r in queries.archived_pages(spark, work_dir).collect()}
    assert len(found) == len(pages)
    for page in pages:
        assert found[page[0]].record_sha256 == hashlib.sha256(_record(pages, *page)).hexdigest()
        assert found[page[0]].payload_bytes == len((page[2] or "").encode())
