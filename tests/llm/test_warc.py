"""Tests that WARC archives round-trip and that byte-range reads match a sequential read.

All pages and archive corruption are synthetic.
"""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import random_text, read_stored_rows, with_conflicting_columns
from tests.support.comparing import assert_rows_equal
from tickdock.llm.datasets import SCHEMAS
from tickdock.llm.reports import archived_pages
from tickdock.llm.warc.members import GzipMemberScanner
from tickdock.llm.warc.reader import read_warc
from tickdock.llm.warc.records import encode_record
from tickdock.llm.warc.revisits import resolve_revisits
from tickdock.llm.warc.writer import write_warc


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def resource(payload):
    header = b"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n line\r\nContent-Length: %d\r\n\r\n"
    return header % len(payload) + payload + b"\r\n\r\n"


def make_gzip_member(payload):
    """Wrap a record in an uncompressed gzip member so that its payload appears verbatim."""
    return gzip.compress(resource(payload), compresslevel=0)


@pytest.mark.parametrize("range_bytes", [997, 16_384, 70_001, 10**9])
def test_range_scans_read_each_member_once_despite_nested_archives_and_corruption(
    range_bytes,
):
    rng = random.Random(1)

    def make_small_members(count):
        return [
            make_gzip_member(rng.randbytes(rng.randrange(3000))) for _ in range(count)
        ]

    corrupt_parts = [
        b"\x1f\x8b\x08 no member",
        gzip.compress(b"no record"),
        make_gzip_member(b"x" * 99)[:-30],
    ]
    parts = [
        corrupt_parts[0],
        *make_small_members(50),
        make_gzip_member(b"".join(make_small_members(2))),
        make_gzip_member(b"".join(make_small_members(120))),
        make_gzip_member(b"\x1f\x8b\x08" * 50),
        *make_small_members(3),
        corrupt_parts[1],
        *make_small_members(3),
        corrupt_parts[2],
    ]
    content = b"".join(parts)
    members = [
        member
        for start in range(0, len(content), range_bytes)
        for member in GzipMemberScanner(pa.BufferReader(content), len(content)).members(
            start, min(start + range_bytes, len(content))
        )
    ]
    assert [content[member.start : member.end] for member in members] == parts
    assert [len(member.records) for member in members] == [
        part not in corrupt_parts for part in parts
    ]


def test_reads_third_party_archives_and_reports_corruption(spark, tmp_path):
    (tmp_path / "a b.warc.gz").write_bytes(
        gzip.compress(resource(b"one") + resource(b"two"))
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        make_gzip_member(b"whole") + make_gzip_member(b"cut")[:-9]
    )
    (tmp_path / "empty.warc.gz").touch()
    records = read_warc(spark, str(tmp_path), range_bytes=16)
    valid_rows = [
        ("resource", payload, "folded line") for payload in (b"one", b"two", b"whole")
    ]
    assert_rows_equal(
        records.select("record_type", "payload", "headers.note"),
        [*valid_rows, ("damaged", None, None)],
    )


def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, target):
    long_text = random_text(200_000, 1)
    cases = [
        *((n, f"http://hot.example/{n}", "<p>é🙂</p>", 140) for n in range(100, 140)),
        (None, "http://hot.example/", "<p>é🙂</p>", 140),
        (140, "http://hot.example/last", "<p>é🙂</p>", None),
        (1, None, None, 2),
        (2, "http://a.example/\r\nWARC-Type: revisit", "", None),
        (3, "http://a.example/twice", "\r\n\r\nWARC/1.1\r\n\r\n", None),
        (3, "http://a.example/twice", "\r\n\r\nWARC/1.1\r\n\r\n", None),
        (None, "", "no id", None),
        (4, "http://a.example/long", long_text, None),
    ]
    pages = spark.createDataFrame([case[:3] for case in cases], SCHEMAS["pages"])
    index = write_warc(
        with_conflicting_columns(pages, "payload", "original", "content"), target
    )
    records = read_warc(spark, target, range_bytes=50_000).cache()
    id_cols = [
        col("headers")[name].cast("bigint") for name in ("page-id", "refers-to-page-id")
    ]
    assert_rows_equal(
        records.select(
            *id_cols, "record_type", "payload", "payload_bytes", "payload_digest"
        ),
        [
            (
                n,
                refers_to,
                *(("revisit", None) if refers_to else ("response", body)),
                len(body),
                digest(html),
            )
            for n, _, html, refers_to in cases
            for body in [(html or "").encode()]
        ],
    )
    assert_rows_equal(
        records.select("offset", "length"), index.select("offset", "length").collect()
    )

    headers = [row.headers for row in records.unpersist().collect()]
    response_ids = {
        fields["warc-record-id"]
        for fields in headers
        if fields["warc-type"] == "response"
    }
    assert {
        fields["warc-refers-to"] for fields in headers if "warc-profile" in fields
    } < response_ids
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(target).glob("*.gz")
    )
    assert decompressed.count("<p>é🙂</p>".encode()) == 1


def test_reads_bare_line_feeds_and_bracketed_uris_from_other_crawlers(spark, tmp_path):
    fields = {
        "WARC-Type": "response",
        "WARC-Target-URI": "<http://a.example/>",
        "Content-Type": "application/http;msgtype=response",
    }
    body = b"one\r\n\r\ntwo"
    record = encode_record(fields, b"HTTP/1.0 200 OK\nServer: very\n old\n\n" + body)
    (tmp_path / "old.warc.gz").write_bytes(gzip.compress(record))
    [row] = read_warc(spark, str(tmp_path)).collect()
    assert (row.url, row.payload) == ("http://a.example/", body)
    assert row.http_headers == {"server": "very old"}


def test_empty_input_writes_no_records(spark, target):
    write_warc(spark.createDataFrame([], SCHEMAS["pages"]), target)
    assert read_warc(spark, target).collect() == []


def test_report_covers_every_page(spark, sample_data):
    pages = read_stored_rows(sample_data, "pages", "page_id", "html")
    max_id_by_html = {html: page_id for page_id, html in sorted(pages)}
    assert_rows_equal(
        archived_pages(spark, sample_data),
        [
            (n, len(html.encode()), digest(html))
            + (
                ("response", None)
                if n == max_id_by_html[html]
                else ("revisit", max_id_by_html[html])
            )
            for n, html in pages
        ],
    )


def test_resolves_revisit_payloads_when_original_is_present(spark, target):
    pages = [
        (1, "é"),
        (2, "é"),
        (2, "é"),
        (3, None),
        (4, ""),
        (5, "once"),
        (6, "x"),
        (7, "x"),
    ]
    rows = [(page_id, None, html) for page_id, html in pages]
    write_warc(spark.createDataFrame(rows, SCHEMAS["pages"]), target)
    page_id = col("headers")["page-id"].cast("bigint")
    resolved = resolve_revisits(read_warc(spark, target).filter(page_id != 7))
    expected_payloads = [(n, (html or "").encode()) for n, html in pages[:-2]]
    assert_rows_equal(
        resolved.select(page_id, "payload"), [*expected_payloads, (6, None)]
    )
