"""Tests for WARC records and archive storage. All pages are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgermill.llm.archive import Archive
from ledgermill.llm.warc import (
    list_pages,
    read_warc_files,
    split_records,
    write_warc_files,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import prose

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_INJECTION_TEXT = (
    "é😀\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nWARC-Refers-To: <x>\r\n\r\n\x00"
)
# Pairs of (page, ID of the page its revisit record refers to, if any).
CASES = [
    ((1, "http://a.example/", "<p>same</p>"), 9),
    ((9, "http://b.example/é", "<p>same</p>"), None),
    *[((2, "http://a.example/", "<p>same</p>"), 9)] * 12,
    ((None, None, "<p>same</p>"), 9),
    ((3, "http://c.example/", None), 4),
    ((4, "http://c.example/", ""), None),
    *[((5, "http://d.example/ x\r\n\r\nWARC-Type: revisit", WARC_INJECTION_TEXT), None)]
    * 2,
    ((-6, None, prose(0, 100_000)), None),
    ((None, "http://e.example/", "no id"), None),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%s\r\ncontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


def make_crawl_records() -> list[bytes]:
    header_template = b"WARC-Type: response\r\nContent-Type: application/http;msgtype=response\r\nX-N: %d\xff"
    binary_response = (
        b"HTTP/1.1 200 OK\r\nServer: \xe9\r\n\r\n" + bytes(range(256)) + b"\r\n\r\n"
    )
    return [
        *(make_warc_record(header_template % i, binary_response) for i in range(20)),
        make_warc_record(header_template % 20, b"HTTP/1.1 204 No Content\r\n\r\n"),
        make_warc_record(header_template % 21, b"HTTP/1.1 200 cut off in its he"),
        make_warc_record(b"WARC-Type: warcinfo", b"software: none\r\n\r\nmore"),
        make_warc_record(b"WARC-Type: metadata", b""),
    ]


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, at_any_size):
    pages = spark.createDataFrame([page for page, _ in CASES], PAGES_SCHEMA)
    conflicting_df = pages.withColumns(
        {name: F.lit("extra") for name in ("payload", "page", "size")}
    )
    Archive(spark, str(tmp_path / "it's here")).store_pages(conflicting_df)

    archive = Archive(spark, str(tmp_path / "it's here"))
    expected = []
    for (page_id, _, html), refers_to in CASES:
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        expected.append(
            (page_id, len(payload), digest(payload), record_type, refers_to)
        )
    assert_rows_equal(list_pages(archive.records()), expected)
    distinct_payloads = {(html or "").encode() for (_, _, html), _ in CASES}
    assert_rows_equal(
        archive.payloads(),
        [(hashlib.sha256(body).hexdigest(), body) for body in distinct_payloads],
    )
    assert spark.catalog.listTables() == []


def test_records_are_well_formed_and_small_payloads_skip_deduplication(spark, tmp_path):
    rows = [
        (n, f"http://a.example/{n}", html)
        for n, html in enumerate(["é", "é", "long", "long"])
    ]
    archive = Archive(spark, str(tmp_path))
    archive.store_pages(spark.createDataFrame(rows, PAGES_SCHEMA), min_revisit_bytes=3)
    pages = {}
    for (record,) in collect_rows(archive.records()):
        raw_headers, block = record.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
        version, *lines = raw_headers.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and int(headers["Content-Length"]) == len(block)
        pages[int(headers["WARC-Page-ID"])] = headers | {
            "payload": block.split(b"\r\n\r\n", 1)[1]
        }
    assert [pages[n]["payload"].decode() for n in range(4)] == ["é", "é", "", "long"]
    assert pages[2]["WARC-Refers-To"] == pages[3]["WARC-Record-ID"]
    assert pages[2]["WARC-Payload-Digest"] == "sha1:" + digest(b"long")
    assert len({headers["WARC-Record-ID"] for headers in pages.values()}) == 4


def test_warc_records_round_trip_byte_for_byte(spark, tmp_path, as_if_large):
    records = make_crawl_records()
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(b"".join(map(gzip.compress, records[:15])))
    (tmp_path / "in/b.warc").write_bytes(b"".join(records[15:]))
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.store_records(read_warc_files(spark, str(tmp_path / "in")))
    assert archive.payloads().count() == 2
    write_warc_files(archive.records(), str(tmp_path / "out"))
    assert_rows_equal(read_warc_files(spark, str(tmp_path / "out")), zip(records))


@pytest.mark.parametrize(
    ("column", "message"),
    [("payload", "matches its digest"), ("payload_key", "lacks a record")],
)
def test_corrupt_or_missing_payload_raises(spark, tmp_path, column, message):
    archive = Archive(spark, str(tmp_path))
    archive.store_pages(spark.createDataFrame([(1, None, "x")], PAGES_SCHEMA))
    # Deliberately corrupt the stored payload. Changing its key too simulates a missing payload.
    replacement = {"payload": [b"y"], "payload_key": [hashlib.sha256(b"y").hexdigest()]}
    for path in tmp_path.glob("*/payloads-*/*.parquet"):
        if len(table := pq.read_table(path)):
            corrupted = table.to_pydict() | {
                "payload": replacement["payload"],
                column: replacement[column],
            }
            pq.write_table(pa.table(corrupted), path)
            path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(Exception, match=message):
        archive.records().collect()


def test_truncated_record_raises(spark, tmp_path):
    truncated = make_crawl_records()[0][:-9]
    (tmp_path / "cut.warc").write_bytes(truncated)
    with pytest.raises(Exception, match="cut off"):
        read_warc_files(spark, str(tmp_path)).collect()
    with pytest.raises(Exception, match="Content-Length"):
        split_records(spark.createDataFrame([(truncated,)], "record binary")).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.store_pages(spark.createDataFrame([], PAGES_SCHEMA))
    assert list_pages(archive.records()).collect() == []
