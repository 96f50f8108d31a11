"""WARC tests. All pages and archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from lectern.llm.warc import (
    assemble_captures,
    page_records,
    read_records,
    with_originals,
    write_archives,
)
from lectern.llm.warc.reading import split_records
from tests.llm.corpora import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_type, record_id, *concurrent_ids, block=b""):
    lines = [
        "WARC/1.0",
        f"warc-type:\r\n {record_type}",
        f"Content-Length: {len(block)}",
    ]
    lines += [f"WARC-Record-ID: {record_id}"] * bool(record_id)
    lines += [
        f"WARC-Concurrent-To: {concurrent_id}" for concurrent_id in concurrent_ids
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def summarize_capture(capture):
    record_ids = (
        [record.record_id for record in capture[column]]
        for column in ("requests", "metadata")
    )
    return (capture.response and capture.response.record_id, *record_ids)


def test_pages_round_trip_through_warc_archives(spark, as_on_a_cluster, tmp_path):
    embedded_record = make_warc_record("response", "<fake>", block=b"x").decode()
    pages = [
        (5, "http://a.example/x?y#z", "<p>é😀\0</p>\r\r\n\r\n\r"),
        (3, "http://a.example/\r\nWARC-Type: evil", embedded_record),
        (9, None, None),
        (4, "http://b.example", ""),
        (7, "http://c.example/", "long " * 3_500_000),
        *[(8, "http://d.example/", "copy")] * 3,
        (None, "http://e.example/", "copy"),
    ]
    archive_dir = str(tmp_path / "archives")
    write_archives(
        page_records(
            with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA))
        ),
        archive_dir,
    )
    captures_df = assemble_captures(read_records(spark, archive_dir))
    actual = []
    for capture in with_originals(captures_df, "response").collect():
        (request,), (metadata,) = capture.requests, capture.metadata
        original_response = (capture.original or capture).response
        digest = base64.b32encode(
            hashlib.sha1(original_response.payload).digest()
        ).decode()
        assert (original_response.payload_digest, capture.response.declared_digest) == (
            digest,
            f"sha1:{digest}",
        )
        assert (
            request.target_uri == capture.response.target_uri
            and capture.response.status == 200
        )
        page_id = metadata.fields[0].value
        actual.append(
            (page_id, capture.response.record_type, original_response.payload.decode())
        )
    record_types = ["response"] * 2 + ["revisit"] + ["response"] * 3 + ["revisit"] * 3
    expected = [
        (str(page[0] or ""), record_type, page[2] or "")
        for page, record_type in zip(pages, record_types)
    ]
    assert sorted(actual) == sorted(expected)

    records_per_member = []
    for path in Path(archive_dir).glob("*.warc.gz"):
        remaining_bytes = path.read_bytes()
        while remaining_bytes:
            decompressor = zlib.decompressobj(31)
            records_per_member.append(
                len(list(split_records([decompressor.decompress(remaining_bytes)])))
            )
            remaining_bytes = decompressor.unused_data
    assert sum(records_per_member) == 3 * len(pages) and max(records_per_member) == 1


def test_resolves_concurrent_to_links_in_both_directions_and_across_files(
    spark, tmp_path
):
    primary_records = [
        make_warc_record("warcinfo", "<info>"),
        make_warc_record("response", "<a>", "<a-request>", block=bytes(range(256))),
        make_warc_record("revisit", "<b>"),
        make_warc_record("resource", "<c>"),
    ]
    related_records = [
        make_warc_record("request", "<a-request>"),
        make_warc_record("metadata", "<a-note>", "<a-request>"),
        make_warc_record("metadata", "<shared>", "<b>", "<a>"),
        make_warc_record("request", "<b-request>", "<b>"),
        make_warc_record("metadata", "<b-note>", "<b-request>"),
        make_warc_record("request", "<x-request>", "<lost>"),
        make_warc_record("metadata", None, "<lost>"),
        make_warc_record("request", "<y-request>"),
    ]
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(b"".join(primary_records * 2)))
    (tmp_path / "two.warc").write_bytes(b"".join(related_records))
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    captures_by_id = {capture.capture_id: capture for capture in captures_df.collect()}
    assert {
        capture_id: summarize_capture(capture)
        for capture_id, capture in captures_by_id.items()
    } == {
        "<a>": ("<a>", ["<a-request>"], ["<a-note>", "<shared>"]),
        "<b>": ("<b>", ["<b-request>"], ["<b-note>"]),
        "<c>": ("<c>", [], []),
        "<lost>": (None, ["<x-request>"], [None]),
        "<y-request>": (None, ["<y-request>"], []),
    }
    assert captures_by_id["<a>"].response.payload == bytes(range(256))


def test_large_capture_is_split_across_rows(spark, tmp_path):
    metadata_records = [
        make_warc_record("metadata", f"<{i}>", "<a>") for i in range(500)
    ]
    (tmp_path / "hot.warc").write_bytes(
        b"".join([make_warc_record("response", "<a>"), *metadata_records])
    )
    parts = assemble_captures(
        read_records(spark, str(tmp_path)), companions_per_row=50
    ).collect()
    sizes = [len(row.metadata) for row in parts]
    assert sum(sizes) == 500 and max(sizes) < 100
    assert [row.part for row in parts if row.response] == [0]


@pytest.mark.parametrize("chunk_size", [1, 7, 10_000])
def test_parser_recovers_after_corrupt_records(chunk_size):
    valid_record = make_warc_record("response", "<a>", block=b"one\r\n\r\ntwo")
    bad_length_record = valid_record.replace(b"Length: 10", b"Length: 12")
    data = (
        b"junk"
        + valid_record
        + b"\r\n"
        + bad_length_record
        + valid_record
        + valid_record[:-6]
    )
    records = list(
        split_records(data[i : i + chunk_size] for i in range(0, len(data), chunk_size))
    )
    assert [block for _, header, block in records if header] == [b"one\r\n\r\ntwo"] * 2
    assert [block for _, header, block in records if not header] == [
        b"junk",
        bad_length_record,
        valid_record[:-6],
    ]
    assert all(
        data.startswith(header + block, offset) for offset, header, block in records
    )
