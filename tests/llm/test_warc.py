"""WARC archives round-trip every page, and corruption is reported. All records are synthetic."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest

from tallyframe.llm import queries, warc_format
from tallyframe.llm.warc_reader import (
    read_archives,
    read_records,
    reassemble_segments,
    resolve_revisits,
)
from tallyframe.llm.warc_writer import write_archives
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    records,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, rows_of

PAGES_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def make_segment_record(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    headers = {
        "WARC-Type": "response" if segment_number == 1 else "continuation",
        "WARC-Record-ID": (
            origin_id if segment_number == 1 else f"{origin_id}-{segment_number}"
        ),
        "WARC-Segment-Origin-ID": None if segment_number == 1 else origin_id,
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return warc_format.format_record(headers, block)


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (
            CHUNKED_RESPONSE_HEADERS
            + b"4\r\nab\r\n\r\nA;n=1\r\n0123456789\r\n0\r\nX: y\r\n\r\n",
            b"ab\r\n0123456789",
        ),
        (CHUNKED_RESPONSE_HEADERS + b"0\r\n\r\n", b""),
        (b"HTTP/1.0 200 OK\n\n4\r\nplain", b"4\r\nplain"),
        (CHUNKED_RESPONSE_HEADERS + b"4\r\nabcd\r\n", None),
        (CHUNKED_RESPONSE_HEADERS + b"3\r\nabcd\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEADERS + b"zz\r\n", None),
        (b"HTTP/1.1 200 OK\r\n", None),
    ],
)
def test_chunked_framing(message, payload):
    assert warc_format.extract_http_payload(message) == payload


def test_sample_pages_round_trip(spark, medium_data):
    rows = read_stored_rows(medium_data, "pages", "page_id", "html")
    expected = [
        (page_id, len(html.encode()), digest(html), "response", None, None)
        for page_id, html in rows
    ]
    assert_same_rows(queries.archived_pages(spark, medium_data), expected)


def test_edge_case_pages_round_trip_with_small_segments_across_files(spark, tmp_path):
    embedded_warc = "WARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n"
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS[1:])
    ]
    rows += [
        (None, None, embedded_warc),
        (50, "http://ü.example/a b", generate_text(1, 3_000)),
    ]
    pages = with_conflicting_columns(
        make_df(spark, [*rows, (60, "a\r\nb", "-")], PAGES_SCHEMA), "payload", "digest"
    )
    archive_dir = str(tmp_path / "archives")
    write_archives(
        pages, archive_dir, segment_bytes=90, chunk_bytes=13, file_bytes=2_000
    )

    segments = read_records(spark, archive_dir).filter(
        "headers['warc-target-uri'] LIKE '%a b'"
    )
    assert segments.count() > 100 and segments.select("file").distinct().count() > 5
    expected = [
        (page_id, url, html.encode(), None)
        for page_id, url, html in [*rows, (60, "a%0D%0Ab", "-")]
    ]
    actual = read_archives(spark, archive_dir).select(
        "page_id", "url", "payload", "fault"
    )
    assert_same_rows(actual, expected)
    contents = [
        gzip.decompress(path.read_bytes())
        for path in Path(archive_dir).glob("*.warc.gz")
    ]
    assert all(content.startswith(b"WARC/1.1\r\n") for content in contents if content)


@pytest.mark.parametrize(
    ("least_bytes", "kind", "target"), [(0, "revisit", 6), (1, "response", None)]
)
def test_deduplicates_payloads_keeping_highest_page_id_as_response(
    spark, tmp_path, least_bytes, kind, target
):
    rows = [(page_id, "u", "same") for page_id in (1, 9, 9, None)] + [
        (5, "u", None),
        (6, "u", ""),
    ]
    archive_dir = str(tmp_path / "archives")
    write_archives(
        make_df(spark, rows, PAGES_SCHEMA), archive_dir, least_revisit_bytes=least_bytes
    )
    resolved = resolve_revisits(read_archives(spark, archive_dir))
    expected = [(page_id, "revisit", b"same", 9) for page_id in (1, 9, None)]
    expected += [
        (9, "response", b"same", None),
        (6, "response", b"", None),
        (5, kind, b"", target),
    ]
    assert_same_rows(
        resolved.select("page_id", "record_type", "payload", "refers_to"), expected
    )
    assert resolved.select("record_id").distinct().count() == len(rows)


def test_segments_are_reassembled_in_order_and_validated(spark, tmp_path):
    valid_segments = [
        make_segment_record("whole", n, bytes([240 + n]), 12 if n == 12 else None)
        for n in range(1, 13)
    ]
    segments = [
        *valid_segments,
        *valid_segments[:3],
        *[make_segment_record("gap", 1, b"a"), make_segment_record("gap", 3, b"c", 3)],
        *[
            make_segment_record("headless", 2, b"b", 2),
            make_segment_record("endless", 1, b"a"),
        ],
        *[
            make_segment_record("short", 1, b"a"),
            make_segment_record("short", 2, b"b", 3),
        ],
        *[
            make_segment_record("torn", 1, b"a"),
            make_segment_record("torn", 2, b"b", 2),
            make_segment_record("torn", 2, b"c", 2),
        ],
        *[
            make_segment_record("huge", 1, b"a" * 60),
            make_segment_record("huge", 2, b"a" * 60, 120),
        ],
    ]
    random.Random(1).shuffle(segments)
    (tmp_path / "a.warc").write_bytes(b"".join(segments[::2]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(segments[1::2])))
    reassembled = reassemble_segments(
        read_records(spark, str(tmp_path)), max_record_bytes=100
    )
    expected = [
        ("whole", bytes(range(241, 253)), None),
        *[
            (record_id, None, "missing segment")
            for record_id in ("gap", "headless-2", "endless")
        ],
        ("short", None, "wrong length"),
        ("torn", None, "conflicting segments"),
        ("huge", None, "too large"),
    ]
    assert_same_rows(
        reassembled.selectExpr("headers['warc-record-id']", "block", "fault"), expected
    )


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    valid_record = warc_format.format_record({"WARC-Type": "resource"}, b"fine")
    bad_framing = warc_format.format_record(
        {"Content-Type": warc_format.RESPONSE_TYPE}, CHUNKED_RESPONSE_HEADERS + b"9"
    )
    orphan_revisit = warc_format.format_record(
        {"WARC-Type": "revisit", "WARC-Refers-To": "<gone>"}, b""
    )
    partly_malformed = (
        b"junk\nmore junk\n"
        + valid_record
        + b"WARC/1.1\r\nContent-Length: many\r\n\r\nbody\n"
    )
    (tmp_path / "a.warc").write_bytes(
        partly_malformed + bad_framing + orphan_revisit + valid_record[:-6]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:20]
    )
    actual = records(resolve_revisits(read_archives(spark, str(tmp_path))))
    expected_faults = [
        "bad framing",
        *["malformed"] * 2,
        *["truncated"] * 2,
        "unresolved revisit",
    ]
    assert sorted(row["fault"] for row in actual if row["fault"]) == expected_faults
    assert [row["payload"] for row in actual if not row["fault"]] == [b"fine", b"fine"]


def test_empty_table_produces_empty_archive(spark, tmp_path):
    make_df(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert rows_of(queries.archived_pages(spark, str(tmp_path))) == []
