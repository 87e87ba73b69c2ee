"""Test WARC round trips, Zstandard compatibility and corruption detection using synthetic pages."""

import base64
import hashlib
import io
from pathlib import Path

import pytest
import zstandard

from meterlake.llm import queries, warc_format
from meterlake.llm.warc import read_archives, write_archives
from meterlake.llm.warc_format import (
    DICTIONARY_MAGIC,
    WarcError,
    read_archive,
    build_skippable_frame,
)
from tests.llm.corpus import (
    PAGE_SCHEMA,
    make_prose,
    read_shared_rows,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows

SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
EDGE_CASE_PAGES = [
    (1, "http://a.example/", None),
    (2, None, ""),
    (
        3,
        "http://a.example/\r\nWARC-Type: fake",
        "<p>é😀\x00</p>\r\n\r\nWARC/1.1\r\n\r\n",
    ),
    (4, "http://é.example/", "copy"),
    (None, "http://b.example/", "copy"),
    (6, "http://c.example/", "copy"),
    (6, "http://c.example/", "copy"),
    (-7, "", make_prose(7, 200_000)),
    (8, "http://d.example/", "x" * 500_000),
]
SAMPLE_RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date:\r\n 2020-01-01T00:00:00Z\r\n"
    b"WARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
)


def expected_records(pages: list[tuple]) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    max_page_ids = {
        payload: page_id
        for page_id, payload in sorted(pair for pair in payloads if pair[0] is not None)
    }
    type_fields = [
        (
            ("response", None)
            if page_id == max_page_ids[payload]
            else ("revisit", max_page_ids[payload])
        )
        for page_id, payload in payloads
    ]
    digests = [
        base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for _, payload in payloads
    ]
    return [
        (page_id, len(payload), digest, *fields)
        for (page_id, payload), digest, fields in zip(payloads, digests, type_fields)
    ]


def read_payloads_or_errors(archive: bytes) -> list[bytes | str]:
    records = read_archive(memoryview(archive))
    return [
        str(record) if isinstance(record, WarcError) else record.payload
        for _, record in records
    ]


def test_shared_pages_round_trip(spark):
    expected = expected_records(
        read_shared_rows("sf0.01", "pages", "page_id", "url", "html")
    )
    assert_same_rows(
        collect_sorted_rows(queries.warc_round_trip(spark, get_data_dir("sf0.01"))),
        expected,
    )


@pytest.mark.parametrize(
    "pages", [EDGE_CASE_PAGES, EDGE_CASE_PAGES[:1], []], ids=["odd", "one", "empty"]
)
def test_edge_case_pages_round_trip_and_revisits_reference_responses(
    spark, tmp_path, pages
):
    write_archives(
        with_clashing_columns(table(spark, pages, PAGE_SCHEMA)),
        str(tmp_path / "the crawl"),
    )
    records = read_archives(spark, str(tmp_path / "the crawl")).collect()
    assert_same_rows(
        [tuple(record[name] for name in SUMMARY_COLUMNS) for record in records],
        expected_records(pages),
    )
    responses = {
        record.record_id: record.payload
        for record in records
        if record.record_type == "response"
    }
    payloads = [
        (r.page_id, responses[r.refers_to_record or r.record_id].decode())
        for r in records
    ]
    assert_same_rows(payloads, [(page_id, html or "") for page_id, _, html in pages])


def test_archives_have_bounded_size_leading_dictionary_and_one_frame_per_record(
    spark, tmp_path
):
    pages = [
        (n, f"http://a.example/{n}", f"<html><p>{make_prose(n, 500)}</p></html>")
        for n in range(300)
    ]
    write_archives(
        table(spark, pages, PAGE_SCHEMA), str(tmp_path / "crawl"), archive_bytes=70_000
    )
    records = collect_sorted_rows(
        read_archives(spark, str(tmp_path / "crawl")), "page_id", "archive", "offset"
    )
    assert len(records) == 300 and len({archive for _, archive, _ in records}) > 5
    for page_id, archive, offset in records[::29]:
        content = Path(archive.removeprefix("file:")).read_bytes()
        assert (
            archive.endswith(".warc.zst")
            and content[:4] == bytes.fromhex("5d2a4d18")
            and len(content) < 72_000
        )
        dictionary = zstandard.decompress(
            content[8 : 8 + int.from_bytes(content[4:8], "little")]
        )
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        record = decompressor.decompressobj().decompress(content[offset:])
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            f"{pages[page_id][2]}\r\n\r\n".encode()
        )
        assert (
            record
            in decompressor.stream_reader(
                io.BytesIO(content), read_across_frames=True
            ).read()
        )


def test_reads_third_party_archives():
    dictionary = zstandard.train_dictionary(
        2000, [make_prose(n).encode() + SAMPLE_RECORD for n in range(100)]
    )
    frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(SAMPLE_RECORD)
    archive = (
        build_skippable_frame(dictionary.as_bytes(), DICTIONARY_MAGIC)
        + frame
        + build_skippable_frame(b"note")
        + frame
    )
    assert read_payloads_or_errors(archive) == [b"hello", b"hello"]
    assert "Dictionary mismatch" in read_payloads_or_errors(frame)[0]


# Deliberately corrupted records.
@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.0", b"WARC/9.9", "unknown version"),
        (b"WARC-Date", b"Date", "missing header warc-date"),
        (b"resource", b"revisit", "missing header warc-target-uri, warc-profile"),
        (b"WARC-Type:", b"WARC-Type", "malformed header"),
        (b"length: 5", b"length: 4", "Content-Length is 4"),
        (b"length: 5", b"length: five", "not a number"),
        (b"hello\r\n\r\n", b"hello", "blank line"),
        (b"hello", b"jello", "does not match"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + SAMPLE_RECORD, "Content-Length is 5"),
    ],
)
def test_reports_corrupt_record_and_continues_reading(old, new, complaint):
    error, payload = read_payloads_or_errors(
        zstandard.compress(SAMPLE_RECORD.replace(old, new))
        + zstandard.compress(SAMPLE_RECORD)
    )
    assert complaint in error and payload == b"hello"


def test_reports_truncated_archive_and_oversized_record(monkeypatch):
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(SAMPLE_RECORD)
    for size in range(1, len(frame)):
        payload, error = read_payloads_or_errors(frame + frame[:size])
        assert payload == b"hello" and "the rest of the archive is lost" in error
    monkeypatch.setattr(warc_format, "MAX_RECORD_BYTES", 100)
    assert "claims more" in read_payloads_or_errors(frame)[0]


def test_corruption_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.zst").write_bytes(
        zstandard.compress(SAMPLE_RECORD) + b"not a frame"
    )
    permissive_rows = collect_sorted_rows(
        read_archives(spark, str(tmp_path), strict=False),
        "offset",
        "record_type",
        "error",
    )
    assert [
        (record_type, bool(error)) for _, record_type, error in permissive_rows
    ] == [("resource", False), (None, True)]
    with pytest.raises(Exception, match="cut.warc.zst, offset"):
        read_archives(spark, str(tmp_path)).collect()
