"""Tests for reading and writing WARC files. All pages and archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
from datetime import datetime, timezone

import pytest

from bylines.llm.warc import (
    chunk_pages,
    list_records,
    extract_page_id,
    read_archives,
    write_archives,
)
from bylines.llm.warc_format import DamagedArchiveError, iter_chunks, iter_records
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_same_rows, collect_records, collect_sorted_tuples

SCHEMA = "page_id long, url string, html string"
FETCHED_AT = datetime(2024, 3, 4, tzinfo=timezone.utc)
LONG_HTML = "é😀" + generate_text("page", 50_000)
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"

PAGES = [
    (2, "http://a.example/", LONG_HTML),
    (1, "http://b.example/\r\nWARC-Type: x", LONG_HTML),
    (3, None, EMBEDDED_WARC_HEADER),
    (5, "http://c.example/", None),
    (4, "http://d.example/", ""),
    (-6, "http://e.example/", "x" * 2000),
    (7, "http://f.example/", "same"),
    (7, "http://f.example/", "same"),
    (7, "http://f.example/", "changed"),
    (None, "http://g.example/", "same"),
]


def payload_size_and_digest(html: str) -> tuple[int, str]:
    return (
        len(html.encode()),
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
    )


def read_record_summaries(spark, archive_dir) -> list[tuple]:
    records_df = list_records(read_archives(spark, str(archive_dir), chunk_bytes=777))
    id_columns = extract_page_id("record_id").alias("page"), extract_page_id(
        "refers_to"
    ).alias("original")
    return collect_sorted_tuples(
        records_df.select(
            *id_columns, "record_type", "payload_bytes", "payload_digest", "intact"
        )
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with space %41"
    write_archives(
        chunk_pages(
            make_documents_df(spark, PAGES, SCHEMA), FETCHED_AT, chunk_bytes=1000
        ),
        str(archive_dir),
    )
    return archive_dir


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, archives):
    responses = [
        (1, LONG_HTML),
        (3, EMBEDDED_WARC_HEADER),
        (4, ""),
        (-6, "x" * 2000),
        (7, "same"),
        (7, "changed"),
    ]
    revisits = [(2, 1, LONG_HTML), (5, 4, ""), (None, 7, "same")]
    expected = [
        (page_id, None, "response", *payload_size_and_digest(html), True)
        for page_id, html in responses
    ]
    expected += [
        (page_id, original_id, "revisit", *payload_size_and_digest(html), True)
        for page_id, original_id, html in revisits
    ]
    assert_same_rows(read_record_summaries(spark, archives), expected)


def test_chunks_have_bounded_size_and_cumulative_digest(spark, archives):
    chunks_df = read_archives(spark, str(archives), chunk_bytes=4096).filter(
        extract_page_id("record_id") == 1
    )
    payload = b""
    for chunk in collect_records(chunks_df.orderBy("chunk_no")):
        payload += chunk["data"]
        assert len(chunk["data"]) <= 4096 and chunk["payload_bytes"] == len(payload)
        assert base64.b32decode(chunk["digest"]) == hashlib.sha1(payload).digest()
    assert payload.decode() == LONG_HTML


def test_archives_are_standard_gzip_with_escaped_headers(archives):
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in archives.glob("*.warc.gz")
    )
    assert (
        content.count(b"\r\nWARC-Type: ") == 9
        and content.count(LONG_HTML.encode()) == 1
    )
    assert b"WARC-Target-URI: http://b.example/%0D%0AWARC-Type:%20x\r\n" in content
    assert b"WARC-Date: 2024-03-04T00:00:00Z\r\n" in content
    assert not list(archives.glob(".draft-*"))


def test_archives_can_be_repacked_chunk_by_chunk(
    spark, archives, tmp_path, as_if_large
):
    write_archives(
        read_archives(spark, str(archives), chunk_bytes=500).repartition(3),
        str(tmp_path),
    )
    assert read_record_summaries(spark, tmp_path) == [
        row for row in read_record_summaries(spark, archives) if row[2] == "response"
    ]


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = make_documents_df(
        spark,
        [(1, "", "abc"), (2, "", "abc"), (3, "", "abcd"), (4, "", "abcd")],
        SCHEMA,
    )
    write_archives(
        chunk_pages(pages_df, FETCHED_AT), str(tmp_path), min_revisit_bytes=4
    )
    assert [row[1] for row in read_record_summaries(spark, tmp_path)] == [
        None,
        None,
        None,
        3,
    ]


def test_write_fails_on_missing_chunk(spark, tmp_path):
    chunks_df = chunk_pages(
        make_documents_df(spark, [(1, "", "abcdef")], SCHEMA), FETCHED_AT, chunk_bytes=2
    )
    with pytest.raises(Exception, match="do not match their digest"):
        write_archives(chunks_df.filter("chunk_no <> 1"), str(tmp_path))


def test_rejects_output_directory_with_existing_archives(spark, archives):
    with pytest.raises(FileExistsError):
        write_archives(
            chunk_pages(make_documents_df(spark, [], SCHEMA), FETCHED_AT), str(archives)
        )


def test_empty_table(spark, tmp_path):
    assert write_archives(
        chunk_pages(make_documents_df(spark, [], SCHEMA), FETCHED_AT), str(tmp_path)
    ).isEmpty()
    assert read_record_summaries(spark, tmp_path) == []


WARCINFO_RECORD = b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: one\r\n two\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def parse_records(content: bytes) -> list[tuple]:
    stream = io.BytesIO(content)
    return [
        (headers, [chunk[-1] for chunk in iter_chunks(stream, size, 3)])
        for headers, _, size in iter_records(stream)
    ]


def test_parses_other_versions_record_types_and_folded_headers():
    headers = {"warc-type": "warcinfo", "x-note": "one two", "content-length": "5"}
    assert parse_records(WARCINFO_RECORD * 2) == [(headers, [b"hel", b"lo"])] * 2


@pytest.mark.parametrize(
    "content",
    [
        WARCINFO_RECORD[:-6],
        WARCINFO_RECORD[:20],
        WARCINFO_RECORD + b"junk",
        WARCINFO_RECORD.replace(b": 5", b": 3"),
    ],
)
def test_corrupt_archive_raises(content):
    with pytest.raises(DamagedArchiveError):
        parse_records(content)
