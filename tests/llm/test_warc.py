from __future__ import annotations

import gzip
import random
from itertools import accumulate

import pyarrow as pa
import pytest

from tasador.llm.gzip_members import CorruptArchiveError, iter_members_in_range
from tasador.llm.warc import _parse_records, read_warc, write_warc
from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
RECORD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def read_members_by_range(archive: bytes, split_bytes: int) -> list[tuple[int, bytes]]:
    ranges = (
        (start, min(start + split_bytes, len(archive)))
        for start in range(0, len(archive), split_bytes)
    )
    return [
        member
        for bounds in ranges
        for member in iter_members_in_range(
            pa.BufferReader(archive), *bounds, b"WARC/1."
        )
    ]


@pytest.mark.parametrize("size", [1, 7, 500, 10**6])
def test_reads_each_member_exactly_once_despite_nested_archives(size):
    nested = b"".join(gzip.compress(b"WARC/1.1 nested %d" % i) for i in range(5))
    contents = [
        b"WARC/1.1 first",
        b"WARC/1.0 " + nested,
        b"WARC/1.1 \x1f\x8b\x08" * 9,
        b"WARC/1.1 " + nested,
    ]
    members = [gzip.compress(content, compresslevel=0) for content in contents]
    assert read_members_by_range(b"".join(members), size) == list(
        zip(accumulate(map(len, members), initial=0), contents)
    )


@pytest.mark.parametrize("size", [3_000, 70_000, 10**6])
def test_corrupt_archive_raises_regardless_of_split_boundaries(size):
    archive = b"".join(
        gzip.compress(b"WARC/1.1 " + random.Random(seed).randbytes(5_000))
        for seed in range(40)
    )
    assert len(read_members_by_range(archive, size)) == 40
    # Deliberately corrupt the archive: truncate it, overwrite bytes and prepend junk.
    for corrupted in (
        archive[:-9],
        archive[:100_000] + b"\0\0\0" + archive[100_003:],
        b"junk" + archive,
    ):
        with pytest.raises(CorruptArchiveError):
            read_members_by_range(corrupted, size)


def test_round_trip_across_multiple_files_and_splits(spark, table, tmp_path):
    pages = {
        page_id: (
            "<p>the hot page</p>"
            if page_id % 3 == 0
            else generate_text(page_id % 50, 8)
        )
        for page_id in range(90, 0, -1)
    }
    pages |= {
        91: "tiny",
        92: "tiny",
        93: "\r\n\r\nWARC/1.1\r\n\r\n",
        94: generate_text(1, 20_000),
    }
    pages_df = table(
        PAGES_SCHEMA,
        *((page_id, "http://example.org/", html) for page_id, html in pages.items()),
    )
    output_dir = tmp_path / "a b"
    write_warc(pages_df, str(output_dir), min_revisit_bytes=5, file_bytes=3_000)
    archives = list(output_dir.glob("*.warc.gz"))
    assert sum(
        gzip.decompress(path.read_bytes()).count(b"WARC-Record-ID") for path in archives
    ) == len(pages)

    (output_dir / "_attempts" / "of-a-lost-task.warc.gz").write_bytes(
        archives[0].read_bytes()
    )
    records = brute_force.build_archive_records(pages, min_bytes=5)
    expected = [
        (page_id, *record, pages[page_id].encode() if record[2] == "response" else None)
        for page_id, record in records.items()
    ]
    assert_rows_equal(
        read_warc(spark, str(output_dir), split_bytes=700).select(
            *RECORD_COLUMNS, "payload"
        ),
        expected,
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir))
    (output_dir / "_SUCCESS").unlink()
    with pytest.raises(CorruptArchiveError, match="not written to the end"):
        read_warc(spark, str(output_dir))


def test_edge_case_rows(spark, table, tmp_path):
    pages = [
        (1, None, None),
        (2, "http://é/a b\r\nX: y", ""),
        *[(3, "u", "x")] * 2,
        (None, "u", "x"),
        (None, "u", "y"),
    ]
    write_warc(
        table(PAGES_SCHEMA, *pages).selectExpr("*", "1 AS payload", "2 AS sha1"),
        str(tmp_path / "out"),
    )
    expected = [
        (1, "about:blank", 0, "response", None),
        (2, "http://%C3%A9/a%20b%0D%0AX:%20y", 0, "revisit", 1),
        *[(3, "u", 1, "response", None)] * 2,
        (None, "u", 1, "revisit", 3),
        (None, "u", 1, "response", None),
    ]
    result_df = read_warc(spark, str(tmp_path / "out"))
    assert_rows_equal(
        result_df.select("page_id", "url", "payload_bytes", "record_type", "refers_to"),
        expected,
    )


def test_reads_third_party_archive_with_single_gzip_member(spark, tmp_path):
    record_template = (
        b"WARC/1.0\r\nwarc-type: %s\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(record_template % b"warcinfo" + record_template % b"resource")
    )
    result_df = read_warc(spark, str(tmp_path), split_bytes=20).select(
        "record_type", "page_id", "payload"
    )
    assert_rows_equal(result_df, [("warcinfo", None, b"hi"), ("resource", None, b"hi")])


def test_streams_large_single_member_archive_in_chunks():
    payloads = [random.Random(seed).randbytes(300_000) for seed in range(40)]
    archive = b"".join(
        b"WARC/1.0\r\ncontent-length: 300000\r\n\r\n%s\r\n\r\n" % payload
        for payload in payloads
    )
    chunks = [
        chunk for _, chunk in read_members_by_range(gzip.compress(archive, 1), 10**9)
    ]
    assert (
        max(map(len, chunks)) < len(archive) / 2
        and [record["payload"] for record in _parse_records(chunks)] == payloads
    )
    with pytest.raises(CorruptArchiveError, match="middle of a record"):
        list(_parse_records(chunks[:-1]))


def test_empty_input(spark, table, tmp_path):
    write_warc(table(PAGES_SCHEMA), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).isEmpty()
