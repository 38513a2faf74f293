"""Tests that WARC archives round-trip at any split size. All pages and URLs are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from tests.compare import values
from tests.llm.corpus import prose, with_conflicting_columns
from tillmarts.llm.warc import read_archives, with_full_payloads, write_archives
from tillmarts.llm.warc_records import (
    GZIP_MAGIC,
    CorruptArchiveError,
    gzip_member,
    iter_records,
)

PAGES = [
    (1, "https://a.test/1", "<p>same</p>"),
    (7, "https://a.test/7", "<p>same</p>"),
    (None, "https://a.test/none", "<p>same</p>"),
    (2, None, None),
    (3, "https://a.test/ä b\r\nWARC-Type: revisit", ""),
    (4, "https://a.test/4", "WARC/1.1\r\n\r\n中文\r\n\r\n"),
    (4, "https://a.test/4", "WARC/1.1\r\n\r\n中文\r\n\r\n"),
    (5, "https://a.test/5", prose(random.Random(0), 100_000)),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    )


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    return gzip_member({"WARC-Type": "resource"}, block, level)


def read_blocks_by_range(archive: bytes, split_bytes: int) -> list[bytes]:
    reader = pa.BufferReader(archive)
    ranges = (
        (start, min(start + split_bytes, len(archive)))
        for start in range(0, len(archive), split_bytes)
    )
    return [
        record.block
        for start, end in ranges
        for record in iter_records(reader, start, end)
    ]


@pytest.mark.parametrize("size", [1, 2, 61, 10_000])
def test_reads_each_record_exactly_once_at_any_split_size(size):
    blocks = [
        b"",
        b"plain",
        GZIP_MAGIC * 5,
        gzip.compress(b"no record"),
        make_gzip_member(b"inner") * 3,
        b"last",
    ]
    assert (
        read_blocks_by_range(
            b"".join(make_gzip_member(block, level=0) for block in blocks), size
        )
        == blocks
    )


def test_large_nested_archive_is_not_parsed_as_records():
    nested_archive = b"".join(
        make_gzip_member(random.Random(seed).randbytes(3000)) for seed in range(70)
    )
    assert read_blocks_by_range(
        make_gzip_member(nested_archive, level=0) + make_gzip_member(b"after"), 50_000
    ) == [nested_archive, b"after"]


@pytest.mark.parametrize("size", [40, 10_000])
@pytest.mark.parametrize("place", [0, 100, 250, -1])
def test_detects_corruption_regardless_of_split_boundaries(size, place):
    # Deliberately corrupt one byte.
    archive = bytearray(
        b"".join(make_gzip_member(b"record %d" % index) for index in range(5))
    )
    archive[place] ^= 0xFF
    with pytest.raises(CorruptArchiveError):
        read_blocks_by_range(bytes(archive), size)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    archive_dir = str(tmp_path / "crawl 100%")
    assert write_archives(make_pages_df(spark, PAGES), archive_dir) == len(PAGES)
    records_df = read_archives(spark, archive_dir, split_bytes=60_000)
    assert values(records_df, "page_id", "record_type", "refers_to") == [
        (None, "revisit", 7),
        (1, "revisit", 7),
        (2, "revisit", 3),
        *((page_id, "response", None) for page_id in (3, 4, 4, 5, 7)),
    ]
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    restored = with_full_payloads(records_df).collect()
    assert len(restored) == len(PAGES)
    for row in restored:
        assert (row.payload, row.payload_bytes) == (
            payloads[row.page_id],
            len(payloads[row.page_id]),
        )
        assert (
            base64.b32decode(row.payload_digest) == hashlib.sha1(row.payload).digest()
        )


def test_small_duplicates_remain_responses_and_revisits_reference_original_record(
    spark, tmp_path
):
    write_archives(make_pages_df(spark, PAGES[:5]), str(tmp_path), min_revisit_bytes=1)
    records = {
        row.page_id: row for row in read_archives(spark, str(tmp_path)).collect()
    }
    assert (records[2].record_type, records[2].url) == ("response", "about:blank")
    assert records[3].url == "https://a.test/ä%20b%0D%0AWARC-Type:%20revisit"
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert (
        decompressed.count(f"WARC-Refers-To: {records[7].record_id}\r\n".encode()) == 2
    )
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, PAGES), str(tmp_path))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path / "none")) == 0
    assert read_archives(spark, str(tmp_path / "none")).collect() == []
