"""Test WARC round trips across arbitrary input splits. Any corruption here is intentional."""

from __future__ import annotations

import gzip
import random
from collections import Counter

import pyarrow as pa
import pytest

from retailflow.llm import warc
from retailflow.llm.warc_format import ArchiveReader, encode_record


def read_in_ranges(data: bytes, split_bytes: int) -> list[bytes | None]:
    splits = (
        ArchiveReader(pa.BufferReader(data)).records(start, start + split_bytes)
        for start in range(0, len(data), split_bytes)
    )
    return [record and record.block for records in splits for _, record in records]


@pytest.mark.parametrize("step", [997, 8192, 70_000, 10**7])
def test_each_record_is_read_exactly_once_even_with_nested_archives(step):
    rng = random.Random(1)
    nested_members = [encode_record({}, rng.randbytes(3000)) for _ in range(60)]
    blocks = [
        b"",
        b"".join(nested_members),
        b"\x1f\x8b\x08" * 50,
        *(rng.randbytes(900) for _ in range(150)),
    ]
    records = (gzip.decompress(encode_record({}, block)) for block in blocks)
    data = b"".join(gzip.compress(record, compresslevel=0) for record in records)
    assert any(member in data for member in nested_members)
    assert read_in_ranges(data, step) == blocks


def test_splits_can_end_at_any_byte_offset():
    data = b"".join(encode_record({}, block) for block in (b"one", b"two", b"three"))
    for split_bytes in range(1, len(data) + 1):
        assert read_in_ranges(data, split_bytes) == [b"one", b"two", b"three"]


@pytest.mark.parametrize("step", [997, 70_000, 10**7])
def test_corrupt_record_is_reported_once_and_does_not_affect_others(step):
    rng = random.Random(2)
    blocks = [rng.randbytes(900) for _ in range(300)]
    members = [encode_record({}, block) for block in blocks]
    members[100], members[-1] = (
        members[100][:400] + members[100][410:],
        members[-1][:-9],
    )
    assert read_in_ranges(b"".join(members), step) == [
        *blocks[:100],
        None,
        *blocks[101:-1],
        None,
    ]


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    html_page = "<p>é</p>\r\n\r\nWARC/1.1" + "x" * 79
    small_page = "y" * 99
    large_page = random.Random(3).randbytes(400_000).hex()
    rows = [
        (7, "http://a/b c\r\n", html_page),
        (3, None, html_page),
        (3, None, html_page),
        (None, "u", html_page),
    ]
    rows += [
        (1, "u", small_page),
        (2, "u", small_page),
        (4, "u", None),
        (5, "u", ""),
        (6, "u", large_page),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    output_dir = str(tmp_path / "día 1+2")
    files_df = warc.write_warc(
        pages_df.selectExpr("*", "1 AS digest", "1 AS payload"), output_dir
    )
    assert sum(file.records for file in files_df.collect()) == len(rows)
    for path in tmp_path.glob("*/*.warc.gz"):
        assert gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )

    records_df = warc.resolve_revisits(
        warc.read_warc(spark, output_dir, split_bytes=100_000), "payload"
    )
    actual = Counter(
        (row.page_id, row.url, row.payload.decode(), row.record_type, row.refers_to)
        for row in records_df.collect()
    )
    assert actual == Counter(
        [(7, "http://a/b%20c%0D%0A", html_page, "revisit", 3)]
        + [
            (page_id, url or "about:blank", html or "", "response", None)
            for page_id, url, html in rows[1:]
        ]
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, output_dir)


def test_empty_input_produces_no_records(spark, tmp_path):
    pages_df = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write_warc(pages_df, str(tmp_path / "none")).isEmpty()
    assert warc.read_warc(spark, str(tmp_path / "none")).isEmpty()
