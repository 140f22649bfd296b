"""Tests for writing and reading WARC archives. All pages and corrupt files are synthetic."""

import gzip
import random
from itertools import accumulate
from types import SimpleNamespace

import pyarrow as pa
import pytest

from breachlake.llm import jobs, warc_writer
from breachlake.llm.warc_reader import ArchiveReader, CorruptArchiveError, read_archives
from breachlake.llm.warc_writer import write_archives
from breachlake.operators.frames import create_literal_df
from tests.llm.corpus import generate_text, run_sql_specification
from tests.support import to_multiset

PAGES_SCHEMA = "page_id bigint, url string, html string"


def build_gzip_member(payload: bytes, level: int = 6) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        payload
    )
    return gzip.compress(header + payload + b"\r\n\r\n", level)


def read_in_splits(
    content: bytes, split_bytes: int, skip_damaged: bool = False
) -> list[tuple]:
    reader = ArchiveReader(pa.BufferReader(content), "made-up.warc.gz")
    return [
        (member.start, payload)
        for start in range(0, len(content), split_bytes)
        for member in reader.members(start, start + split_bytes, skip_damaged)
        for _, payload in member.records
    ]


@pytest.mark.parametrize("split", [1, 2, 61, 1000, 70_000, 10**7])
def test_records_are_read_exactly_once_despite_embedded_gzip_headers(split):
    noise = random.Random(0).randbytes(150_000 if split > 2 else 300)
    nested = build_gzip_member(b"inner one") + build_gzip_member(b"inner two")
    payloads = [
        b"",
        b"\x1f\x8b\x08" * 5,
        nested,
        gzip.compress(b"other"),
        noise + nested,
        b"end",
    ]
    members = [build_gzip_member(payload, level=0) for payload in payloads]
    offsets = accumulate(map(len, members), initial=0)
    assert read_in_splits(b"".join(members), split) == list(zip(offsets, payloads))


@pytest.mark.parametrize("split", [7, 100, 10**6])
@pytest.mark.parametrize(
    "damage",
    [b"junk", build_gzip_member(b"cut short")[:-9], gzip.compress(b"WARC/1.0")],
)
@pytest.mark.parametrize("place", [0, 1, 2])
def test_corrupt_data_raises_unless_explicitly_skipped(split, damage, place):
    members = [build_gzip_member(b"first"), build_gzip_member(b"second")]
    content = b"".join([*members[:place], damage, *members[place:]])
    with pytest.raises(CorruptArchiveError):
        read_in_splits(content, split)
    assert [payload for _, payload in read_in_splits(content, split, True)] == [
        b"first",
        b"second",
    ]


def test_pages_round_trip_with_small_splits(spark, tmp_path):
    rows = [
        (page_id, f"http://a.test/{page_id}", generate_text(40, page_id, "es"))
        for page_id in range(200)
    ]
    rows += [(None, None, None), (200, "http://a.test/", "\r\n\r\n"), rows[0]]
    rows.append((201, "http://a.test/long", generate_text(300_000, 1)))
    header_injection_row = (202, "http://a.test/ñ\r\nWARC-Type: revisit", "")
    pages = create_literal_df(
        spark, PAGES_SCHEMA, [*rows, header_injection_row]
    ).selectExpr("*", "1 digest", "2 payload")
    folder = str(tmp_path / "a b%20c")

    manifest = write_archives(pages.repartition(3), folder).collect()

    assert sum(file.records for file in manifest) == len(rows) + 1
    records = read_archives(spark, folder, split_bytes=3000).select(
        "page_id", "url", "payload"
    )
    rows.append((202, "http://a.test/%C3%B1%0D%0AWARC-Type:%20revisit", ""))
    assert to_multiset(records.collect()) == to_multiset(
        (*row[:2], (row[2] or "").encode()) for row in rows
    )
    for file in (tmp_path / "a b%20c").glob("*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: response"
        )
    with pytest.raises(FileExistsError):
        write_archives(pages, folder)


@pytest.mark.parametrize("count", [0, 60])
def test_large_duplicate_payloads_become_revisit_records_of_last_page(
    spark, tmp_path, count
):
    payloads = ["é" * 500, "x" * 999, None, "", generate_text(900, 1), "é" * 500]
    rows = [(page_id, None, payloads[page_id % 6]) for page_id in range(count)]
    create_literal_df(spark, PAGES_SCHEMA, rows).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = run_sql_specification(
        "archived_pages", "pages", f"{tmp_path}/pages.parquet/*.parquet"
    )
    assert to_multiset(
        jobs.archived_pages(spark, str(tmp_path)).collect()
    ) == to_multiset(expected)
    assert sum(row[3] == "revisit" for row in expected) == (28 if count else 0)


@pytest.mark.parametrize(
    "named, opened", [("s3a", "s3"), ("s3n", "s3"), ("hdfs", "hdfs")]
)
def test_hadoop_uri_schemes_are_mapped_to_arrow_schemes(monkeypatch, named, opened):
    monkeypatch.setattr(warc_writer, "FileSystem", SimpleNamespace(from_uri=str))
    assert (
        warc_writer.resolve_file_system(f"{named}://store/a b")
        == f"{opened}://store/a%20b"
    )
