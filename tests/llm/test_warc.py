"""Test lossless WARC round trips, offsets and corrupt input. All pages and records are synthetic."""

import gzip
import random
import zlib
from datetime import datetime, timezone

import pytest

from stallhouse.llm import warc
from tests.llm.support import with_colliding_columns
from tests.support import collect_by_key

CAPTURE_SCHEMA = "capture_id bigint, url string, fetched_at timestamp, content_type string, payload binary"


def build_warc_record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <{record_id}>\r\nNote: a\r\n b\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


BLOCKS = [
    b"",
    build_warc_record("nested", b"\r\n\r\n"),
    random.Random(1).randbytes(3_000_000),
    b"last",
]
RECORDS = [
    build_warc_record(record_id, block) for record_id, block in enumerate(BLOCKS)
]
UNCOMPRESSED_WARC = b"".join(RECORDS)


@pytest.fixture
def normalized(spark, tmp_path):
    """Return a function that writes archives and normalises them into `tmp_path / "new folder"`."""

    def write_and_normalize(**contents):
        for name, content in contents.items():
            (tmp_path / name).write_bytes(content)
        paths = [(f"file://{tmp_path / name}",) for name in contents] * 2 + [(None,)]
        sources_df = with_colliding_columns(
            spark.createDataFrame(paths, "path string"), "archive"
        )
        report = warc.normalize_archives(
            sources_df, str(tmp_path / "new folder")
        ).collect()
        assert len(report) == len(contents)
        return {row.source.rpartition("/")[2]: row for row in report}

    return write_and_normalize


def test_writes_one_gzip_member_per_record_at_indexed_offset(
    spark, tmp_path, normalized
):
    multi_member_gzip = gzip.compress(UNCOMPRESSED_WARC[:50]) + gzip.compress(
        UNCOMPRESSED_WARC[50:]
    )
    sources = {
        "whole": gzip.compress(UNCOMPRESSED_WARC),
        "split": multi_member_gzip,
        "plain": UNCOMPRESSED_WARC,
    }
    report = normalized(**sources)
    folder = tmp_path / "new folder"
    assert normalized(**sources) == report
    index_df = warc.read_index(spark, str(folder))
    for row in report.values():
        content = (folder / row.archive).read_bytes()
        offset = 0
        entries = (
            index_df.filter(index_df.archive == row.archive).orderBy("offset").collect()
        )
        for entry, original in zip(entries, RECORDS, strict=True):
            decompressor = zlib.decompressobj(31)
            assert (
                decompressor.decompress(content[offset : offset + entry.length])
                == original
            )
            assert (
                entry.offset == offset
                and decompressor.eof
                and not decompressor.unused_data
            )
            offset += entry.length
        assert (offset, row.records, row.error) == (len(content), len(RECORDS), None)

    records = warc.read_records(
        index_df.filter("record_id = '<1>'"), str(folder)
    ).collect()
    assert [(row.payload, row.headers["note"]) for row in records] == [
        (BLOCKS[1], "a b")
    ] * 3


def test_keeps_records_before_corruption_and_reports_error(tmp_path, normalized):
    report = normalized(
        empty=b"",
        cut_stream=gzip.compress(UNCOMPRESSED_WARC)[:1_000_000],
        cut_record=gzip.compress(UNCOMPRESSED_WARC[:-7]),
        cut_header=RECORDS[0] + RECORDS[1][:30],
        no_length=RECORDS[0] + b"WARC/1.0\r\nContent-Length: -1\r\n\r\n",
        other_format=b"<html>",
    )
    expected_counts = {
        "empty": 0,
        "cut_stream": 2,
        "cut_record": 3,
        "cut_header": 1,
        "no_length": 1,
    }
    for name, row in report.items():
        assert (row.records, row.error is None) == (
            expected_counts.get(name, 0),
            name == "empty",
        ), name
        content = (tmp_path / "new folder" / row.archive).read_bytes()
        assert gzip.decompress(content) == b"".join(RECORDS[: row.records])


def round_trip_captures(spark, tmp_path, captures):
    captures_df = with_colliding_columns(
        spark.createDataFrame(captures, CAPTURE_SCHEMA), "original", "block", "digest"
    )
    paths_df = warc.write_archives(captures_df, str(tmp_path / "whole"), file_bytes=1)
    warc.normalize_archives(paths_df, folder := str(tmp_path / "indexed"))
    return warc.read_records(warc.read_index(spark, folder), folder)


def test_round_trip_stores_large_duplicate_payloads_as_revisits(spark, tmp_path):
    large = "é".encode() * 500
    small = b"\r\n\r\n" + b"x" * 995
    fetched_at = datetime(2024, 5, 6, 12, tzinfo=timezone.utc)
    payloads = [large, large, large, small, small, b"", BLOCKS[2]]
    captures = [
        (n, "http://a.test/\r\nx: y", fetched_at, "text/html", p)
        for n, p in enumerate(payloads)
    ]
    captures += [captures[0], (7, None, None, None, None), (None, *captures[0][1:])]
    rows = {
        int(r.headers[warc.ID_HEADER]): r
        for r in round_trip_captures(spark, tmp_path, captures).collect()
    }
    assert [rows[n].payload for n in range(8)] == [b"", b"", *payloads[2:], b""]
    assert [rows[n].record_type for n in sorted(rows)] == ["revisit"] * 2 + [
        "response"
    ] * 6
    assert {rows[n].headers["warc-refers-to"] for n in (0, 1)} == {rows[2].record_id}
    assert (rows[0].url, rows[0].date) == (
        "http://a.test/%0D%0Ax: y",
        "2024-05-06T12:00:00Z",
    )
    assert (rows[7].url, rows[7].date) == (None, "1970-01-01T00:00:00Z")


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        collect_by_key(round_trip_captures(spark, tmp_path, []), "record_id", "url")
        == {}
    )
