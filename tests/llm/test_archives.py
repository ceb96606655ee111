"""Tests for ARC and WARC handling. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import uuid
import zlib

import pytest
from pyspark.sql import functions as F

from hopfare.llm.archives import (
    load_archive_files,
    convert_arc_to_warc,
    read_arc,
    read_warc,
    write_gzip_members,
)
from tests.support import assert_rows_equal

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"

# Mimics a record terminator followed by new record headers, but lies within the declared length.
FAKE_HEADER_PAYLOAD = b"\r\n\r\nhttp://trap.example/ 1.1.1.1 19960101000000 text/html 3\nWARC/1.1\r\n\xff\x00"


def record(version: int, url: str, block: bytes, date: str = "19961104142103") -> bytes:
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} text/html{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def arc(version: int, *captures: tuple) -> bytes:
    version_block = record(
        version, "filedesc://old.arc", f"{version} 0 Test\nURL IP-address\n".encode()
    )
    return version_block + b"".join(record(version, *capture) for capture in captures)


def files(spark, *contents: bytes | None):
    rows = [(f"file-{index}", content) for index, content in enumerate(contents)]
    conflicting_cols = [
        F.lit(0).alias(name) for name in ("offset", "error", "record_id", "original")
    ]
    return spark.createDataFrame(rows, "path string, content binary").select(
        "*", *conflicting_cols
    )


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        assert decompressor.eof
        data = decompressor.unused_data
    return members


def test_converted_record_matches_expected_bytes(spark, tmp_path):
    # Use a capture timestamp that doesn't exist in the session time zone.
    arc_df = files(
        spark, arc(1, ("http://example.org/a b", HTTP_HEADER + b"hi", "20231001021500"))
    )
    warc_files = convert_arc_to_warc(arc_df, str(tmp_path / "warc")).files.collect()
    expected_header = [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'file-0#{len(arc(1))}').urn}>",
        "WARC-Date: 2023-10-01T02:15:00Z",
        "WARC-Target-URI: http://example.org/a%20b",
        "WARC-IP-Address: 192.0.2.7",
        f"WARC-Block-Digest: sha1:{digest(HTTP_HEADER + b'hi')}",
        f"WARC-Payload-Digest: sha1:{digest(b'hi')}",
        "Content-Type: application/http;msgtype=response",
        "Content-Length: 35",
    ]
    warcinfo, response = [
        member for file in warc_files for member in split_gzip_members(file.content)
    ]
    assert warcinfo.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert (
        response
        == "\r\n".join(expected_header).encode()
        + b"\r\n\r\n"
        + HTTP_HEADER
        + b"hi\r\n\r\n"
    )


def test_arc_v1_and_v2_round_trip_plain_gzipped_and_concatenated(spark, tmp_path):
    large_payload = bytes(range(256)) * 20_000
    first = arc(
        1,
        ("http://a.example/", HTTP_HEADER + FAKE_HEADER_PAYLOAD),
        ("dns:a.example", b"192.0.2.7"),
    )
    second = arc(
        2,
        ("http://b.example/x y", HTTP_HEADER + large_payload),
        ("ftp://b.example/empty", b""),
    )
    third = arc(2, ("http://c.example/", b"HTTP/1.0 200 OK\n\nbare line ends"))
    arc_df = files(spark, first + second, gzip.compress(third), None, b"")
    converted = convert_arc_to_warc(arc_df, str(tmp_path / "warc"))
    assert converted.rejected.collect() == []
    records_df = read_warc(converted.files).where("record_type <> 'warcinfo'")
    expected = [
        ("http://a.example/", "response", FAKE_HEADER_PAYLOAD),
        ("dns:a.example", "response", b"192.0.2.7"),
        ("http://b.example/x%20y", "response", large_payload),
        ("ftp://b.example/empty", "resource", b""),
        ("http://c.example/", "response", b"bare line ends"),
    ]
    assert_rows_equal(
        records_df.select("url", "record_type", "payload", "payload_digest", "error"),
        [(*row, digest(row[2]), None) for row in expected],
    )


@pytest.mark.parametrize("rows_per_task", [10**6, 1])
def test_duplicates_become_revisits_of_earliest_capture_unless_small(
    spark, tmp_path, task_size, rows_per_task
):
    task_size(rows_per_task)
    captures = [
        (f"http://{n}.example/", HTTP_HEADER + b"same", f"{2010 - n}0101000000")
        for n in range(4)
    ]
    small_captures = [("http://small.example/", HTTP_HEADER + b"abc")] * 2
    arc_df = files(spark, arc(1, *captures[:2], *small_captures), arc(2, *captures[2:]))
    records_df = read_warc(
        convert_arc_to_warc(arc_df, str(tmp_path / "warc"), min_revisit_bytes=4).files
    )
    original_id = records_df.where("url = 'http://3.example/'").first().record_id
    captures_df = records_df.dropna(subset="url")
    assert_rows_equal(
        captures_df.select(
            "record_type", "refers_to", "payload", "payload_digest", "error"
        ),
        [("response", None, b"same", digest(b"same"), None)]
        + [("revisit", original_id, b"", digest(b"same"), None)] * 3
        + [("response", None, b"abc", digest(b"abc"), None)] * 2,
    )


def test_rejects_corrupt_records_and_converts_valid_ones(spark, tmp_path):
    valid_record = record(1, "http://sound.example/", HTTP_HEADER)
    corrupt = (
        arc(1, ("http://a.example/", HTTP_HEADER, "19961341000000"))
        + b"noise\nmore noise\n"
        + valid_record
    )
    truncated = arc(2, ("http://cut.example/", HTTP_HEADER))[:-9]
    arc_df = files(spark, corrupt, truncated, gzip.compress(arc(1))[:30])
    converted = convert_arc_to_warc(arc_df, str(tmp_path / "warc"))
    assert_rows_equal(
        read_warc(converted.files).select("url").dropna(), [("http://sound.example/",)]
    )
    assert_rows_equal(
        converted.rejected,
        [
            ("file-0", len(arc(1)), "impossible date"),
            ("file-0", corrupt.index(b"noise"), "unreadable header"),
            ("file-1", len(arc(2)), "shorter than declared"),
            ("file-2", None, "broken compression"),
        ],
    )


def test_read_warc_detects_digest_mismatch(spark):
    content = f"WARC/1.0\r\nWARC-Block-Digest: sha1:{digest(b'ab')}\r\nContent-Length: 2\r\n\r\nax"
    assert (
        read_warc(files(spark, content.encode())).first().error == "wrong block digest"
    )


def test_gzip_member_is_valid_when_last_size_byte_is_nonzero(spark, tmp_path):
    large_df = spark.range(1, numPartitions=1).selectExpr(
        f"binary(repeat(string(id), {2**24}))"
    )
    write_gzip_members(large_df, str(tmp_path / "huge"))
    assert (
        gzip.decompress(
            load_archive_files(spark, str(tmp_path / "huge")).first().content
        )
        == b"0" * 2**24
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert read_arc(files(spark)).collect() == []
    assert (
        read_warc(
            convert_arc_to_warc(files(spark), str(tmp_path / "warc")).files
        ).collect()
        == []
    )
