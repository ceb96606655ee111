"""Convert legacy ARC web archives, versions 1 and 2, to WARC 1.1, and read both formats.

Inputs are DataFrames with the ``path`` and ``content`` of each file, as returned by
:func:`load_archive_files`. Each task parses one file at a time and emits its records in small batches,
never splitting a record. Digests are base32-encoded SHA-1. Null and empty files produce no records, and
other columns are ignored.
"""

import gzip
import uuid
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopfare.llm.archive_formats import Parser, parse_arc, parse_file, parse_warc
from hopfare.llm.arrays import SLICE_BYTES, map_slices
from hopfare.operators.skew import with_join_hint
from hopfare.runtime import materialize, materialize_counted

# The WARC 1.1 profile URI for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_COMMON_RECORD_SCHEMA = (
    "path string, offset long, error string, http_headers binary, payload_bytes long"
)
_ARC_RECORD_SCHEMA = (
    "version int, url string, ip string, date string, content_type string, "
    "block_digest string, headers_digest string, payload_digest string"
)
_CRLF = "\r\n"


class ConversionResult(NamedTuple):
    files: DataFrame
    """The WARC files that were written."""

    rejected: DataFrame
    """The ``path``, ``offset`` and ``error`` of malformed records, which were not converted."""


def load_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the files in a folder on any Spark-supported file system. Spark limits each file to 2 GB."""
    return spark.read.format("binaryFile").load(folder).select("path", "content")


def read_arc(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Read ARC records and derive the ``record_id``, ``captured_at`` and ``record_type`` for WARC.

    The id is a name-based UUID of path and offset, so it is stable across reruns. A version block is a
    ``warcinfo``, an HTTP or DNS response a ``response``, and anything else a ``resource``. Records that
    are corrupt or have an invalid date have ``error`` set.
    """
    date_parts = [
        F.substring(F.rpad("date", 14, "0"), start, 2).cast("int")
        for start in (5, 7, 9, 11, 13)
    ]
    captured_at = F.try_make_timestamp_ntz(
        F.substring("date", 1, 4).cast("int"), *date_parts
    )
    record_type = (
        F.when(
            (F.length("http_headers") > 0) | F.col("url").startswith("dns:"), "response"
        )
        .when(F.col("url").startswith("filedesc://"), "warcinfo")
        .when(F.col("url").isNotNull(), "resource")
    )
    derived_cols = {
        "record_id": _build_record_id(F.concat_ws("#", "path", "offset")),
        "captured_at": captured_at,
        "record_type": record_type,
        "error": F.coalesce("error", F.when(captured_at.isNull(), "impossible date")),
    }
    return _read_records(files, parse_arc, _ARC_RECORD_SCHEMA, payloads).withColumns(
        derived_cols
    )


def read_warc(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Read WARC records and verify their digests. ``fields`` has all headers, keyed by lowercase name."""
    fields = F.col("fields")
    header_cols = {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "url": fields["warc-target-uri"],
        "refers_to": fields["warc-refers-to"],
        "payload_digest": F.substring_index(fields["warc-payload-digest"], ":", -1),
    }
    return _read_records(
        files, parse_warc, "fields map<string, string>", payloads
    ).withColumns(header_cols)


def convert_arc_to_warc(
    files: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
) -> ConversionResult:
    """Write a WARC record for every valid ARC record to a new ``folder``.

    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: one stays
    a response and the others become revisit records, which keep their headers but drop the payload. The
    retained response is the one with the highest ``precedence``, an expression over :func:`read_arc`'s
    columns; by default the earliest capture. Nulls rank last, and ties are broken by record id. A file
    listed twice under the same path is written twice with the same ids.

    Duplicates are detected from digests without comparing payloads. Payloads are shuffled only if there
    are too many revisits to broadcast.
    """
    index = materialize(read_arc(files, payloads=False))
    if precedence is None:
        precedence = -F.rpad("date", 14, "0").cast("long")
    responses = index.where("error IS NULL AND length(http_headers) > 0")
    responses = responses.where(F.col("payload_bytes") >= min_revisit_bytes)
    dedup_keys = ["payload_digest", "payload_bytes"]
    original = F.max(
        F.struct(precedence.alias("precedence"), "record_id", "url", "captured_at")
    )
    groups = responses.groupBy(*dedup_keys).agg(
        original.alias("original"), F.count("*").alias("copies")
    )
    originals, num_rows = materialize_counted(groups.where("copies > 1"))
    revisits, num_rows = materialize_counted(
        responses.join(with_join_hint(originals, num_rows), dedup_keys)
        .where("record_id <> original.record_id")
        .select("record_id", "original")
        .dropDuplicates(["record_id"])
    )
    valid_records = read_arc(files).where("error IS NULL")
    records = valid_records.join(
        with_join_hint(revisits, num_rows), "record_id", "left"
    )
    write_gzip_members(records.select(_build_warc_record()), folder)
    rejected = index.where("error IS NOT NULL").select("path", "offset", "error")
    return ConversionResult(load_archive_files(files.sparkSession, folder), rejected)


def write_gzip_members(
    records: DataFrame, folder: str, level: int = 1, records_per_file: int = 20_000
) -> None:
    """Write the single binary column of ``records`` to a new folder, one gzip member per value.

    Uses Spark's text writer, so files are committed exactly once even if tasks are retried. That writer
    appends a separator to every row, so each member's trailing zero byte (the end of its length field)
    is stripped and written as the separator instead. Files keep the text writer's names and are
    identified as gzip by their magic bytes.
    """

    def compress_record(record: bytes) -> bytes:
        member = gzip.compress(record, level, mtime=0)
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    def compress_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [compress_record(record or b"") for record in values.to_pylist()],
            pa.binary(),
        )

    members = records.select(
        map_slices(records[0], lambda: compress_batch, "binary").cast("string")
    )
    writer = members.write.option("maxRecordsPerFile", records_per_file)
    writer.text(folder, compression="none", lineSep="\0")


def _build_record_id(name: Column) -> Column:
    """Return the version 5 UUID of ``name``, formatted as a WARC record id."""
    sha1 = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(F.substring(sha1, 17, 1), "01234567cdef", "89ab89ab89ab")
    uuid_pattern = "(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return F.regexp_replace(
        F.overlay(sha1, variant, 17), uuid_pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def _build_warc_record() -> Column:
    is_revisit = F.col("original").isNotNull()
    is_warcinfo = F.col("record_type") == "warcinfo"
    headers_bytes = F.length("http_headers")
    http_type = F.when(headers_bytes > 0, "application/http;msgtype=response")
    block_digest = F.when(is_revisit, F.col("headers_digest")).otherwise(
        F.col("block_digest")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise(F.col("record_type")),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": _format_warc_date("captured_at"),
        "WARC-Target-URI": F.when(~is_warcinfo, _sanitize_uri("url")),
        "WARC-IP-Address": F.when(
            ~is_warcinfo & ~F.col("ip").isin("-", "0", "0.0.0.0"), F.col("ip")
        ),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": _sanitize_uri("original.url"),
        "WARC-Refers-To-Date": _format_warc_date("original.captured_at"),
        "WARC-Block-Digest": F.concat(F.lit("sha1:"), block_digest),
        "WARC-Payload-Digest": F.when(
            ~is_warcinfo, F.concat(F.lit("sha1:"), "payload_digest")
        ),
        "Content-Type": F.coalesce(http_type, "content_type"),
        "Content-Length": headers_bytes
        + F.when(is_revisit, 0).otherwise(F.col("payload_bytes")),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    header = F.concat_ws(_CRLF, F.lit("WARC/1.1"), *lines, F.lit(_CRLF)).cast("binary")
    payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(header, "http_headers", payload, F.lit(2 * _CRLF.encode())).alias(
        "record"
    )


def _format_warc_date(column: str) -> Column:
    return F.concat(F.translate(F.col(column).cast("string"), " ", "T"), F.lit("Z"))


def _sanitize_uri(column: str) -> Column:
    """Percent-encode the spaces and carriage returns that legacy crawlers left in URLs."""
    return F.replace(
        F.replace(F.col(column), F.lit(" "), F.lit("%20")), F.lit("\r"), F.lit("%0D")
    )


def _read_records(
    files: DataFrame, parser: Parser, extra_schema: str, payloads: bool
) -> DataFrame:
    schema = StructType.fromDDL(
        f"{_COMMON_RECORD_SCHEMA}, {extra_schema}" + payloads * ", payload binary"
    )
    typed_files = files.select(
        F.col("path").cast("string"), F.col("content").cast("binary")
    )
    return typed_files.mapInArrow(
        partial(_parse_file_batches, parser=parser, schema=to_arrow_schema(schema)),
        schema,
    )


def _parse_file_batches(
    batches: Iterator[pa.RecordBatch], parser: Parser, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for record in parse_file(content.as_py() or b"", parser):
                buffer.append(record | {"path": path})
                buffered_bytes += record.get("payload_bytes", 0) + 1024
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
