"""Parse an ARC or WARC file into records using header lines and declared lengths. Runs on executors."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

Parser = Callable[[BinaryIO], Iterator[dict]]

# The header line of an ARC record. Version 2 adds result code, checksum, location, offset and file name.
_ARC_HEADER_PREFIX = rb"(?P<url>.+) (?P<ip>\S+) (?P<date>\d{12}(?:\d\d)?) (?P<content_type>\S+(?: \S+=\S+)?)"
_ARC_LENGTH = rb" (?P<length>\d{1,18})\r?\n"
_ARC_HEADERS = {
    1: re.compile(_ARC_HEADER_PREFIX + _ARC_LENGTH),
    2: re.compile(
        _ARC_HEADER_PREFIX + rb" (?:\d+|-) \S+ \S+ (?:\d+|-) \S+" + _ARC_LENGTH
    ),
}
_VERSION_BLOCK = b"filedesc://"
_BLANK_LINE = re.compile(rb"\n\r?\n")
_READ_BYTES = 1 << 24


def parse_file(content: bytes, parser: Parser) -> Iterator[dict]:
    """Yield the records of a plain or gzipped file, ending with an ``error`` record if gzip fails."""
    stream = io.BytesIO(content)
    try:
        yield from parser(
            gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"error": "broken compression"}


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of an ARC stream.

    Each version block sets the header layout of the records after it, so files may be concatenated.
    Consecutive malformed lines yield a single ``error`` record, and parsing resumes at the next header.
    """
    version, resyncing = None, False
    for offset, line in _iter_nonblank_lines(stream):
        layouts = (
            _ARC_HEADERS
            if version is None or line.startswith(_VERSION_BLOCK)
            else [version]
        )
        matches = ((layout, _ARC_HEADERS[layout].fullmatch(line)) for layout in layouts)
        version, header = next(
            ((layout, match) for layout, match in matches if match), (version, None)
        )
        if header:
            record = {
                name: value.decode(errors="replace")
                for name, value in header.groupdict().items()
            }
            block, error = _read_block(stream, int(record.pop("length")))
            yield record | _split_http_block(block) | {
                "offset": offset,
                "version": version,
                "error": error,
            }
        elif not resyncing:
            yield {"offset": offset, "version": version, "error": "unreadable header"}
        resyncing = not header


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of a WARC stream, recovering from malformed lines like :func:`parse_arc`.

    A block or payload that doesn't match its declared SHA-1 digest is also reported as an ``error``.
    """
    resyncing = False
    for offset, line in _iter_nonblank_lines(stream):
        fields = _read_header_fields(stream) if line.startswith(b"WARC/") else {}
        has_valid_length = fields.get("content-length", "").isdecimal()
        if has_valid_length:
            block, error = _read_block(stream, int(fields["content-length"]))
            parts = _split_http_block(
                block, fields.get("content-type", "").startswith("application/http")
            )
            for part in (
                ["block"]
                if fields.get("warc-type") == "revisit"
                else ["block", "payload"]
            ):
                declared_digest = re.fullmatch(
                    "sha1:([A-Z2-7]{32})", fields.get(f"warc-{part}-digest", "")
                )
                if declared_digest and declared_digest[1] != parts[f"{part}_digest"]:
                    error = error or f"wrong {part} digest"
            yield parts | {"offset": offset, "fields": fields, "error": error}
        elif not resyncing:
            yield {"offset": offset, "error": "unreadable header"}
        resyncing = not has_valid_length


def _iter_nonblank_lines(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    while line := stream.readline(_READ_BYTES):
        if line.strip():
            yield stream.tell() - len(line), line


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline(_READ_BYTES).strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _read_block(stream: BinaryIO, length: int) -> tuple[bytes, str | None]:
    """Read a block in chunks, so a corrupt length can't allocate far more memory than the data needs."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks), "shorter than declared" if length else None


def _split_http_block(block: bytes, may_be_http: bool = True) -> dict:
    """Split a block into HTTP headers (including the blank line) and payload. Non-HTTP is all payload."""
    payload_start = 0
    if may_be_http and block.startswith(b"HTTP/"):
        blank_line = _BLANK_LINE.search(block)
        payload_start = blank_line.end() if blank_line else len(block)
    headers = block[:payload_start]
    payload = block[payload_start:]
    digest_inputs = {
        "block_digest": block,
        "headers_digest": headers,
        "payload_digest": payload,
    }
    return {
        "http_headers": headers,
        "payload": payload,
        "payload_bytes": len(payload),
    } | {
        name: base64.b32encode(hashlib.sha1(data).digest()).decode()
        for name, data in digest_inputs.items()
    }
