"""Serialize and parse WARC 1.1 records (ISO 28500) and chunked HTTP bodies (RFC 9112)."""

import gzip
import hashlib
import io
import re
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from typing import BinaryIO

_CRLF = b"\r\n"
_MAX_LINE_BYTES = 1 << 24
_MAX_BLOCK_BYTES = (1 << 31) - 1
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_HTTP_STATUS_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})")


class WarcFormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is a short error code."""


def serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member to allow random access. Headers set to None are omitted."""
    fields = headers | {"Content-Length": len(block)}
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"".join((f"WARC/1.1\r\n{header_text}\r\n".encode(), block, _CRLF, _CRLF)),
        1,
        wbits=31,
    )


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in a plain or gzipped file. Header names are lowercased."""
    stream = io.BufferedReader(file, 1 << 20)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise WarcFormatError("damaged_file")
            header_lines = []
            while (line := stream.readline(_MAX_LINE_BYTES)).rstrip(_CRLF):
                header_lines.append(line)
            headers = _parse_headers(header_lines)
            length = headers.get("content-length", "")
            if (
                not length.isdecimal()
                or len(length) > 20
                or int(length) > _MAX_BLOCK_BYTES
            ):
                raise WarcFormatError("damaged_file")
            if len(block := stream.read(int(length))) < int(length):
                raise WarcFormatError("damaged_file")
            yield headers, block
    except (EOFError, zlib.error, gzip.BadGzipFile) as error:
        raise WarcFormatError("damaged_file") from error


def build_http_response(
    payload: bytes | None, content_type: str, chunk_bytes: int
) -> bytes:
    """Build an HTTP response, chunking payloads larger than ``chunk_bytes``. Omit the body if ``payload`` is None."""
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\n".encode()
    if payload is None:
        return headers + _CRLF
    if len(payload) <= chunk_bytes:
        return b"%bContent-Length: %d\r\n\r\n%b" % (headers, len(payload), payload)
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    chunked_body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"%bTransfer-Encoding: chunked\r\n\r\n%b0\r\n\r\n" % (headers, chunked_body)


def parse_http_payload(block: bytes) -> tuple[int | None, bytes]:
    """Return an HTTP message's status code (None unless it is a response) and its dechunked body."""
    if not (separator := _BLANK_LINE_PATTERN.search(block)):
        raise WarcFormatError("bad_http")
    body = block[separator.end() :]
    status = _HTTP_STATUS_PATTERN.match(block)
    encoding = _parse_headers(block[: separator.start()].splitlines()[1:]).get(
        "transfer-encoding", ""
    )
    return status and int(status[1]), (
        dechunk(body) if body and encoding.lower().endswith("chunked") else body
    )


def dechunk(body: bytes) -> bytes:
    """Decode a chunked HTTP body, discarding chunk extensions and trailers."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        chunk_end = size_line.end() + size
        if chunk_end > len(body) or not (
            line_end := _LINE_END_PATTERN.match(body, chunk_end)
        ):
            break
        chunks.append(body[size_line.end() : chunk_end])
        offset = line_end.end()
    raise WarcFormatError("bad_chunking")


def format_payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 formatted as a ``WARC-Payload-Digest`` header value."""
    return f"sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}"


def parse_declared_sha1(headers: dict[str, str]) -> str | None:
    """Return the declared payload digest as lowercase hex, or None if it is not a Base32 or hex SHA-1."""
    match = re.fullmatch(
        "SHA-?1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))",
        headers.get("warc-payload-digest", "").upper(),
    )
    return match and (b32decode(match[1]).hex() if match[1] else match[2].lower())


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    """Parse headers, unfolding lines that start with whitespace. Duplicate fields keep their last value."""
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace")
        if name and text[:1] in " \t":
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields
