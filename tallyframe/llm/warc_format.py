"""Serialize and parse WARC records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

RESPONSE_TYPE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_HEADER_END_RE = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_RE = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_RE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_UNSAFE_HEADER_CHARS_RE = re.compile(r"[\x00-\x1f\x7f]|^ | $")


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None headers and percent-encoding header control characters."""
    lines = [
        f"{name}: {_UNSAFE_HEADER_CHARS_RE.sub(lambda match: f'%{ord(match[0]):02X}', str(value))}\r\n"
        for name, value in {**headers, "Content-Length": len(block)}.items()
        if value is not None
    ]
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % ("".join(lines).encode(), block)


def parse_records(
    archive: bytes,
) -> Iterator[tuple[dict[str, str], bytes | None, str | None]]:
    """Yield each record's headers (names lowercased), block and error from a plain or gzip file.

    After ``malformed`` data, parsing resumes at the next record. Parsing stops at a ``truncated``
    record, which is also how corrupt compressed data is reported.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    headers, is_resyncing = {}, False
    try:
        for line in stream:
            if not line.startswith(b"WARC/"):
                if line.strip() and not is_resyncing:
                    is_resyncing = True
                    yield {}, None, "malformed"
                continue
            headers = _read_headers(stream)
            length = headers.get("content-length", "")
            if is_resyncing := not (
                length.isdecimal() and len(length) < 11 and int(length) < 2**31
            ):
                yield headers, None, "malformed"
            elif len(block := stream.read(int(length))) == int(length):
                yield headers, block, None
            else:
                raise EOFError
            headers = {}
    except (EOFError, zlib.error, gzip.BadGzipFile):
        yield headers, None, "truncated"


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for the payload using chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return HTTP_HEAD + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the body without chunk sizes, extensions or trailers, or None on invalid framing."""
    if not (header_end := _HEADER_END_RE.search(message)):
        return None
    if not _CHUNKED_ENCODING_RE.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, offset = [], header_end.end()
    while size_line := _CHUNK_SIZE_RE.match(message, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        offset = size_line.end() + size + 2
        if message[offset - 2 : offset] != b"\r\n":
            break
        chunks.append(message[size_line.end() : offset - 2])
    return None


def _read_headers(stream: io.IOBase) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    return headers
