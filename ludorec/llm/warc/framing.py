"""Encode and parse WARC 1.1 records (ISO 28500) and their HTTP/1.1 responses (RFC 9112)."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping

CRLF = b"\r\n"
RECORD_END = 2 * CRLF

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_INTEGER = re.compile(r"-?[0-9]{1,19}")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\s*$")


class WarcFormatError(ValueError):
    """Raised for malformed WARC or HTTP data; the message gives the reason."""


class _GzipMemberReader(io.RawIOBase):
    """Stream concatenated gzip members, avoiding ``GzipFile`` overhead on many small members."""

    def __init__(self, archive: bytes):
        self._source = io.BytesIO(archive)
        self._member = None
        self._unread = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while compressed := self._unread or self._source.read(1 << 13):
            decompressor = self._member or zlib.decompressobj(16 + zlib.MAX_WBITS)
            content = decompressor.decompress(compressed, len(buffer))
            self._member = None if decompressor.eof else decompressor
            self._unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            if content:
                buffer[: len(content)] = content
                return len(content)
        if self._member:
            raise EOFError
        return 0


def record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a WARC record, omitting header fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + RECORD_END


def iter_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped archive.

    Header field names are lowercased.
    """
    is_gzipped = archive.startswith(b"\x1f\x8b")
    stream = (
        io.BufferedReader(_GzipMemberReader(archive))
        if is_gzipped
        else io.BytesIO(archive)
    )
    try:
        for version in filter(bytes.strip, stream):
            if not version.startswith(b"WARC/"):
                raise WarcFormatError("not the start of a record")
            fields = _fields(stream)
            length = parse_int64(fields.get("content-length"))
            if length is None or length < 0:
                raise WarcFormatError("record without a length")
            yield fields, _read_exactly(stream, length)
    except (EOFError, zlib.error) as error:
        raise WarcFormatError("broken compression") from error


def parse_int64(field: str | None) -> int | None:
    """Parse a field as a signed 64-bit integer, returning None if it is missing or invalid."""
    if field and _INTEGER.fullmatch(field) and -(2**63) <= int(field) < 2**63:
        return int(field)
    return None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(response: bytes) -> bytes:
    """Return the HTTP response body, stripping chunk sizes, chunk extensions and trailers."""
    header_end = _HEAD_END.search(response)
    if not header_end:
        raise WarcFormatError("no end of the HTTP header")
    position = header_end.end()
    if not _CHUNKED.search(response, 0, position):
        return response[position:]
    chunks = []
    while size_match := _CHUNK_SIZE.match(response, position):
        start = size_match.end()
        end = size_match.end() + int(size_match[1], 16)
        if start == end:
            return b"".join(chunks)
        position = end + len(CRLF)
        if response[end:position] != CRLF:
            break
        chunks.append(response[start:end])
    raise WarcFormatError("broken chunks")


def digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as written after ``sha1:`` in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, ""
    for line in stream:
        if not line.strip():
            return fields
        content = line.decode(errors="replace")
        if content[0] in " \t" and name:
            fields[name] = f"{fields[name]} {content.strip()}".strip()
        else:
            name, _, value = content.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r\n")
    raise WarcFormatError("truncated record")


def _read_exactly(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read exactly ``length`` bytes in chunks, so a corrupt length cannot force a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise WarcFormatError("truncated record")
    return b"".join(chunks)
