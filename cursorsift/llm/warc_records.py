"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED = re.compile(rb"^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$", re.I | re.M)
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_READ_CHUNK_BYTES = 2**22


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and percent-encoding header control characters."""
    lines = ["WARC/1.1"]
    for name, value in {**fields, "Content-Length": len(block)}.items():
        if value is not None:
            escaped = _CONTROL.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
            lines.append(f"{name}: {escaped}")
    return b"%b\r\n\r\n%b\r\n\r\n" % ("\r\n".join(lines).encode(), block)


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so that a corrupt length cannot exhaust memory."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise ValueError("the record is cut off")
    return b"".join(chunks)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (fields, block) pairs with lowercase field names. Raise ``ValueError`` if malformed."""
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError("no record starts here")
        fields, name = {}, ""
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip(" \t")
        yield fields, _read_block(stream, int(fields.get("content-length", "")))


def format_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build a chunked HTTP response, or only its headers if ``payload`` is None."""
    headers = (
        b"HTTP/1.1 200 OK\r\n"
        b"Content-Type: text/html; charset=utf-8\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n"
    )
    if payload is None:
        return headers
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return headers + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def response_payload(response: bytes) -> bytes:
    """Return the HTTP body with any chunked encoding removed. Raise ``ValueError`` if malformed."""
    headers, separator, body = response.partition(b"\r\n\r\n")
    if not separator:
        raise ValueError("the head never ends")
    if not _CHUNKED.search(headers):
        return body
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        size = int(size_match[1], 16)
        if size == 0:
            return b"".join(chunks)
        end = size_match.end() + size
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        position = end + 2
    raise ValueError("the chunks do not add up")
