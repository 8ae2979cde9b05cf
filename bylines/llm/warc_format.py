"""Parse and format WARC 1.1 (ISO 28500) records on a byte stream, holding at most one payload chunk in memory."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Constants defined by the WARC standard.
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
END_OF_RECORD = b"\r\n\r\n"

MAX_HEAD_BYTES = 2**24

_BLANK_LINES = (b"\r\n", b"\n")
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")


class DamagedArchiveError(ValueError):
    """Raised when a record is truncated, is malformed or does not match its digest."""


def format_digest(digest: "hashlib._Hash") -> str:
    """Return the current digest in Base32, as used in WARC headers."""
    return base64.b32encode(digest.digest()).decode()


def escape_target_uri(url: str | None) -> str:
    """Percent-encode unsafe characters to prevent header injection. A missing URL becomes ``about:blank``."""
    return (
        _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def format_header(fields: Mapping[str, object]) -> bytes:
    """Serialise fields as a WARC record header."""
    return "".join(
        [
            "WARC/1.1\r\n",
            *(f"{name}: {value}\r\n" for name, value in fields.items()),
            "\r\n",
        ]
    ).encode()


def iter_chunks(
    stream: BinaryIO, length: int, chunk_bytes: int
) -> Iterator[tuple[int, bool, int, str, bytes]]:
    """Yield the next ``length`` bytes as one or more chunks.

    Each chunk is a tuple of chunk number, last-chunk flag, cumulative length, cumulative SHA-1 and data.
    """
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        end = min(start + chunk_bytes, length)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise DamagedArchiveError("a payload is cut off")
        digest.update(data)
        yield chunk_no, end == length, end, format_digest(digest), data


def iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Yield each record's WARC fields (with lowercase names), HTTP header and payload length.

    The caller must consume the payload before advancing to the next record.
    """
    while version_line := stream.readline(MAX_HEAD_BYTES):
        if version_line in _BLANK_LINES:
            continue
        if not version_line.startswith(b"WARC/"):
            raise DamagedArchiveError(f"{version_line[:20]!r} does not start a record")
        fields = _fields(_read_head(stream, MAX_HEAD_BYTES))
        if not fields.get("content-length", "").isdecimal():
            raise DamagedArchiveError("a record has no length")
        length = int(fields["content-length"])
        is_http = fields.get("content-type", "").startswith("application/http")
        http_header = (
            _read_head(stream, min(length, MAX_HEAD_BYTES)) if is_http else b""
        )
        yield fields, http_header, length - len(http_header)
        if stream.readline(2) not in _BLANK_LINES:
            raise DamagedArchiveError("a record does not end where its length says")


def _read_head(stream: BinaryIO, limit: int) -> bytes:
    lines = []
    while limit and (line := stream.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in _BLANK_LINES:
            break
    return b"".join(lines)


def _fields(header: bytes) -> dict[str, str]:
    fields, name = {}, None
    for line in header.decode(errors="replace").split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r")
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.lower()
            fields[name] = value.strip(" \t\r")
    return fields
