"""Serialization, parsing and validation of individual WARC records (ISO 28500)."""

import hashlib
import re
from base64 import b32encode
from collections.abc import Mapping
from typing import NamedTuple

_LINE_END, _BLANK_LINE = b"\r\n", b"\r\n\r\n"
_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)", re.DOTALL)
_LINE_FOLDING = re.compile(rb"\r\n[ \t]+")
_LENGTH = re.compile(r"[0-9]{1,18}")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_HTTP_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*(?:\r\n|\Z)", re.IGNORECASE
)

# Headers required on every record, plus additional ones required by specific record types.
_REQUIRED_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_REQUIRED_HEADERS_BY_TYPE = {
    "conversion": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}


class ArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """A validated record. `headers` contains all of its WARC fields, keyed by lowercase name.

    Revisit records have no `payload`; their `payload_bytes` comes from the HTTP Content-Length.
    """

    headers: dict[str, str]
    http_status: int | None
    payload_bytes: int | None
    payload: bytes | None


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 of `content` in the WARC digest format, `sha1:<base32>`."""
    return f"sha1:{b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length to its headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        _VERSIONS[-1],
        *(f"{name}: {value}".encode() for name, value in headers.items()),
    ]
    return b"".join([_LINE_END.join(lines), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(data: bytes) -> Record:
    """Parse exactly one record, raising `ArchiveError` on an invalid header, length or digest."""
    raw_headers, separator, body = data.partition(_BLANK_LINE)
    if not separator:
        raise ArchiveError("the record's header does not end")
    headers = _parse_headers(raw_headers)
    length = int(headers["content-length"])
    if len(body) != length + len(_BLANK_LINE) or not body.endswith(_BLANK_LINE):
        raise ArchiveError(
            f"the record does not end after its Content-Length of {length}"
        )
    block = body[:length]
    _check_digest(headers, "warc-block-digest", block)

    http_headers, payload = b"", block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)
    status = (
        int(status_match[1])
        if (status_match := _STATUS_LINE.match(http_headers))
        else None
    )
    if headers["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(http_headers)
        return Record(
            headers, status, int(length_match[1]) if length_match else None, None
        )
    if "warc-truncated" not in headers and "warc-segment-number" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, status, len(payload), payload)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = _LINE_FOLDING.sub(b" ", raw_headers).split(_LINE_END)
    if version not in _VERSIONS:
        raise ArchiveError(f"{version[:20]!r} is not a known WARC version")
    headers: dict[str, str] = {}
    for line in lines:
        if not (field_match := _FIELD.fullmatch(line.decode(errors="replace"))):
            raise ArchiveError(f"{line[:40]!r} is not a header field")
        name = field_match[1].lower()
        value = field_match[2].strip(" \t")
        if name in headers and name in _REQUIRED_HEADERS:
            raise ArchiveError(f"the field {name} is repeated")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name in (
        *_REQUIRED_HEADERS,
        *_REQUIRED_HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if not headers.get(name):
            raise ArchiveError(f"the field {name} is missing")
    for name, pattern in (("content-length", _LENGTH), ("warc-date", _DATE)):
        if not pattern.fullmatch(headers[name]):
            raise ArchiveError(f"the field {name} cannot be {headers[name][:40]!r}")
    return headers


def _check_digest(headers: Mapping[str, str], header_name: str, content: bytes) -> None:
    """Verify a base32 or hex digest. Missing digests and unknown algorithms are skipped."""
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise ArchiveError(f"the content does not have its {header_name}")
