"""Encode and decode individual WARC records."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple

VERSION_PREFIX = b"WARC/"

_BLANK_LINE = b"\r\n\r\n"
_HEAD = re.compile(rb"WARC/\d+\.\d+\r\n(.*?)\r\n\r\n", re.DOTALL)
_LINE_ENDS = re.compile(rb"[\r\n]*")
# Some servers end header lines with a bare LF, and archives store responses verbatim.
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_LINE_END = re.compile(r"\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")


def payload_digest(payload: bytes) -> str:
    """Return a payload's SHA-1 digest in uppercase base32, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_header_fields(lines: bytes) -> dict[str, str]:
    """Parse header lines into a dict keyed by lowercase name. Duplicates keep the last value."""
    unfolded = _LINE_END.split(_HEADER_FOLD.sub(" ", lines.decode(errors="replace")))
    fields = (line.partition(":") for line in unfolded)
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in fields
        if colon
    }


def parse_content_length(fields: Mapping[str, str]) -> int | None:
    """Return the Content-Length header as an integer, or None if it is missing or invalid."""
    length = fields.get("content-length", "")
    return int(length) if re.fullmatch("[0-9]{1,18}", length) else None


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding Content-Length and omitting fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}.items()
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


class WarcRecord(NamedTuple):
    """A record's header ``fields``, keyed by lowercase name, and its content ``block``."""

    fields: dict[str, str]
    block: bytes

    @property
    def url(self) -> str | None:
        """The target URI, without the angle brackets that WARC 1.0 allows."""
        target = self.fields.get("warc-target-uri")
        return (
            target[1:-1] if target and (target[0], target[-1]) == ("<", ">") else target
        )

    def http_parts(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and payload. For non-HTTP records, the payload is the block."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        head, *payload = _HTTP_HEAD_END.split(self.block, maxsplit=1)
        return parse_header_fields(head.partition(b"\n")[2]), b"".join(payload)


def decode_records(content: bytes) -> list[WarcRecord]:
    """Parse bytes into WARC records, returning an empty list if any part is malformed."""
    records, position = [], 0
    while position < len(content):
        header_match = _HEAD.match(content, position)
        fields = parse_header_fields(header_match[1]) if header_match else {}
        length = parse_content_length(fields)
        if (
            length is None
            or "warc-type" not in fields
            or header_match.end() + length > len(content)
        ):
            return []
        records.append(
            WarcRecord(
                fields, content[header_match.end() : header_match.end() + length]
            )
        )
        position = _LINE_ENDS.match(content, header_match.end() + length).end()
    return records
