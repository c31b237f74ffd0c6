"""Find the gzip members that start within a given byte range of an archive."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from tickdock.llm.warc.records import VERSION_PREFIX, WarcRecord, decode_records

GZIP_WBITS = 16 + zlib.MAX_WBITS

_GZIP_MAGIC = b"\x1f\x8b\x08"
_STEP_BYTES = 2**14
_FETCH_BYTES = 2**21
# Maximum size of a stored (uncompressed) deflate block, after which a new block header is required.
_STORED_BLOCK_BYTES = 2**16 - 1


class GzipMember(NamedTuple):
    """A byte range of a file and its records. A corrupt range has no records."""

    start: int
    end: int
    records: list[WarcRecord]


class GzipMemberScanner:
    """Scans an archive by byte range. The combined results match a single sequential scan."""

    def __init__(self, file: pa.NativeFile, size: int):
        self._file, self._size = file, size
        self._fetched, self._fetched_at = b"", 0

    def _step_at(self, position: int) -> bytes:
        stop = min(position + _STEP_BYTES, self._size)
        if position < self._fetched_at or stop > self._fetched_at + len(self._fetched):
            self._fetched = self._file.read_at(
                min(_FETCH_BYTES, self._size - position), position
            )
            self._fetched_at = position
        return self._fetched[position - self._fetched_at : stop - self._fetched_at]

    def _member_at(self, start: int) -> GzipMember | None:
        """Return the member if it inflates, passes its checksum and holds complete WARC records."""
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        position = start
        while not decompressor.eof:
            chunk = self._step_at(position)
            position += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not VERSION_PREFIX.startswith(
                content[: len(VERSION_PREFIX)]
            ):
                return None
        records = decode_records(bytes(content))
        return (
            GzipMember(start, position - len(decompressor.unused_data), records)
            if records
            else None
        )

    def _next_member(self, position: int, limit: int) -> GzipMember | None:
        """Scan for gzip magic bytes and return the first valid member starting before ``limit``."""
        while position < limit:
            magic_offset = self._step_at(position).find(_GZIP_MAGIC)
            if magic_offset < 0:
                position += _STEP_BYTES - len(_GZIP_MAGIC) + 1
            elif position + magic_offset < limit and (
                member := self._member_at(position + magic_offset)
            ):
                return member
            else:
                position += magic_offset + 1
        return None

    def _is_outermost(self, candidate: GzipMember) -> bool:
        """Return whether a member is guaranteed not to be nested in another member's payload.

        A payload that is itself an archive is incompressible, so its members appear verbatim in
        the outer file. However, a contiguous sequence of nested members cannot extend past a stored
        block or reach EOF.
        """
        member = candidate
        required_end = min(candidate.start + _STORED_BLOCK_BYTES + 1, self._size)
        while member and member.end < required_end:
            member = self._member_at(member.end)
        return member is not None

    def _foothold(self, start: int, end: int) -> int | None:
        """Return a sync point for reading the range's top-level members, if it has any."""
        lookback = 0
        while lookback < start:
            member = self._next_member(start - lookback, end)
            if member is None:
                return None
            if self._is_outermost(member):
                return member.start
            lookback = max(2 * lookback, _STORED_BLOCK_BYTES)
        return 0

    def members(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield the members that start in a byte range, even if they extend past its end.

        Corrupt bytes are reported by the range that owns the preceding member, or by the first
        range if there is no preceding member.
        """
        position = self._foothold(start, end)
        is_owned = start == 0
        while (
            position is not None
            and position < self._size
            and (position < end or is_owned)
        ):
            member = self._next_member(position, self._size if is_owned else end)
            next_valid_offset = member.start if member else self._size
            if is_owned and next_valid_offset > position:
                yield GzipMember(position, next_valid_offset, [])
            if member is None or member.start >= end:
                return
            position = member.end
            is_owned = member.start >= start
            if is_owned:
                yield member
