"""Read gzip-compressed WARC files of any size in parallel.

Gzip is not splittable at arbitrary offsets, but an archive is a sequence of small gzip members.
Each task scans a byte range for the gzip magic bytes, validates candidates by decoding their
headers, and owns the records that start in its range. No index is needed and no record is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickdock.llm.support.files import split_into_byte_ranges
from tickdock.llm.support.shards import map_partitions
from tickdock.llm.warc.members import GzipMemberScanner
from tickdock.llm.warc.records import WarcRecord, payload_digest, parse_content_length
from tickdock.stores.task_files import open_file

DAMAGED = "damaged"

_HEADER_MAP_TYPE = pa.map_(pa.string(), pa.string())
_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": _HEADER_MAP_TYPE,
        "http_headers": _HEADER_MAP_TYPE,
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_DAMAGED_ROW_VALUES = (DAMAGED, *[None] * 6)


def _record_to_row(record: WarcRecord) -> tuple:
    headers = record.fields
    http_headers, payload = record.http_parts()
    if headers["warc-type"] == "revisit":
        declared_digest = headers.get("warc-payload-digest")
        payload_values = (
            None,
            parse_content_length(http_headers),
            declared_digest and declared_digest.removeprefix("sha1:"),
        )
    else:
        payload_values = (payload, len(payload), payload_digest(payload))
    return headers["warc-type"], record.url, headers, http_headers, *payload_values


def _read_ranges(ranges: Iterable[dict]) -> Iterator[tuple]:
    for split in ranges:
        with open_file(split["file"]) as file:
            for member in GzipMemberScanner(file, split["size"]).members(
                split["start"], split["end"]
            ):
                for values in (
                    map(_record_to_row, member.records)
                    if member.records
                    else [_DAMAGED_ROW_VALUES]
                ):
                    yield split[
                        "file"
                    ], member.start, member.end - member.start, *values


def read_warc(spark: SparkSession, path: str, range_bytes: int = 2**25) -> DataFrame:
    """Return one row per record in the ``*.gz`` archives at or under ``path``.

    ``file``, ``offset`` and ``length`` locate the record's gzip member, which must fit in memory.
    ``headers`` and ``http_headers`` have lowercase keys. ``payload_bytes`` and ``payload_digest``
    are computed from ``payload``. Revisit records have no payload, so both values come from their
    headers and describe the original payload.

    Each corrupt byte range, such as the tail of a truncated file, produces one row of type
    ``damaged``, and reading resumes after it. The result is empty if there are no archives, and
    does not depend on ``range_bytes``.
    """
    return map_partitions(
        split_into_byte_ranges(spark, path, "*.gz", range_bytes), _read_ranges, _SCHEMA
    )
