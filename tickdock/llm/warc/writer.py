"""Write web pages to WARC files with payload deduplication."""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, make_valid_utf8, sha2, struct, unhex, when

from tickdock.llm.support.columns import null_to_empty
from tickdock.llm.support.files import create_output_dir
from tickdock.llm.support.shards import (
    iter_shards,
    map_partitions,
    partitions_as_shards,
)
from tickdock.llm.warc.members import GZIP_WBITS
from tickdock.llm.warc.records import encode_record, payload_digest
from tickdock.operators.joins import join_lookup
from tickdock.session import materialize
from tickdock.stores.task_files import TaskFolder

PAGE_FIELD = "Page-ID"
REFERRED_PAGE_FIELD = "Refers-To-Page-ID"

_GZIP_LEVEL = 4
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file_name": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _make_record_id(page: dict, digest: str) -> str:
    capture_key = f"{page['page_id']} {_encode_target_uri(page['url'])} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _encode_gzip_member(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_FIELD: page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERRED_PAGE_FIELD: original["page_id"],
        }
    block = _HTTP_HEAD % len(payload) + (b"" if original else payload)
    return zlib.compress(encode_record(fields, block), _GZIP_LEVEL, GZIP_WBITS)


def _with_originals(pages: DataFrame) -> DataFrame:
    """Add an ``original`` column linking each duplicate to the page that stores its payload.

    Only digests are aggregated, and only those that occur more than once are joined back.
    """
    payload = null_to_empty("html").cast("binary")
    captures = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    duplicate_digests = (
        captures.groupBy("content")
        .agg(
            count("*").alias("copies"),
            F.max(struct("page_id", "url")).alias("original"),
        )
        .filter(col("copies") > 1)
    )
    originals = materialize(duplicate_digests.drop("copies"), "repeated-payloads")
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    return join_lookup(
        captures, originals, ["content"], "left", ["page_id", "url"]
    ).select(
        "page_id", "url", "payload", when(is_revisit, col("original")).alias("original")
    )


def write_warc(
    pages: DataFrame, path: str, captured_at: datetime | None = None
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to an empty directory.

    Among pages with identical payloads, the one with the largest id is written as a ``response``
    and the others as ``revisit`` records that refer to it. Null ids rank lowest. Rows tied for the
    largest id are all responses, and duplicate rows produce identical records. Null HTML becomes an
    empty payload, a missing URL becomes ``about:blank``, and spaces and control characters in URLs
    are percent-encoded. Other columns are ignored, and empty input leaves the directory empty.

    Returns an index with each record's ``page_id``, ``file_name``, ``offset`` and ``length``.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    output_dir = create_output_dir(pages.sparkSession, path)

    def write_shards(partition: Iterable[dict]) -> Iterator[tuple]:
        for shard, rows in iter_shards(partition):
            file_name, offset = f"pages-{shard:06}.warc.gz", 0
            with TaskFolder(output_dir).new_file(file_name) as file:
                for page in rows:
                    length = file.write(_encode_gzip_member(page, date))
                    yield page["page_id"], file_name, offset, length
                    offset += length

    index = map_partitions(
        partitions_as_shards(_with_originals(pages)), write_shards, _INDEX_SCHEMA
    )
    return materialize(index, "warc-index")
