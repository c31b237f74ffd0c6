"""Write flat token files and count their tokens per document without an index.

A token file contains only little-endian token ids, with a separator id after each document.
Counting splits the file into blocks that tasks scan for separators independently. A document can
span many blocks, so a prefix scan over per-block summaries gives each block the number of preceding
documents and the end offset of the last one. Tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_prepend,
    coalesce,
    col,
    lit,
    posexplode,
    size,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type

from tickdock.llm.support.columns import sanitize_utf8, make_struct
from tickdock.llm.support.files import split_into_byte_ranges, create_output_dir
from tickdock.llm.support.shards import (
    iter_shards,
    map_partitions,
    partitions_as_shards,
)
from tickdock.llm.support.tokenizing import load_encoder, broadcast_tokenizer
from tickdock.operators.ordered import (
    counter_block,
    with_running_values,
    max_before,
    sum_before,
)
from tickdock.session import materialize
from tickdock.stores.task_files import TaskFolder, open_file

_BLOCKS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "block": pa.int64(),
        "ends": pa.list_(pa.int64()),
        "open_end": pa.int64(),
    }
)


@dataclass(frozen=True)
class TokenFormat:
    """Token file format: the ``separator`` id, the NumPy dtype of the ids and the file suffix."""

    separator: int = 50256
    id_type: str = "<u2"
    suffix: str = ".bin"

    @property
    def id_bytes(self) -> int:
        """The size of one token id in bytes."""
        return np.dtype(self.id_type).itemsize

    def document(self, ids: np.ndarray) -> bytes:
        """Serialize a document's token ids, followed by the separator."""
        terminated_ids = np.append(ids, self.separator)
        if (ids == self.separator).any() or terminated_ids.max() > np.iinfo(
            self.id_type
        ).max:
            raise ValueError(
                f"The tokenizer's ids do not fit the separator and type of {self}."
            )
        return terminated_ids.astype(self.id_type).tobytes()


def write_token_files(
    docs: DataFrame,
    path: str,
    token_format: TokenFormat = TokenFormat(),
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize the ``text`` column and write one file per partition to an empty directory.

    Returns each ``doc_id`` with its ``file_name`` and zero-based ``doc_no`` in that file. Every row
    is written as a document, even if its id is null or duplicated. Other columns are ignored. Null
    or empty text produces only the separator. A literal separator token in the text is encoded as
    ordinary text, not as the separator id.
    """
    texts = docs.select("doc_id", sanitize_utf8("text").alias("text"))
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)
    output_dir = create_output_dir(docs.sparkSession, path)
    id_type = to_arrow_type(texts.schema["doc_id"].dataType)
    schema = pa.schema(
        {"doc_id": id_type, "file_name": pa.string(), "doc_no": pa.int64()}
    )

    def write_shards(rows: Iterable[dict]) -> Iterator[tuple]:
        for shard, shard_rows in iter_shards(rows):
            encode = load_encoder(tokenizer_bc.value, special_as_text=True)
            file_name = f"tokens-{shard:06}{token_format.suffix}"
            with TaskFolder(output_dir).new_file(file_name) as file:
                for doc_no, row in enumerate(shard_rows):
                    file.write(token_format.document(encode(row["text"])))
                    yield row["doc_id"], file_name, doc_no

    return materialize(
        map_partitions(partitions_as_shards(texts), write_shards, schema), "token-order"
    )


def _find_document_ends(
    blocks: Iterable[dict], token_format: TokenFormat
) -> Iterator[tuple]:
    """Find document end offsets per block: after each separator, or at EOF if unterminated."""
    id_bytes = token_format.id_bytes
    for block in blocks:
        start = block["start"] // id_bytes
        stop = block["end"] // id_bytes
        with open_file(block["file"]) as file:
            ids = np.frombuffer(
                file.read_at((stop - start) * id_bytes, start * id_bytes),
                token_format.id_type,
            )
        ends = start + 1 + np.flatnonzero(ids == token_format.separator)
        is_unterminated = (
            stop == block["size"] // id_bytes
            and (ids[-1:] != token_format.separator).any()
        )
        yield block["file"], block["block"], ends, stop if is_unterminated else None


def _prefix_scan_blocks(blocks: DataFrame) -> DataFrame:
    """Compute the count and last end offset of the documents that end before each block."""
    summaries = blocks.select(
        "file",
        "block",
        size("ends").alias("found"),
        array_max("ends").alias("last_end"),
    )
    return with_running_values(
        summaries,
        ["file"],
        ["block"],
        counter_block(col("block")),
        docs_before=sum_before(col("found")),
        end_before=max_before(col("last_end")),
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    token_format: TokenFormat = TokenFormat(),
    block_tokens: int = 2**22,
) -> DataFrame:
    """Return one row per document in the token files at or under ``path``.

    Each row has the ``file``, the zero-based ``doc_no`` and ``first_token`` in that file, and
    ``n_tokens``, which excludes the separator. Consecutive separators delimit an empty document.
    Ids after a file's last separator form a document with ``terminated`` set to false. A partial
    id at the end of a file is ignored, and empty files produce no rows.
    """
    ranges = split_into_byte_ranges(
        spark, path, f"*{token_format.suffix}", block_tokens * token_format.id_bytes
    )
    document_ends = map_partitions(
        ranges, lambda rows: _find_document_ends(rows, token_format), _BLOCKS_SCHEMA
    )
    blocks = materialize(document_ends, "separators")

    starts = array_prepend("ends", coalesce("end_before", lit(0)))
    ends = array_append("ends", col("open_end"))
    extents = zip_with(
        starts, ends, lambda start, end: make_struct(start=start, end=end)
    )
    start = col("extent.start")
    end = col("extent.end")
    is_terminated = ~end.eqNullSafe(col("open_end"))
    return (
        blocks.join(_prefix_scan_blocks(blocks), ["file", "block"])
        .select(
            "file",
            "docs_before",
            "open_end",
            posexplode(extents).alias("place", "extent"),
        )
        .where(end.isNotNull())
        .select(
            "file",
            (col("docs_before") + col("place")).alias("doc_no"),
            start.alias("first_token"),
            (end - start - is_terminated.cast("int")).alias("n_tokens"),
            is_terminated.alias("terminated"),
        )
    )
