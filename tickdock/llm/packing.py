"""Pack tokenized documents into fixed-length training sequences using best-fit decreasing.

Concatenating and chunking splits most documents. Here only documents longer than a sequence are
split, into full windows and one remainder. Remainders are placed longest first, each in the open
window it fits most tightly (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).

Documents are randomly assigned to shards that are packed independently. A shard of a few thousand
documents has remainders of every length, so it packs about as tightly as the whole corpus would.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from tickdock.llm.support.columns import sanitize_utf8
from tickdock.llm.support.shards import (
    iter_shards,
    repartition_into_shards,
    map_partitions,
    compute_shard_count,
)
from tickdock.llm.support.tokenizing import Encoder, load_encoder, broadcast_tokenizer

ID_TYPE = np.dtype("<u4")


class OpenWindows:
    """Open windows, indexed by free space in a segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(self._leaves)]

    def _refresh(self, free_space: int) -> None:
        tree = self._most_room
        node = self._leaves + free_space
        tree[node] = free_space if self._windows[free_space] else 0
        while node := node // 2:
            tree[node] = tree[2 * node + 1] or tree[2 * node]

    def put(self, window_id: int, free_space: int) -> None:
        """Add a window that can hold ``free_space`` more tokens."""
        self._windows[free_space].append(window_id)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` as ``(id, free space)``, or None if none fits."""
        tree, node = self._most_room, 1
        if tree[node] < length:
            return None
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < length)
        free_space = node - self._leaves
        window_id = self._windows[free_space].pop()
        self._refresh(free_space)
        return window_id, free_space


def best_fit(
    lengths: Iterable[int], capacity: int, new_window_ids: Iterator[int]
) -> Iterator[tuple]:
    """Yield the best-fit window id and offset for each length, opening new windows as needed."""
    windows = OpenWindows(capacity)
    for length in lengths:
        window_id, free_space = windows.take_tightest(length) or (
            next(new_window_ids),
            capacity,
        )
        windows.put(window_id, free_space - length)
        yield window_id, capacity - free_space


class _Chunk(NamedTuple):
    doc_id: object
    start: int
    length: int
    ids: bytes
    doc_tokens: int


@dataclass(frozen=True)
class Packer:
    """Packs documents into sequences.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        end_id: Token id appended to every document.
        pool_documents: Target number of documents per shard. A task buffers at most twice this
            many remainders, regardless of document length.
        tokenizer: Path to a tokenizer file, as accepted by ``broadcast_tokenizer``.
    """

    capacity: int = 1024
    end_id: int = 0
    pool_documents: int = 8192
    tokenizer: str | None = None

    def _cut(self, doc_id: object, text: str, encode: Encoder) -> Iterator[_Chunk]:
        token_ids = np.append(encode(text), np.uint32(self.end_id)).astype(
            ID_TYPE, copy=False
        )
        for start in range(0, len(token_ids), self.capacity):
            chunk_tokens = token_ids[start : start + self.capacity]
            yield _Chunk(
                doc_id, start, len(chunk_tokens), chunk_tokens.tobytes(), len(token_ids)
            )

    def _place(
        self, remainders: Sequence[_Chunk], new_window_ids: Iterator[int]
    ) -> Iterator[tuple]:
        longest_first = sorted(remainders, key=lambda chunk: -chunk.length)
        placements = best_fit(
            (chunk.length for chunk in longest_first), self.capacity, new_window_ids
        )
        return (
            (*chunk, *placement) for chunk, placement in zip(longest_first, placements)
        )

    def _pack_pool(
        self, chunks: Iterable[_Chunk], new_window_ids: Iterator[int]
    ) -> Iterator[tuple]:
        remainders: list[_Chunk] = []
        for chunk in chunks:
            if chunk.length == self.capacity:
                yield *chunk, next(new_window_ids), 0
                continue
            remainders.append(chunk)
            if len(remainders) == 2 * self.pool_documents:
                yield from self._place(remainders, new_window_ids)
                remainders = []
        yield from self._place(remainders, new_window_ids)

    def pack(
        self, docs_df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Tokenize and pack documents, returning one row per chunk.

        Each chunk has its ``doc_id``, its ``start`` and ``length`` within the document's
        ``doc_tokens``, its ``ids`` as little-endian 32-bit integers, and its ``sequence_id`` and
        ``offset``. The result does not depend on input partitioning or order.

        A null or empty text produces only ``end_id``. Every row is treated as a document, even if
        its id is null or duplicated. Other columns are ignored, and empty input gives no chunks.
        """
        texts_df = docs_df.select(
            col(id_col).alias("doc_id"), sanitize_utf8(text_col).alias("text")
        )
        shard_count = compute_shard_count(texts_df, self.pool_documents)
        tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, self.tokenizer)
        field_types = {
            "doc_id": to_arrow_type(texts_df.schema["doc_id"].dataType),
            "ids": pa.binary(),
        }
        field_names = (*_Chunk._fields, "sequence_id", "offset")
        schema = pa.schema(
            {name: field_types.get(name, pa.int64()) for name in field_names}
        )

        def pack_partition(partition: Iterator[dict]) -> Iterator[tuple]:
            encode = None
            for shard_id, rows in iter_shards(partition):
                encode = encode or load_encoder(tokenizer_broadcast.value)
                chunks = (
                    chunk
                    for row in rows
                    for chunk in self._cut(row["doc_id"], row["text"], encode)
                )
                yield from self._pack_pool(
                    chunks, itertools.count(shard_id, shard_count)
                )

        return map_partitions(
            repartition_into_shards(texts_df, shard_count), pack_partition, schema
        )

    def sequences(self, chunks_df: DataFrame, pad_id: int = 0) -> DataFrame:
        """Assemble chunks into training sequences with ``ids``, ``length`` and ``piece_lengths``.

        The ids are padded to ``capacity`` unless their length is a power of two, since such
        sequences can be batched as they are. ``length`` excludes padding.
        """
        pad_buffer = np.full(self.capacity, pad_id, ID_TYPE).tobytes()
        length, parts = col("length"), col("parts")
        pad_length = when(bit_count(length) == 1, 0).otherwise(self.capacity - length)
        token_ids = aggregate(parts["ids"], lit(b""), lambda acc, x: concat(acc, x))
        padding = substring(
            lit(pad_buffer), 1, (pad_length * ID_TYPE.itemsize).cast("int")
        )
        return (
            chunks_df.groupBy("sequence_id")
            .agg(
                F.sum("length").alias("length"),
                sort_array(collect_list(struct("offset", "length", "ids"))).alias(
                    "parts"
                ),
            )
            .select(
                "sequence_id",
                "length",
                parts["length"].alias("piece_lengths"),
                concat(token_ids, padding).alias("ids"),
            )
        )
