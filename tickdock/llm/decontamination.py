"""Detect benchmark contamination in training documents and remove the matching spans or documents.

The benchmark's word n-grams are indexed in a hash set that is shared with every executor. Each task
looks up the n-grams of its documents, then compares the words of every match to rule out hash
collisions. The corpus is read once and not shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so
matching ignores ASCII punctuation, whitespace and case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tickdock.llm.support.arrays import (
    lengths_to_offsets,
    expand_ranges,
    build_list_array,
    build_struct_array,
    make_text_udf,
)
from tickdock.llm.support.bloom import BloomFilter
from tickdock.llm.support.columns import (
    with_row_hash,
    null_to_empty,
    make_struct,
    total,
    unique_column_name,
    with_struct_fields,
)
from tickdock.llm.support.sharing import share
from tickdock.llm.support.spans import merge_overlapping_spans, replace_spans
from tickdock.llm.support.words import WordIndex, build_byte_class_table
from tickdock.operators.joins import join_lookup
from tickdock.session import materialize

_WORD_BYTES = build_byte_class_table(rb"[0-9a-z\x80-\xff]")
_TYPICAL_WORD_BYTES = 5
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_HIT_LIST_FIELDS = {
    "word_spans": _SPANS_TYPE,
    "text_spans": _SPANS_TYPE,
    "item_ids": pa.list_(pa.string()),
}
_HITS_TYPE = pa.struct({"n_words": pa.int64(), **_HIT_LIST_FIELDS})


def _normalize_words(texts: pa.Array) -> WordIndex:
    return WordIndex(pc.ascii_lower(texts), _WORD_BYTES)


def _phrases(tokens: pa.Array, starts: np.ndarray, width: int) -> pa.Array:
    words = (tokens.take(starts + offset) for offset in range(width))
    return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary()))


class _NgramIndex:
    """Distinct benchmark n-grams of one width, sorted by hash and mapped to their items."""

    def __init__(
        self, words: WordIndex, item_indices: np.ndarray, starts: np.ndarray, width: int
    ):
        self.width = width
        encoded = _phrases(words.spelled(), starts, width).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        hashes = np.empty(len(encoded.dictionary), np.uint64)
        hashes[ngram_ids] = words.hash_runs(starts, width)
        self._phrases = encoded.dictionary
        self._by_hash = np.argsort(hashes)
        self.hashes = hashes[self._by_hash]

        postings = np.unique(np.column_stack([ngram_ids, item_indices]), axis=0)
        self._items = postings[:, 1].astype(np.int32)
        self._item_bounds = lengths_to_offsets(np.bincount(postings[:, 0]))

        # This hash-prefix table rejects about 15 of 16 non-matches before the binary search.
        prefix_bits = len(hashes).bit_length() + 4
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(2**prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, words: WordIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start word index and n-gram id of every verified match."""
        text_indices, starts = words.windows(self.width)
        hashes = words.hash_runs(starts, self.width)
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        low = np.searchsorted(self.hashes, hashes[candidates], side="left")
        high = np.searchsorted(self.hashes, hashes[candidates], side="right")
        candidate_indices, positions = expand_ranges(low, high - low)
        windows = candidates[candidate_indices]
        ngram_ids = self._by_hash[positions]
        if len(windows):
            phrases = _phrases(words.spelled(), starts[windows], self.width)
            is_match = pc.equal(phrases, self._phrases.take(ngram_ids)).to_numpy(
                zero_copy_only=False
            )
            windows = windows[is_match]
            ngram_ids = ngram_ids[is_match]
        return text_indices[windows], starts[windows], ngram_ids

    def items_of(self, text_indices: np.ndarray, ngram_ids: np.ndarray) -> np.ndarray:
        """Return a (text index, item index) row for each item that contains a matched n-gram."""
        text_indices, ngram_ids = np.unique(np.stack([text_indices, ngram_ids]), axis=1)
        starts = self._item_bounds[ngram_ids]
        match_indices, positions = expand_ranges(
            starts, self._item_bounds[ngram_ids + 1] - starts
        )
        return np.column_stack([text_indices[match_indices], self._items[positions]])


class _BenchmarkIndex:
    """One benchmark shard as sent to executors: an n-gram index per width, plus the item ids."""

    def __init__(self, items: pa.Table, width: int):
        self._ids = items["item_id"].combine_chunks()
        self.sets = list(
            self._gram_sets(_normalize_words(items["text"].combine_chunks()), width)
        )

    @staticmethod
    def _gram_sets(words: WordIndex, width: int) -> Iterator[_NgramIndex]:
        for length in np.unique(np.minimum(words.counts[words.counts > 0], width)):
            if length == width:
                yield _NgramIndex(words, *words.windows(width), width)
            else:
                short_items = np.flatnonzero(words.counts == length)
                yield _NgramIndex(
                    words, short_items, words.bounds[short_items], int(length)
                )

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count, matched spans and matched item ids."""
        words = _normalize_words(texts)
        match_ends = np.zeros(words.bounds[-1], np.int64)
        pairs = [np.empty((0, 2), np.int64)]
        for ngram_index in self.sets:
            hit_texts, starts, ngram_ids = ngram_index.find(words)
            match_ends[starts] = starts + ngram_index.width
            pairs.append(ngram_index.items_of(hit_texts, ngram_ids))
        pairs = np.unique(np.concatenate(pairs), axis=0)

        starts = np.flatnonzero(match_ends)
        ends = np.maximum.accumulate(match_ends[starts])
        is_span_start = starts >= np.append(0, ends)[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        text_offsets = words.bounds[text_indices]

        def build_spans(start: np.ndarray, end: np.ndarray) -> pa.Array:
            return build_list_array(
                text_indices, build_struct_array(start=start, end=end), len(texts)
            )

        return build_struct_array(
            n_words=words.counts,
            word_spans=build_spans(starts - text_offsets, ends - text_offsets),
            text_spans=build_spans(*words.code_point_spans(text_indices, starts, ends)),
            item_ids=build_list_array(
                pairs[:, 0], self._ids.take(pairs[:, 1]), len(texts)
            ),
        )


class _BenchmarkPrefilter:
    """Bloom filter that flags texts that may match a benchmark too large for one hash set."""

    def __init__(self, expected_ngrams: int):
        self._filter = BloomFilter(expected_ngrams)
        self._widths = set()

    def add(self, shard: _BenchmarkIndex) -> None:
        """Add the n-grams of a benchmark shard to the filter."""
        for ngram_index in shard.sets:
            self._widths.add(ngram_index.width)
            self._filter.add(ngram_index.hashes)

    def suspects(self, texts: pa.Array) -> pa.Array:
        """Return true for each text that may have a match. False positives are possible."""
        words = _normalize_words(texts)
        is_candidate = np.zeros(len(texts), bool)
        for width in self._widths:
            text_indices, starts = words.windows(width)
            is_candidate[
                text_indices[self._filter.possible(words.hash_runs(starts, width))]
            ] = True
        return pa.array(is_candidate)


def _make_search_udf(
    spark: SparkSession, shard: _BenchmarkIndex
) -> Callable[[Column], Column]:
    shared_index = share(spark, shard)
    return make_text_udf(lambda texts: shared_index.value.search(texts), _HITS_TYPE)


def _summarize_hits(hits: Column) -> Column:
    n_hit = total(
        transform(
            merge_overlapping_spans(hits["word_spans"]),
            lambda span: span["end"] - span["start"],
        )
    )
    return make_struct(
        n_words=hits["n_words"],
        n_hit=n_hit,
        hit_spans=merge_overlapping_spans(hits["text_spans"]),
        item_ids=sort_array(array_distinct(array_compact(hits["item_ids"]))),
        contaminated=size(hits["word_spans"]) > 0,
    )


class Decontaminator:
    """Finds n-gram overlap with ``benchmark``, a DataFrame with ``item_id`` and ``text`` columns.

    An n-gram is ``width`` consecutive words of an item. A shorter item is a single n-gram, and an
    item without words has none. Items with the same id count as one. An item with a null id still
    matches, but is omitted from ``item_ids``.

    The benchmark's size is computed first. Each hash set covers up to about ``set_bytes`` of its
    text and uses roughly twenty times that in memory. A larger benchmark is split into shards, with
    the same result. The corpus is then read twice, regardless of the shard count: a bounded-size
    Bloom filter first selects candidate texts, and the additional shards search only those.
    """

    def __init__(
        self, benchmark: DataFrame, width: int = 10, set_bytes: int = 4 * 2**20
    ):
        items = benchmark.select(
            col("item_id").cast("string"), null_to_empty("text").alias("text")
        )
        row_bytes = octet_length(concat_ws(" ", "item_id", "text"))
        total_bytes = items.agg(F.sum(row_bytes)).first()[0] or 0
        num_shards = total_bytes // set_bytes + 1
        item_shard = pmod(xxhash64("item_id", "text"), lit(num_shards))
        self._screen = _BenchmarkPrefilter(total_bytes // _TYPICAL_WORD_BYTES)
        self._searchers = []
        for shard_id in range(num_shards):
            shard = _BenchmarkIndex(
                items.filter(item_shard == shard_id).distinct().toArrow(), width
            )
            self._searchers.append(_make_search_udf(benchmark.sparkSession, shard))
            if shard_id:
                self._screen.add(shard)

    def _suspects(self, docs: DataFrame, text: str) -> DataFrame:
        """Materialize each ``text`` that may match a shard other than the first."""
        prefilter = share(docs.sparkSession, self._screen)
        is_candidate = make_text_udf(
            lambda texts: prefilter.value.suspects(texts), pa.bool_()
        )
        texts = docs.select(col(text).alias("text"))
        return materialize(
            texts.filter(is_candidate(col("text"))), "benchmark-suspects"
        )

    def _later_hits(self, docs: DataFrame, text: str) -> DataFrame:
        """Search every shard except the first and return the hits, keyed by text ``digest``."""
        candidates = self._suspects(docs, text)
        shard_hits = (
            materialize(
                with_struct_fields(candidates, search_udf(col("text")))
                .filter(size("word_spans") > 0)
                .select(sha2("text", 256).alias("digest"), *_HIT_LIST_FIELDS)
                .dropDuplicates(["digest"]),
                "benchmark-hits",
            )
            for search_udf in self._searchers[1:]
        )
        hit_lists = {name: flatten(collect_list(name)) for name in _HIT_LIST_FIELDS}
        hits = (
            reduce(DataFrame.unionByName, shard_hits)
            .groupBy("digest")
            .agg(make_struct(**hit_lists))
        )
        return materialize(hits.toDF("digest", "later"), "benchmark-hits")

    def _summarized(self, docs: DataFrame, text: str) -> DataFrame:
        """Return each input ``row`` as a struct, with the :meth:`scan` results in ``leaks``."""
        first_shard_hits = make_struct(hits=self._searchers[0](col("row")[text]))
        df, hits = with_struct_fields(
            docs.select(struct("*").alias("row")), first_shard_hits
        ), col("hits")
        if len(self._searchers) > 1:
            keyed = with_row_hash(df).withColumn("digest", sha2(col("row")[text], 256))
            df = join_lookup(
                keyed, self._later_hits(docs, text), ["digest"], "left", ["mark"]
            )
            hit_lists = {
                n: concat(hits[n], coalesce(f"later.{n}", array()))
                for n in _HIT_LIST_FIELDS
            }
            hits = make_struct(n_words=hits["n_words"], **hit_lists)
        return df.select("row", _summarize_hits(hits).alias("leaks"))

    def scan(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``.

        ``n_hit`` counts the words covered by a matching n-gram. Span offsets are in code points,
        and ids are sorted as strings. Rows are scanned independently, so duplicate rows get the
        same result and empty input gives empty output. A null text has no words. Existing columns
        with the same names are overwritten.
        """
        temp_col = unique_column_name(docs, "_leaks")
        df = self._summarized(docs, text).select("row.*", col("leaks").alias(temp_col))
        return with_struct_fields(df, col(temp_col)).drop(temp_col)

    def drop_documents(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return the uncontaminated rows, unchanged."""
        return (
            self._summarized(docs, text)
            .filter(~col("leaks.contaminated"))
            .select("row.*")
        )

    def cut_spans(
        self, docs: DataFrame, text: str = "text", gap: str = ""
    ) -> DataFrame:
        """Return all rows, with each contaminated span replaced by ``gap``."""
        row = col("row")
        cleaned_row = row.withField(
            text, replace_spans(row[text], col("leaks.hit_spans"), gap)
        )
        return (
            self._summarized(docs, text).withColumn("row", cleaned_row).select("row.*")
        )
