"""Column expressions for spans: structs with a zero-based ``start`` and an exclusive ``end``.

A long text may contain many spans, so all operations are subquadratic in the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from tickdock.functions.binding import bind
from tickdock.llm.support.columns import index_range, make_struct

_CHUNK_BITS = 8
_CHUNK_SIZE = 2**_CHUNK_BITS


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride on each pass (Hillis-Steele)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(get(acc, i - stride), value)
            ),
        )

    def scan(initial: Column) -> Column:
        num_passes = ceil(log2(size(initial) + 1)).cast("int")
        return aggregate(index_range(num_passes), initial, scan_step)

    return bind(values, scan)


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern, as spans with their ``text``.

    Offsets are in code points. The pattern must not match the empty string.
    """

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches,
            prefix_scan(lengths, lambda acc, x: acc + x),
            lambda match, end: make_struct(
                start=end - length(match), end=end, text=match
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), to_spans)


def merge_overlapping_spans(spans: Column) -> Column:
    """Return the union of the spans as sorted, non-overlapping spans."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (get(ends, i - 1) <= start)
        )
        merged_ends = F.filter(
            ends, lambda end, i: end <= coalesce(get(starts, i + 1), end)
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: make_struct(start=start, end=end),
        )

    bounds = make_struct(
        starts=sort_array(spans["start"]), ends=sort_array(spans["end"])
    )
    return bind(bounds, merge)


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from chunked text. A plain ``substring`` would scan from the start."""
    first = shiftright(start, _CHUNK_BITS)
    last = shiftright(end, _CHUNK_BITS)
    covering_chunks = transform(sequence(first, last), lambda i: get(chunks, i))
    return substring(
        array_join(covering_chunks, ""), start % _CHUNK_SIZE + 1, end - start
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span of the text with ``replacement``, merging overlapping spans first."""

    def join_segments(parts: Column) -> Column:
        chunks = parts["chunks"]
        merged_spans = parts["cuts"]
        retained_segments = zip_with(
            array_prepend(merged_spans["end"], 0),
            array_append(merged_spans["start"], size(chunks) * _CHUNK_SIZE),
            lambda start, end: _substring_from_chunks(chunks, start, end),
        )
        return array_join(retained_segments, replacement)

    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)
    replaced = bind(
        make_struct(chunks=chunks, cuts=merge_overlapping_spans(spans)), join_segments
    )
    return when(size(spans) > 0, replaced).otherwise(text)
