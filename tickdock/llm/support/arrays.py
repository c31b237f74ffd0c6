"""Process Arrow batches within a task, with memory usage independent of partition size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tickdock.llm.support.columns import sanitize_utf8

SLICE_BYTES = 2**19


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total weight of at most ``limit``, or a single oversized element."""
    cumulative_weights = np.cumsum(weights)
    start = 0
    while start < len(cumulative_weights):
        cutoff = cumulative_weights[start] - weights[start] + limit
        stop = max(
            start + 1, int(np.searchsorted(cumulative_weights, cutoff, side="right"))
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Split texts into slices of about ``SLICE_BYTES``. A longer text gets its own slice."""
    return slice_by_weight(pc.binary_length(texts).to_numpy() + 1, SLICE_BYTES)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that calls ``func`` on each slice of texts, treating nulls as empty."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        chunks = [
            func(texts[text_slice]).cast(return_type)
            for text_slice in slice_texts(texts)
        ]
        return pa.chunked_array(chunks, return_type).combine_chunks()

    text_udf = arrow_udf(apply_in_slices, from_arrow_type(return_type))
    return lambda text: text_udf(sanitize_utf8(text))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two parallel arrays: each element's range index and its value."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return parent_indices, np.arange(len(parent_indices)) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def find_run_boundaries(keys: pa.Array) -> np.ndarray:
    """Return the boundaries of the runs of equal keys. The array must not be empty."""
    key_changed = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(keys)]])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans two batches. Groups must be small."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_run_boundaries(combined[key])[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def build_list_array(
    parent_indices: np.ndarray, values: pa.Array, num_lists: int
) -> pa.ListArray:
    """Group values into ``num_lists`` lists by ``parent_indices``, which must be ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)), values
    )


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Zip arrays of equal length into structs."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
