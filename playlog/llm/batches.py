"""Helpers for processing Arrow batches in size-limited slices to bound task memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_SIZE = 2**21


def slice_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``max_size``.

    An item larger than ``max_size`` gets its own slice.
    """
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, offset + max_size, side="right")),
        )
        yield slice(start, stop)
        start = stop


def iter_slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Split non-null strings or lists into slices of about ``max_size`` bytes or elements."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return (
        values[row_slice]
        for row_slice in slice_ranges_by_size(sizes.to_numpy(), max_size)
    )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because rows can be large."""
    for batch in batches:
        for row_idx in range(batch.num_rows):
            yield batch.slice(row_idx, 1).to_pylist()[0]


def sliced_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that processes its input in size-limited slices.

    Each task calls ``make_transform`` once to get the function that is applied to each slice. The
    UDF is marked non-deterministic only so that a filter on its result does not evaluate it twice.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            yield from map(transform, iter_slices(batch))

    return arrow_udf(process_batches, return_type).asNondeterministic()


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 ``data`` and 64-bit ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace, returning dictionary-encoded words and each word's text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    text_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    return words.filter(is_word).dictionary_encode(), text_indices
