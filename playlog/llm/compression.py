"""Compress arrays for shuffles where one row per element would be larger than the source text."""

from __future__ import annotations

import struct
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import zstandard

from playlog.llm.batches import (
    expand_run_lengths,
    lengths_to_offsets,
    from_utf8_buffer,
    to_utf8_buffer,
)

# Zstandard levels. Byte planes gain little from match search, unlike strings and token sequences.
_PLANE_LEVEL, _TEXT_LEVEL = 1, 7
_HEADER_FORMAT = "<qq"
_SINGLE_BYTE_LIMIT = 128


def pack_ints(numbers: np.ndarray) -> bytes:
    """Compress integers as offsets from their minimum (frame of reference), in byte planes."""
    numbers = numbers.astype(np.int64, copy=False)
    min_value = numbers.min() if len(numbers) else 0
    residuals = (numbers - min_value).view("<u8")
    byte_width = -(-int(residuals.max(initial=0)).bit_length() // 8)
    planes = residuals.view(np.uint8).reshape(-1, 8)[:, :byte_width].T.tobytes()
    body = planes and zstandard.compress(planes, _PLANE_LEVEL)
    return struct.pack(_HEADER_FORMAT, min_value, len(numbers)) + body


def unpack(packed: bytes) -> np.ndarray:
    min_value, count = struct.unpack_from(_HEADER_FORMAT, packed)
    residuals = np.zeros((count, 8), np.uint8)
    if body := packed[struct.calcsize(_HEADER_FORMAT) :]:
        planes = np.frombuffer(zstandard.decompress(body), np.uint8)
        for byte_index, plane in enumerate(planes.reshape(-1, count)):
            residuals[:, byte_index] = plane
    return residuals.view("<i8").ravel() + min_value


def _concat_parts(*parts: bytes) -> bytes:
    return struct.pack(f"<{len(parts)}I", *map(len, parts)) + b"".join(parts)


def _split_parts(packed: bytes, count: int) -> list[bytes]:
    offsets = accumulate(struct.unpack_from(f"<{count}I", packed), initial=4 * count)
    return [packed[start:end] for start, end in pairwise(offsets)]


def pack_ranks(ranks: np.ndarray) -> bytes:
    """Compress non-negative integers that are heavily skewed toward small values.

    Each value has a lead byte, which holds the value itself if it is small, or else its high bits
    if they fit. The remaining bits are stored separately.
    """
    is_large = ranks >= _SINGLE_BYTE_LIMIT
    high = ranks >> 8
    lead = np.where(is_large, np.minimum(high + _SINGLE_BYTE_LIMIT, 255), ranks)
    return _concat_parts(
        pack_ints(lead), pack_ints(ranks[is_large] & 255), pack_ints(high[lead == 255])
    )


def unpack_ranks(packed: bytes) -> np.ndarray:
    ranks, low, overflow = (
        unpack(part).astype(np.int32) for part in _split_parts(packed, 3)
    )
    large_indices = np.flatnonzero(ranks >= _SINGLE_BYTE_LIMIT)
    high = ranks[large_indices] - _SINGLE_BYTE_LIMIT
    high[high == 255 - _SINGLE_BYTE_LIMIT] = overflow
    ranks[large_indices] = high << 8 | low
    return ranks


def _pack_by_frequency(numbers: np.ndarray) -> bytes:
    distinct, inverse, counts = np.unique(
        numbers, return_inverse=True, return_counts=True
    )
    order = np.argsort(-counts, kind="stable")
    return _concat_parts(
        pack_ints(distinct[order]), pack_ranks(np.argsort(order)[inverse])
    )


def _unpack_by_frequency(packed: bytes) -> np.ndarray:
    distinct, ranks = _split_parts(packed, 2)
    return unpack(distinct)[unpack_ranks(ranks)]


def _pack_lists(lists: pa.ListArray) -> bytes:
    """Compress token id lists. Word-initial tokens differ from the rest, so rank them apart."""
    lengths = lists.value_lengths().to_numpy()
    ids = lists.flatten().to_numpy()
    is_first = expand_run_lengths(lengths)[1] == 0
    return _concat_parts(
        pack_ints(lengths), *map(_pack_by_frequency, (ids[is_first], ids[~is_first]))
    )


def _unpack_lists(packed: bytes) -> pa.ListArray:
    lengths, *id_parts = _split_parts(packed, 3)
    lengths = unpack(lengths)
    is_first = expand_run_lengths(lengths)[1] == 0
    ids = np.empty(lengths.sum(), np.int32)
    ids[is_first], ids[~is_first] = map(_unpack_by_frequency, id_parts)
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths).astype(np.int32), ids)


def pack_column(values: pa.Array) -> bytes:
    """Compress a column of numbers, strings or token id lists. Nulls are not supported.

    Unsigned 64-bit integers are assumed to be mostly ascending and are delta-encoded.
    """
    if pa.types.is_uint64(values.type):
        return _concat_parts(
            pack_ints(values[:1].to_numpy()), pack_ints(np.diff(values.to_numpy()))
        )
    if pa.types.is_integer(values.type):
        return pack_ints(values.to_numpy())
    if pa.types.is_float64(values.type):
        return zstandard.compress(values.to_numpy().tobytes())
    if pa.types.is_list(values.type):
        return _pack_lists(values)
    data, offsets = to_utf8_buffer(values)
    return _concat_parts(
        pack_ints(np.diff(offsets)), zstandard.compress(data, _TEXT_LEVEL)
    )


def unpack_column(packed: bytes, kind: pa.DataType) -> pa.Array:
    if pa.types.is_uint64(kind):
        return pa.array(
            np.append(*map(unpack, _split_parts(packed, 2))).cumsum().view(np.uint64)
        )
    if pa.types.is_integer(kind):
        return pa.array(unpack(packed), kind)
    if pa.types.is_float64(kind):
        return pa.array(np.frombuffer(zstandard.decompress(packed)))
    if pa.types.is_list(kind):
        return _unpack_lists(packed)
    lengths, data = _split_parts(packed, 2)
    return from_utf8_buffer(
        zstandard.decompress(data), lengths_to_offsets(unpack(lengths))
    )


def pack_batch(batch: pa.RecordBatch) -> bytes:
    """Compress each column of a record batch independently."""
    return _concat_parts(*map(pack_column, batch.columns))


def unpack_batch(packed: bytes, schema: pa.Schema) -> pa.RecordBatch:
    columns = map(unpack_column, _split_parts(packed, len(schema)), schema.types)
    return pa.record_batch(list(columns), schema=schema)
