"""Cache the token ids of distinct text chunks.

Most tokenizers never produce a token that spans a word and the following space. Text can therefore
be split before those spaces, each distinct chunk tokenized once, and the ids concatenated in order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlog.llm.batches import lengths_to_offsets, from_utf8_buffer, to_utf8_buffer

MAX_CACHE_BYTES = 2**25
WORD_START_MARKER = "▁"

Segmenter = Callable[[pa.Array], pa.ListArray]
# Maps UTF-8 data to a mask of the byte offsets where a chunk may end.
BoundaryFinder = Callable[[np.ndarray], np.ndarray]

# The last two UTF-8 bytes of each non-ASCII whitespace character and of the word-start marker.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace() or chr(code) in (WORD_START_MARKER, "\u180e")
]


def word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 ``data`` where a space follows a visible character."""
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20)
    multibyte_ends = np.flatnonzero(is_end[2:-1] & (data[1:-1] >= 0x80)) + 2
    suffixes = data[multibyte_ends - 2].astype(np.int32) << 8 | data[multibyte_ends - 1]
    is_end[multibyte_ends[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    return is_end


def split_into_chunks(
    texts: pa.Array, find_boundaries: BoundaryFinder = word_ends
) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all ``texts`` in order, and the index of each text's first chunk.

    Texts are split at every boundary, unless only a single byte of the text would remain.
    """
    data, text_offsets = to_utf8_buffer(texts)
    is_boundary = find_boundaries(data)
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return from_utf8_buffer(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


def concat_chunk_ids(chunk_ids: pa.ListArray, text_starts: np.ndarray) -> pa.ListArray:
    """Concatenate per-chunk token ids into one list per text, given each text's first chunk."""
    offsets = lengths_to_offsets(pc.list_value_length(chunk_ids).to_numpy())[
        text_starts
    ]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), chunk_ids.flatten())


class ChunkCache:
    """Per-task cache of token ids by chunk, which calls ``segmenter`` on cache misses.

    The cache is cleared once it exceeds ``table_bytes``. This affects speed but not results.
    """

    def __init__(
        self,
        segmenter: Segmenter,
        find_boundaries: BoundaryFinder = word_ends,
        table_bytes: int = MAX_CACHE_BYTES,
    ):
        self._segment = segmenter
        self._ends = find_boundaries
        self._table_bytes = table_bytes
        self._clear()

    def _clear(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > self._table_bytes:
            self._clear()
        # Build the hash table from the slice's few chunks, so the large cache is only scanned.
        matches = (
            pc.index_in(self._chunks, value_set=distinct_chunks)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
            new_chunks = distinct_chunks.take(misses)
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            self._ids = pa.concat_arrays([self._ids, self._segment(new_chunks)])
        return self._ids.take(cache_indices)

    def look_up(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk. ``chunks`` may contain duplicates."""
        chunks = chunks.dictionary_encode()
        return self._ids_of(chunks.dictionary).take(chunks.indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        chunks, text_starts = split_into_chunks(texts, self._ends)
        return concat_chunk_ids(self.look_up(chunks), text_starts)
