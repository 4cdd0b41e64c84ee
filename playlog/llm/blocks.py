"""Dictionary-encoded document blocks, which store texts as indices into a per-block vocabulary."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

from playlog.llm.batches import slice_ranges_by_size
from playlog.llm.compression import (
    pack_ints,
    pack_column,
    pack_ranks,
    unpack_column,
    unpack_ranks,
)

BLOCK_BYTES = 2**23

# Tokenizes texts, returning their words in order and the word count of each text.
Splitter = Callable[[pa.Array], tuple[pa.DictionaryArray, np.ndarray]]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, word_bytes), np.uint64, len(words))


def get_block_vocabulary(block: dict) -> pa.Array:
    """Return the distinct words of a block."""
    return unpack_column(block["words"], pa.large_string())


def get_word_indices(block: dict) -> np.ndarray:
    """Return the vocabulary index of each word in a block's texts, in order."""
    indices = unpack_ranks(block["places"]) - 1
    singletons = np.flatnonzero(indices < 0)
    indices[singletons] = np.arange(
        block["n_words"] - len(singletons), block["n_words"]
    )
    return indices


def _build_block(docs: pa.RecordBatch, tokenize: Splitter) -> pa.RecordBatch:
    tokens, lengths = tokenize(docs["text"])
    vocab = tokens.dictionary
    indices = tokens.indices.to_numpy()
    # Frequent words get small ranks. Words that occur once go last in the vocabulary, in order of
    # appearance, so their indices need not be stored.
    counts = np.bincount(indices, minlength=len(vocab))
    repeated_indices = np.argsort(-counts, kind="stable")[
        : np.count_nonzero(counts > 1)
    ]
    word_ranks = np.zeros(len(vocab), np.int32)
    word_ranks[repeated_indices] = 1 + np.arange(len(repeated_indices))
    token_ranks = word_ranks[indices]
    vocab_order = np.concatenate([repeated_indices, indices[token_ranks == 0]])
    rows = docs.drop_columns("text").to_struct_array()
    return pa.record_batch(
        {
            "rows": pa.ListArray.from_arrays([0, len(rows)], rows),
            "n_words": [len(vocab_order)],
            "n_tokens": [len(indices)],
            "lengths": [pack_ints(lengths)],
            "places": [pack_ranks(token_ranks)],
            "words": [pack_column(vocab.take(vocab_order))],
        }
    )


def split_into_blocks(
    texts_df: DataFrame, tokenize: Splitter, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group whole texts into blocks of about ``block_bytes``, returning one row per ``block``.

    A longer text gets its own block. Columns other than ``text`` are nested in ``rows``.
    Materialize the result before using it, since block ids are not stable until then.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_ranges_by_size(
                pc.binary_length(batch["text"]).to_numpy(), block_bytes
            ):
                yield _build_block(batch[row_slice], tokenize)
        # Later steps on this worker allocate through NumPy, which cannot reuse Arrow's memory pool.
        pa.default_memory_pool().release_unused()

    blocks_df = texts_df.mapInArrow(
        build_blocks,
        f"rows array<{texts_df.drop('text').schema.simpleString()}>, n_words long, n_tokens long, "
        "lengths binary, places binary, words binary",
    )
    # xxhash64 of a single 64-bit value is a bijection, so the ids are unique and evenly distributed.
    return blocks_df.withColumn("block", xxhash64(monotonically_increasing_id()))
