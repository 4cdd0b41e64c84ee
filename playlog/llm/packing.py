"""Pack documents into fixed-length training sequences with few splits and little padding."""

from __future__ import annotations

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from playlog.llm.batches import lengths_to_offsets, iter_slices
from playlog.llm.bin_search import best_fit_decreasing, improve_packing
from playlog.llm.byte_pairs import load_encoder
from playlog.llm.documents import read_table, resolve_tokenizer_path, sanitized_text
from playlog.workspace import stage

VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
EOS_ID = 2
PIECES_PER_GROUP = 100_000

_TEXT_BYTES_PER_BATCH = 2**22


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(
        token_ids.flatten().to_numpy(), offsets[1:] - offsets[0], eos_id
    ).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(ends - starts)),
        pa.py_buffer(tokens),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_idx), buffers
            ).cast(pa.binary()),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_ID,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the tokens into one row per piece.

    Rows have ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32). Only
    documents longer than ``capacity`` are split, and only their first piece may be partial. A null
    or empty text yields just the EOS token.
    """
    tokenizer_json = Path(vocabulary_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_json)
        for batch in batches:
            offset = 0
            for texts in iter_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                yield _build_piece_batch(
                    batch["doc_id"][offset:], encode(texts), capacity, eos_id
                )
                offset += len(texts)
                pa.default_memory_pool().release_unused()
        # Later steps on this worker allocate through NumPy, which cannot reuse Arrow's memory pool.
        del encode
        pa.default_memory_pool().release_unused()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", sanitized_text().alias("text")).mapInArrow(
        tokenize_partition,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to rows of ``length`` 1 to ``capacity``.

    A full piece forms its own sequence and skips the shuffle. The rest are hash-partitioned into
    groups of about ``group_pieces``, each reflecting the corpus's length distribution, and
    bin-packed per group. Only row ids and lengths are sent to the packing tasks. Every row is
    assigned exactly once, including duplicates.
    """
    row_id = monotonically_increasing_id().alias("number")
    pieces = pieces.drop("sequence_id", "offset")
    pieces = stage(pieces.select(row_id, "length", struct("*").alias("row")), "pieces")
    is_partial = col("length") < capacity
    partial_pieces = pieces.filter(is_partial).select("number", "length")
    num_groups = max(1, math.ceil(partial_pieces.count() / group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("number")
        row_ids = group["number"].to_numpy()
        lengths = group["length"].to_pylist()
        bins = improve_packing(
            best_fit_decreasing(lengths, capacity), lengths, capacity
        )
        items = np.concatenate(bins)
        bin_sizes = list(map(len, bins))
        bin_starts = np.repeat(lengths_to_offsets(bin_sizes)[:-1], bin_sizes)
        token_offsets = lengths_to_offsets(np.take(lengths, items))
        return pa.table(
            {
                "number": row_ids[items],
                "sequence_id": row_ids[items[bin_starts]],
                "offset": token_offsets[:-1] - token_offsets[bin_starts],
            }
        )

    assignments = (
        partial_pieces.withColumn("group", pmod(xxhash64("number"), lit(num_groups)))
        .groupBy("group")
        .applyInArrow(pack_group, "number long, sequence_id long, offset long")
    )
    packed = pieces.filter(is_partial).join(assignments.hint("shuffle_hash"), "number")
    full_pieces = pieces.filter(~is_partial).select("row.*", "number", lit(0))
    return packed.select("row.*", "sequence_id", "offset").union(full_pieces)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with concatenated ``ids`` and the piece ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )


def pack_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Return packed pieces with their ``ids`` and checksums; see :func:`assemble_sequences`."""
    return pack_pieces(
        tokenize_into_pieces(docs, vocabulary_path).withColumn(
            "ids_crc32", crc32("ids")
        )
    )


def plan_sequences(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Return each piece's sequence assignment, with a checksum instead of its token ids."""
    pieces = tokenize_into_pieces(docs, vocabulary_path)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece a position in a sequence of at most 1,024 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return plan_sequences(docs, resolve_tokenizer_path(VOCABULARY_FILE))
