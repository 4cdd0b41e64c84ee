"""Tokenize a corpus through a sharded table of its distinct words, segmenting each word once.

1. Split texts into blocks. Each block stores its vocabulary, and its texts as indices into it.
2. Hash-partition each block's words across shards. A shard segments each distinct word once and
   responds with its token ids. A block requests each word once, so frequent words cause no skew.
3. Route the responses back to their blocks and assemble the token ids in text order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from playlog.llm.batches import iter_rows, lengths_to_offsets
from playlog.llm.blocks import (
    BLOCK_BYTES,
    split_into_blocks,
    get_word_indices,
    hash_words,
    get_block_vocabulary,
)
from playlog.llm.chunks import Segmenter, split_into_chunks, concat_chunk_ids
from playlog.llm.compression import unpack
from playlog.llm.exchange import FAN_OUT, MESSAGE_DDL, ShuffleRoute, assign_shards
from playlog.workspace import scratch, stage, stage_with_shuffle_cleanup

WORDS_PER_SHARD = 2**19

Decoder = Callable[[pa.ListArray], pa.Array]

_WORDS_PER_BATCH = 2**15
_REQUEST_SCHEMA = pa.schema(
    {"block": pa.int64(), "slot": pa.uint64(), "word": pa.large_string()}
)
_RESPONSE_SCHEMA = pa.schema({"slot": pa.uint64(), "ids": pa.list_(pa.int32())})


def _chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    chunks, offsets = split_into_chunks(texts)
    return chunks.dictionary_encode(), np.diff(offsets)


def _build_requests(blocks: DataFrame, request_route: ShuffleRoute) -> DataFrame:
    """Build request messages with each block's words and their vocabulary index (``slot``)."""

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            words = get_block_vocabulary(row)
            columns = [np.full(len(words), row["block"]), np.arange(len(words)), words]
            shard_ids = assign_shards(hash_words(words), request_route.targets)
            yield request_route.send(
                row["block"],
                shard_ids,
                pa.record_batch(columns, schema=_REQUEST_SCHEMA),
            )

    return blocks.select("block", "words").mapInArrow(send_requests, MESSAGE_DDL)


def _build_responses(
    requests: DataFrame,
    request_route: ShuffleRoute,
    response_route: ShuffleRoute,
    segmenter_factory: Callable[[], Segmenter],
) -> DataFrame:
    """Build response messages with the token ``ids`` of the words each block requested."""

    def handle_requests(key: tuple, messages: pa.Table) -> pa.Table:
        shard_requests = request_route.open(messages)
        segment = segmenter_factory()
        words = shard_requests["word"].dictionary_encode()
        batch_starts = range(0, len(words.dictionary), _WORDS_PER_BATCH)
        ids = pa.concat_arrays(
            [
                segment(words.dictionary.slice(start, _WORDS_PER_BATCH))
                for start in batch_starts
            ]
        )
        responses = pa.record_batch(
            [shard_requests["slot"], ids.take(words.indices)], schema=_RESPONSE_SCHEMA
        )
        return pa.table(
            response_route.send(
                key[0].as_py(), shard_requests["block"].to_numpy(), responses
            )
        )

    return request_route.deliver(requests).applyInArrow(handle_requests, MESSAGE_DDL)


def _assemble_token_ids(block: pa.Table, responses: pa.RecordBatch) -> pa.Table:
    (row,) = block.drop_columns("rows").to_pylist()
    ordered_ids = responses["ids"].take(
        np.argsort(responses["slot"].to_numpy())[get_word_indices(row)]
    )
    rows = pa.Table.from_struct_array(block["rows"][0].values)
    return rows.append_column(
        "ids", concat_chunk_ids(ordered_ids, lengths_to_offsets(unpack(row["lengths"])))
    )


def encode_by_words(
    texts: DataFrame,
    segmenter_factory: Callable[[], Segmenter],
    decoder_factory: Callable[[], Decoder] | None = None,
    block_bytes: int = BLOCK_BYTES,
    shard_words: int = WORDS_PER_SHARD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return the ``doc_id`` and token ``ids`` of each ``text``, which must not be null or empty.

    Duplicate rows are preserved. ``segmenter_factory`` is called once per shard. A task holds a
    block of about ``block_bytes``, a single longer text, or about ``shard_words`` requests.
    Requests and responses are routed through shuffle stages with a fan-out of at most ``fan_out``.
    If ``decoder_factory`` is given, a ``decoded`` text column is computed from the ids on the
    worker that already holds them.
    """
    spark = texts.sparkSession
    texts = texts.select("doc_id", "text")
    with scratch(spark, "word-blocks") as materialize:
        blocks = materialize(split_into_blocks(texts, _chunks, block_bytes))
        num_blocks, num_words = blocks.agg(count("*"), F.sum("n_words")).first()
        num_shards = max(
            spark.sparkContext.defaultParallelism,
            math.ceil((num_words or 0) / shard_words),
        )
        request_route = ShuffleRoute(_REQUEST_SCHEMA, num_shards, fan_out)
        response_route = ShuffleRoute(_RESPONSE_SCHEMA, num_blocks or 1, fan_out)
        responses = _build_responses(
            _build_requests(blocks, request_route),
            request_route,
            response_route,
            segmenter_factory,
        )
        responses = stage_with_shuffle_cleanup(responses, "word-ids")
        word_indices = stage(blocks.drop("words"), "word-places")

    def assemble_block(block: pa.Table, messages: pa.Table) -> pa.Table:
        rows = _assemble_token_ids(block, response_route.open(messages))
        if decoder_factory:
            rows = rows.append_column(
                "decoded", decoder_factory()(rows["ids"].combine_chunks())
            )
        pa.default_memory_pool().release_unused()
        return rows

    id_type = texts.schema["doc_id"].dataType.simpleString()
    decoded_ddl = ", decoded string" if decoder_factory else ""
    return (
        word_indices.groupBy("block")
        .cogroup(response_route.deliver(responses))
        .applyInArrow(assemble_block, f"doc_id {id_type}, ids array<int>{decoded_ddl}")
    )
