"""Blocks of tokenised documents, and sharded tables of values keyed by n-gram.

Each n-gram is keyed by a 64-bit hash, and tables are range-partitioned into shards on that key. A
block deduplicates its n-grams before sending them, so frequent words cause no shard skew. Each
shard sums the values it receives and returns the totals to the sending blocks, so a single exchange
both builds and reads a table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playlog.llm.batches import (
    iter_rows,
    expand_run_lengths,
    lengths_to_offsets,
    split_words,
)
from playlog.llm.blocks import get_word_indices, hash_words, get_block_vocabulary
from playlog.llm.compression import unpack, unpack_batch
from playlog.llm.exchange import (
    MESSAGE_DDL,
    ShuffleRoute,
    build_message_batch,
    assign_shards,
)
from playlog.workspace import stage_with_shuffle_cleanup

# Start and end tokens, which cannot collide with a real word. The end token is the empty string.
START, END = "\n", ""

Fields = dict[str, np.ndarray]

# Sentinel keys for an n-gram that would start before its text, and for the empty n-gram.
_NOTHING, _NO_WORDS = 0, 1
_ADDRESS_SCHEMA = pa.schema(
    {"block": pa.int64(), "slot": pa.uint64(), "key": pa.uint64()}
)


def marked_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenise each text into a start token, its ASCII-lowercased words and an end token."""
    words, doc_indices = split_words(pc.ascii_lower(texts))
    lengths = np.bincount(doc_indices, minlength=len(texts)) + 2
    tokens = np.ones(lengths.sum(), np.int32)
    tokens[lengths_to_offsets(lengths)[:-1]] = 0
    tokens[np.arange(len(words)) + 2 * doc_indices + 1] = words.indices.to_numpy() + 2
    vocabulary = pa.concat_arrays(
        [pa.array([START, END], words.dictionary.type), words.dictionary]
    )
    return pa.DictionaryArray.from_arrays(tokens, vocabulary), lengths


def _extend_ngram_keys(context_keys: np.ndarray, word_keys: np.ndarray) -> np.ndarray:
    """Hash each context and its next word into an n-gram key, using the SplitMix64 constants."""
    keys = context_keys * np.uint64(0x9E3779B97F4A7C15) + word_keys
    keys = (keys ^ keys >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> np.uint64(31)


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, and the index of each of ``keys`` among them.

    A plain sort is faster and uses less memory than argsort, so the original positions are packed
    into the low bits before sorting.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    sort_indices = keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)
    sort_indices.sort()
    sort_indices = (sort_indices & index_mask).astype(np.int32)
    sorted_keys = keys[sort_indices]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        sort_indices = sort_indices[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys[sort_indices]
    is_first = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
    inverse = np.empty_like(sort_indices)
    inverse[sort_indices] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_keys[is_first], inverse


class NgramBlock:
    """The n-grams of one block, for every n from 0 to ``order``.

    ``keys`` holds the sorted distinct n-gram keys and ``orders`` their lengths. ``places[n]`` gives
    the index into ``keys`` of the n-gram ending at each token. Tokens with too few predecessors
    point to a sentinel key that is never counted.
    """

    def __init__(self, row: dict, order: int):
        self.name = row["block"]
        self.words = get_block_vocabulary(row)
        self.tokens = get_word_indices(row)
        self.lengths = unpack(row["lengths"])
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.depth = np.minimum(expand_run_lengths(self.lengths)[1], order).astype(
            np.int8
        )
        self._is_training = np.repeat(
            [not doc["held_out"] for doc in row["rows"]], self.lengths
        )

        ngram_keys = [np.array([_NO_WORDS], np.uint64), hash_words(self.words)]
        for n in range(2, order + 1):
            lower_order_keys = ngram_keys[-1] if n > 2 else ngram_keys[1][self.tokens]
            ngram_keys.append(
                _extend_ngram_keys(
                    np.roll(lower_order_keys, 1), ngram_keys[1][self.tokens]
                )
            )
            ngram_keys[n][self.depth < n - 1] = _NOTHING
        end_offsets = np.cumsum(list(map(len, ngram_keys)))
        ngram_keys = np.concatenate(ngram_keys)
        self.keys, key_indices = _unique_with_inverse(ngram_keys)
        self.places = np.split(key_indices, end_offsets[:-1])
        self.orders = np.zeros(len(self.keys), np.int8)
        for n, key_indices in enumerate(self.places):
            self.orders[key_indices] = n
        self.places[:2] = (
            self.places[0].repeat(len(self.tokens)),
            self.places[1][self.tokens],
        )

    def learned(self, n: int) -> np.ndarray:
        """Return a mask of the tokens that end a training n-gram. Start tokens are excluded."""
        return self._is_training & (self.depth >= max(1, n - 1))


def map_blocks(
    blocks: DataFrame,
    order: int,
    func: Callable[[NgramBlock], pa.RecordBatch],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each block, without a shuffle."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (func(NgramBlock(row, order)) for row in iter_rows(batches))

    return blocks.mapInArrow(map_partition, output_schema)


@dataclass(frozen=True)
class LookupResponses:
    """Messages with a table's values for the requested keys, and the route back to the blocks."""

    parcels: DataFrame
    route: ShuffleRoute


@dataclass(frozen=True)
class TableLayout:
    """A table's shard count, request value schema (``sent``) and stored schema (``fields``)."""

    shards: int
    sent: pa.Schema
    fields: pa.Schema
    fan_out: int

    @property
    def there(self) -> ShuffleRoute:
        return ShuffleRoute(
            pa.schema([*_ADDRESS_SCHEMA, *self.sent]), self.shards, self.fan_out
        )

    @property
    def stored(self) -> ShuffleRoute:
        return ShuffleRoute(
            pa.schema([_ADDRESS_SCHEMA.field("key"), *self.fields]), self.shards
        )

    def back(self, blocks: DataFrame) -> ShuffleRoute:
        schema = pa.schema([_ADDRESS_SCHEMA.field("slot"), *self.fields])
        return ShuffleRoute(schema, max(1, blocks.count()), self.fan_out)

    def request(
        self, block: NgramBlock, key_mask: np.ndarray, values: Fields
    ) -> pa.RecordBatch:
        """Build request messages for the block's keys in ``key_mask``, with their ``values``."""
        slots = np.flatnonzero(key_mask)
        address = [
            np.full(len(slots), block.name),
            slots.view(np.uint64),
            block.keys[slots],
        ]
        columns = [*address, *(values[name][slots] for name in self.sent.names)]
        records = pa.record_batch(columns, schema=self.there.schema)
        return self.there.send(
            block.name, assign_shards(block.keys[slots], self.shards), records
        )


@dataclass(frozen=True)
class NgramTable:
    """Values keyed by n-gram, stored as one compressed batch per shard."""

    layout: TableLayout
    shards: DataFrame


def aggregate_requests(
    requests: DataFrame,
    layout: TableLayout,
    response_route: ShuffleRoute,
    finalize: Callable[[Fields], tuple[np.ndarray, Fields]],
) -> tuple[NgramTable, LookupResponses]:
    """Sum the ``requests`` by key into a table, and respond to each with the table's values.

    ``finalize`` receives the sums and the number of ``blocks`` that sent each key. It returns a
    mask of the keys to store, and the field values for every key.
    """

    def aggregate_shard(key: tuple, messages: pa.Table) -> pa.Table:
        shard_id = key[0].as_py()
        requested = layout.there.open(messages.sort_by("sender"))
        keys, inverse = _unique_with_inverse(requested["key"].to_numpy())
        sums = {
            name: np.bincount(inverse, requested[name].to_numpy())
            for name in layout.sent.names
        }
        is_stored, fields = finalize(sums | {"blocks": np.bincount(inverse)})
        values = pa.record_batch({"key": keys} | fields, schema=layout.stored.schema)
        responses = values.take(inverse).set_column(0, "slot", requested["slot"])
        batches = [
            build_message_batch(shard_id, [shard_id], [values.filter(is_stored)]),
            response_route.send(shard_id, requested["block"].to_numpy(), responses),
        ]
        output = pa.Table.from_batches(batches)
        return output.append_column("is_answer", pa.array(np.arange(len(output)) > 0))

    result_df = layout.there.deliver(requests).applyInArrow(
        aggregate_shard, f"{MESSAGE_DDL}, is_answer boolean"
    )
    result_df = stage_with_shuffle_cleanup(result_df, "gram-table")
    return NgramTable(layout, result_df.filter("NOT is_answer")), LookupResponses(
        result_df.filter("is_answer"), response_route
    )


def look_up(table: NgramTable, blocks: DataFrame, order: int) -> LookupResponses:
    """Look up the table's values for the keys of ``blocks`` that it was not built from."""
    layout = TableLayout(
        table.layout.shards, pa.schema([]), table.layout.fields, table.layout.fan_out
    )
    response_route = layout.back(blocks)

    def look_up_shard(key: tuple, messages: pa.Table, shard: pa.Table) -> pa.Table:
        requested = layout.there.open(messages)
        stored = layout.stored.open(shard)
        match_indices = pc.index_in(requested["key"], value_set=stored["key"])
        requested = requested.filter(match_indices.is_valid())
        responses = stored.take(match_indices.drop_null()).set_column(
            0, "slot", requested["slot"]
        )
        return pa.table(
            response_route.send(
                key[0].as_py(), requested["block"].to_numpy(), responses
            )
        )

    requests = map_blocks(
        blocks, order, lambda b: layout.request(b, b.orders >= 0, {}), MESSAGE_DDL
    )
    cogrouped = layout.there.deliver(requests).cogroup(table.shards.groupBy("stop"))
    return LookupResponses(
        cogrouped.applyInArrow(look_up_shard, MESSAGE_DDL), response_route
    )


def map_blocks_with_values(
    blocks: DataFrame,
    responses: Sequence[LookupResponses],
    order: int,
    func: Callable[[NgramBlock, pa.Table, Fields], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Call ``func`` with each block, its rows and the values for its keys (zero if missing)."""
    routes = [response.route for response in responses]

    def process_block(row: pa.Table, messages: pa.Table) -> pa.Table:
        # The code below allocates through NumPy, which cannot reuse memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()
        block = NgramBlock(row.to_pylist()[0], order)
        values: Fields = defaultdict(lambda: np.zeros(len(block.keys)))
        for table_index, payload in zip(messages["table"], messages["parcel"]):
            records = unpack_batch(payload.as_py(), routes[table_index.as_py()].schema)
            for name in records.schema.names[1:]:
                values[name][records["slot"].to_numpy()] = records[name].to_numpy()
        return func(block, pa.Table.from_struct_array(row["rows"][0].values), values)

    response_dfs = (
        response.route.relay(response.parcels).select(
            "stop", "parcel", lit(table_index).alias("table")
        )
        for table_index, response in enumerate(responses)
    )
    responses_by_block = reduce(DataFrame.union, response_dfs).groupBy("stop")
    return (
        blocks.groupBy("block")
        .cogroup(responses_by_block)
        .applyInArrow(process_block, output_schema)
    )
