"""Tests for shuffle message compression, multi-hop routing and the pre-shuffle Bloom filter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct

from playlog.llm.compression import pack_column, pack_ranks, unpack_column, unpack_ranks
from playlog.llm.exchange import FAN_OUT, MESSAGE_DDL, ShuffleRoute, assign_shards
from playlog.llm.sieve import Sieve
from tests.comparing import get_physical_plan

ITEM_SCHEMA = pa.schema({"key": pa.uint64()})

COLUMN_STRATEGY = st.one_of(
    st.lists(values).map(lambda items, dtype=dtype: pa.array(items, dtype))
    for values, dtype in [
        (st.integers(0, 2**64 - 1), pa.uint64()),
        (st.integers(-(2**63), 2**63 - 1), pa.int64()),
        (st.integers(-128, 127), pa.int8()),
        (st.floats(allow_nan=False), pa.float64()),
        (st.text(), pa.large_string()),
        (st.lists(st.integers(0, 2**31 - 1)), pa.list_(pa.int32())),
    ]
)


@settings(deadline=None, max_examples=300)
@given(COLUMN_STRATEGY)
def test_column_compression_round_trip(values):
    for column in (values, values[1:]):
        assert unpack_column(pack_column(column), column.type) == column


def test_rank_compression_round_trip():
    for ranks in (np.arange(0), np.arange(3), np.append(np.arange(70_000), 2**31 - 1)):
        assert unpack_ranks(pack_ranks(ranks)).tolist() == ranks.tolist()


@pytest.mark.parametrize(
    "shards, hops", [(128, 1), (12_800, 2), (250_000, 2), (25_000_000, 3)]
)
def test_message_count_per_block_is_bounded_by_fan_out(shards, hops):
    keys = np.sort(
        np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
    )
    route = ShuffleRoute(ITEM_SCHEMA, shards)
    messages = route.send(
        0, assign_shards(keys, shards), pa.record_batch([keys], schema=ITEM_SCHEMA)
    )
    assert len(route.spans) == hops
    assert 100 < messages.num_rows <= FAN_OUT


@pytest.mark.parametrize("fan_out", [3, 6, 27])
def test_relay_delivers_each_item_to_its_target_exactly_once(spark, fan_out):
    rng = np.random.default_rng(1)
    route = ShuffleRoute(ITEM_SCHEMA, 27, fan_out)
    targets = rng.integers(-(2**63), 2**63, size=27)
    keys = np.arange(6_000, dtype=np.uint64)
    sent = [
        route.send(
            sender, targets[chunk % 27], pa.record_batch([chunk], schema=ITEM_SCHEMA)
        )
        for sender, chunk in enumerate([*np.split(rng.permutation(keys), 30), keys[:0]])
    ]
    received = route.relay(
        spark.createDataFrame(pa.Table.from_batches(sent), MESSAGE_DDL)
    ).toArrow()
    for i, target in enumerate(targets):
        items = route.open(received.filter(received["stop"].to_numpy() == target))
        assert sorted(items["key"].to_pylist()) == keys[i::27].tolist()


@pytest.mark.parametrize("most_words, most_passing", [(2**22, 1_600), (3, 20_000)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, most_words, most_passing
):
    df = spark.range(20_000).select(struct("id").alias("key"))
    candidates_df, unmatched_df = Sieve(
        df.filter("key.id % 20 = 0"), "key", most_words
    ).split(df)
    assert unmatched_df.filter(
        "key.id % 20 = 0"
    ).isEmpty() and unmatched_df.columns == ["key"]
    assert candidates_df.count() == 20_000 - unmatched_df.count() <= most_passing
    assert "hashpartitioning" not in get_physical_plan(unmatched_df)
