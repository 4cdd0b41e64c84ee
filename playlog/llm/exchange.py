"""Multi-hop shuffle of records from many senders to many targets, in large compressed messages.

If every block of a corpus sent a message to every shard of a table, the message count would grow
quadratically with the corpus and messages would shrink to single records. Instead, a sender
partitions its records into a bounded number of messages, each for a group of targets. Each relay
task unpacks about one target's share of a group's messages and repartitions the records into
smaller groups, until every message has a single target.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from playlog.llm.compression import pack_batch, unpack_batch

FAN_OUT = 512

MESSAGE_DDL = "stop long, sender long, parcel binary"

_MESSAGE_SCHEMA = pa.schema(
    {"stop": pa.int64(), "sender": pa.int64(), "parcel": pa.binary()}
)
_DESTINATION_FIELD = pa.field("to", pa.uint64())


def build_message_batch(
    sender: int, next_hops: list[int], payloads: list[pa.RecordBatch]
) -> pa.RecordBatch:
    """Build one message row per payload, with its next hop in the ``stop`` column."""
    columns = [next_hops, [sender] * len(next_hops), list(map(pack_batch, payloads))]
    return pa.record_batch(columns, schema=_MESSAGE_SCHEMA)


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition unsigned 64-bit hashes into shards, so shard ids follow key order."""
    return ((keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).view(
        np.int64
    )


@dataclass(frozen=True)
class ShuffleRoute:
    """Routing plan for records of one ``schema`` to roughly ``targets`` destinations.

    Target ids are 64-bit integers, either consecutive or hashed. No sender or relay emits many more
    than ``fan_out`` messages, so by default 512 targets take one shuffle, 262,144 take two and
    134 million take three.
    """

    schema: pa.Schema
    targets: int
    fan_out: int = FAN_OUT

    @property
    def spans(self) -> list[int]:
        """The number of targets that a message covers at each hop."""
        num_hops = next(hops for hops in count(1) if self.fan_out**hops >= self.targets)
        branching_factor = min(self.fan_out, math.ceil(self.targets ** (1 / num_hops)))
        return [branching_factor**hop for hop in reversed(range(num_hops))]

    def send(
        self,
        sender: int,
        destinations: np.ndarray,
        records: pa.RecordBatch,
        span: int | None = None,
    ) -> pa.RecordBatch:
        """Partition ``records`` into messages by the next hop towards their ``destinations``."""
        span, next_hops = span or self.spans[0], destinations
        if span > 1:
            next_hops = destinations % self.targets // span
            records = records.append_column(
                _DESTINATION_FIELD, pa.array(destinations.view(np.uint64))
            )
        if (next_hops[1:] < next_hops[:-1]).any():
            sort_indices = np.argsort(next_hops, kind="stable")
            next_hops, records = next_hops[sort_indices], records.take(sort_indices)
        group_starts = np.flatnonzero(
            np.append(True, next_hops[1:] != next_hops[:-1])[: len(next_hops)]
        )
        payloads = [
            records[start:end]
            for start, end in pairwise([*group_starts, len(next_hops)])
        ]
        return build_message_batch(sender, next_hops[group_starts].tolist(), payloads)

    def relay(self, messages: DataFrame) -> DataFrame:
        """Run all hops but the last, after which each message's ``stop`` is its final target."""
        for span, next_span in pairwise(self.spans):
            messages = self._hop(messages, span, next_span)
        return messages

    def deliver(self, messages: DataFrame) -> GroupedData:
        """Relay ``messages`` and group them by final target."""
        return self.relay(messages).groupBy("stop")

    def open(self, messages: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
        """Unpack delivered ``messages`` into a single batch of records."""
        batches = [
            unpack_batch(payload.as_py(), self.schema) for payload in messages["parcel"]
        ]
        return (
            pa.concat_batches(batches)
            if batches
            else pa.RecordBatch.from_pylist([], self.schema)
        )

    def _hop(self, messages: DataFrame, span: int, next_span: int) -> DataFrame:
        def forward(key: tuple, incoming: pa.Table) -> pa.Table:
            target_group, salt = (scalar.as_py() for scalar in key)
            records = ShuffleRoute(
                self.schema.append(_DESTINATION_FIELD), self.targets
            ).open(incoming)
            destinations = records[_DESTINATION_FIELD.name].to_numpy().view(np.int64)
            records = records.drop_columns(_DESTINATION_FIELD.name)
            return pa.table(
                self.send(target_group * span + salt, destinations, records, next_span)
            )

        salted_df = messages.withColumn(
            "lane", pmod(xxhash64("sender", "stop"), lit(span))
        )
        return salted_df.groupBy("stop", "lane").applyInArrow(forward, MESSAGE_DDL)
