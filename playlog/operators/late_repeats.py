"""Deduplication of polls that arrive out of order.

Polls are processed in arrival order. A poll is accepted unless an already accepted poll with the
same key was made less than the expiry interval before or after it. Accepted polls are never
retracted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, struct, to_json

from playlog.functions.clock import floor_to_multiple
from playlog.operators.joins import prepare_for_skew_join
from playlog.operators.ranking import first_row_per_group, with_global_row_number
from playlog.operators.repeats import EXPIRY_MS, with_key
from playlog.operators.sieve import Sieve
from playlog.workspace import stage, stage_partitions

SLICE_ROWS = 1_000_000

_LANDING_ORDER = ["landed_at_ms", "poll_id"]


def _filter_unsuppressed(
    instants: DataFrame, accepted: DataFrame, expiry_ms: int
) -> DataFrame:
    """Keep the instants at least ``expiry_ms`` away from every accepted poll with the same key.

    The range join is bucketed by time, with at most three accepted polls per key and bucket.
    """
    bucket = floor_to_multiple("polled_at_ms", expiry_ms)
    accepted_buckets = accepted.select(
        col("play").alias("passed_play"),
        col("polled_at_ms").alias("passed_ms"),
        explode(array(bucket - expiry_ms, bucket, bucket + expiry_ms)).alias("near"),
    )
    matches_bucket = (col("play") == col("passed_play")) & (bucket == col("near"))
    within_expiry = F.abs(col("polled_at_ms") - col("passed_ms")) < expiry_ms
    return instants.join(accepted_buckets, matches_bucket & within_expiry, "left_anti")


def _judge_slices(instants: DataFrame, expiry_ms: int) -> DataFrame:
    """Deduplicate each slice in arrival order; every accepted poll suppresses its duplicates."""

    def deduplicate_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        keys = table["first_number"].to_numpy()
        times = table["polled_at_ms"].to_numpy()
        time_order = np.lexsort((times, keys))
        # Map all keys onto one timeline, expiry_ms apart so that they cannot suppress each other.
        gaps = np.where(
            np.diff(keys[time_order]), expiry_ms, np.diff(times[time_order])
        )
        timeline = np.append(0, np.minimum(gaps, expiry_ms).cumsum())
        positions = np.empty_like(times)
        positions[time_order] = timeline
        starts, ends = (
            np.searchsorted(timeline, positions + offset)
            for offset in (1 - expiry_ms, expiry_ms)
        )
        processed = bytearray(len(table))
        accepted_indices = []
        index = 0
        processed_view = np.frombuffer(processed, bool)
        while index >= 0:
            accepted_indices.append(index)
            processed_view[time_order[starts[index] : ends[index]]] = True
            index = processed.find(False, index)
        return table.take(accepted_indices)

    accepted = instants.groupBy("slice").applyInArrow(
        deduplicate_slice, instants.schema.toNullable()
    )
    return stage(accepted, "passed-polls")


def _deduplicate_in_rounds(
    instants: DataFrame, expiry_ms: int, slice_rows: int
) -> Iterator[DataFrame]:
    """Yield the accepted poll ids in rounds of up to ``slice_rows`` arrivals per key.

    Acceptance depends only on earlier arrivals, so each instant is read and evaluated once, against
    the polls accepted for its key in previous rounds. Only hot keys need more than one round.
    """
    numbered = with_global_row_number(instants, ["play", *_LANDING_ORDER])
    key_ranges = numbered.groupBy("play").agg(
        F.min("number").alias("first_number"), count("*").alias("instants")
    )
    assigned = (
        numbered.join(prepare_for_skew_join(key_ranges), "play")
        .withColumn("turn", expr(f"(number - first_number) div {slice_rows}"))
        .withColumn("slice", expr(f"first_number div {slice_rows}"))
    )
    prior_accepted = None
    for round_index, pending in enumerate(
        stage_partitions(assigned, "turn", "late-turns")
    ):
        if round_index:
            prior_accepted = stage(
                prior_accepted.filter(col("instants") > round_index * slice_rows),
                "passed-polls",
            )
            pending = _filter_unsuppressed(pending, prior_accepted, expiry_ms)
        accepted = _judge_slices(pending, expiry_ms)
        prior_accepted = prior_accepted.union(accepted) if round_index else accepted
        yield accepted.select("poll_id")


def deduplicate_by_arrival(
    events: DataFrame,
    prior_accepted: DataFrame,
    expiry_ms: int = EXPIRY_MS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Deduplicate ``events`` in ``(landed_at_ms, poll_id)`` order, following ``prior_accepted``.

    Most keys are polled for less than ``expiry_ms``, so a plain aggregation selects their first
    arrival. The rest are processed in slices of fewer than twice ``slice_rows`` instants (distinct
    pairs of key and poll time). A Bloom filter on the accepted poll ids keeps nearly all other
    events out of the only wide shuffle.
    """
    play = to_json("key").alias("play")
    first_arrivals = first_row_per_group(
        with_key(events), ["key", "polled_at_ms"], _LANDING_ORDER
    )
    instants = first_arrivals.select(play, "polled_at_ms", *_LANDING_ORDER)
    prior_instants = with_key(prior_accepted).select(play, "polled_at_ms")
    instants = stage(
        _filter_unsuppressed(instants, prior_instants, expiry_ms), "instants"
    )
    key_stats = instants.groupBy("play").agg(
        F.min(struct(*_LANDING_ORDER))["poll_id"].alias("poll_id"),
        (F.max("polled_at_ms") - F.min("polled_at_ms") < expiry_ms).alias("is_brief"),
    )
    long_lived = instants.join(
        prepare_for_skew_join(key_stats.filter("NOT is_brief")), "play", "left_semi"
    )
    short_lived_ids = key_stats.filter("is_brief").select("poll_id")
    accepted_ids = reduce(
        DataFrame.union,
        _deduplicate_in_rounds(long_lived, expiry_ms, slice_rows),
        short_lived_ids,
    )
    accepted_ids = stage(accepted_ids, "winners")
    candidates, _ = Sieve(accepted_ids, "poll_id").split(events)
    accepted_events = candidates.join(
        accepted_ids.hint("shuffle_hash"), "poll_id", "left_semi"
    )
    return first_row_per_group(accepted_events, ["poll_id"], ["landed_at_ms"])
