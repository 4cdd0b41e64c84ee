"""Tests for deduplicating late-arriving polls and counting late data losses."""

from __future__ import annotations

import os
import random

import pytest
from playlog.operators import late_repeats
from playlog.operators.landings import with_landing_time
from playlog.operators.late_repeats import deduplicate_by_arrival
from playlog.reports.lateness import count_late_data_losses
from playlog.schemas import LANDING_SCHEMA, POLL_SCHEMA
from tests.comparing import get_physical_plan
from tests.rows import (
    ABSENT,
    DAY,
    HOUR,
    MINUTE,
    START_MS,
    make_payload,
    make_dataframe,
    append_parquet_file,
    poll,
    values,
)

LANDED_POLL_SCHEMA = (
    "poll_id long, landed_at_ms long, polled_at_ms long, song_id string, timestamp long"
)


def build_cli_args(base_dir) -> list[str]:
    return [
        f"--source={base_dir}/polls",
        f"--topic={base_dir}/topic",
        f"--state-dir={base_dir}",
    ]


@pytest.mark.parametrize("slice_rows", [1_000, 90, 20])
def test_deduplication_matches_reference_across_slice_sizes(spark, slice_rows):
    rng = random.Random(3)
    poll_times = [rng.randrange(60) for _ in range(400)]
    rows = [
        (
            i,
            time + rng.choice([0, 0, 0, 7, 30]),
            time,
            rng.choice(["a", "a", "b", None]),
            i % 2,
        )
        for i, time in enumerate(poll_times)
    ]
    prior_rows = [(-1, 0, 25, None, 0), (-2, 0, 59, "a", 1)]
    accepted = list(prior_rows)
    for row in sorted(rows, key=lambda row: (row[1], row[0])):
        if all(
            row[3:] != other[3:] or abs(row[2] - other[2]) >= 10 for other in accepted
        ):
            accepted.append(row)
    events, prior_df = (
        spark.createDataFrame(data, LANDED_POLL_SCHEMA)
        for data in (rows + rows[:50], prior_rows)
    )
    deduplicated_df = deduplicate_by_arrival(events, prior_df, 10, slice_rows)
    assert values(deduplicated_df, "poll_id") == sorted(row[0] for row in accepted[2:])


def test_slice_evaluation_sees_hot_key_polls_at_most_once_and_skips_short_lived_keys(
    spark, monkeypatch
):
    evaluated_ids = []
    original_judge_slices = late_repeats._judge_slices

    def spy_judge_slices(instants, expiry_ms):
        evaluated_ids.extend(values(instants, "poll_id"))
        return original_judge_slices(instants, expiry_ms)

    monkeypatch.setattr(late_repeats, "_judge_slices", spy_judge_slices)
    hot_key_rows = [(i, i, i, "stuck", 0) for i in range(400)]
    short_lived_rows = [(1_000 + i, -i, i % 7, "song", i // 7) for i in range(70)]
    events, empty_df = (
        spark.createDataFrame(rows, LANDED_POLL_SCHEMA)
        for rows in (hot_key_rows + short_lived_rows, [])
    )
    deduplicated_df = deduplicate_by_arrival(
        events, empty_df, expiry_ms=7, slice_rows=50
    )
    assert values(deduplicated_df, "poll_id") == [
        *range(0, 400, 7),
        *range(1_006, 1_070, 7),
    ]
    assert len(evaluated_ids) == len(set(evaluated_ids)) and max(evaluated_ids) < 400


def test_joins_earliest_landing_time_without_sorting(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    poll_ids = [-(2**63), -1, 0, 255, 255, 256, 257, 2**63 - 1]
    polls = make_dataframe(
        spark, [poll(poll_id, 7, make_payload()) for poll_id in poll_ids], POLL_SCHEMA
    )
    landing_rows = [
        (-1, 11),
        (255, 30),
        (255, 20),
        (256, 40),
        (2**63 - 1, 50),
        (999, 60),
    ]
    landed_df = with_landing_time(
        polls, spark.createDataFrame(landing_rows, LANDING_SCHEMA)
    )
    assert "Sort" not in get_physical_plan(landed_df)
    assert landed_df.columns == [*POLL_SCHEMA.names, "landed_at_ms"]
    assert [row.landed_at_ms for row in sorted(landed_df.collect())] == [
        7,
        11,
        7,
        20,
        20,
        40,
        7,
        50,
    ]


def test_few_duplicates_are_shuffled_as_full_rows(spark, monkeypatch):
    shuffled_counts = []
    original_split = late_repeats.Sieve.split

    def spy_split(self, df):
        candidates_df, remaining_df = original_split(self, df)
        shuffled_counts.append(candidates_df.count())
        return candidates_df, remaining_df

    monkeypatch.setattr(late_repeats.Sieve, "split", spy_split)
    poll_rows = [(i, i, i, "song", i // 10) for i in range(2_000)]
    events, empty_df = (
        spark.createDataFrame(rows, LANDED_POLL_SCHEMA) for rows in (poll_rows, [])
    )
    assert values(deduplicate_by_arrival(events, empty_df), "poll_id") == list(
        range(0, 2_000, 10)
    )
    assert 200 <= sum(shuffled_counts) < 300


def test_counts_losses_per_allowed_lateness(spark):
    song_payload = make_payload({"context": ABSENT})
    polls = [
        poll(1, START_MS + 2 * HOUR, None),
        poll(2, START_MS + 2 * HOUR - 5 * MINUTE, song_payload, listener_id=2),
        poll(3, START_MS, song_payload, listener_id=2),
        poll(3, START_MS, song_payload, listener_id=2),
        poll(4, START_MS, make_payload({"item.id": 7}), listener_id=3),
    ]
    landing_rows = [
        (2, START_MS + 2 * HOUR + 1),
        (3, START_MS + DAY),
        (3, START_MS + 2 * DAY),
        (4, START_MS + 2 * HOUR),
    ]
    landings = spark.createDataFrame([*landing_rows, (99, START_MS)], LANDING_SCHEMA)
    assert count_late_data_losses(
        make_dataframe(spark, polls, POLL_SCHEMA), landings, [MINUTE, HOUR, DAY]
    ).collect() == [
        (MINUTE, 4, 2, 1, 1, 1),
        (HOUR, 4, 1, 1, 1, 0),
        (DAY, 4, 0, 0, 1, 0),
    ]
