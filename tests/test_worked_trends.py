"""Test time-based and raw-payload reports against hand-computed expected results."""

from __future__ import annotations

from datetime import date

from playlog.reports.charts import find_trending_songs
from playlog.reports.flows import count_transitions
from playlog.reports.repeat_rule import (
    count_live_keys,
    find_lost_plays,
    find_stuck_plays,
)
from playlog.reports.source_health import count_payload_paths
from playlog.schemas import (
    MESSAGE_SCHEMA,
    POLL_SCHEMA,
    POLLED_EVENT_SCHEMA,
    STORED_PLAY_SCHEMA,
)
from playlog.streaming.live_tables import DAILY_SUMMARY
from tests.comparing import assert_same_rows
from tests.rows import (
    DAY,
    MINUTE,
    START_MS,
    make_dataframe,
    play,
    poll,
    make_polled_event,
)


def make_events_df(spark, event_specs):
    """Build an events DataFrame from (minute, listener_id, overrides) tuples, duplicating the first row."""
    rows = [
        make_polled_event(i, START_MS + int(minute * MINUTE), listener_id, **overrides)
        for i, (minute, listener_id, overrides) in enumerate(event_specs)
    ]
    return make_dataframe(spark, [*rows, rows[0]], POLLED_EVENT_SCHEMA)


def test_trending_requires_five_plays_and_double_smoothed_prior_week_count(spark):
    days_by_song = {
        "a": [0, 0, 7, 7, 7, 13, 13, 13, 14, 14],
        "b": [0] * 4,
        "c": [0] * 5,
        None: [0] * 9,
    }
    rows = [
        play(0, START_MS + day * DAY, song_id=song_id)
        for song_id in days_by_song
        for day in days_by_song[song_id]
    ]
    assert_same_rows(
        find_trending_songs(make_dataframe(spark, rows, STORED_PLAY_SCHEMA)).collect(),
        [("a", date(2024, 3, 17), 6, 2, 2.0), ("c", date(2024, 3, 4), 5, 0, 5.0)],
    )


def test_stuck_play_requires_at_least_30_minutes_for_same_listener(spark):
    event_specs = [
        (0, 1, {"device_name": None}),
        (0, 1, {}),
        (30, 1, {"device_name": "Car"}),
    ]
    event_specs += [
        (0.5, 2, {}),
        (30, 2, {}),
        (0, 3, {"timestamp": None}),
        (40, 3, {"timestamp": None}),
    ]
    assert_same_rows(
        find_stuck_plays(make_events_df(spark, event_specs)).collect(),
        [(1, "song-1", START_MS, START_MS, START_MS + 30 * MINUTE, 3, 2, None)],
    )


def test_dedup_key_expires_10_minutes_after_admission(spark):
    polls = [(-5, "a"), (2, "a"), (0.5, "b"), (3, "c"), (5, "d"), (30, "e")]
    live_keys_df = count_live_keys(
        make_events_df(
            spark, [(minute, 1, {"song_id": song_id}) for minute, song_id in polls]
        )
    )
    assert_same_rows(
        live_keys_df.collect(),
        [
            (date(2024, 3, 3), 1, START_MS - 5 * MINUTE),
            (date(2024, 3, 4), 3, START_MS + 3 * MINUTE),
        ],
    )


def test_lost_play_is_attributed_to_dedup_key_owner_at_first_poll(spark):
    polls = [(0, 1), (0, 2), (5, 3), (10, 3), (9, 4), (12, 4), (15, 5), (20, 6)]
    assert_same_rows(
        find_lost_plays(
            make_events_df(spark, [(*spec, {}) for spec in polls])
        ).collect(),
        [
            (2, "song-1", START_MS, 1, START_MS, 1),
            (4, "song-1", START_MS, 2, START_MS + 9 * MINUTE, 1),
            (5, "song-1", START_MS, 1, START_MS + 15 * MINUTE, 3),
        ],
    )


def test_transitions_count_consecutive_plays_within_30_minutes(spark):
    plays = [(0, 1, "a"), (3, 1, "b"), (33, 1, "a"), (36, 1, "b"), (67, 1, "c")]
    plays += [(0, 2, "a"), (4, 2, "b"), (4, 2, "a"), (5, 2, None)]
    event_specs = [
        (
            minute,
            listener_id,
            {"song_id": song_id, "timestamp": START_MS + minute * MINUTE},
        )
        for minute, listener_id, song_id in plays
    ]
    assert_same_rows(
        count_transitions(make_events_df(spark, event_specs)).collect(),
        [("a", "a", 1, 1, 0.25), ("a", "b", 3, 2, 0.75), ("b", "a", 1, 1, 1.0)],
    )


def test_payload_path_counts_handle_deeply_nested_json(spark):
    inner_json = '{"k": 1, "k": "]", "\\u00e9": [null, true, 2.5]}'
    nested_json = f' {{"a": 1, "b": {"[" * 1_200}{inner_json}{"]" * 1_200}}} '
    # Deliberately invalid payloads: truncated, trailing data, non-object root, and a non-JSON literal (NaN).
    invalid_payloads = [
        nested_json[:-2],
        f"{nested_json}{{}}",
        f"[{nested_json}]",
        nested_json.replace("true", "NaN"),
    ]
    rows = [
        poll(i, i, payload)
        for i, payload in enumerate(['{"a": 2}', nested_json, *invalid_payloads])
    ]
    inner_path = "b" + "[]" * 1_200
    expected_paths = [("b" + "[]" * depth, "array") for depth in range(1_200)]
    expected_paths += [
        (inner_path, "object"),
        (f"{inner_path}.k", "string"),
        (f"{inner_path}.é", "array"),
    ]
    expected_paths += [
        (f"{inner_path}.é[]", json_type) for json_type in ("null", "boolean", "number")
    ]
    assert_same_rows(
        count_payload_paths(
            make_dataframe(spark, [*rows, rows[1]], POLL_SCHEMA)
        ).collect(),
        [("a", "number", 2, 0, 1), *((*path, 1, 1, 1) for path in expected_paths)],
    )
