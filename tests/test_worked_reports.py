"""Test reports that need dedicated input rows against hand-computed expected results."""

from __future__ import annotations

from datetime import date

from playlog.plans.clocks import with_corrected_start_time
from playlog.reports.affinity import find_frequent_artist_sets
from playlog.reports.delivery import classify_duplicates, profile_columns, reconcile
from playlog.reports.usage import count_by_weekday_and_hour, roll_up_devices
from playlog.schemas import MESSAGE_SCHEMA, POLLED_EVENT_SCHEMA, STORED_PLAY_SCHEMA
from tests.comparing import assert_same_rows
from tests.rows import (
    DAY,
    HOUR,
    MINUTE,
    START_MS,
    make_event,
    make_dataframe,
    message,
    play,
    make_polled_event,
)


def test_start_time_uses_first_epoch_unit_within_tolerance_of_poll_time(spark):
    start_ms = START_MS - 5_000
    cases = [
        (start_ms, start_ms, "milliseconds"),
        (start_ms // 1_000, start_ms, "seconds"),
        (start_ms * 1_000 + 7, start_ms, "microseconds"),
        (START_MS + HOUR, START_MS + HOUR, "milliseconds"),
        (START_MS - 60 * DAY, START_MS - 60 * DAY, "milliseconds"),
        (START_MS + HOUR + 1, START_MS, "poll_time"),
        (START_MS - 60 * DAY - 1, START_MS, "poll_time"),
        (2**63 - 1, START_MS, "poll_time"),
        (None, START_MS, "poll_time"),
    ]
    rows = [
        make_polled_event(i, START_MS, timestamp=raw_timestamp)
        for i, (raw_timestamp, _, _) in enumerate(cases)
    ]
    corrected_df = with_corrected_start_time(
        make_dataframe(spark, rows, POLLED_EVENT_SCHEMA)
    )
    assert_same_rows(
        corrected_df.select("timestamp", "start_ms", "basis").collect(), cases
    )


def test_frequent_artist_sets_count_each_listener_day_once(spark):
    baskets = [(1, 0, "xxyz"), (2, 0, "xyz"), (1, 1, "xy"), (3, 0, "wx"), (4, 0, "w")]
    event_specs = [
        (listener_id, day, artist_id)
        for listener_id, day, artist_ids in baskets
        for artist_id in artist_ids
    ]
    rows = [
        make_polled_event(
            i, START_MS + day * DAY, listener_id, artists_id=[lead_artist_id, "guest"]
        )
        for i, (listener_id, day, lead_artist_id) in enumerate(event_specs)
    ]
    assert_same_rows(
        find_frequent_artist_sets(
            make_dataframe(spark, rows, POLLED_EVENT_SCHEMA)
        ).collect(),
        [
            ("x", "y", None, 3, 0.6, 5 / 4),
            ("x", "z", None, 2, 0.4, 5 / 4),
            ("y", "z", None, 2, 0.4, 5 / 3),
            ("x", "y", "z", 2, 0.4, 25 / 12),
        ],
    )


def test_heatmap_covers_full_week_and_excludes_invalid_hours(spark):
    rows = [
        play(1),
        play(2),
        play(3, song_id=None),
        play(4, START_MS - HOUR),
        play(5, hour=24),
    ]
    cells = count_by_weekday_and_hour(
        make_dataframe(spark, rows, STORED_PLAY_SCHEMA)
    ).collect()
    assert len(cells) == 168
    nonzero_cells = [cell for cell in cells if cell.plays]
    assert_same_rows(nonzero_cells, [(2, 0, 3, 1, 0.75), (1, 23, 1, 1, 0.25)])


def test_rollup_distinguishes_null_device_from_subtotal(spark):
    rows = [
        play(1),
        play(2),
        play(3, device_type=None, song_id="b"),
        play(4, START_MS + 30 * DAY),
    ]
    rollup_df = roll_up_devices(
        make_dataframe(spark, [*rows, {"id": 5}], STORED_PLAY_SCHEMA)
    )
    assert_same_rows(
        rollup_df.filter("level IN ('month', 'all')").drop("year", "day").collect(),
        [
            ("month", 3, False, "Speaker", 2, 1),
            ("month", 3, False, None, 1, 1),
            ("month", 3, True, None, 3, 2),
            ("month", 4, False, "Speaker", 1, 1),
            ("month", 4, True, None, 1, 1),
            ("all", None, False, "Speaker", 3, 1),
            ("all", None, False, None, 1, 1),
            ("all", None, True, None, 4, 2),
        ],
    )


def test_reconcile_joins_messages_to_plays_on_song_and_second(spark):
    events = [
        make_event(),
        make_event(timestamp=START_MS + 999),
        make_event(timestamp=START_MS + DAY),
        None,
    ]
    messages_df = make_dataframe(
        spark,
        [message(offset, event) for offset, event in enumerate(events)],
        MESSAGE_SCHEMA,
    )
    plays_df = make_dataframe(
        spark, [play(1), play(2, song_id="other"), {"id": 3}], STORED_PLAY_SCHEMA
    )
    assert_same_rows(
        reconcile(messages_df, plays_df).collect(),
        [("2024-03-04", 2, 2, 1, 1, 1), ("2024-03-05", 1, 0, 0, 1, 0)],
    )


def test_duplicate_within_one_minute_of_previous_is_classified_as_retry(spark):
    delays_ms = [0, MINUTE - 1, 2 * MINUTE - 1, DAY]
    rows = [
        message(offset, make_event(), sent_ms=START_MS + delay_ms)
        for offset, delay_ms in enumerate(delays_ms)
    ]
    classified_df = classify_duplicates(
        make_dataframe(
            spark, [*rows, message(9, make_event(song_id="other"))], MESSAGE_SCHEMA
        )
    )
    assert_same_rows(
        classified_df.select(
            "sent_date", "originals", "retries", "readmissions"
        ).collect(),
        [(date(2024, 3, 4), 2, 1, 1), (date(2024, 3, 5), 0, 0, 1)],
    )


def test_column_profile_measures_length_in_code_points_and_array_elements(spark):
    rows = [
        play(1, song_name="é🙂", artists_id=["x", "y"]),
        play(2, song_name="é🙂", artists_id=["y", "x"]),
        play(3, song_name="", artists_id=[]),
        {"id": 4},
    ]
    plays_df = make_dataframe(spark, rows, STORED_PLAY_SCHEMA).select(
        "id", "song_name", "artists_id", "year"
    )
    assert_same_rows(
        profile_columns(plays_df).collect(),
        [
            ("song_name", 4, 1, 2, 1, 2),
            ("artists_id", 4, 1, 3, 1, 2),
            ("year", 4, 1, 1, 0, None),
        ],
    )
