"""Test listener, song and repeat-rule reports against hand-computed expected results."""

from __future__ import annotations

from datetime import date

from playlog.reports.listeners import (
    count_listening_minutes,
    compute_skip_rates,
    build_monthly_recaps,
)
from playlog.reports.repeat_rule import compare_expiries, count_suppressed
from playlog.reports.songs import (
    group_song_ids,
    build_title_history,
    explode_artist_credits,
)
from playlog.reports.source_health import compute_ingest_funnel
from playlog.schemas import POLL_SCHEMA, POLLED_EVENT_SCHEMA, STORED_PLAY_SCHEMA
from tests.comparing import assert_same_rows
from tests.rows import (
    DAY,
    MINUTE,
    SECOND,
    START_MS,
    make_payload,
    make_dataframe,
    play,
    poll,
    make_polled_event,
)

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def test_listening_minutes_counts_each_minute_once_per_playback_state(spark):
    poll_specs = [
        (0, make_payload()),
        (30 * SECOND, make_payload()),
        (MINUTE, make_payload({"currently_playing_type": "ad"})),
        (MINUTE + SECOND, make_payload({"is_playing": False})),
        (2 * MINUTE, None),
        (DAY, make_payload({"currently_playing_type": "episode"})),
    ]
    polls = [
        poll(i, START_MS + offset_ms, payload)
        for i, (offset_ms, payload) in enumerate(poll_specs)
    ]
    assert_same_rows(
        count_listening_minutes(make_dataframe(spark, polls, POLL_SCHEMA)).collect(),
        [(1, MONDAY, 3, 1, 0, 1, 1), (1, TUESDAY, 1, 0, 1, 0, 0)],
    )


def test_play_counts_as_skipped_when_max_progress_is_below_half(spark):
    poll_specs = [
        (1, START_MS, 1_000),
        (1, START_MS, 100_000),
        (1, START_MS + DAY, 99_999),
        (2, START_MS, 5_000),
    ]
    polls = [
        poll(
            i,
            start_ms + progress_ms,
            make_payload({"timestamp": start_ms, "progress_ms": progress_ms}),
            listener_id,
        )
        for i, (listener_id, start_ms, progress_ms) in enumerate(poll_specs)
    ]
    assert_same_rows(
        compute_skip_rates(make_dataframe(spark, polls, POLL_SCHEMA)).collect(),
        [("song-1", 3, 2, 2, 2 / 3)],
    )


def test_monthly_recap_counts_plays_and_uses_artists_from_first_poll(spark):
    event_specs = [
        ("b", START_MS, 0, ["x", "y"]),
        ("b", START_MS, MINUTE, ["z"]),
        ("b", START_MS + DAY, 0, ["y", "y"]),
        ("c", START_MS + DAY + MINUTE, 0, []),
        ("a", START_MS + DAY + 2 * MINUTE, 0, ["w"]),
        ("a", START_MS + 28 * DAY, 0, []),
    ]
    rows = [
        make_polled_event(
            i,
            start_ms + offset_ms,
            song_id=song_id,
            timestamp=start_ms,
            artists_id=artist_ids,
        )
        for i, (song_id, start_ms, offset_ms, artist_ids) in enumerate(event_specs)
    ]
    assert_same_rows(
        build_monthly_recaps(
            make_dataframe(spark, rows, POLLED_EVENT_SCHEMA), top_songs=2
        ).collect(),
        [
            (1, 2024, 3, 4, 3, 3, 2, ["b", "a"], "y"),
            (1, 2024, 4, 1, 1, 0, 1, ["a"], None),
        ],
    )


def test_title_history_creates_new_version_when_title_reverts(spark):
    titles = ["Demo", "Demo", None, "Demo"]
    rows = [
        play(day, START_MS + day * DAY, song_name=title)
        for day, title in enumerate(titles)
    ]
    rows += [play(8, timestamp=None), play(9, song_id=None)]
    valid_from = [f"2024-03-0{day} 00:00:00" for day in (4, 6, 7)]
    assert_same_rows(
        build_title_history(make_dataframe(spark, rows, STORED_PLAY_SCHEMA)).collect(),
        [
            ("song-1", 1, "Demo", "Harbour", valid_from[0], valid_from[1], 2),
            ("song-1", 2, None, "Harbour", valid_from[1], valid_from[2], 1),
            ("song-1", 3, "Demo", "Harbour", valid_from[2], None, 1),
        ],
    )


def test_artist_credits_pad_shorter_array_with_nulls(spark):
    artist_arrays = [(["x", "y"], ["Ex"]), (["x"], ["Ex"]), (None, ["Ex"]), ([], None)]
    rows = [
        play(i, artists_id=ids, artists_name=names)
        for i, (ids, names) in enumerate(artist_arrays)
    ]
    assert_same_rows(
        explode_artist_credits(
            make_dataframe(spark, rows, STORED_PLAY_SCHEMA)
        ).collect(),
        [
            ("song-1", 1, "x", "Ex", 2),
            ("song-1", 2, "y", None, 1),
            ("song-1", 1, None, "Ex", 1),
        ],
    )


def test_song_ids_are_grouped_transitively_across_title_changes(spark):
    releases = [
        ("a", "x", "Low  Tide"),
        ("b", "x", " low tide"),
        ("b", "x", "Ebb"),
        ("c", "x", "EBB"),
        ("d", "y", "Ebb"),
        ("e", "x", " "),
        ("f", "x", " "),
    ]
    rows = [
        play(i, song_id=song_id, artists_id=[lead_artist_id], song_name=title)
        for i, (song_id, lead_artist_id, title) in enumerate(releases)
    ]
    assert_same_rows(
        group_song_ids(make_dataframe(spark, rows, STORED_PLAY_SCHEMA)).collect(),
        [
            *((song_id, "a", 3, 4) for song_id in "abc"),
            *((song_id, song_id, 1, 1) for song_id in "def"),
        ],
    )


def test_ingest_funnel_counts_polls_remaining_at_each_stage(spark):
    payloads = [
        make_payload(),
        make_payload(),
        make_payload({"device": None}),
        make_payload({"currently_playing_type": "ad"}),
        None,
    ]
    polls = [
        poll(minute, START_MS + minute * MINUTE, payload)
        for minute, payload in enumerate(payloads)
    ]
    funnel_df = compute_ingest_funnel(
        make_dataframe(spark, [*polls, polls[0]], POLL_SCHEMA)
    )
    assert_same_rows(funnel_df.collect(), [(MONDAY, 6, 5, 4, 3, 2, 1)])


def test_admitted_event_suppresses_repeats_across_hour_boundary(spark):
    event_specs = [(1, 55), (1, 59), (1, 64), (1, 65), (2, 56)]
    rows = [
        make_polled_event(i, START_MS + minute * MINUTE, listener_id)
        for i, (listener_id, minute) in enumerate(event_specs)
    ]
    counts_df = count_suppressed(
        make_dataframe(spark, [*rows, rows[1]], POLLED_EVENT_SCHEMA)
    )
    assert_same_rows(
        counts_df.select("poll_id", "listener_id", "admission", "suppressed").collect(),
        [(0, 1, 1, 2), (3, 1, 2, 0), (4, 2, 1, 0)],
    )


def test_longer_expiry_readmits_stuck_play_less_often(spark):
    rows = [
        make_polled_event(minute, START_MS + minute * MINUTE)
        for minute in range(50, 75)
    ]
    rows.append(make_polled_event(99, START_MS, song_id="brief"))
    comparison_df = compare_expiries(
        make_dataframe(spark, rows, POLLED_EVENT_SCHEMA), seconds=[60, 600, 3600]
    )
    assert_same_rows(
        comparison_df.select(
            "expiry_seconds", "play_keys", "admitted", "readmitted_keys"
        ).collect(),
        [(60, 2, 26, 1), (600, 2, 4, 1), (3600, 2, 2, 0)],
    )
