"""Test reports on a small dataset against hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from playlog.cli import discover_queries
from playlog.schemas import (
    LISTENER_SCHEMA,
    MESSAGE_SCHEMA,
    POLL_SCHEMA,
    POLLED_EVENT_SCHEMA,
    STORED_PLAY_SCHEMA,
)
from tests.comparing import assert_same_rows
from tests.rows import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    START_MS,
    append_parquet_file,
    message,
    play,
    poll,
    make_polled_event,
)

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
NEXT_MONDAY = date(2024, 3, 11)


def make_listen_event(
    poll_id: int, listener_id: int, song_id: str, offset_ms: int, **overrides
) -> dict:
    timestamp_ms = START_MS + offset_ms
    return make_polled_event(
        poll_id,
        timestamp_ms,
        listener_id,
        song_id=song_id,
        timestamp=timestamp_ms,
        **overrides,
    )


PLAYS = [
    play(1, START_MS + HOUR, song_id="a", artists_id=["x", "y"]),
    play(2, START_MS, song_id="a", artists_id=["x", "y"]),
    play(3, START_MS, song_id="a", artists_id=["x", "y"]),
    play(
        4, START_MS, song_id="b", artists_id=["y", "z"], url=None, album_picture="new"
    ),
    play(5, START_MS + 7 * DAY, song_id="b", artists_id=["w"], url="elsewhere"),
    {"id": 6},
]
EVENTS = [
    make_listen_event(1, 1, "a", 0),
    make_listen_event(1, 1, "a", 0),
    make_listen_event(2, 1, "a", 30 * MINUTE),
    make_listen_event(3, 1, "a", HOUR),
    make_listen_event(
        4, 1, "b", HOUR + 30 * MINUTE + 1, playing_type="track  ", device_type="é" * 101
    ),
    make_listen_event(5, 1, "b", DAY),
    make_listen_event(6, 2, "a", 30 * MINUTE),
    make_listen_event(7, 2, "a", 7 * DAY),
]
POLL_OFFSETS_SECONDS = [0, 60, 151, 151, 421, 2_222]

EXPECTED_RESULTS = [
    ("daily_first_plays", ["id"], [(2,), (4,), (5,), (6,)]),
    (
        "remove_repeated_plays",
        ["id", "copies"],
        [(1, 1), (2, 2), (4, 1), (5, 1), (6, 1)],
    ),
    (
        "width_violations",
        [],
        [(4, "device_type", 100, 101, "reject"), (4, "playing_type", 5, 7, "trim")],
    ),
    (
        "listening_sessions",
        ["listener_id", "start_ms", "plays", "songs"],
        [
            (1, START_MS, 3, 1),
            (1, START_MS + 90 * MINUTE + 1, 1, 1),
            (1, START_MS + DAY, 1, 1),
            (2, START_MS + 30 * MINUTE, 1, 1),
            (2, START_MS + 7 * DAY, 1, 1),
        ],
    ),
    ("repeat_runs", [], [(1, "a", START_MS, START_MS + HOUR, 3)]),
    (
        "artist_hops",
        [],
        [("y", 0, None), ("x", 1, "y"), ("z", 1, "y"), ("w", None, None)],
    ),
    (
        "daily_top_songs",
        ["play_date", "rank", "song_id", "plays", "share"],
        [
            (MONDAY, 1, "a", 3, 0.75),
            (MONDAY, 2, "b", 1, 0.25),
            (NEXT_MONDAY, 1, "b", 1, 1.0),
        ],
    ),
    (
        "weekly_chart_moves",
        [],
        [
            (MONDAY, 1, "a", 3, None, 1, 1),
            (MONDAY, 2, "b", 1, None, 2, 1),
            (NEXT_MONDAY, 1, "b", 1, 2, 1, 2),
        ],
    ),
    (
        "monthly_top_artists",
        ["rank", "artist_id", "plays", "shared_plays", "songs"],
        [
            (1, "y", 4, 2.0, 2),
            (2, "x", 3, 1.5, 1),
            (3, "w", 1, 1.0, 1),
            (4, "z", 1, 0.5, 1),
        ],
    ),
    (
        "album_totals",
        ["lead_artist_id", "plays", "songs", "top_song_id"],
        [("x", 3, 1, "a"), ("y", 1, 1, "b"), ("w", 1, 1, "b")],
    ),
    (
        "context_shares",
        [],
        [
            ("playlist", "1", 3, 1, 3 / 6),
            ("none", None, 2, 1, 2 / 6),
            ("other", None, 1, 1, 1 / 6),
        ],
    ),
    ("cohort_retention", [], [(MONDAY, 0, 2, 2, 1.0), (MONDAY, 1, 2, 1, 0.5)]),
    (
        "peak_concurrent_listeners",
        [],
        [
            (MONDAY, 2, START_MS + 30 * MINUTE, 2, 5 / 1440),
            (TUESDAY, 1, START_MS + DAY, 1, 1 / 1440),
            (NEXT_MONDAY, 1, START_MS + 7 * DAY, 1, 1 / 1440),
        ],
    ),
    (
        "listener_streaks",
        [],
        [
            (1, 2, 1, 2, MONDAY, TUESDAY),
            (2, 2, 2, 1, date(2024, 3, 3), date(2024, 3, 3)),
        ],
    ),
    (
        "weekly_discovery",
        [],
        [
            (1, MONDAY, 5, 2, 2, 1.0, 2),
            (2, MONDAY, 1, 1, 1, 1.0, 1),
            (2, NEXT_MONDAY, 1, 1, 0, 0.0, 1),
        ],
    ),
    ("topic_offset_gaps", [], [(0, 5, 5, 1), (0, 7, 9, 3)]),
    (
        "missed_polls",
        [],
        [
            (1, START_MS + 60 * SECOND, START_MS + 151 * SECOND, 1),
            (1, START_MS + 151 * SECOND, START_MS + 421 * SECOND, 4),
        ],
    ),
]


@pytest.fixture(scope="module")
def few_rows(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("few")
    append_parquet_file(data_dir / "stored_plays.parquet", PLAYS, STORED_PLAY_SCHEMA)
    append_parquet_file(
        data_dir / "playback_events.parquet", EVENTS, POLLED_EVENT_SCHEMA
    )
    polls = [
        poll(poll_id, START_MS + offset_s * SECOND, None)
        for poll_id, offset_s in enumerate(POLL_OFFSETS_SECONDS)
    ]
    append_parquet_file(data_dir / "playback_polls.parquet", polls, POLL_SCHEMA)
    messages = [
        *(message(offset, None) for offset in (3, 4, 6, 10)),
        message(8, None, partition=1),
    ]
    append_parquet_file(data_dir / "track_messages.parquet", messages, MESSAGE_SCHEMA)
    append_parquet_file(
        data_dir / "listeners.parquet",
        [{"listener_id": 2, "time_zone": "America/Lima"}],
        LISTENER_SCHEMA,
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name, columns, expected",
    EXPECTED_RESULTS,
    ids=[case[0] for case in EXPECTED_RESULTS],
)
def test_report_returns_expected_rows(spark, few_rows, name, columns, expected):
    result_df = discover_queries()[name](spark, few_rows)
    assert_same_rows(result_df.select(columns or "*").collect(), expected)
