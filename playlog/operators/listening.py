"""Derive distinct plays, song transitions and track progress from polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from playlog.functions.clock import MINUTE_MS, is_valid_epoch_ms, truncating_div
from playlog.functions.documents import as_boolean, as_integer, as_string
from playlog.operators.parsing import with_parsed_json
from playlog.operators.polls import TRACK
from playlog.operators.sequences import pair_with_previous
from playlog.schemas import POLL_COLUMNS

PLAY_KEY_COLUMNS = ("listener_id", "song_id", "timestamp")
SESSION_GAP_MS = 30 * MINUTE_MS

_PROGRESS_SCHEMA = """struct<
    currently_playing_type: string,
    timestamp: variant,
    progress_ms: variant,
    shuffle_state: variant,
    device: struct<type: string>,
    context: struct<type: string>,
    item: struct<id: variant, duration_ms: variant>>"""


def is_valid_play() -> Column:
    """Check whether an event has a song id and a timestamp in the UTC years 1970 to 9999."""
    return col("song_id").isNotNull() & is_valid_epoch_ms("timestamp")


def distinct_plays(events: DataFrame) -> DataFrame:
    """Deduplicate valid events to one row per listener, song and start time."""
    return events.filter(is_valid_play()).select(*PLAY_KEY_COLUMNS).distinct()


def consecutive_plays(plays: DataFrame, reach: int = 1) -> DataFrame:
    """Pair each play with the listener's ``previous`` play, if it is within the session gap."""
    return pair_with_previous(
        plays, ["listener_id"], ["timestamp", "song_id"], SESSION_GAP_MS, reach
    )


def transitions(plays: DataFrame, reach: int = 1) -> DataFrame:
    """Return each listener's song-to-song transitions."""
    return consecutive_plays(plays, reach).selectExpr(
        "listener_id", "previous.song_id AS from_song_id", "song_id AS to_song_id"
    )


def extract_track_progress(polls: DataFrame) -> DataFrame:
    """Extract the track and playback progress from raw polls whose time fields are integers."""
    return (
        with_parsed_json(polls, "payload", _PROGRESS_SCHEMA)
        .filter(f"document.currently_playing_type = '{TRACK}'")
        .selectExpr(
            *POLL_COLUMNS,
            f"{as_string('document.item.id')} AS song_id",
            f"{as_integer('document.timestamp')} AS timestamp",
            f"{as_integer('document.progress_ms')} AS progress_ms",
            f"{as_integer('document.item.duration_ms')} AS duration_ms",
            f"{as_boolean('document.shuffle_state')} AS shuffled",
            "document.device.type AS device_type",
            "document.context.type AS context_type",
        )
        .dropna(subset=["song_id", "timestamp", "progress_ms"])
        .filter("duration_ms > 0")
    )


def is_skipped(progress_ms: Column, duration_ms: Column) -> Column:
    """Check whether progress is less than half of a positive duration, avoiding overflow."""
    return progress_ms <= truncating_div(duration_ms - 1, 2)
