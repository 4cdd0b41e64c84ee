"""Builders for small test rows. All names and URLs are fictitious."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Monday, 2024-03-04 00:00:00 UTC.
START_MS = 1_709_510_400_000

ABSENT = object()


def make_event(**overrides) -> dict:
    """Build an event with the 11 default fields, omitting any set to ``ABSENT``."""
    defaults = {
        "device_name": "Kitchen",
        "device_type": "Speaker",
        "url": "https://music.example/playlist/1",
        "artists_name": ["North", "East"],
        "artists_id": ["artist-2", "artist-1"],
        "album_name": "Harbour",
        "album_picture": "https://img.example/1/640",
        "song_name": "Café Lights",
        "song_id": "song-1",
        "timestamp": START_MS,
        "playing_type": "track",
    }
    return {
        name: value
        for name, value in {**defaults, **overrides}.items()
        if value is not ABSENT
    }


def make_payload(overrides: dict | None = None) -> str:
    """Build a JSON API response that flattens to ``make_event()``, with dotted-path overrides."""
    payload = {
        "currently_playing_type": "track",
        "timestamp": START_MS,
        "is_playing": True,
        "progress_ms": 1_000,
        "device": {"name": "Kitchen", "type": "Speaker"},
        "context": {"external_urls": {"web": "https://music.example/playlist/1"}},
        "item": {
            "id": "song-1",
            "name": "Café Lights",
            "duration_ms": 200_000,
            "artists": [
                {"id": "artist-2", "name": "North"},
                {"id": "artist-1", "name": "East"},
            ],
            "album": {
                "name": "Harbour",
                "images": [
                    {"url": "https://img.example/1/640"},
                    {"url": "https://img.example/1"},
                ],
            },
        },
    }
    for path, value in (overrides or {}).items():
        *parent_keys, leaf_key = (
            int(key) if key.isdigit() else key for key in path.split(".")
        )
        node = payload
        for key in parent_keys:
            node = node[key]
        if value is ABSENT:
            del node[leaf_key]
        else:
            node[leaf_key] = value
    return json.dumps(payload)


def poll(
    poll_id: int, timestamp_ms: int, payload: str | None, listener_id: int = 1
) -> dict:
    return dict(
        poll_id=poll_id,
        listener_id=listener_id,
        polled_at_ms=timestamp_ms,
        payload=payload,
    )


def make_polled_event(
    poll_id: int, timestamp_ms: int, listener_id: int = 1, **overrides
) -> dict:
    return dict(
        poll_id=poll_id,
        listener_id=listener_id,
        polled_at_ms=timestamp_ms,
        **make_event(**overrides),
    )


def message(
    offset: int, value: dict | bytes | None, partition: int = 0, sent_ms: int = START_MS
) -> dict:
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "tracks",
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
        "msg_timestamp": datetime(1970, 1, 1, tzinfo=UTC)
        + timedelta(milliseconds=sent_ms),
        "msg_timestamp_type": 0,
    }


def play(play_id: int, timestamp_ms: int = START_MS, **overrides) -> dict:
    """Build a play table row, deriving calendar columns from ``timestamp_ms`` unless overridden."""
    played_at = datetime.fromtimestamp(timestamp_ms // 1000, UTC)
    calendar = {
        part: getattr(played_at, part)
        for part in ("year", "month", "day", "hour", "minute")
    }
    calendar["weekday"] = played_at.isoweekday() % 7 + 1
    return {
        "id": play_id,
        **make_event(timestamp=f"{played_at:%Y-%m-%d %H:%M:%S}"),
        **calendar,
        **overrides,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_parquet_file(
    directory: Path, rows: Iterable[dict], schema: StructType
) -> str:
    """Write the rows to a new Parquet file in ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )
    return str(directory)


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    column_values = (row[0] for row in df.select(column).collect())
    return sorted(column_values, key=lambda value: (value is not None, value))
