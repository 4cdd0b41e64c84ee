"""Edge-case tables with ties, nulls, duplicates and extreme values. The malformed text is synthetic.

Values are sampled from small pools, and timestamps from grids that hit each threshold exactly.
"""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from playlog import schemas
from tests.rows import (
    ABSENT,
    DAY,
    HOUR,
    MINUTE,
    START_MS,
    make_payload,
    make_arrow_table,
    make_event,
    message,
    play,
    poll,
    make_polled_event,
)

# The last two values sort differently by code point than by UTF-16 code unit.
SONGS = ["a", "a", "a", "A", "a ", "None", "b:1", "", None, "ﬀ", "\U0001f3a7"]
ARTISTS = ["x", "X", "y", "z", "w", "", None, "ﬀ", "\U0001f3a7"]
TITLES = [
    "Tide",
    "tide",
    " TIDE\t\n",
    "Tide  Line",
    "Café",
    "Café",
    " ",
    None,
    'a "b"\\',
]
DEVICES = [
    "Hall",
    "hall",
    "Car",
    None,
    "d" * 100,
    "\U0001f3a7" * 100 + "  ",
    "d" * 100 + "\t",
]
URLS = [
    None,
    "https://music.example/playlist/A1?from=x#y",
    "https://other.example/playlist/A1#/album/B",
    "https://music.example/album/B2\n",
    "https://music.example/artist/C3",
    "https:///artist/C3",
    "http://music.example/artist/C3",
    "https://music.example/?/artist/C3",
]
EXTREME_TIMESTAMPS = [
    None,
    0,
    -1,
    -1_500,
    2**63 - 1,
    -(2**63),
    -62_135_596_800_999,
    -62_135_596_801_000,
    253_370_764_799_999,
    253_370_764_800_000,
    253_402_300_799_999,
    253_402_300_800_000,
    1_729_989_000_000,
    1_729_992_600_000,
    1_710_037_800_000,
    START_MS // 1000,
    START_MS * 1000,
]
TIME_ZONES = [
    "Europe/Berlin",
    "Asia/Kathmandu",
    "europe/berlin",
    "+02:00",
    "",
    None,
    "Pacific/Apia",
]
MALFORMED_PAYLOADS = [
    None,
    "null",
    " { }\n",
    "",
    "[]",
    "7",
    "<html>",
    make_payload()[:-1],
    make_payload() + "x",
]
PAYLOAD_EDGE_CASES = [
    {"currently_playing_type": "episode"},
    {"currently_playing_type": "ad", "is_playing": "true"},
    {"currently_playing_type": ABSENT},
    {"device": None},
    {"device.type": ABSENT, "context": None},
    {"context.external_urls": []},
    {"item.artists": []},
    {"item.artists": [None]},
    {"item.artists": {}},
    {"item.album.images": []},
    {"item.album.images.1": 5},
    {"item.id": 5, "item.name": True},
    {"timestamp": "17"},
    {"timestamp": 17.0},
    {"timestamp": 2**63},
    {"progress_ms": 2**63 - 1},
    {"item.duration_ms": 0},
    {"extra": {"": [[1, None], {"a.b": "c"}], "A": 1.5}},
]
MALFORMED_MESSAGE_VALUES = [
    None,
    b"",
    b"null",
    b"{}",
    b"[1]",
    b"\xff",
    b'{"song_id": "\xff"}',
    b'{"a": 1}}',
]
MESSAGE_EDGE_CASES = [
    {"timestamp": "12"},
    {"timestamp": 1.5},
    {"artists_name": "North", "song_name": 5},
    {"artists_id": [1, None, "x"]},
    {"song_id": ABSENT, "SONG_ID": "a"},
    {"playing_type": "episode"},
    {"playing_type": "track  "},
]
STORED_PLAY_EDGE_CASES = [
    {"timestamp": None},
    {"timestamp": "2024-03-04T00:00:00Z"},
    {"timestamp": "2023-02-29 00:00:00"},
    {"timestamp": "2024-03-10 02:30:00"},
    {"timestamp": "2024-03-04 24:00:00"},
    {"timestamp": "0001-01-01 00:00:00", "year": 1, "month": 1, "day": 1},
    {"timestamp": ""},
    {"year": None},
    {"year": 0},
    {"year": 2**31 - 1},
    {"month": -3},
    {"month": 2, "day": 30},
    {"weekday": 8, "hour": 24},
    dict.fromkeys(schemas.PLAY_COLUMNS),
]


def _fields(rng: random.Random) -> dict:
    def random_artists() -> list | None:
        return rng.choice(
            [None, *(rng.choices(ARTISTS, k=size) for size in (0, 1, 1, 2, 3))]
        )

    return {
        "song_id": rng.choice(SONGS),
        "song_name": rng.choice(TITLES),
        "album_name": rng.choice(["Harbour", "Harbour", "harbour", None]),
        "album_picture": rng.choice(["one", "two", None]),
        "device_name": rng.choice(DEVICES),
        "device_type": rng.choice(["TV", "tv", None]),
        "url": rng.choice(URLS),
        "artists_id": random_artists(),
        "artists_name": random_artists(),
    }


def _random_timestamp(rng: random.Random, step_ms: int, num_steps: int) -> int:
    day_offset = rng.choice([0, 0, 0, 0, 1, 2, 8, 22, 23])
    return (
        START_MS
        + day_offset * DAY
        + rng.randrange(num_steps) * step_ms
        + rng.choice([0, 0, 0, 1, -1])
    )


def _random_event_time(rng: random.Random) -> int | None:
    return (
        rng.choice(EXTREME_TIMESTAMPS)
        if rng.random() < 0.1
        else _random_timestamp(rng, 30 * MINUTE, 30)
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _generate_events(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(700):
        fields = {**_fields(rng), "timestamp": _random_event_time(rng)}
        listener_id = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8])
        rows.append(
            make_polled_event(
                -len(rows), _random_timestamp(rng, MINUTE, 60), listener_id, **fields
            )
        )
    for _ in range(600):
        polled_at_ms = _random_timestamp(rng, 5 * MINUTE, 300)
        listener_id = rng.choice([1, 1, 1, 1, 2, 3])
        rows.append(
            make_polled_event(
                -len(rows), polled_at_ms, listener_id, song_id=rng.choice(["a", None])
            )
        )
    for step in range(90):
        polled_at_ms = START_MS + step * 30 * MINUTE + step // 40
        song_id = "b:1" if step in (11, 13, 60) else "a"
        rows.append(
            make_polled_event(
                -len(rows), polled_at_ms, 9, song_id=song_id, timestamp=polled_at_ms
            )
        )
    return _add_duplicates(rng, rows)


def _polls(rng: random.Random) -> list[dict]:
    rows = []
    for poll_id in range(900):
        overrides = {
            "item.id": rng.choice(SONGS),
            "timestamp": (
                START_MS + 50 if rng.random() < 0.6 else _random_event_time(rng)
            ),
            "progress_ms": rng.choice([0, 99_999, 100_000]),
            "is_playing": rng.random() < 0.8,
            "device.name": rng.choice(DEVICES),
        }
        if rng.random() < 0.25:
            overrides.update(rng.choice(PAYLOAD_EDGE_CASES))
        payload = (
            rng.choice(MALFORMED_PAYLOADS)
            if rng.random() < 0.1
            else make_payload(overrides)
        )
        polled_at_ms = _random_timestamp(rng, MINUTE // 2, 200) + 5 * HOUR
        rows.append(
            poll(-poll_id, polled_at_ms, payload, rng.choice([1, 1, 2, 3, 4, 5]))
        )
    return _add_duplicates(rng, rows)


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(500):
        fields = {**_fields(rng), "timestamp": _random_event_time(rng)} if i % 4 else {}
        if rng.random() < 0.2:
            fields.update(rng.choice(MESSAGE_EDGE_CASES))
        value = (
            rng.choice(MALFORMED_MESSAGE_VALUES)
            if rng.random() < 0.1
            else make_event(**fields)
        )
        offset = 2**20 - 200 + i + 2**21 * (i // 400)
        partition = rng.choice([100, 100, 100, 101])
        rows.append(
            message(offset, value, partition, _random_timestamp(rng, MINUTE, 150))
        )
    return rows


def _generate_plays(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(700):
        fields = {**_fields(rng), "device_name": rng.choice(DEVICES[:5])}
        if rng.random() < 0.15:
            fields.update(rng.choice(STORED_PLAY_EDGE_CASES))
        rows.append(play(0, _random_timestamp(rng, 30 * MINUTE, 30), **fields))
    rows += [
        play(0, START_MS + step * 20 * MINUTE, song_id="steady") for step in range(12)
    ]
    rows = _add_duplicates(rng, rows)
    rng.shuffle(rows)
    return [{**row, "id": -i} for i, row in enumerate(rows)]


def _generate_dedup_keys() -> list[dict]:
    expiry_by_key = {
        "a:1709510400.05": START_MS + 5 * HOUR + 20 * MINUTE,
        "None:1709510400.05": START_MS + 2 * DAY,
        "b:1:1709510400.05": 2**63 - 1,
        "A:1709510400.050": 2**63 - 1,
        ":1709510400.05": -(2**63),
        "a:-0.001": START_MS + 30 * DAY,
        "a:9999999999999999.999": START_MS + 30 * DAY,
        "lock": START_MS + 300 * DAY,
    }
    return [
        {"dedup_key": key, "marker": "m", "expires_at_ms": expiry_ms}
        for key, expiry_ms in expiry_by_key.items()
    ]


def write_edge_case_tables(sample_dir: str, output_dir: Path, seed: int = 7) -> None:
    """Write the sample tables to ``output_dir`` with the edge-case rows appended."""
    rng = random.Random(seed)
    listeners = [
        {"listener_id": i + 1, "time_zone": zone} for i, zone in enumerate(TIME_ZONES)
    ]
    edge_case_tables = {
        "playback_events": make_arrow_table(
            _generate_events(rng), schemas.POLLED_EVENT_SCHEMA
        ),
        "playback_polls": make_arrow_table(_polls(rng), schemas.POLL_SCHEMA),
        "track_messages": make_arrow_table(
            _generate_messages(rng), schemas.MESSAGE_SCHEMA
        ),
        "stored_plays": make_arrow_table(
            _generate_plays(rng), schemas.STORED_PLAY_SCHEMA
        ),
        "dedup_keys": make_arrow_table(
            _generate_dedup_keys(), schemas.DEDUP_KEY_SCHEMA
        ),
        "listeners": make_arrow_table(listeners, schemas.LISTENER_SCHEMA),
    }
    for name, edge_cases in edge_case_tables.items():
        sample = pq.read_table(f"{sample_dir}/{name}.parquet").cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
