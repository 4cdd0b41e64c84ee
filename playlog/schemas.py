"""Schemas for each pipeline stage, from raw polls to the play table."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()


def record(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Event schema contract shared by the topic's producers and consumers.
_EVENT_FIELDS = {
    "device_name": STRING,
    "device_type": STRING,
    "url": STRING,
    "artists_name": STRING_ARRAY,
    "artists_id": STRING_ARRAY,
    "album_name": STRING,
    "album_picture": STRING,
    "song_name": STRING,
    "song_id": STRING,
    "timestamp": LONG,
    "playing_type": STRING,
}

# Maximum length, in code points, of each text column in the play table.
MAX_COLUMN_LENGTHS = {
    "device_name": 100,
    "device_type": 100,
    "url": 200,
    "album_name": 100,
    "album_picture": 200,
    "song_name": 100,
    "song_id": 25,
    "timestamp": 50,
    "playing_type": 5,
}

POLL_COLUMNS = ("poll_id", "listener_id", "polled_at_ms")
POSITION_COLUMNS = ("msg_partition", "msg_offset")
EVENT_COLUMNS = tuple(_EVENT_FIELDS)
CALENDAR_COLUMNS = ("year", "month", "day", "weekday", "hour", "minute")
PLAY_COLUMNS = EVENT_COLUMNS + CALENDAR_COLUMNS

_POLL_FIELDS = dict.fromkeys(POLL_COLUMNS, LONG)

EVENT_SCHEMA = record(**_EVENT_FIELDS)
POLL_SCHEMA = record(**_POLL_FIELDS, payload=STRING)
POLLED_EVENT_SCHEMA = record(**_POLL_FIELDS, **_EVENT_FIELDS)
MESSAGE_SCHEMA = record(
    msg_offset=LONG,
    msg_partition=INT,
    topic=STRING,
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    msg_timestamp=TimestampType(),
    msg_timestamp_type=INT,
)
STORED_PLAY_SCHEMA = record(
    id=LONG,
    **{**_EVENT_FIELDS, "timestamp": STRING},
    **dict.fromkeys(CALENDAR_COLUMNS, INT),
)
DEDUP_KEY_SCHEMA = record(dedup_key=STRING, marker=STRING, expires_at_ms=LONG)
LISTENER_SCHEMA = record(listener_id=LONG, time_zone=STRING)
LANDING_SCHEMA = record(poll_id=LONG, landed_at_ms=LONG)
