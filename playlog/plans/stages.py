"""Individual ingest and load stages as standalone jobs, for inspection and partial reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, when

from playlog.functions.clock import YEAR_9999_MS
from playlog.functions.keys import play_key
from playlog.operators import messages, plays, polls, repeats
from playlog.operators.zones import with_zone
from playlog.schemas import (
    CALENDAR_COLUMNS,
    EVENT_COLUMNS,
    POLL_COLUMNS,
    POLLED_EVENT_SCHEMA,
    POSITION_COLUMNS,
)
from playlog.sources.quarantine import message_quarantine, poll_quarantine
from playlog.sources.tables import (
    read_events,
    read_listeners,
    read_messages,
    read_polls,
    spread,
)
from playlog.sources.topics import FolderTopic
from playlog.sources.versioned import VersionedTable
from playlog.workspace import new_staging_path, stage

_LOAD_ID = "all"


def _read_and_parse_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls.parse_polls(spread(read_polls(spark, data_dir)))


def parsed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw poll with its outcome and any event fields parsed from its payload."""
    return _read_and_parse_polls(spark, data_dir).drop("payload")


def malformed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls that ingest would quarantine, with the raw payload and rejection reason."""
    return polls.select_rejected_polls(_read_and_parse_polls(spark, data_dir))


def classify(parsed: DataFrame, quarantine: VersionedTable, load_id: str) -> DataFrame:
    """Quarantine malformed polls and return the ``outcome`` of each distinct poll."""
    outcomes = polls.clear_unneeded_payloads(parsed).select(
        *POLL_COLUMNS, "payload", "outcome"
    )
    outcomes = stage(outcomes.distinct(), "verdicts")
    quarantine.add(polls.select_rejected_polls(outcomes), load_id)
    return outcomes.select("poll_id", "listener_id", "outcome")


def classify_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason each poll is kept or dropped, and quarantine the malformed ones."""
    quarantine = poll_quarantine(spark, new_staging_path(spark, "classify"))
    return classify(_read_and_parse_polls(spark, data_dir), quarantine, _LOAD_ID)


def flatten_track_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return distinct valid polls as flat events, before play-level deduplication."""
    table = VersionedTable(
        spark, new_staging_path(spark, "events"), POLLED_EVENT_SCHEMA
    )
    table.replace(polls.valid_events(_read_and_parse_polls(spark, data_dir)).distinct())
    return table.read()


def admitted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate timestamped events across all listeners with a ten-minute TTL."""
    return repeats.admit(read_events(spark, data_dir).filter("timestamp IS NOT NULL"))


def encode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all distinct events, unfiltered, and return each message's text and dedup key."""
    topic = FolderTopic(spark, new_staging_path(spark, "encoded"))
    topic.publish(
        messages.encode_events(read_events(spark, data_dir).distinct()), _LOAD_ID
    )
    published = topic.read().select(
        messages.source_poll_id().alias("poll_id"), expr("string(msg_value) AS message")
    )
    event = from_json("message", "song_id string, timestamp bigint")
    dedup_key = play_key(event["song_id"], event["timestamp"])
    return published.select("poll_id", dedup_key.alias("play_key"), "message")


def decode_and_quarantine(
    raw: DataFrame, quarantine: VersionedTable, load_id: str
) -> DataFrame:
    """Quarantine corrupt messages and return every message decoded, with its ``status``."""
    decoded = messages.decode_messages(raw.select(*POSITION_COLUMNS, "msg_value"))
    corrupt_bytes = when(messages.is_corrupt(), col("msg_value"))
    decoded = stage(decoded.withColumn("msg_value", corrupt_bytes), "decoded")
    corrupt = decoded.filter(messages.is_corrupt())
    quarantine.add(
        messages.select_rejected_messages(corrupt, messages.corruption_reason()),
        load_id,
    )
    return decoded.select(*POSITION_COLUMNS, *EVENT_COLUMNS, "status")


def decode_messages_with_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every retained message into an event marked ``ok``, ``incomplete`` or ``corrupt``."""
    quarantine = message_quarantine(spark, new_staging_path(spark, "decode"))
    return decode_and_quarantine(
        spread(read_messages(spark, data_dir)), quarantine, _LOAD_ID
    )


def with_local_calendar(events: DataFrame, listeners: DataFrame) -> DataFrame:
    """Convert each poll's event time to the listener's time zone, or null if out of range."""
    valid_ts = when(col("timestamp").between(0, YEAR_9999_MS - 1), col("timestamp"))
    event_times = events.select("poll_id", "listener_id", valid_ts.alias("timestamp"))
    zoned_events = with_zone(event_times.distinct(), listeners, spread_by="poll_id")
    return plays.with_calendar(zoned_events, col("zone")).select(
        "poll_id",
        "listener_id",
        "zone",
        col("timestamp").alias("local_time"),
        *CALENDAR_COLUMNS,
    )


def local_calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's local time string and calendar columns in the listener's time zone."""
    return with_local_calendar(
        read_events(spark, data_dir), read_listeners(spark, data_dir)
    )


def find_width_violations(events: DataFrame) -> DataFrame:
    """Return one row per poll and oversized value, with whether a load would trim or reject it."""
    widths = plays.limited_columns(events)
    checks = ", ".join(
        f"""struct('{name}' AS column_name, {width} AS max_length, length({name}) AS actual_length,
            if({plays.overflows(name, width)}, 'reject', 'trim') AS action)"""
        for name, width in widths.items()
    )
    any_too_long = " OR ".join(
        f"length({name}) > {width}" for name, width in widths.items()
    )
    return (
        events.filter(any_too_long)
        .selectExpr("poll_id", f"inline(array({checks}))")
        .filter("actual_length > max_length")
        .distinct()
    )


def width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event values that exceed the play table's column length limits."""
    return find_width_violations(read_events(spark, data_dir))
