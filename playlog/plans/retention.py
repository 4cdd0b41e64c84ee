"""Retention for raw polls: expired polls are rolled up into a permanent player state history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from playlog.functions.clock import SECOND_MS
from playlog.functions.documents import as_boolean, as_integer, as_string
from playlog.operators.parsing import with_parsed_json
from playlog.operators.sequences import with_session
from playlog.sources.pruning import PrunableFolder
from playlog.sources.tables import spread
from playlog.sources.versioned import VersionedTable
from playlog.workspace import stage

MAX_SPAN_GAP_MS = 90 * SECOND_MS

_PLAYER_STATE_COLUMNS = (
    "listener_id",
    "device_name",
    "playing_type",
    "song_id",
    "timestamp",
    "is_playing",
)
_SPAN_SCHEMA = """poll_id bigint, listener_id bigint, device_name string, playing_type string,
    song_id string, timestamp bigint, is_playing boolean, start_ms bigint, end_ms bigint,
    polls bigint"""
_PAYLOAD_SCHEMA = """struct<device: struct<name: variant>, currently_playing_type: variant,
    item: struct<id: variant>, timestamp: variant, is_playing: variant>"""


def polls_to_spans(polls: DataFrame) -> DataFrame:
    """Convert each distinct poll to a single-poll span. Missing or mistyped fields become null."""
    spans = with_parsed_json(polls, "payload", _PAYLOAD_SCHEMA).selectExpr(
        "poll_id",
        "listener_id",
        f"{as_string('document.device.name')} AS device_name",
        f"{as_string('document.currently_playing_type')} AS playing_type",
        f"{as_string('document.item.id')} AS song_id",
        f"{as_integer('document.timestamp')} AS timestamp",
        f"{as_boolean('document.is_playing')} AS is_playing",
        "polled_at_ms AS start_ms",
        "polled_at_ms AS end_ms",
        "1L AS polls",
    )
    return spans.distinct()


def join_spans(spans: DataFrame) -> DataFrame:
    """Merge a listener's spans that have the same player state and are at most 90 seconds apart."""
    keyed = spans.withColumn("shown", struct(*_PLAYER_STATE_COLUMNS)).drop(
        *_PLAYER_STATE_COLUMNS
    )
    return (
        with_session(keyed, "shown", "start_ms", "end_ms", MAX_SPAN_GAP_MS)
        .groupBy("shown", "session_start", "session_end")
        .agg(F.min("poll_id").alias("poll_id"), F.sum("polls").alias("polls"))
        .selectExpr(
            "poll_id",
            "shown.*",
            "session_start AS start_ms",
            "session_end AS end_ms",
            "polls",
        )
    )


def player_history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of archived spans. New spans are merged with adjacent matching spans."""
    return VersionedTable(spark, path, _SPAN_SCHEMA, join_spans)


def _count_archived_polls(spark: SparkSession, path: str) -> int:
    return (
        VersionedTable(spark, path, _SPAN_SCHEMA).read().agg(F.sum("polls")).first()[0]
        or 0
    )


def archive(
    spark: SparkSession, raw_path: str, history_path: str, cutoff_ms: int
) -> None:
    """Move polls older than ``cutoff_ms`` from the raw directory into the history table.

    Polls are removed only after the history's poll count reconciles, and rerunning completes an
    interrupted run. A poll redelivered after it was archived would be double-counted, so keep the
    cutoff older than the redelivery window.
    """
    raw = PrunableFolder(spark, raw_path)
    history = player_history_table(spark, history_path)

    def commit_pending_removals() -> None:
        for removal_id, metadata in raw.prepared().items():
            if history.has(removal_id):
                if _count_archived_polls(spark, history_path) != metadata["polls"]:
                    raise RuntimeError(
                        f"{history_path} does not account for every old poll"
                    )
                raw.commit(removal_id)

    def split_by_cutoff(polls: DataFrame) -> tuple[DataFrame, DataFrame]:
        is_expired = col("polled_at_ms") < cutoff_ms
        return polls.filter(is_expired), polls.filter(~is_expired | is_expired.isNull())

    commit_pending_removals()
    expired, _ = split_by_cutoff(raw.read())
    expected_count = (
        _count_archived_polls(spark, history_path)
        + expired.select("poll_id").distinct().count()
    )
    if removal_id := raw.prepare(split_by_cutoff, {"polls": expected_count}):
        history.add(stage(polls_to_spans(spread(expired)), "old-polls"), removal_id)
        commit_pending_removals()
