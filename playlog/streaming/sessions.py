"""Streaming sessionization of polls per listener and device.

A session counts its distinct plays and can be unbounded (an in-store player may never pause). Open
sessions are therefore stored as table rows, one per play, not as one ever-growing state store value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when
from pyspark.sql.streaming import StreamingQuery

from playlog.functions.clock import MINUTE_MS
from playlog.operators.repeats import PLAY_KEY
from playlog.operators.sequences import with_session
from playlog.schemas import POLL_COLUMNS
from playlog.settings import LATENESS_MS
from playlog.sources.replay import by_poll_time, replay
from playlog.sources.tables import read_events
from playlog.sources.versioned import VersionedTable
from playlog.streaming.lateness import LatePollTable
from playlog.streaming.runner import start_foreach_batch
from playlog.workspace import cached, new_staging_path

SESSION_GAP_MS = 10 * MINUTE_MS

_PLAYER_FIELD = "player struct<listener_id: bigint, device_name: string>"
_SPAN_SCHEMA = f"""{_PLAYER_FIELD}, song_id string, timestamp bigint, poll_id bigint, start_ms bigint,
    end_ms bigint, polls bigint, session_start bigint"""
_SESSION_SCHEMA = """listener_id bigint, device_name string, start_ms bigint, end_ms bigint, polls bigint,
    plays bigint"""


def _events_to_spans(events: DataFrame) -> DataFrame:
    """Convert each poll to a zero-length time span with a poll count of one."""
    return events.selectExpr(
        "struct(listener_id, device_name) AS player",
        "song_id",
        "timestamp",
        "poll_id",
        "polled_at_ms AS start_ms",
        "polled_at_ms AS end_ms",
        "1L AS polls",
    )


def _merge_spans(spans: DataFrame, watermark_ms: int) -> DataFrame:
    """Merge spans per session and play. Polls at or after the watermark stay separate for dedup."""
    recent_poll_id = when(col("end_ms") >= watermark_ms, col("poll_id")).alias(
        "poll_id"
    )
    return spans.groupBy(
        "player", "session_start", "song_id", "timestamp", recent_poll_id
    ).agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("polls").alias("polls"),
    )


def _aggregate_sessions(spans: DataFrame) -> DataFrame:
    return (
        spans.groupBy("player", "session_start")
        .agg(
            F.max("end_ms").alias("end_ms"),
            F.sum("polls").alias("polls"),
            count_distinct("song_id", "timestamp").alias("plays"),
        )
        .selectExpr("player.*", "session_start AS start_ms", "end_ms", "polls", "plays")
    )


class DeviceSessions:
    """Track sessions that close after ``gap_ms`` of inactivity plus the allowed lateness.

    A poll that exceeds the allowed lateness is not dropped, but cannot be merged into a closed
    session. It is reported by :meth:`late_polls`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_ms: int = SESSION_GAP_MS,
        lateness_ms: int = LATENESS_MS,
    ) -> None:
        self._checkpoint = f"{path}/checkpoint"
        self._closed = VersionedTable(spark, f"{path}/closed", _SESSION_SCHEMA)
        self._open = VersionedTable(spark, f"{path}/open", _SPAN_SCHEMA)
        self._late = LatePollTable(spark, f"{path}/late", lateness_ms)
        self._gap_ms = gap_ms
        self._lateness_ms = lateness_ms

    def start(self, events: DataFrame, *, drain: bool) -> StreamingQuery:
        """Start the sessionization query on a stream of flattened events."""
        spans = _events_to_spans(events)
        return start_foreach_batch(
            spans,
            self._advance,
            self._checkpoint,
            drain=drain,
            is_written=self._open.has,
        )

    def closed_sessions(self) -> DataFrame:
        """Return the closed sessions, which are written once and never updated."""
        return self._closed.read()

    def open_sessions(self) -> DataFrame:
        """Return the current aggregates of the sessions that are still open."""
        return _aggregate_sessions(self._open.read())

    def late_polls(self) -> DataFrame:
        """Return the late-arriving polls, which may have started separate sessions."""
        return self._late.read()

    def _advance(self, batch_df: DataFrame, load_id: str) -> None:
        max_poll_ms = batch_df.agg(F.max("end_ms")).first()[0] or 0
        watermark_ms = max_poll_ms - self._lateness_ms
        polls = batch_df.selectExpr(
            "poll_id", "player.listener_id", "end_ms AS polled_at_ms"
        )
        self._late.record(polls, max_poll_ms, load_id)
        spans = batch_df.unionByName(self._open.read().drop("session_start")).distinct()
        is_closed = col("session_end") + self._gap_ms < watermark_ms
        sessionized_df = with_session(
            spans, "player", "start_ms", "end_ms", self._gap_ms
        )
        # AQE does not split skewed partitions in a cached plan's final join, so add a shuffle after it.
        with cached(sessionized_df.hint("rebalance")) as sessionized_df:
            self._closed.add(
                _aggregate_sessions(sessionized_df.filter(is_closed)), load_id
            )
            # Commit the open sessions last so that a retried batch starts from the same state.
            self._open.replace(
                _merge_spans(sessionized_df.filter(~is_closed), watermark_ms), load_id
            )


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events in poll order and return all sessions, closed or still open."""
    sessions = DeviceSessions(spark, new_staging_path(spark, "device-sessions"))
    events = read_events(spark, data_dir).select(
        *POLL_COLUMNS, "device_name", *PLAY_KEY
    )
    replay(
        events, by_poll_time(), lambda stream_df: sessions.start(stream_df, drain=True)
    )
    return sessions.closed_sessions().unionByName(sessions.open_sessions())
