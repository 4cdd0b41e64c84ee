"""Tables maintained incrementally by upserting each micro-batch.

The merge functions are order-independent, so rows can arrive arbitrarily late and no watermark is
needed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    octet_length,
    struct,
    timestamp_millis,
    unix_millis,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from playlog.functions.artists import distinct_artist_ids, primary_artist_id
from playlog.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_to_multiple,
    to_local_timestamp,
)
from playlog.functions.documents import as_string, is_empty_document
from playlog.operators.listening import is_valid_play
from playlog.operators.messages import decode_messages, is_corrupt, has_valid_play_key
from playlog.operators.parsing import with_parsed_json
from playlog.operators.polls import IDLE, TRACK
from playlog.operators.ranking import first_row_per_group, top_n_per_group
from playlog.schemas import POLL_COLUMNS
from playlog.sources.replay import by_poll_time, by_send_time, replay
from playlog.sources.tables import read_events, read_messages, read_polls
from playlog.sources.versioned import VersionedTable
from playlog.streaming.runner import start_foreach_batch
from playlog.workspace import cached, new_staging_path

CHART_WINDOW = "1 hour"
CHART_SLIDE = "15 minutes"
CHART_SIZE = 3
LATE_THRESHOLD_MS = 10 * MINUTE_MS

_WINDOW_SONG_KEY = ["window_start_ms", "song_id"]


@dataclass(frozen=True)
class LiveTable:
    """Definition of a table maintained by streaming upserts.

    ``changes`` transforms the input stream into table rows, and ``merge`` combines rows with the
    same key. ``tie_breakers`` are columns needed only for merging and are dropped on read.
    """

    schema: str
    changes: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    tie_breakers: tuple[str, ...] = ()

    def start(self, stream: DataFrame, path: str, *, drain: bool) -> StreamingQuery:
        """Start upserting ``stream`` into the table at ``path``, which also holds the checkpoint."""
        table = self._open(stream.sparkSession, path)
        return start_foreach_batch(
            self.changes(stream),
            self._writer(table),
            f"{table.path}/checkpoint",
            drain=drain,
            is_written=table.has,
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table as of its last committed batch."""
        table = self._open(spark, path)
        return table.read().select(
            *(name for name in table.schema.names if name not in self.tie_breakers)
        )

    def backfill(self, rows: DataFrame, order_by: Column) -> DataFrame:
        """Replay stored rows into a new table and return its contents."""
        path = new_staging_path(rows.sparkSession, "live-table")
        replay(rows, order_by, lambda stream: self.start(stream, path, drain=True))
        return self.read(rows.sparkSession, path)

    def _open(self, spark: SparkSession, path: str) -> VersionedTable:
        return VersionedTable(spark, path, self.schema, self.merge)

    def _writer(self, table: VersionedTable) -> Callable[[DataFrame, str], None]:
        return table.add


def _build_daily_summary_updates(messages: DataFrame) -> DataFrame:
    plays = decode_messages(messages).filter(has_valid_play_key())
    return plays.withColumn("time", to_local_timestamp("timestamp")).selectExpr(
        "song_id",
        "year(time) AS year",
        "month(time) AS month",
        "day(time) AS day",
        "1L AS times_played",
        "timestamp AS first_ms",
        "timestamp AS last_ms",
        "song_name",
        "msg_partition",
        "msg_offset",
    )


def _merge_daily_summaries(rows: DataFrame) -> DataFrame:
    key_cols = ("song_id", "year", "month", "day")
    first_play = F.min(struct("first_ms", "msg_partition", "msg_offset", "song_name"))
    return (
        rows.groupBy(*key_cols)
        .agg(
            first_play.alias("first"),
            F.sum("times_played").alias("times_played"),
            F.max("last_ms").alias("last_ms"),
        )
        .select(*key_cols, "first.*", "times_played", "last_ms")
    )


DAILY_SUMMARY = LiveTable(
    """song_id string, year int, month int, day int, times_played bigint, first_ms bigint,
    last_ms bigint, song_name string, msg_partition int, msg_offset bigint""",
    _build_daily_summary_updates,
    _merge_daily_summaries,
    tie_breakers=("msg_partition", "msg_offset"),
)


def stream_daily_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per song and UTC day, assigning late events to their event date."""
    return DAILY_SUMMARY.backfill(read_messages(spark, data_dir), by_send_time())


def _explode_play_windows(messages: DataFrame) -> DataFrame:
    """Return one row for each play and each sliding window that contains it."""
    window = F.window(timestamp_millis("timestamp"), CHART_WINDOW, CHART_SLIDE)
    return (
        decode_messages(messages)
        .filter(is_valid_play())
        .select(window, "song_id")
        .selectExpr(
            "unix_millis(window.start) AS window_start_ms", "song_id", "1L AS plays"
        )
    )


def _sum_window_plays(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_WINDOW_SONG_KEY).agg(F.sum("plays").alias("plays"))


def _merge_charts(rows: DataFrame) -> DataFrame:
    """Select the top songs per window from the previous chart and the updated counts.

    Counts only increase, so no other song can enter the chart.
    """
    counts = rows.groupBy(*_WINDOW_SONG_KEY).agg(F.max("plays").alias("plays"))
    return top_n_per_group(
        counts, ["window_start_ms"], [desc("plays"), "song_id"], CHART_SIZE
    )


class _SlidingChart(LiveTable):
    """A top-N chart backed by a separate table of play counts for all songs.

    Each micro-batch reads the counts for the windows it updates.
    """

    def _writer(self, table: VersionedTable) -> Callable[[DataFrame, str], None]:
        schema = "window_start_ms bigint, song_id string, plays bigint"
        partitioning = {"part": "window_start_ms", "part_size": DAY_MS}
        counts_table = VersionedTable(
            table.spark,
            f"{table.path}/counts",
            schema,
            _sum_window_plays,
            **partitioning,
        )

        def write_batch(batch: DataFrame, load: str) -> None:
            with cached(_sum_window_plays(batch)) as batch_counts:
                counts_table.add(batch_counts, load)
                table.add(
                    counts_table.read_like(batch_counts).join(
                        batch_counts, _WINDOW_SONG_KEY, "left_semi"
                    ),
                    load,
                )

        return write_batch


SLIDING_CHART = _SlidingChart(
    "window_start_ms bigint, rank int, song_id string, plays bigint",
    _explode_play_windows,
    _merge_charts,
)


def stream_sliding_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played songs per one-hour window, sliding every 15 minutes."""
    return SLIDING_CHART.backfill(read_messages(spark, data_dir), by_send_time())


_HEALTH_COUNTERS = ("messages", "value_bytes", "corrupt", "untimed", "late")


def _build_health_updates(messages: DataFrame) -> DataFrame:
    sent_ms = unix_millis("msg_timestamp")
    event_ms = col("timestamp")
    counters = {
        "messages": lit(1),
        "value_bytes": octet_length("msg_value"),
        "corrupt": is_corrupt(),
        "untimed": ~is_corrupt() & event_ms.isNull(),
        "late": event_ms < sent_ms - LATE_THRESHOLD_MS,
    }
    return decode_messages(messages).select(
        "msg_partition",
        floor_to_multiple(sent_ms, HOUR_MS).alias("hour_ms"),
        *(
            zeroifnull(value.cast("bigint")).alias(name)
            for name, value in counters.items()
        ),
        col("msg_offset").alias("min_offset"),
        col("msg_offset").alias("max_offset"),
    )


def _merge_health(rows: DataFrame) -> DataFrame:
    return rows.groupBy("msg_partition", "hour_ms").agg(
        *(F.sum(name).alias(name) for name in _HEALTH_COUNTERS),
        F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"),
    )


TOPIC_HEALTH = LiveTable(
    """msg_partition int, hour_ms bigint, messages bigint, value_bytes bigint, corrupt bigint,
    untimed bigint, late bigint, min_offset bigint, max_offset bigint""",
    _build_health_updates,
    _merge_health,
)


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message volume and corrupt, missing-timestamp and late counts per partition and hour."""
    return TOPIC_HEALTH.backfill(read_messages(spark, data_dir), by_send_time())


def _build_player_updates(polls: DataFrame) -> DataFrame:
    schema = "struct<currently_playing_type: string, item: struct<id: variant>>"
    is_track = f"document.currently_playing_type = '{TRACK}'"
    state_expr = f"""CASE WHEN {is_track} THEN '{TRACK}'
        WHEN {is_empty_document("payload")} THEN '{IDLE}'
        WHEN document IS NOT NULL THEN 'other' END"""
    song_id_expr = f"if({is_track}, {as_string('document.item.id')}, NULL)"
    return (
        with_parsed_json(polls, "payload", schema)
        .selectExpr(
            *POLL_COLUMNS, f"{state_expr} AS state", f"{song_id_expr} AS last_song_id"
        )
        .filter("state IS NOT NULL")
        .selectExpr(
            "*",
            "if(last_song_id IS NULL, NULL, polled_at_ms) AS last_song_polled_at_ms",
            "if(last_song_id IS NULL, NULL, poll_id) AS last_song_poll_id",
        )
    )


def _merge_player_states(rows: DataFrame) -> DataFrame:
    latest_poll = F.max(struct("polled_at_ms", "poll_id", "state"))
    latest_song = F.max(
        struct("last_song_polled_at_ms", "last_song_poll_id", "last_song_id")
    )
    return (
        rows.groupBy("listener_id")
        .agg(latest_poll.alias("poll"), latest_song.alias("song"))
        .select("listener_id", "poll.*", "song.*")
    )


NOW_PLAYING = LiveTable(
    """listener_id bigint, poll_id bigint, polled_at_ms bigint, state string, last_song_id string,
    last_song_polled_at_ms bigint, last_song_poll_id bigint""",
    _build_player_updates,
    _merge_player_states,
    tie_breakers=("last_song_poll_id",),
)


def stream_now_playing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's latest player state and last song, ignoring malformed polls."""
    return NOW_PLAYING.backfill(read_polls(spark, data_dir), by_poll_time())


def _build_first_listen_updates(events: DataFrame) -> DataFrame:
    return events.withColumn("artist_id", explode(distinct_artist_ids())).select(
        "listener_id",
        "artist_id",
        "poll_id",
        "polled_at_ms",
        "song_id",
        primary_artist_id().eqNullSafe(col("artist_id")).alias("as_lead"),
    )


def _merge_first_listens(rows: DataFrame) -> DataFrame:
    return first_row_per_group(
        rows, ["listener_id", "artist_id"], ["polled_at_ms", "poll_id"]
    )


FIRST_LISTENS = LiveTable(
    """listener_id bigint, artist_id string, poll_id bigint, polled_at_ms bigint, song_id string,
    as_lead boolean""",
    _build_first_listen_updates,
    _merge_first_listens,
)


def stream_first_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest poll for each listener and artist, regardless of arrival order."""
    events = read_events(spark, data_dir).select(
        "poll_id", "listener_id", "polled_at_ms", "song_id", "artists_id"
    )
    return FIRST_LISTENS.backfill(events, by_poll_time())
