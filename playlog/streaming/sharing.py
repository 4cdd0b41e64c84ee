"""Alerts for accounts that play different songs on several devices within one minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from playlog.functions.clock import DAY_MS, MINUTE_MS, floor_to_multiple
from playlog.schemas import POLL_COLUMNS
from playlog.sources.replay import by_poll_time, replay
from playlog.sources.tables import read_events
from playlog.sources.versioned import VersionedTable
from playlog.streaming.runner import start_foreach_batch
from playlog.workspace import new_staging_path

_LISTENER_MINUTE_KEY = ["listener_id", "minute_ms"]
_METRIC_COLUMNS = ("devices", "songs", "polls")
_POLL_SCHEMA = "listener_id bigint, minute_ms bigint, poll_id bigint, device_name string, song_id string"
_ALERT_SCHEMA = (
    "listener_id bigint, minute_ms bigint, devices bigint, songs bigint, polls bigint"
)


def _alerts(polls: DataFrame) -> DataFrame:
    """Return the listener-minutes with multiple devices and songs. Expects deduplicated polls."""
    return (
        polls.groupBy(*_LISTENER_MINUTE_KEY)
        .agg(
            count_distinct("device_name").alias("devices"),
            count_distinct("song_id").alias("songs"),
            count("*").alias("polls"),
        )
        .filter("devices >= 2 AND songs >= 2")
    )


def _get_latest_alerts(alerts: DataFrame) -> DataFrame:
    """Return the latest metrics per listener-minute. Counts only increase, so the max is the latest."""
    return alerts.groupBy(*_LISTENER_MINUTE_KEY).agg(
        *(F.max(name).alias(name) for name in _METRIC_COLUMNS)
    )


class SharingAlerts:
    """Maintain one alert row per suspicious listener-minute, however late its polls arrive.

    Deduplicated polls are stored in time order. Each batch reads the polls around its own minutes,
    recomputes those minutes and upserts their alerts, so no watermark delays or drops any data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._checkpoint = f"{path}/checkpoint"
        daily_partitioning = {"part": "minute_ms", "part_size": DAY_MS}
        self._polls = VersionedTable(
            spark,
            f"{path}/polls",
            _POLL_SCHEMA,
            lambda df: df.distinct(),
            **daily_partitioning,
        )
        self._alerts = VersionedTable(spark, path, _ALERT_SCHEMA, _get_latest_alerts)

    def start(self, events: DataFrame, *, drain: bool) -> StreamingQuery:
        """Start the alert query on a stream of flattened events."""
        polls = (
            events.dropna(subset=["device_name", "song_id"])
            .withColumn("minute_ms", floor_to_multiple("polled_at_ms", MINUTE_MS))
            .select(*self._polls.schema.names)
        )
        return start_foreach_batch(
            polls,
            self._judge,
            self._checkpoint,
            drain=drain,
            is_written=self._alerts.has,
        )

    def read(self) -> DataFrame:
        """Return the alerts as of the last committed batch."""
        return self._alerts.read()

    def _judge(self, batch_df: DataFrame, load_id: str) -> None:
        self._polls.add(batch_df, load_id)
        affected_polls = self._polls.read_like(batch_df).join(
            batch_df.select(*_LISTENER_MINUTE_KEY), _LISTENER_MINUTE_KEY, "left_semi"
        )
        self._alerts.add(_alerts(affected_polls), load_id)


def stream_concurrent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events in poll order and return the alerts, up to the input's last minute."""
    alerts = SharingAlerts(spark, new_staging_path(spark, "sharing-alerts"))
    events = read_events(spark, data_dir).select(
        *POLL_COLUMNS, "device_name", "song_id"
    )
    replay(
        events, by_poll_time(), lambda stream_df: alerts.start(stream_df, drain=True)
    )
    return alerts.read()
