"""Tracking for polls that exceed a stream's allowed lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playlog.sources import files
from playlog.sources.versioned import VersionedTable

_LATE_POLL_SCHEMA = (
    "poll_id bigint, listener_id bigint, polled_at_ms bigint, lag_ms bigint"
)


class LatePollTable:
    """A table of polls more than ``lateness_ms`` older than the latest poll in any earlier batch.

    The stream still processes these polls, but may have evicted the state needed to treat them as
    on time. ``lag_ms`` is the allowed lateness that each poll would have required.
    """

    def __init__(self, spark: SparkSession, path: str, lateness_ms: int) -> None:
        self._spark = spark
        self._table = VersionedTable(spark, path, _LATE_POLL_SCHEMA)
        self._progress = f"{path}/progress.json"
        self._lateness_ms = lateness_ms

    def record(self, batch: DataFrame, newest_ms: int, load: str) -> None:
        """Record the late polls in ``batch``, whose maximum poll time is ``newest_ms``."""
        progress = files.read_json_metadata(self._spark, self._progress)
        if progress and progress["load"] == load:
            return
        if progress:
            polls_with_lag = batch.withColumn(
                "lag_ms", progress["newest_ms"] - col("polled_at_ms")
            )
            late_polls = polls_with_lag.filter(col("lag_ms") > self._lateness_ms)
            self._table.add(
                late_polls.select(*self._table.schema.names).distinct(), load
            )
            newest_ms = max(newest_ms, progress["newest_ms"])
        files.write_json_metadata(
            self._spark, self._progress, {"load": load, "newest_ms": newest_ms}
        )

    def read(self) -> DataFrame:
        """Return all recorded late polls."""
        return self._table.read()
