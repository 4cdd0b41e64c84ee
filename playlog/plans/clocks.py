"""Correct start times that are missing or were reported in the wrong unit.

A play's calendar columns are derived from the device timestamp. A value in seconds dates the play
to 1970, and a value in microseconds results in a null date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, try_multiply, when

from playlog.functions.clock import DAY_MS, HOUR_MS, truncating_div
from playlog.schemas import POLL_COLUMNS
from playlog.sources.tables import read_events

# A play can stay paused for weeks, whereas a fast device clock is only minutes ahead.
MAX_START_AGE_MS = 60 * DAY_MS
MAX_CLOCK_SKEW_MS = HOUR_MS


def with_corrected_start_time(events: DataFrame) -> DataFrame:
    """Add a corrected ``start_ms`` and its ``basis`` to a batch or streaming DataFrame of events.

    The basis is the first unit that puts the timestamp close to the poll time: ``milliseconds``,
    ``seconds`` or ``microseconds``. If none does, it falls back to ``poll_time``.
    """
    polled_at = col("polled_at_ms")
    reported_ts = col("timestamp")
    candidates = {
        "milliseconds": reported_ts,
        "seconds": try_multiply(reported_ts, lit(1000)),
        "microseconds": truncating_div(reported_ts, 1000),
        "poll_time": polled_at,
    }
    in_range = [
        when(
            start_ms.between(
                polled_at - MAX_START_AGE_MS, polled_at + MAX_CLOCK_SKEW_MS
            ),
            struct(start_ms.alias("start_ms"), lit(basis).alias("basis")),
        )
        for basis, start_ms in candidates.items()
    ]
    return events.withColumn("best", coalesce(*in_range)).select(
        *events.columns, "best.*"
    )


def repair_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's start time, corrected where the device timestamp is implausible."""
    polls = read_events(spark, data_dir).select(*POLL_COLUMNS, "timestamp").distinct()
    return with_corrected_start_time(polls)
