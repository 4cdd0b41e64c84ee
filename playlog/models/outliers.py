"""Outlier detection for accounts with bot-like listening that would distort the charts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from playlog.functions.clock import HOUR_MS, floor_to_multiple, utc_date
from playlog.operators.listening import consecutive_plays, distinct_plays
from playlog.sources.tables import read_events
from playlog.workspace import stage

# Accounts scoring at or above this threshold are flagged.
OUTLIER_THRESHOLD = 7.0

# Smoothing term added to each share's denominator, so a few plays are not mistaken for looping.
_PRIOR_PLAYS = 20

# Minimum scale for each signal, which applies when there is little variation between listeners.
_SIGNAL_FLOORS = {
    "repeat_share": 0.1,
    "top_song_share": 0.1,
    "clock_hours": 2.0,
    "longest_day_hours": 2.0,
    "peak_devices": 0.5,
}

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def _activity_signals(events: DataFrame) -> DataFrame:
    """Compute active-hour and device-count signals for each listener.

    ``clock_hours`` is the effective number of hours of the day in which a listener is active: 24
    for uniform activity around the clock. It is independent of the listener's time zone.
    """
    hourly = events.groupBy(
        "listener_id", floor_to_multiple("polled_at_ms", HOUR_MS).alias("hour_ms")
    ).agg(count_distinct("device_name").alias("devices"))
    hourly = stage(hourly, "listener-hours")
    daily_peaks = (
        hourly.groupBy("listener_id", utc_date("hour_ms"))
        .agg(count("*").alias("hours"), F.max("devices").alias("devices"))
        .groupBy("listener_id")
        .agg(
            F.max("hours").alias("longest_day_hours"),
            F.max("devices").alias("peak_devices"),
        )
    )
    effective_hours = (
        hourly.groupBy("listener_id", expr(f"hour_ms div {HOUR_MS} % 24"))
        .count()
        .groupBy("listener_id")
        .agg(expr("pow(sum(count), 2) / sum(pow(count, 2)) AS clock_hours"))
    )
    return daily_peaks.join(effective_hours, "listener_id")


def _repetition_signals(events: DataFrame) -> DataFrame:
    """Compute each listener's share of consecutive repeats and share of plays of their top song."""
    plays = stage(distinct_plays(events), "plays")
    repeats = consecutive_plays(plays).filter("song_id = previous.song_id")
    return (
        plays.groupBy("listener_id", "song_id")
        .count()
        .groupBy("listener_id")
        .agg(F.sum("count").alias("plays"), F.max("count").alias("top_song_plays"))
        .join(repeats.groupBy("listener_id").count(), "listener_id", "left")
        .selectExpr(
            "listener_id",
            "plays",
            f"count / (plays + {_PRIOR_PLAYS}) AS repeat_share",
            f"top_song_plays / (plays + {_PRIOR_PLAYS}) AS top_song_share",
        )
    )


def _compute_medians(df: DataFrame, expressions: Iterable[str]) -> list[float]:
    medians = df.selectExpr(
        *(f"percentile_approx({sql}, 0.5)" for sql in expressions)
    ).first()
    return [float(median or 0) for median in medians]


def score_outliers(events: DataFrame) -> DataFrame:
    """Score each listener by how far their signals exceed the median across listeners.

    Each signal becomes a z-score based on the median absolute deviation (MAD), which is robust to
    outliers, and is clipped below at zero. ``score`` is the L2 norm of these z-scores. For accounts
    flagged as ``unusual``, ``reason`` names the signal with the highest z-score.
    """
    signals = _activity_signals(events).join(
        _repetition_signals(events), "listener_id", "left"
    )
    signals = stage(signals.fillna(0), "listener-signals")
    medians = dict(
        zip(_SIGNAL_FLOORS, _compute_medians(signals, _SIGNAL_FLOORS), strict=True)
    )
    mads = _compute_medians(
        signals, (f"abs({name} - {median}D)" for name, median in medians.items())
    )

    z_scores = {}
    for (name, min_scale), mad in zip(_SIGNAL_FLOORS.items(), mads, strict=True):
        scale = max(min_scale, _MAD_TO_SIGMA * mad)
        z_scores[name] = greatest((col(name) - medians[name]) / scale, lit(0.0))
    score = sqrt(sum(z * z for z in z_scores.values()))
    top_signal = greatest(
        *(
            struct(z.alias("by"), lit(name).alias("name"))
            for name, z in z_scores.items()
        )
    )
    return signals.select(
        "listener_id",
        score.alias("score"),
        (score >= OUTLIER_THRESHOLD).alias("unusual"),
        when(score >= OUTLIER_THRESHOLD, top_signal["name"]).alias("reason"),
        "plays",
        *_SIGNAL_FLOORS,
    )


def unusual_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for bot-like listening, such as looping songs around the clock."""
    return score_outliers(read_events(spark, data_dir))
