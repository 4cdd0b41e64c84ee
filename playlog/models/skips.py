"""Skip model: predict at the start of a play whether it will be skipped before halfway."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, log, struct, when

from playlog.functions.clock import midnight_ms
from playlog.models.classifier import with_probability
from playlog.operators.joins import join_lookup
from playlog.operators.listening import (
    PLAY_KEY_COLUMNS,
    is_skipped,
    extract_track_progress,
)
from playlog.sources.tables import read_polls, spread
from playlog.workspace import stage

CUTOFF = date(2024, 4, 18)
REG_PARAM = 0.001

# Prior strength: a group with this many plays is weighted equally with the global skip rate.
PRIOR_PLAYS = 8

# Grouping keys for the historical skip-rate features: listener, song, and playback settings at
# the start of the play.
_HISTORY_KEYS = {
    "listener": "struct(listener_id)",
    "song": "struct(song_id)",
    "setting": "struct(first.shuffled, first.device_type, first.context_type)",
}


def _label_plays(polls: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return one labelled row per play. Plays begun before the cutoff use only pre-cutoff polls."""
    before_cutoff = col("polled_at_ms") < cutoff_ms

    def skip_label(include: Column) -> Column:
        progress = when(include, col("progress_ms"))
        duration = when(include, col("duration_ms"))
        return is_skipped(F.max(progress), F.max(duration))

    poll_struct = struct(
        "polled_at_ms", "poll_id", "shuffled", "device_type", "context_type"
    )
    return (
        extract_track_progress(polls)
        .groupBy(*PLAY_KEY_COLUMNS)
        .agg(
            bool_or(before_cutoff).alias("is_history"),
            coalesce(skip_label(before_cutoff), skip_label(lit(True))).alias("skipped"),
            F.min(poll_struct).alias("first"),
        )
        .withColumns({name: expr(key) for name, key in _HISTORY_KEYS.items()})
        .drop("first")
    )


def _log_odds(base_rate: float) -> Column:
    """Return the smoothed, leave-one-out log odds of a skip within the play's group."""
    skips = expr("coalesce(skips, 0) - int(is_history AND skipped)")
    finishes = expr("coalesce(finishes, 0) - int(is_history AND NOT skipped)")
    return log(
        (skips + PRIOR_PLAYS * base_rate) / (finishes + PRIOR_PLAYS * (1 - base_rate))
    )


def score_skips(polls: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Return the skip ``probability`` and label of each play first seen on or after ``cutoff``.

    Features use leave-one-out target encoding to prevent label leakage during training. Unseen
    listeners and songs fall back to the global skip rate.
    """
    plays = stage(_label_plays(polls, midnight_ms(cutoff)), "judged-plays")
    history = plays.filter("is_history")
    base_rate = history.selectExpr("(count_if(skipped) + 1) / (count(*) + 2)").first()[
        0
    ]
    features = [f"{name}_odds" for name in _HISTORY_KEYS]
    for key, feature in zip(_HISTORY_KEYS, features, strict=True):
        counts = history.groupBy(key).agg(
            expr("count_if(skipped) AS skips"),
            expr("count_if(NOT skipped) AS finishes"),
        )
        plays = (
            join_lookup(plays, counts, key, spread_by="timestamp")
            .withColumn(feature, _log_odds(base_rate))
            .drop(key, "skips", "finishes")
        )
    plays = stage(plays, "skip-features")
    holdout_df = plays.filter("NOT is_history")
    train_df = plays.filter("is_history")
    scored = with_probability(holdout_df, train_df, features, "skipped", REG_PARAM)
    return scored.select(*PLAY_KEY_COLUMNS, "skipped", "probability")


def predict_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on plays before the default cutoff and predict skips for the remaining plays."""
    return score_skips(spread(read_polls(spark, data_dir)))
