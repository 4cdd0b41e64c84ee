"""Churn model: predict which recently active listeners will be inactive for the next two weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit

from playlog.functions.clock import DAY_MS, midnight_ms, utc_date
from playlog.models.classifier import with_probability
from playlog.sources.tables import read_events
from playlog.workspace import stage

CUTOFF = date(2024, 3, 25)
RECENT_DAYS = 28
HORIZON_DAYS = 14
REG_PARAM = 0.02

# Training cutoffs are a week apart so they fall on the same weekday as the scoring cutoff.
TRAINING_STEP_DAYS = 7

# Aggregates over a listener's active days, where ``ago`` is 1 for the day before the cutoff.
_FEATURES = {
    "silence": "sqrt(min(ago) FILTER (WHERE ago > 0))",
    "days_last_week": "ln(1 + count_if(ago BETWEEN 1 AND 7))",
    "days_last_fortnight": "ln(1 + count_if(ago BETWEEN 1 AND 14))",
    "days_recently": "ln(1 + count_if(ago > 0))",
}


def score_churn(events: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Predict churn ``probability`` for listeners polled in the four weeks before ``cutoff``.

    ``lapsed`` is the observed outcome and does not affect the prediction. The model is trained on
    every earlier weekly cutoff whose label is known by ``cutoff``, back to the start of the event
    history.
    """
    days_before = datediff(lit(cutoff), utc_date("polled_at_ms"))
    features = (expr(sql).alias(name) for name, sql in _FEATURES.items())
    active_days = (
        events.filter(col("polled_at_ms") < midnight_ms(cutoff) + HORIZON_DAYS * DAY_MS)
        .select("listener_id", days_before.alias("days_before"))
        .distinct()
    )
    active_days = stage(active_days, "active-days")
    history_days = active_days.agg(F.max("days_before")).first()[0] or 0
    # Training cutoffs need four weeks of history, except the latest, which is always used.
    max_shift = max(HORIZON_DAYS, history_days - RECENT_DAYS)
    shifts_sql = (
        f"sequence(days_before - {RECENT_DAYS}, days_before + {HORIZON_DAYS - 1})"
    )
    is_cutoff = f"""shift = 0
        OR shift BETWEEN {HORIZON_DAYS} AND {max_shift} AND shift % {TRAINING_STEP_DAYS} = 0"""
    snapshots = (
        active_days.selectExpr(
            "*", f"explode(filter({shifts_sql}, shift -> {is_cutoff})) AS shift"
        )
        .withColumn("ago", expr("days_before - shift"))
        .groupBy("listener_id", "shift")
        .agg(expr("min(ago) > 0 AS lapsed"), *features)
        .filter("silence IS NOT NULL")
    )
    snapshots = stage(snapshots, "listener-snapshots")
    holdout_df = snapshots.filter("shift = 0")
    train_df = snapshots.filter("shift > 0")
    scored = with_probability(
        holdout_df, train_df, list(_FEATURES), "lapsed", REG_PARAM
    )
    return scored.select("listener_id", "lapsed", "probability")


def predict_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn predictions as of the default cutoff."""
    return score_churn(read_events(spark, data_dir))
