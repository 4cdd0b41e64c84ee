"""Volume model: forecast hourly play counts for the coming week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    expr,
    lit,
    map_from_entries,
    struct,
    transform,
    zeroifnull,
)

from playlog.functions.clock import date_from_parts
from playlog.sources.tables import read_plays
from playlog.workspace import stage

FORECAST_START_DATE = date(2024, 3, 11)
BACKTEST_WEEKS = 3

_HOURS_PER_WEEK = 7 * 24


def _trailing_median_sql(weeks_ago: int, lookback: int) -> str:
    """Build SQL for an hour's median count over up to ``lookback`` weeks before ``weeks_ago``."""
    sorted_counts = f"sort_array(slice(counts, {weeks_ago + 2}, {lookback}))"
    num_weeks = f"least({lookback}, size(counts) - {weeks_ago + 1})"
    return f"({sorted_counts}[({num_weeks} - 1) div 2] + {sorted_counts}[{num_weeks} div 2]) / 2"


def _hourly_counts(plays: DataFrame, start_date: date) -> DataFrame:
    """Count plays by hour of the week (``id``) and weeks ``ago``, through the forecast week."""
    hour_offset = datediff(date_from_parts(), lit(start_date)).cast(
        "bigint"
    ) * 24 + col("hour")
    end_date = start_date + timedelta(days=6)
    return (
        plays.filter(
            f"year < {end_date.year} OR year = {end_date.year} AND month <= {end_date.month}"
        )
        .filter("hour BETWEEN 0 AND 23")
        .select(hour_offset.alias("hours"))
        .filter(col("hours") < _HOURS_PER_WEEK)
        .selectExpr(
            f"pmod(hours, {_HOURS_PER_WEEK}) AS id",
            f"-floor(hours / {_HOURS_PER_WEEK}) AS ago",
        )
        .groupBy("id", "ago")
        .count()
    )


def _candidate_lookbacks(max_weeks: int) -> list[int]:
    """Return lookback lengths from one week to ``max_weeks``, growing by about 50% per step."""
    lookbacks = [1]
    while lookbacks[-1] < max_weeks:
        lookbacks.append(min(max_weeks, lookbacks[-1] + lookbacks[-1] // 2 + 1))
    return lookbacks


def forecast_week(
    plays: DataFrame, start_date: date = FORECAST_START_DATE
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` play counts for the 168 hours from ``start_date``.

    Each hour is forecast as the median of the same hour in earlier weeks that had plays. A long
    lookback smooths out noise while a short one tracks growth, so the length, up to the full
    history, is chosen by backtesting on the last weeks before ``start_date``.
    """
    hourly = stage(_hourly_counts(plays, start_date), "hourly-counts")
    past_weeks = sorted(
        row.ago for row in hourly.filter("ago > 0").select("ago").distinct().collect()
    )
    # Pad a short history with earlier weeks of zero plays.
    week_offsets = [0, *past_weeks, *[-1] * (BACKTEST_WEEKS + 1 - len(past_weeks))]
    counts_by_week = map_from_entries(collect_list(struct("ago", "count")))
    history = (
        plays.sparkSession.range(_HOURS_PER_WEEK)
        .join(hourly.groupBy("id").agg(counts_by_week.alias("by_week")), "id", "left")
        .select(
            "id",
            transform(
                lit(week_offsets), lambda offset: zeroifnull(col("by_week")[offset])
            ),
        )
        .toDF("id", "counts")
    )

    def backtest_error_sql(lookback: int) -> str:
        test_weeks = range(1, BACKTEST_WEEKS + 1)
        abs_errors = (
            f"abs(counts[{week}] - {_trailing_median_sql(week, lookback)})"
            for week in test_weeks
        )
        return f"sum({' + '.join(abs_errors)})"

    lookbacks = _candidate_lookbacks(len(past_weeks))
    errors = history.selectExpr(*map(backtest_error_sql, lookbacks)).first()
    _, best_lookback = min(zip(errors, lookbacks, strict=True))
    return history.select(
        date_add(lit(start_date), expr("CAST(id div 24 AS INT)")).alias("play_date"),
        expr("CAST(id % 24 AS INT) AS hour"),
        expr("counts[0] AS actual"),
        expr(_trailing_median_sql(0, best_lookback)).alias("forecast"),
    )


def forecast_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly play volume for the default week, for capacity planning."""
    return forecast_week(read_plays(spark, data_dir))
