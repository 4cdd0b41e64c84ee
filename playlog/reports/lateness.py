"""Late-data analysis for choosing the watermark delay of streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, inline, lit, zeroifnull

from playlog.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, floor_to_multiple
from playlog.operators.joins import prepare_for_skew_join
from playlog.operators.landings import with_landing_time
from playlog.operators.polls import with_play_identity
from playlog.schemas import POLL_COLUMNS
from playlog.sources.tables import read_landings, read_polls, spread
from playlog.workspace import stage

ALLOWED_LATENESS_MS = (MINUTE_MS, 10 * MINUTE_MS, HOUR_MS, DAY_MS, 7 * DAY_MS)


def with_lag(polls: DataFrame) -> DataFrame:
    """Add ``lag_ms``: how far a poll trails the max event time of polls that landed strictly earlier.

    The running maximum is computed in two levels to bound window size: within each landing hour
    (at most one row per millisecond), and across hours (one row per hour).
    """

    def preceding_max(window: WindowSpec) -> Column:
        return F.max("newest").over(window.rowsBetween(Window.unboundedPreceding, -1))

    arrivals = polls.groupBy("landed_at_ms").agg(F.max("polled_at_ms").alias("newest"))
    arrivals = arrivals.withColumn("hour", floor_to_multiple("landed_at_ms", HOUR_MS))
    hourly_max = arrivals.groupBy("hour").agg(F.max("newest").alias("newest"))
    hourly_max = hourly_max.select(
        "hour", preceding_max(Window.orderBy("hour")).alias("carried")
    )
    max_within_hour = preceding_max(Window.partitionBy("hour").orderBy("landed_at_ms"))
    watermarks = arrivals.join(hourly_max, "hour").select(
        "landed_at_ms", greatest("carried", max_within_hour).alias("mark")
    )
    lag = zeroifnull(col("mark") - col("polled_at_ms"))
    return (
        polls.join(prepare_for_skew_join(watermarks), "landed_at_ms")
        .withColumn("lag_ms", lag)
        .drop("mark")
    )


def count_late_data_losses(
    polls: DataFrame,
    landings: DataFrame,
    thresholds_ms: Sequence[int] = ALLOWED_LATENESS_MS,
) -> DataFrame:
    """Count late polls, affected listeners and lost plays for each lateness threshold.

    A poll is late if its lag exceeds the threshold. A play is lost if all of its polls are late.
    """
    distinct_polls = with_play_identity(polls).select(*POLL_COLUMNS, "play").distinct()
    poll_lags = stage(
        with_lag(stage(with_landing_time(distinct_polls, landings), "landed")), "lags"
    )
    listener_lags = poll_lags.groupBy("listener_id").agg(
        F.max("lag_ms").alias("lag_ms")
    )
    by_play = poll_lags.filter("play IS NOT NULL").groupBy("listener_id", "play")
    lags_by_kind = {
        "poll": poll_lags,
        "listener": listener_lags,
        "play": by_play.agg(F.min("lag_ms").alias("lag_ms")),
    }
    poll_df, listener_df, play_df = (
        df.select(lit(kind).alias("kind"), "lag_ms")
        for kind, df in lags_by_kind.items()
    )

    def build_metrics_sql(threshold_ms: int) -> str:
        late_filter = f"AND lag_ms > {threshold_ms}"
        return f"""struct({threshold_ms}L AS allowance_ms,
            count_if(kind = 'poll') AS polls,
            count_if(kind = 'poll' {late_filter}) AS late_polls,
            count_if(kind = 'listener' {late_filter}) AS late_listeners,
            count_if(kind = 'play') AS plays,
            count_if(kind = 'play' {late_filter}) AS lost_plays)"""

    metrics = expr(f"array({', '.join(map(build_metrics_sql, thresholds_ms))})").alias(
        "rows"
    )
    return poll_df.union(listener_df).union(play_df).agg(metrics).select(inline("rows"))


def lateness_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data lost with a watermark delay of a minute, ten minutes, an hour, a day or a week."""
    return count_late_data_losses(
        spread(read_polls(spark, data_dir)), read_landings(spark, data_dir)
    )
