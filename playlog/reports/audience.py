"""Audience retention and concurrency reports, based on poll time regardless of what was played."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    lit,
    map_from_entries,
    min_by,
    sequence,
    struct,
)

from playlog.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    floor_to_multiple,
    utc_date,
    week_start,
)
from playlog.sources.tables import read_events


def _weeks_since_cohort(week_column: str) -> Column:
    return expr(f"CAST(datediff({week_column}, cohort_week) div 7 AS INT)")


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Count each weekly cohort's active listeners per week, through the last week in the data."""
    week = week_start(utc_date("polled_at_ms"))
    activity = (
        events.select("listener_id", week.alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("listener_id"))
        )
        .groupBy("cohort_week", _weeks_since_cohort("week").alias("weeks_later"))
        .count()
    )
    # The map stays small: one entry per calendar week, or about 5,000 for a century of polls.
    active_by_week = map_from_entries(collect_list(struct("weeks_later", "count")))
    return (
        activity.groupBy("cohort_week")
        .agg(active_by_week.alias("by_week"))
        .withColumn("last_week", events.agg(F.max(week)).scalar())
        .withColumn(
            "weeks_later", explode(sequence(lit(0), _weeks_since_cohort("last_week")))
        )
        .selectExpr(
            "cohort_week",
            "weeks_later",
            "by_week[0] AS cohort_size",
            "coalesce(by_week[weeks_later], 0) AS active",
        )
        .withColumn("retention", expr("active / cohort_size"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly listener retention, with cohorts defined by first active week."""
    return compute_cohort_retention(read_events(spark, data_dir))


def compute_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute the peak and mean number of distinct listeners per clock minute for each UTC day."""
    minute_counts = events.groupBy(
        floor_to_multiple("polled_at_ms", MINUTE_MS).alias("minute_ms")
    ).agg(count_distinct("listener_id").alias("present"))
    daily_peaks = minute_counts.groupBy(utc_date("minute_ms").alias("poll_date")).agg(
        F.max("present").alias("peak_listeners"),
        min_by("minute_ms", struct(-col("present"), "minute_ms")).alias(
            "peak_minute_ms"
        ),
        (F.sum("present") / (DAY_MS // MINUTE_MS)).alias("mean_listeners"),
    )
    daily_listeners = events.groupBy(utc_date("polled_at_ms").alias("poll_date")).agg(
        count_distinct("listener_id").alias("listeners")
    )
    return daily_peaks.join(daily_listeners, "poll_date").select(
        "poll_date", "peak_listeners", "peak_minute_ms", "listeners", "mean_listeners"
    )


def peak_concurrent_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily peak concurrent listeners, for sizing the poller and the topic."""
    return compute_peak_concurrency(read_events(spark, data_dir))
