"""Usage reports by time, device and playback context. Each stored row counts as one play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    grouping,
    lit,
    nullif,
    regexp_extract,
    when,
)

from playlog.sources.tables import read_plays

_CONTEXT_URL_PATTERN = (
    r"\Ahttps://[^/?#]+/(playlist|album|artist)/([A-Za-z0-9]+)(?:[?#]|\z)"
)
_ROLLUP_LEVELS = (("year", "month", "day"), ("year", "month"), ("year",), ())


def _play_and_song_counts() -> tuple[Column, Column]:
    return count("*").alias("plays"), count_distinct("song_id").alias("songs")


def _play_share(plays: DataFrame) -> Column:
    total = plays.agg(count("*")).scalar()
    return (col("plays") / greatest(total, lit(1))).alias("share")


def count_by_weekday_and_hour(plays: DataFrame) -> DataFrame:
    """Return play count, distinct songs and play share for all 168 hours of the week.

    Plays are grouped by the stored ``weekday`` and ``hour`` columns.
    """
    valid_plays = plays.filter("weekday BETWEEN 1 AND 7 AND hour BETWEEN 0 AND 23")
    week_grid = plays.sparkSession.range(7 * 24).selectExpr(
        "CAST(id div 24 + 1 AS INT) AS weekday", "CAST(id % 24 AS INT) AS hour"
    )
    counts = valid_plays.groupBy("weekday", "hour").agg(*_play_and_song_counts())
    return (
        week_grid.join(counts, ["weekday", "hour"], "left")
        .fillna(0)
        .select("*", _play_share(valid_plays))
    )


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the heatmap of plays by weekday and hour."""
    return count_by_weekday_and_hour(read_plays(spark, data_dir))


def roll_up_devices(plays: DataFrame) -> DataFrame:
    """Roll up plays and distinct songs by day, month, year and overall, per device type and in total.

    Plays are pre-aggregated by day, device type and song before being expanded into the eight
    grouping sets.
    """
    group_cols = ("year", "month", "day", "device_type")
    grouping_sets = [
        [*period, *device]
        for period in _ROLLUP_LEVELS
        for device in (["device_type"], [])
    ]
    level_expr = """CASE WHEN grouping(day) = 0 THEN 'day' WHEN grouping(month) = 0 THEN 'month'
        WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END"""
    return (
        plays.dropna(subset=["year", "month", "day"])
        .groupBy(*group_cols, "song_id")
        .count()
        .groupingSets(grouping_sets, *group_cols)
        .agg(
            expr(level_expr).alias("level"),
            (grouping("device_type") == 1).alias("all_devices"),
            F.sum("count").alias("plays"),
            count_distinct("song_id").alias("songs"),
        )
        .select(
            "level",
            "year",
            "month",
            "day",
            "all_devices",
            "device_type",
            "plays",
            "songs",
        )
    )


def device_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals at each calendar level, per device type and across all devices."""
    return roll_up_devices(read_plays(spark, data_dir))


def count_by_context(plays: DataFrame) -> DataFrame:
    """Count plays per playlist, album or artist page.

    Unrecognized URLs are grouped as ``other`` and null URLs as ``none``.
    """
    url_parts = (regexp_extract("url", _CONTEXT_URL_PATTERN, group) for group in (1, 2))
    kind, context_id = (nullif(part, lit("")) for part in url_parts)
    kind = coalesce(kind, when(col("url").isNull(), "none").otherwise("other"))
    return (
        plays.select(kind.alias("kind"), context_id.alias("context_id"), "song_id")
        .groupBy("kind", "context_id")
        .agg(*_play_and_song_counts())
        .select("*", _play_share(plays))
    )


def context_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of plays from each playlist, album and artist page."""
    return count_by_context(read_plays(spark, data_dir))
