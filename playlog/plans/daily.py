"""Daily aggregates of the play table. Calendar columns are used as stored, not recomputed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.operators.daily import count_daily_plays, first_daily_plays, summarise_days
from playlog.sources.tables import read_plays
from playlog.sources.versioned import VersionedTable
from playlog.workspace import new_staging_path


def write_daily_summary(plays: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the summary table at ``path`` and return its contents."""
    summary = summarise_days(plays)
    table = VersionedTable(plays.sparkSession, path, summary.schema)
    table.replace(summary)
    return table.read()


def daily_play_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first play per song and day, with the song's play count for that day."""
    return write_daily_summary(
        read_plays(spark, data_dir), new_staging_path(spark, "daily-summary")
    )


def daily_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per song and day, including groups with a null song or date."""
    return count_daily_plays(read_plays(spark, data_dir))


def daily_first_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the play table to the first row per song and day."""
    return first_daily_plays(read_plays(spark, data_dir))
