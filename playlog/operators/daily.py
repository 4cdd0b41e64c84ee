"""Play aggregations by song and calendar day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, min_by, struct

from playlog.schemas import PLAY_COLUMNS

SONG_DAY_KEY = ("song_id", "day", "month", "year")


def _play_order() -> Column:
    """Return a sort key that orders by timestamp string, nulls last, breaking ties by id."""
    return struct(col("timestamp").isNull().alias("untimed"), "timestamp", "id")


def count_daily_plays(plays: DataFrame) -> DataFrame:
    """Count ``times_played`` per song and day. Null keys are kept; a null song has a count of 0."""
    return plays.groupBy(*SONG_DAY_KEY).agg(count("song_id").alias("times_played"))


def _first_play_with_count(plays: DataFrame) -> DataFrame:
    non_key_struct = struct(
        *(name for name in plays.columns if name not in SONG_DAY_KEY)
    )
    return (
        plays.groupBy(*SONG_DAY_KEY)
        .agg(
            min_by(non_key_struct, _play_order()).alias("first"),
            count("*").alias("times_played"),
        )
        .select(*SONG_DAY_KEY, "first.*", "times_played")
    )


def first_daily_plays(plays: DataFrame) -> DataFrame:
    """Deduplicate to the earliest row per song and day, including groups with null keys."""
    return _first_play_with_count(plays).select(*plays.columns)


def summarise_days(plays: DataFrame) -> DataFrame:
    """Return the first play and play count per song and day, dropping rows with null keys.

    Equivalent to joining :func:`first_daily_plays` to :func:`count_daily_plays`, in one shuffle.
    """
    non_key_columns = (name for name in PLAY_COLUMNS if name not in SONG_DAY_KEY)
    return _first_play_with_count(plays.dropna(subset=SONG_DAY_KEY)).select(
        *SONG_DAY_KEY, *non_key_columns, "times_played"
    )
