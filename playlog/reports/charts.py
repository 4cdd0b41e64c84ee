"""Chart reports on the play table. Each row counts as a play; ties are broken by the lowest id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    lag,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from playlog.functions.artists import distinct_artist_ids, primary_artist_id
from playlog.functions.clock import date_from_parts, week_start
from playlog.operators.ranking import top_n_per_group
from playlog.sources.tables import read_plays

TREND_WINDOW_DAYS = 7


def _with_play_date(plays: DataFrame) -> DataFrame:
    """Add ``play_date`` and drop rows with a null ``song_id`` or an invalid date."""
    return plays.withColumn("play_date", date_from_parts()).dropna(
        subset=["song_id", "play_date"]
    )


def rank_daily_songs(plays: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` most played songs, with their share of that day's plays."""
    dated_plays = _with_play_date(plays)
    song_counts = dated_plays.groupBy("play_date", "song_id").agg(
        F.min("song_name").alias("song_name"), count("*").alias("plays")
    )
    return (
        top_n_per_group(song_counts, ["play_date"], [desc("plays"), "song_id"], top_n)
        .join(dated_plays.groupBy("play_date").count(), "play_date")
        .selectExpr(
            "play_date",
            "rank",
            "song_id",
            "song_name",
            "plays",
            "plays / count AS share",
        )
    )


def daily_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played songs of each day."""
    return rank_daily_songs(read_plays(spark, data_dir))


def rank_weekly_songs(plays: DataFrame, top_n: int = 40) -> DataFrame:
    """Return the ``top_n`` songs per week (Monday to Sunday), with their chart history to date."""
    song_counts = (
        _with_play_date(plays)
        .groupBy(week_start("play_date").alias("week_start"), "song_id")
        .agg(count("*").alias("plays"))
    )
    song_window = Window.partitionBy("song_id").orderBy("week_start")
    charted_last_week = datediff("week_start", lag("week_start").over(song_window)) == 7
    return top_n_per_group(
        song_counts, ["week_start"], [desc("plays"), "song_id"], top_n
    ).select(
        "week_start",
        "rank",
        "song_id",
        "plays",
        when(charted_last_week, lag("rank").over(song_window)).alias("previous_rank"),
        F.min("rank").over(song_window).alias("best_rank"),
        row_number().over(song_window).alias("weeks_on_chart"),
    )


def weekly_chart_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly top 40 with last week's rank, best rank and weeks on the chart."""
    return rank_weekly_songs(read_plays(spark, data_dir))


def rank_monthly_artists(plays: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's ``top_n`` most played artists.

    ``shared_plays`` splits each play evenly among the song's credited artists.
    """
    artist_counts = (
        plays.dropna(subset=["year", "month"])
        .withColumn("artists", distinct_artist_ids())
        .selectExpr("*", "size(artists) AS credits", "explode(artists) AS artist_id")
        .groupBy("year", "month", "artist_id")
        .agg(
            count("*").alias("plays"),
            F.sum(1 / col("credits")).alias("shared_plays"),
            count_distinct("song_id").alias("songs"),
        )
    )
    return top_n_per_group(
        artist_counts, ["year", "month"], [desc("plays"), "artist_id"], top_n
    ).select("year", "month", "rank", "artist_id", "plays", "shared_plays", "songs")


def monthly_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the twenty most played artists of each month."""
    return rank_monthly_artists(read_plays(spark, data_dir))


def aggregate_albums(plays: DataFrame) -> DataFrame:
    """Return the play count, top song and latest cover for each album.

    Plays have no album id, so albums are keyed by name and primary artist.
    """
    cover = when(col("album_picture").isNotNull(), struct("id", "album_picture"))
    return (
        plays.dropna(subset=["album_name", "song_id"])
        .groupBy("album_name", primary_artist_id().alias("lead_artist_id"), "song_id")
        .agg(count("*").alias("song_plays"), F.max(cover).alias("cover"))
        .groupBy("album_name", "lead_artist_id")
        .agg(
            F.sum("song_plays").alias("plays"),
            count("*").alias("songs"),
            min_by("song_id", struct(-col("song_plays"), "song_id")).alias(
                "top_song_id"
            ),
            F.max("song_plays").alias("top_song_plays"),
            F.max("cover")["album_picture"].alias("album_picture"),
        )
    )


def album_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each album's play count, most played song and current cover."""
    return aggregate_albums(read_plays(spark, data_dir))


def find_trending_songs(
    plays: DataFrame, min_plays: int = 5, min_growth: float = 2.0
) -> DataFrame:
    """Return the songs and dates that meet the ``min_plays`` and ``min_growth`` thresholds.

    Growth is the trailing 7-day play count divided by (the previous 7 days' count + 1).
    """
    song_window = Window.partitionBy("song_id").orderBy(unix_date("play_date"))
    recent_plays = F.sum("count").over(
        song_window.rangeBetween(1 - TREND_WINDOW_DAYS, 0)
    )
    earlier_plays = F.sum("count").over(
        song_window.rangeBetween(1 - 2 * TREND_WINDOW_DAYS, -TREND_WINDOW_DAYS)
    )
    return (
        _with_play_date(plays)
        .groupBy("song_id", "play_date")
        .count()
        .withColumns(
            {"recent_plays": recent_plays, "earlier_plays": zeroifnull(earlier_plays)}
        )
        .drop("count")
        .withColumn("growth", expr("recent_plays / (earlier_plays + 1)"))
        .filter((col("recent_plays") >= min_plays) & (col("growth") >= min_growth))
    )


def trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report songs whose plays have at least doubled week over week."""
    return find_trending_songs(read_plays(spark, data_dir))
