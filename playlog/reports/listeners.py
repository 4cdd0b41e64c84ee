"""Daily, weekly and monthly reports on listener behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    min_by,
    row_number,
    struct,
    unix_date,
)

from playlog.functions.artists import distinct_artist_ids
from playlog.functions.clock import (
    MINUTE_MS,
    YEAR_9999_MS,
    floor_to_multiple,
    utc_date,
    to_local_timestamp,
    week_start,
)
from playlog.functions.documents import as_boolean
from playlog.operators.listening import (
    PLAY_KEY_COLUMNS,
    is_valid_play,
    is_skipped,
    extract_track_progress,
)
from playlog.operators.parsing import with_parsed_json
from playlog.operators.ranking import first_row_per_group, top_n_per_group
from playlog.operators.zones import with_zone
from playlog.sources.tables import read_events, read_listeners, read_polls, spread

_PLAYING_TYPES = ("track", "episode", "ad")
_LISTENER_MONTH_KEY = ["listener_id", "year", "month"]


def count_listening_minutes(polls: DataFrame) -> DataFrame:
    """Count the clock minutes containing a poll per listener and UTC day, by player activity."""
    schema = "struct<currently_playing_type: string, is_playing: variant>"
    is_playing = col("playing")
    playing_type = col("document.currently_playing_type")
    activities = {
        f"{name}_minutes": is_playing & (playing_type == name)
        for name in _PLAYING_TYPES
    }
    activities["paused_minutes"] = ~is_playing
    return (
        with_parsed_json(polls, "payload", schema)
        .withColumn("playing", expr(as_boolean("document.is_playing")))
        .groupBy(
            "listener_id",
            floor_to_multiple("polled_at_ms", MINUTE_MS).alias("minute_ms"),
        )
        .agg(
            *(bool_or(condition).alias(name) for name, condition in activities.items())
        )
        .groupBy("listener_id", utc_date("minute_ms").alias("poll_date"))
        .agg(
            count("*").cast("int").alias("polled_minutes"),
            *(count_if(name).cast("int").alias(name) for name in activities),
        )
    )


def listening_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listener's daily minutes of tracks, episodes, ads and paused playback."""
    return count_listening_minutes(spread(read_polls(spark, data_dir)))


def compute_skip_rates(polls: DataFrame) -> DataFrame:
    """Compute each song's share of plays whose polled progress never reached the halfway point."""
    return (
        extract_track_progress(polls)
        .groupBy(*PLAY_KEY_COLUMNS)
        .agg(is_skipped(F.max("progress_ms"), F.max("duration_ms")).alias("skipped"))
        .groupBy("song_id")
        .agg(
            count("*").alias("plays"),
            count_if("skipped").alias("skips"),
            count_distinct("listener_id").alias("listeners"),
        )
        .withColumn("skip_rate", expr("skips / plays"))
    )


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each song is skipped before its halfway point."""
    return compute_skip_rates(spread(read_polls(spark, data_dir)))


def find_streaks(events: DataFrame, listeners: DataFrame) -> DataFrame:
    """Count each listener's streaks of consecutive local listening days and find the longest.

    Ties for the longest streak are broken by earliest start date.
    """
    valid_events = events.filter(is_valid_play() & (col("timestamp") < YEAR_9999_MS))
    local_day = to_local_timestamp("timestamp", col("zone")).cast("date").alias("day")
    days = with_zone(
        valid_events.select("listener_id", "timestamp"),
        listeners,
        spread_by="timestamp",
    )
    days = days.select("listener_id", local_day).distinct()
    # Gaps and islands: date minus row number is constant within a streak.
    day_number = row_number().over(Window.partitionBy("listener_id").orderBy("day"))
    return (
        days.withColumn("streak", unix_date("day") - day_number)
        .groupBy("listener_id", "streak")
        .agg(count("*").cast("int").alias("days"), F.min("day").alias("start"))
        .groupBy("listener_id")
        .agg(
            F.sum("days").cast("int").alias("active_days"),
            count("*").cast("int").alias("streaks"),
            F.max("days").alias("longest_days"),
            min_by("start", struct(-col("days"), "start")).alias("longest_start"),
        )
        .withColumn("longest_end", expr("date_add(longest_start, longest_days - 1)"))
    )


def listener_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listener's longest streak of listening days in their local time zone."""
    return find_streaks(read_events(spark, data_dir), read_listeners(spark, data_dir))


def build_monthly_recaps(events: DataFrame, top_songs: int = 5) -> DataFrame:
    """Compute totals, top songs and the top artist per listener and UTC month.

    A play's artists come from its first poll. Songs, artists and days are counted in one pass.
    """
    polls = events.filter(is_valid_play()).select(
        *PLAY_KEY_COLUMNS, "polled_at_ms", "poll_id", "artists_id"
    )
    facets_sql = """concat(
        array(struct('song' AS facet, song_id AS value)),
        array(struct('day' AS facet, string(date) AS value)),
        transform(artists, artist -> struct('artist' AS facet, artist AS value)))"""
    facet_counts = (
        first_row_per_group(polls, PLAY_KEY_COLUMNS, ["polled_at_ms", "poll_id"])
        .withColumns({"date": utc_date("timestamp"), "artists": distinct_artist_ids()})
        .selectExpr(
            "*", "year(date) AS year", "month(date) AS month", f"inline({facets_sql})"
        )
        .groupBy(*_LISTENER_MONTH_KEY, "facet", "value")
        .count()
    )
    totals = facet_counts.groupBy(*_LISTENER_MONTH_KEY).agg(
        expr("sum(count) FILTER (WHERE facet = 'song') AS plays"),
        expr("count_if(facet = 'song') AS songs"),
        expr("count_if(facet = 'artist') AS artists"),
        expr("CAST(count_if(facet = 'day') AS INT) AS active_days"),
    )
    ranked_songs_sql = "collect_list(struct(rank, value)) FILTER (WHERE facet = 'song')"
    top_items = (
        top_n_per_group(
            facet_counts,
            [*_LISTENER_MONTH_KEY, "facet"],
            [desc("count"), "value"],
            top_songs,
        )
        .groupBy(*_LISTENER_MONTH_KEY)
        .agg(
            expr(f"sort_array({ranked_songs_sql}).value AS top_songs"),
            expr(
                "max(value) FILTER (WHERE facet = 'artist' AND rank = 1) AS top_artist_id"
            ),
        )
    )
    return totals.join(top_items, _LISTENER_MONTH_KEY)


def listener_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a monthly recap for each listener."""
    return build_monthly_recaps(read_events(spark, data_dir))


def compute_weekly_discovery(events: DataFrame) -> DataFrame:
    """Count songs played for the first time per listener and week, with a running total."""
    first_week = F.min("week_start").over(Window.partitionBy("listener_id", "song_id"))
    cumulative_window = Window.partitionBy("listener_id").orderBy("week_start")
    return (
        events.filter(is_valid_play())
        .groupBy(
            "listener_id",
            "song_id",
            week_start(utc_date("timestamp")).alias("week_start"),
        )
        .agg(count_distinct("timestamp").alias("plays"))
        .withColumn("is_new", col("week_start") == first_week)
        .groupBy("listener_id", "week_start")
        .agg(
            F.sum("plays").alias("plays"),
            count("*").alias("songs"),
            count_if("is_new").alias("new_songs"),
        )
        .withColumn("discovery_rate", expr("new_songs / songs"))
        .withColumn("known_songs", F.sum("new_songs").over(cumulative_window))
    )


def weekly_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each listener's weekly songs that are new to them."""
    return compute_weekly_discovery(read_events(spark, data_dir))
