"""Song reports derived from the play table: title history, artist credits and canonical ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_replace,
    spark_partition_id,
    trim,
)

from playlog.functions.artists import primary_artist_id
from playlog.operators.graphs import connected_components, assign_group_ids
from playlog.operators.joins import prepare_for_skew_join
from playlog.sources.tables import read_plays
from playlog.workspace import stage

_SONG_SLICE_KEY = ["song_id", "slice"]


def _title_runs(plays: DataFrame) -> DataFrame:
    """Return runs of the same ``title`` per song and range partition (``slice``), numbered from 1."""
    slice_window = Window.partitionBy(*_SONG_SLICE_KEY).orderBy("timestamp", "id")
    return (
        plays.dropna(subset=["song_id", "timestamp"])
        .selectExpr(
            "song_id", "timestamp", "id", "struct(song_name, album_name) AS title"
        )
        .repartitionByRange("song_id", "timestamp", "id")
        .withColumn("slice", spark_partition_id())
        .withColumn(
            "changed", ~col("title").eqNullSafe(lag("title").over(slice_window))
        )
        .withColumn("run", count_if("changed").over(slice_window))
        .groupBy(*_SONG_SLICE_KEY, "run", "title")
        .agg(F.min("timestamp").alias("valid_from"), count("*").alias("plays"))
    )


def build_title_history(plays: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each song's title and album, with validity periods.

    To avoid skew, plays are range-partitioned into slices of similar size, so a popular song spans
    several slices even if many of its rows share a timestamp. A summary of each slice then gives
    its version offset and whether its first run continues the previous slice's last run.
    """
    runs = stage(_title_runs(plays), "title-runs")
    song_window = Window.partitionBy("song_id").orderBy("slice")
    continues_previous = col("opening").eqNullSafe(lag("closing").over(song_window))
    slice_offsets = (
        runs.groupBy(*_SONG_SLICE_KEY)
        .agg(
            F.max("run").alias("runs"),
            min_by("title", "run").alias("opening"),
            max_by("title", "run").alias("closing"),
        )
        .withColumn("new_versions", col("runs") - continues_previous.cast("int"))
        .select(
            *_SONG_SLICE_KEY,
            (F.sum("new_versions").over(song_window) - col("runs")).alias("before"),
        )
    )
    versions = (
        runs.join(slice_offsets, _SONG_SLICE_KEY)
        .groupBy("song_id", expr("CAST(before + run AS INT) AS version"), "title")
        .agg(F.min("valid_from").alias("valid_from"), F.sum("plays").alias("plays"))
    )
    next_versions = versions.selectExpr(
        "song_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(next_versions, ["song_id", "version"], "left").select(
        "song_id", "version", "title.*", "valid_from", "valid_to", "plays"
    )


def song_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the history of each song's title and album."""
    return build_title_history(read_plays(spark, data_dir))


def explode_artist_credits(plays: DataFrame) -> DataFrame:
    """Return one row per song, position and artist, null-padding the shorter id or name array."""
    artist_arrays = (
        coalesce(name, array()).alias(name) for name in ("artists_id", "artists_name")
    )
    return (
        plays.filter("song_id IS NOT NULL")
        .select(
            "song_id", posexplode(arrays_zip(*artist_arrays)).alias("place", "credit")
        )
        .selectExpr("song_id", "place + 1", "credit.*")
        .toDF("song_id", "position", "artist_id", "artist_name")
        .groupBy("song_id", "position", "artist_id", "artist_name")
        .agg(count("*").alias("plays"))
    )


def artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the song-to-artist bridge table."""
    return explode_artist_credits(read_plays(spark, data_dir))


def group_song_ids(plays: DataFrame) -> DataFrame:
    """Group song ids that ever shared a primary artist and title, directly or transitively.

    Titles are lowercased and whitespace-normalised before comparison.
    """
    normalised_title = trim(regexp_replace(lower("song_name"), r"[ \t\r\n]+", " "))
    song_titles = (
        plays.filter("song_id IS NOT NULL")
        .groupBy("song_id", primary_artist_id().alias("lead"), "song_name")
        .agg(count("*").alias("plays"))
        .select("song_id", "lead", normalised_title.alias("title"), "plays")
    )
    song_titles = stage(song_titles, "song-titles")
    matchable = song_titles.filter("lead IS NOT NULL AND title != ''")
    min_song_ids = matchable.groupBy("lead", "title").agg(F.min("song_id").alias("b"))
    edges = matchable.join(
        prepare_for_skew_join(min_song_ids), ["lead", "title"]
    ).selectExpr("song_id AS a", "b")
    members = (
        song_titles.groupBy(col("song_id").alias("node"))
        .agg(F.sum("plays").alias("plays"))
        .join(connected_components(edges), "node", "left")
        .withColumn("label", coalesce("root", "node"))
    )
    return assign_group_ids(members, "plays").selectExpr(
        "node AS song_id", "group_id AS canonical_song_id", "group_size", "group_plays"
    )


def song_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map re-released or retitled songs to a canonical id so their plays can be aggregated."""
    return group_song_ids(read_plays(spark, data_dir))
