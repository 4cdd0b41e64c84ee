"""Reports on the order in which listeners play songs. A gap of over 30 minutes ends a session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    max_by,
    min_by,
    struct,
    when,
)

from playlog.operators.graphs import pagerank
from playlog.operators.joins import prepare_for_skew_join
from playlog.operators.listening import (
    SESSION_GAP_MS,
    consecutive_plays,
    distinct_plays,
    transitions,
)
from playlog.operators.sequences import with_session
from playlog.sources.tables import read_events
from playlog.workspace import stage

DAMPING_FACTOR = 0.85
SCORE_TOLERANCE = 0.001


def sessionize_plays(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return one row per listener session, across devices, splitting on gaps over ``gap_ms``."""
    return (
        with_session(
            distinct_plays(events), "listener_id", "timestamp", "timestamp", gap_ms
        )
        .withColumnsRenamed({"session_start": "start_ms", "session_end": "end_ms"})
        .groupBy("listener_id", "start_ms", "end_ms", "song_id")
        .agg(
            count("*").alias("plays"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
        .groupBy("listener_id", "start_ms", "end_ms")
        .agg(
            F.sum("plays").alias("plays"),
            count("*").alias("songs"),
            min_by("song_id", struct("first", "song_id")).alias("first_song_id"),
            max_by("song_id", struct("last", "song_id")).alias("last_song_id"),
        )
    )


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listener's plays grouped into sessions."""
    return sessionize_plays(read_events(spark, data_dir))


def count_transitions(events: DataFrame) -> DataFrame:
    """Count song-to-song transitions and compute the probability of each."""
    pair_counts = (
        transitions(distinct_plays(events))
        .groupBy("from_song_id", "to_song_id")
        .agg(
            count("*").alias("transitions"),
            count_distinct("listener_id").alias("listeners"),
        )
    )
    pair_counts = stage(pair_counts, "transitions")
    outgoing = pair_counts.groupBy("from_song_id").agg(
        F.sum("transitions").alias("leaving")
    )
    return pair_counts.join(prepare_for_skew_join(outgoing), "from_song_id").select(
        *pair_counts.columns, expr("transitions / leaving AS probability")
    )


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report song-to-song transitions, as input for next-song recommendations."""
    return count_transitions(read_events(spark, data_dir))


def _merge_adjacent_runs(runs: DataFrame, *group_cols: str) -> DataFrame:
    """Within each group, merge runs whose first play is the last play of the previous run."""
    window = Window.partitionBy(*group_cols).orderBy("start_ms", "song_id")
    is_adjacent = struct("song_id", "start_ms") == lag(
        struct("song_id", "end_ms")
    ).over(window)
    return (
        runs.withColumn("begins", ~is_adjacent.eqNullSafe(True))
        .withColumn("run", count_if("begins").over(window))
        .groupBy(*group_cols, "run", "song_id")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("repeats").alias("repeats"),
        )
    )


def find_repeat_runs(events: DataFrame, min_plays: int = 3) -> DataFrame:
    """Find runs in which a listener plays the same song at least ``min_plays`` times in a row.

    Runs are first merged within each time slice of a listener's plays. Only the first and last run
    of a slice can cross a slice boundary, so only those are merged across slices.
    """
    repeats = (
        consecutive_plays(distinct_plays(events))
        .filter("song_id = previous.song_id")
        .selectExpr(
            "*",
            "previous.timestamp AS start_ms",
            "timestamp AS end_ms",
            "1L AS repeats",
        )
    )
    slice_window = Window.partitionBy("listener_id", "slice")
    is_interior_run = (col("run") > 1) & (col("run") < F.max("run").over(slice_window))
    partial_runs = _merge_adjacent_runs(repeats, "listener_id", "slice").withColumn(
        "slice", when(is_interior_run, col("slice"))
    )
    return (
        _merge_adjacent_runs(partial_runs, "listener_id", "slice")
        .selectExpr(
            "listener_id", "song_id", "start_ms", "end_ms", "repeats + 1 AS plays"
        )
        .filter(col("plays") >= min_plays)
    )


def repeat_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the songs that listeners played on repeat."""
    return find_repeat_runs(read_events(spark, data_dir))


def compute_song_pagerank(events: DataFrame) -> DataFrame:
    """Compute each song's weighted PageRank on the transition graph, excluding self-loops."""
    plays = stage(distinct_plays(events), "plays")
    edges = (
        transitions(plays)
        .filter("from_song_id != to_song_id")
        .groupBy(col("from_song_id").alias("source"), col("to_song_id").alias("target"))
        .agg(count("*").alias("weight"))
    )
    edges = stage(edges, "transitions")
    nodes = plays.selectExpr("song_id AS node").distinct()
    incoming = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("incoming")
    )
    return (
        pagerank(nodes, edges, DAMPING_FACTOR, SCORE_TOLERANCE)
        .join(incoming, "node", "left")
        .selectExpr(
            "node AS song_id", "share AS score", "coalesce(incoming, 0) AS incoming"
        )
    )


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each song's PageRank score based on listeners' transitions."""
    return compute_song_pagerank(read_events(spark, data_dir))
