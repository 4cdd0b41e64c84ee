"""Song recommendations and embeddings, both learned from song co-occurrence."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    nth_value,
    struct,
)

from playlog.functions.clock import midnight_ms
from playlog.functions.vectors import (
    subtract_vectors,
    array_per_dimension,
    l2_normalize,
)
from playlog.operators.graphs import symmetrize_edges
from playlog.operators.joins import prepare_for_skew_join
from playlog.operators.listening import distinct_plays, transitions
from playlog.operators.ranking import with_global_row_number, top_n_per_group
from playlog.sources.tables import read_events
from playlog.workspace import stage

CUTOFF = date(2024, 3, 25)

# Co-occurrence window: the maximum distance, in plays, between two songs.
REACH = 3
# Added to a song's total co-occurrence count, so a single chance pairing is not overweighted.
SMOOTHING = 5

DIMENSIONS = 32
SMOOTHING_STEPS = 4
OWN_WEIGHT = 0.3

_LISTENER_SONG = ["listener_id", "song_id"]
_LISTENER_NEIGHBOUR = ["listener_id", "neighbour"]

# Tuning parameters for the top-N search. They affect performance, not the result.
_WHOLE_VOTE = 10**9
_FIRST_DEPTH = 128
_DEEPENING = 16
_SLACK_SHARE = 4
_BALLOTS_PER_TASK = 2_000_000


def _plays_before(events: DataFrame, cutoff: date) -> DataFrame:
    return stage(
        distinct_plays(events.filter(col("timestamp") < midnight_ms(cutoff))), "plays"
    )


def _co_occurrence_counts(plays: DataFrame) -> DataFrame:
    """Count the distinct listeners for each co-occurring song pair (``node``, ``neighbour``).

    Counting listeners rather than plays keeps a looping account from biasing the model.
    """
    pairs = (
        transitions(plays, REACH)
        .filter("from_song_id != to_song_id")
        .groupBy(
            least("from_song_id", "to_song_id").alias("a"),
            greatest("from_song_id", "to_song_id").alias("b"),
        )
        .agg(count_distinct("listener_id").alias("weight"))
    )
    return stage(symmetrize_edges(pairs, "weight"), "played-together")


def _popularity_fallback(
    known: DataFrame, recommendations: DataFrame, size: int
) -> DataFrame:
    """Return popular songs, scored below zero, for listeners with under ``size`` recommendations.

    For a listener who has played ``n`` songs, the top ``n + size`` include ``size`` unplayed ones.
    """
    fallback_ranks = (
        known.groupBy("listener_id")
        .count()
        .join(recommendations.filter(col("rank") == size), "listener_id", "left_anti")
        .selectExpr(
            "listener_id", f"explode(sequence(0, count + {size} - 1)) AS number"
        )
    )
    popular_songs = with_global_row_number(
        known.groupBy("song_id").count(), [desc("count"), "song_id"]
    )
    return (
        fallback_ranks.join(prepare_for_skew_join(popular_songs), "number")
        .selectExpr(*_LISTENER_SONG, "-1 / count AS score")
        .join(
            known.unionByName(recommendations.select(*_LISTENER_SONG)),
            _LISTENER_SONG,
            "left_anti",
        )
    )


def _neighbour_weights(plays: DataFrame) -> DataFrame:
    """Return each song's neighbour weights (``vote``), which sum to less than ``_WHOLE_VOTE``."""
    pair_counts = _co_occurrence_counts(plays)
    totals = pair_counts.groupBy("node").agg(F.sum("weight").alias("evidence"))
    # Fixed-point integer sums are order-independent, which keeps the ranking deterministic.
    weight_sql = f"weight * {_WHOLE_VOTE} div (evidence + {SMOOTHING}) AS vote"
    weights = pair_counts.join(prepare_for_skew_join(totals), "node").selectExpr(
        "node AS song_id", "neighbour", weight_sql
    )
    return stage(weights.filter("vote > 0"), "votes")


def _ballots(known: DataFrame, strong: DataFrame, voters: DataFrame) -> DataFrame:
    """Explode weights (``vote``) per listener and candidate ``code``, partitioned by ``task``.

    Each played song fans out to many rows, so the task count is derived from the row counts in
    ``voters.ballots``, and very large listeners are sharded by code. A song's weights are shuffled
    to each task once, as arrays, and only then exploded per listener. A zero weight marks the
    played song itself.
    """
    total_rows = voters.agg(F.sum("ballots")).first()[0] or 0
    parallelism = known.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, math.ceil(total_rows / _BALLOTS_PER_TASK))
    join_keys = ["song_id", "shards", "shard"]
    num_shards = expr(f"ballots div {_BALLOTS_PER_TASK} + 1")
    listener_songs = known.join(voters, "listener_id").withColumn("shards", num_shards)
    weight_arrays = (
        listener_songs.select("song_id", "shards")
        .distinct()
        .join(strong, "song_id")
        .withColumn("shard", expr("pmod(hash(code), shards)"))
        .groupBy(*join_keys)
        .agg(expr("collect_list(struct(code, int(vote) AS vote)) AS given"))
        .selectExpr(*join_keys, "given.code AS code", "given.vote AS vote")
    )
    listener_arrays = (
        listener_songs.withColumn("shard", expr("explode(sequence(0, shards - 1))"))
        .groupBy(
            *join_keys,
            expr(f"int(pmod(hash(listener_id) + shard, {num_tasks})) AS task"),
        )
        .agg(collect_list(struct("listener_id", "slack")).alias("holders"))
    )
    return (
        listener_arrays.join(prepare_for_skew_join(weight_arrays), join_keys)
        .repartitionById(num_tasks, "task")
        .selectExpr("task", "code", "vote", "inline(holders)")
        .selectExpr("task", "listener_id", "slack", "inline(arrays_zip(code, vote))")
    )


def _score_candidates(
    known: DataFrame,
    strong: DataFrame,
    voters: DataFrame,
    song_codes: DataFrame,
    size: int,
) -> DataFrame:
    """Sum ``strong`` weights into a ``tally`` per unplayed song that could make a listener's top N.

    A task's local score threshold (``bar``) never exceeds the listener's overall threshold, so
    candidates that cannot reach it are safely pruned within the task.
    """
    played_markers = song_codes.selectExpr("neighbour AS song_id", "code", "0L AS vote")
    encoded_weights = (
        strong.join(song_codes, "neighbour")
        .select(*played_markers.columns)
        .union(played_markers)
    )
    window = Window.partitionBy("listener_id", "task").orderBy(desc("tally"))
    threshold = nth_value("tally", size).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _ballots(known, encoded_weights, voters)
        .groupBy("task", "listener_id", "slack", "code")
        .agg(F.sum("vote").alias("tally"), F.min("vote").alias("least"))
        .filter(f"least > 0 AND tally + slack >= slack * {_SLACK_SHARE}")
        .withColumn("bar", threshold)
        .filter("bar IS NULL OR tally + slack >= bar")
        .join(song_codes, "code")
        .select(*_LISTENER_NEIGHBOUR, "tally")
    )


def _select_top_candidates(
    known: DataFrame,
    weights: DataFrame,
    song_codes: DataFrame,
    min_weight: int,
    size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return top candidates for listeners resolved at ``min_weight``, and the unresolved listeners.

    A song has at most ``_WHOLE_VOTE / min_weight`` weights of ``min_weight`` or more, which bounds
    join fan-out even for popular songs. A listener's ``slack`` is an upper bound on what the weaker
    weights can add to any score. When it is small relative to the ``size``-th highest partial
    score, few candidates remain, and their weak weights are looked up individually.
    """
    strong, weak = (weights.filter(f"vote {op} {min_weight}") for op in (">=", "<"))
    song_stats = weights.groupBy("song_id").agg(
        expr(f"count_if(vote >= {min_weight}) AS ballots"),
        expr(f"max(if(vote < {min_weight}, vote, 0)) AS most"),
    )
    known_stats = stage(
        known.join(prepare_for_skew_join(song_stats), "song_id", "left"),
        "offered-votes",
    )
    listener_stats = known_stats.groupBy("listener_id").agg(
        expr("count(*) + coalesce(sum(ballots), 0) AS ballots"),
        expr("coalesce(sum(most), 0) AS slack"),
    )
    listener_stats = stage(listener_stats, "voters")
    known_with_weak = known_stats.filter("most > 0")
    partial_scores = stage(
        _score_candidates(known, strong, listener_stats, song_codes, size), "tallies"
    )
    thresholds = top_n_per_group(
        partial_scores, ["listener_id"], [desc("tally")], size
    ).filter(col("rank") == size)
    listener_status = (
        listener_stats.select("listener_id", "slack")
        .dropna()
        .join(
            thresholds.selectExpr("listener_id", "tally AS bar"), "listener_id", "left"
        )
        .fillna(0)
        .withColumn("decided", expr(f"slack * {_SLACK_SHARE} <= bar"))
    )
    listener_status = stage(listener_status, "standing")
    candidates = partial_scores.join(
        listener_status.filter("decided"), "listener_id"
    ).filter("tally + slack >= bar")
    remaining_weights = candidates.join(known_with_weak, "listener_id").join(
        weak, ["song_id", "neighbour"]
    )
    top_candidates = (
        candidates.select(*_LISTENER_NEIGHBOUR, col("tally").alias("vote"))
        .unionByName(remaining_weights.select(*_LISTENER_NEIGHBOUR, "vote"))
        .groupBy("listener_id", col("neighbour").alias("song_id"))
        .agg((F.sum("vote") / _WHOLE_VOTE).alias("score"))
    )
    return top_candidates, listener_status.filter("NOT decided")


def recommend(events: DataFrame, cutoff: date = CUTOFF, size: int = 10) -> DataFrame:
    """Recommend ``size`` songs per listener that they had not played before ``cutoff``.

    Uses item-based collaborative filtering: a candidate's score is the sum of its co-occurrence
    weights from the songs the listener has played. The result is exact, but weak weights are only
    evaluated where they could change a listener's list. Listeners with too few candidates are
    backfilled with the most popular songs they have not played.
    """
    plays = _plays_before(events, cutoff)
    known = stage(plays.select(*_LISTENER_SONG).distinct(), "known-songs")
    weights = _neighbour_weights(plays)
    min_weight = _WHOLE_VOTE // _FIRST_DEPTH
    songs = known.selectExpr("song_id AS neighbour").distinct()
    song_codes = stage(
        songs.withColumn("code", monotonically_increasing_id()), "song-codes"
    )
    candidates, unresolved = _select_top_candidates(
        known, weights, song_codes, min_weight, size
    )
    while not unresolved.isEmpty():
        min_weight //= _DEEPENING
        unresolved_known = known.join(unresolved, "listener_id", "left_semi")
        new_candidates, unresolved = _select_top_candidates(
            unresolved_known, weights, song_codes, min_weight, size
        )
        candidates = candidates.unionByName(new_candidates)
    order_by = [desc("score"), "song_id"]
    top_songs = stage(
        top_n_per_group(candidates, ["listener_id"], order_by, size), "voted-songs"
    )
    with_fallback = top_songs.drop("rank").unionByName(
        _popularity_fallback(known, top_songs, size)
    )
    ranked = top_n_per_group(with_fallback, ["listener_id"], order_by, size)
    return ranked.select("listener_id", "rank", "song_id", "score")


def recommend_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed songs per listener, based on plays before the default cutoff."""
    return recommend(read_events(spark, data_dir))


def _affinity_weights(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return row-normalised co-occurrence weights (``pull``) among ``songs``, plus self-loops."""
    pair_counts = (
        _co_occurrence_counts(plays)
        .join(songs, "node", "left_semi")
        .join(songs.selectExpr("node AS neighbour"), "neighbour", "left_semi")
    )
    totals = pair_counts.groupBy("node").agg(F.sum("weight").alias("total"))
    return (
        pair_counts.join(prepare_for_skew_join(totals), "node")
        .selectExpr("node", "neighbour", "weight / total AS pull")
        .unionByName(
            songs.selectExpr("node", "node AS neighbour", f"{OWN_WEIGHT}D AS pull")
        )
    )


def embed_songs(
    events: DataFrame, cutoff: date = CUTOFF, min_plays: int = 5
) -> DataFrame:
    """Compute a unit ``vector`` for each song with at least ``min_plays`` before ``cutoff``.

    Each vector is initialised with random signs hashed from the song id, then repeatedly averaged
    with those of co-occurring songs (random projection, Chen et al. 2019). Unlike word2vec, this
    does not hold the vocabulary on one machine. Finally, the vectors are mean-centred.
    """
    plays = _plays_before(events, cutoff)
    random_signs = array_per_dimension(
        "if(xxhash64(node, {axis}) < 0, -1D, 1D)", DIMENSIONS
    )
    songs = (
        plays.groupBy(col("song_id").alias("node"))
        .agg(count("*").alias("plays"))
        .filter(col("plays") >= min_plays)
        .withColumn("seed", l2_normalize(random_signs))
    )
    songs = stage(songs, "embedded-songs")
    affinities = stage(_affinity_weights(plays, songs), "pulls")

    vectors = songs.selectExpr("node", "seed AS vector")
    for _ in range(SMOOTHING_STEPS):
        smoothed = (
            affinities.join(vectors.withColumnRenamed("node", "neighbour"), "neighbour")
            .groupBy("node")
            .agg(
                array_per_dimension("sum(pull * vector[{axis}])", DIMENSIONS).alias(
                    "vector"
                )
            )
        )
        vectors = stage(
            smoothed.withColumn("vector", l2_normalize(col("vector"))), "vectors"
        )

    mean = vectors.agg(array_per_dimension("avg(vector[{axis}])", DIMENSIONS)).scalar()
    centred = l2_normalize(subtract_vectors(col("vector"), col("mean")))
    return (
        vectors.withColumn("mean", mean)
        .join(songs, "node")
        .select("node", "plays", coalesce(centred, "seed"))
        .toDF("song_id", "plays", "vector")
    )


def song_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return song embeddings in which co-occurring songs have similar vectors."""
    return embed_songs(read_events(spark, data_dir))
