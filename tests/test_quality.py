"""Check that models and approximate queries meet their quality targets on the largest sample.

Run with ``-s`` to print the metrics.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from playlog.models import habits, lapse, outliers, skips, taste, volume
from playlog.models.habits_sql import PLAYS_PER_LOCAL_HOUR
from playlog.models.skips_sql import HOLDOUT_PLAYS
from playlog.models.taste_sql import HOLDOUT_NEIGHBOURS, SONGS_BY_SPLIT
from playlog.models.volume_sql import MARCH_PLAYS_PER_HOUR
from playlog.reports.affinity import approx_similar_listeners
from playlog.reports.affinity_sql import ALL_SIMILAR_LISTENERS
from playlog.reports.collaborations import artist_communities
from playlog.reports.collaborations_sql import ARTIST_EDGES
from playlog.reports.estimates import approx_heavy_songs
from playlog.reports.estimates_sql import EXACT_SONG_PLAYS
from tests.comparing import modularity, compute_auc, get_sample_data_dir, fetch_sql_rows


@pytest.fixture(scope="module")
def data() -> str:
    return get_sample_data_dir("sf0.1")


def shown(name: str, value: float) -> float:
    print(f"\n{name}: {value:.3f}")
    return value


def test_recommendations_beat_popularity_baseline(spark, data):
    train_songs = defaultdict(set)
    holdout_songs = defaultdict(set)
    for listener, song, is_holdout in fetch_sql_rows(data, SONGS_BY_SPLIT):
        (holdout_songs if is_holdout else train_songs)[listener].add(song)
    listener_counts = Counter(song for songs in train_songs.values() for song in songs)
    popular_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    baseline_hits = 0
    for listener, played in train_songs.items():
        unplayed = [
            song for song in popular_songs[: len(played) + 10] if song not in played
        ]
        baseline_hits += len(holdout_songs[listener].intersection(unplayed[:10]))

    rows = taste.recommend_songs(spark, data).collect()
    assert Counter(row.listener_id for row in rows) == dict.fromkeys(train_songs, 10)
    assert not any(row.song_id in train_songs[row.listener_id] for row in rows)
    hits = sum(row.song_id in holdout_songs[row.listener_id] for row in rows)
    assert shown("hits over popularity", hits / baseline_hits) >= 1.5


def test_holdout_neighbours_have_similar_embeddings(spark, data):
    rows = taste.song_vectors(spark, data).collect()
    vectors = {row.song_id: np.array(row.vector) for row in rows}
    pairs = [
        pair
        for pair in fetch_sql_rows(data, HOLDOUT_NEIGHBOURS)
        if set(pair) <= vectors.keys()
    ]
    vector_sum = sum(vectors.values())
    count = len(vectors)
    mean_similarity = (vector_sum @ vector_sum - count) / (count * (count - 1))
    neighbour_similarity = np.mean(
        [vectors[song_a] @ vectors[song_b] for song_a, song_b in pairs]
    )
    assert shown("vector margin", neighbour_similarity - mean_similarity) >= 0.15


def test_skip_model_meets_auc_target(spark, data):
    rows = skips.predict_skips(spark, data).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        fetch_sql_rows(data, HOLDOUT_PLAYS)
    )
    assert shown("skip pair accuracy", compute_auc(rows, "skipped")) >= 0.68


def test_churn_model_meets_auc_target(spark, data):
    rows = lapse.predict_lapse(spark, data).collect()
    assert shown("lapse pair accuracy", compute_auc(rows, "lapsed")) >= 0.65


def test_habit_clusters_have_low_within_cluster_variance(spark, data):
    counts = defaultdict(lambda: np.zeros(24))
    for listener, hour, plays in fetch_sql_rows(data, PLAYS_PER_LOCAL_HOUR):
        counts[listener][hour] = plays
    rows = habits.cluster_listening_habits(spark, data).collect()
    assert {row.listener_id: (row.plays, row.peak_hour) for row in rows} == {
        listener: (hourly_plays.sum(), hourly_plays.argmax())
        for listener, hourly_plays in counts.items()
        if hourly_plays.sum() >= 20
    }
    profiles = np.array([counts[row.listener_id] / row.plays for row in rows])
    clusters = np.array([row.cluster for row in rows])
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert (
        shown(
            "share of spread left", (assigned_distances**2).sum() / total_sum_of_squares
        )
        <= 0.7
    )


def test_forecast_is_competitive_with_seasonal_naive_baseline(spark, data):
    counts = Counter(
        {(day, hour): n for day, hour, n in fetch_sql_rows(data, MARCH_PLAYS_PER_HOUR)}
    )
    rows = volume.forecast_hourly_plays(spark, data).collect()
    assert [row.actual for row in rows] == [
        counts[row.play_date.day, row.hour] for row in rows
    ]
    forecast_error = sum(abs(row.actual - row.forecast) for row in rows)
    baseline_error = sum(
        abs(row.actual - counts[row.play_date.day - 7, row.hour]) for row in rows
    )
    assert shown("error over last week's", forecast_error / baseline_error) <= 1.05


def test_communities_meet_modularity_target(spark, data):
    community_by_artist = {
        row[0]: row.community_id for row in artist_communities(spark, data).collect()
    }
    assert (
        shown(
            "modularity",
            modularity(fetch_sql_rows(data, ARTIST_EDGES), community_by_artist),
        )
        >= 0.4
    )


def test_similar_listeners_meet_recall_target(spark, data):
    exact_pairs = set(fetch_sql_rows(data, ALL_SIMILAR_LISTENERS))
    approx_pairs = set(map(tuple, approx_similar_listeners(spark, data).collect()))
    assert approx_pairs <= exact_pairs
    assert (
        shown("recall of similar listeners", len(approx_pairs) / len(exact_pairs))
        >= 0.9
    )


def test_heavy_hitters_are_within_error_bounds(spark, data):
    counts = dict(fetch_sql_rows(data, EXACT_SONG_PLAYS))
    total = sum(counts.values())
    estimates = {
        row.song_id: row.plays for row in approx_heavy_songs(spark, data).collect()
    }
    assert {
        song for song, plays in counts.items() if plays >= 0.005 * total
    } <= estimates.keys()
    assert all(counts[song] >= 0.004 * total for song in estimates)
    assert all(
        abs(counts[song] - plays) <= 0.001 * total for song, plays in estimates.items()
    )


def test_few_listeners_are_flagged_as_outliers(spark, data):
    rows = outliers.unusual_listeners(spark, data).collect()
    flagged = sorted((row for row in rows if row.unusual), key=lambda row: -row.score)
    print(*flagged, sep="\n")
    assert 0 < shown("share flagged", len(flagged) / len(rows)) < 0.05
