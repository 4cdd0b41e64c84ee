"""Test models on synthetic data with known patterns, for holdout accuracy and data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from playlog.models import taste
from playlog.models.habits import cluster_habits
from playlog.models.lapse import score_churn
from playlog.models.outliers import score_outliers
from playlog.models.skips import score_skips
from playlog.models.taste import embed_songs, recommend
from playlog.models.volume import forecast_week
from playlog.schemas import (
    LISTENER_SCHEMA,
    POLL_SCHEMA,
    POLLED_EVENT_SCHEMA,
    STORED_PLAY_SCHEMA,
)
from tests.comparing import compute_auc
from tests.rows import (
    DAY,
    HOUR,
    MINUTE,
    START_MS,
    make_payload,
    make_dataframe,
    play,
    poll,
    make_polled_event,
)

CUTOFF = date(2024, 3, 4)
EDGE_CASE_EVENTS = [
    make_polled_event(-1, START_MS - DAY, -1, song_id=None),
    make_polled_event(-2, START_MS - DAY, -1, timestamp=None),
    make_polled_event(-3, START_MS - DAY, -1, timestamp=-1),
]


def make_listen_event(
    listener_id: int, song_id: str, timestamp_ms: int, **overrides
) -> dict:
    return make_polled_event(
        timestamp_ms,
        timestamp_ms,
        listener_id,
        song_id=song_id,
        timestamp=timestamp_ms,
        **overrides,
    )


@pytest.fixture(scope="module")
def genre_events(spark):
    """Return events for 60 listeners who each play one of three genres, plus a few edge cases."""
    rng, rows = random.Random(17), list(EDGE_CASE_EVENTS)
    for listener in range(60):
        songs = rng.sample([f"g{listener % 3}-{i}" for i in range(30)], 14)
        rows += [
            make_listen_event(listener, s, START_MS - DAY + i * 4 * MINUTE)
            for i, s in enumerate(songs)
        ]
        rows.append(make_listen_event(listener, "from the future", START_MS + listener))
    all_songs = sorted(
        {row["song_id"] for row in rows[len(EDGE_CASE_EVENTS) :]} - {"from the future"}
    )
    rows += [
        make_listen_event(100, song, START_MS - (i + 1) * HOUR)
        for i, song in enumerate(all_songs[3:])
    ]
    rows += [
        make_listen_event(101, "lonely", START_MS - DAY + i * MINUTE) for i in range(5)
    ]
    return make_dataframe(spark, rows + rows[:50], POLLED_EVENT_SCHEMA)


def test_recommends_unplayed_songs_from_listener_genre(genre_events):
    played_songs = defaultdict(set)
    for row in genre_events.filter(f"timestamp BETWEEN 0 AND {START_MS - 1}").collect():
        if row.song_id:
            played_songs[row.listener_id].add(row.song_id)
    catalogue = set().union(*played_songs.values())
    recommendations = defaultdict(list)
    for row in sorted(recommend(genre_events, CUTOFF).collect()):
        recommendations[row.listener_id].append(row)

    assert recommendations.keys() == played_songs.keys()
    for listener, rows in recommendations.items():
        songs, unplayed = {row.song_id for row in rows}, catalogue - played_songs[
            listener
        ]
        assert songs <= unplayed and len(songs) == min(10, len(unplayed))
        assert [row.rank for row in rows] == list(range(1, len(songs) + 1))
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert listener >= 100 or all(
            song.startswith(f"g{listener % 3}") for song in songs
        )


def test_recommendations_match_exact_cooccurrence_scores(spark):
    rng = random.Random(19)
    songs = [f"s{i:03}" for i in range(150)]
    weights = [1 / (i + 1) for i in range(150)]
    histories = [
        list(dict.fromkeys(rng.choices(songs, weights, k=14))) for _ in range(120)
    ]
    cooccurrences = defaultdict(Counter)
    for history in histories:
        for (i, song_a), (j, song_b) in combinations(enumerate(history), 2):
            cooccurrences[song_a][song_b] += j - i <= taste.REACH
            cooccurrences[song_b][song_a] += j - i <= taste.REACH
    expected = []
    for listener, history in enumerate(histories):
        scores = Counter()
        for song in history:
            smoothed_total = cooccurrences[song].total() + taste.SMOOTHING
            scores.update(
                {
                    candidate: n * 10**9 // smoothed_total
                    for candidate, n in cooccurrences[song].items()
                }
            )
        top_songs = sorted(
            (-score, song) for song, score in scores.items() if song not in history
        )[:10]
        expected += [
            (listener, rank, song, -neg_score / 1e9)
            for rank, (neg_score, song) in enumerate(top_songs, 1)
        ]

    rows = [
        make_listen_event(listener, song, START_MS - DAY + i * MINUTE)
        for listener, history in enumerate(histories)
        for i, song in enumerate(history)
    ]
    assert (
        sorted(
            recommend(
                make_dataframe(spark, rows, POLLED_EVENT_SCHEMA), CUTOFF
            ).collect()
        )
        == expected
    )


def test_scoring_bounds_partition_size_and_stages_only_top_candidates(
    spark, monkeypatch
):
    rng = random.Random(20)
    histories = [
        rng.sample(range(90), 60 if listener == 0 else 8) for listener in range(60)
    ]
    rows = [
        make_listen_event(listener, f"s{song}", START_MS - DAY + i * MINUTE)
        for listener, history in enumerate(histories)
        for i, song in enumerate(history)
    ]
    events = make_dataframe(spark, rows, POLLED_EVENT_SCHEMA)
    staged_counts = []
    partition_sizes = []
    original_stage = taste.stage

    def spy_stage(df, purpose):
        staged_df = original_stage(df, purpose)
        if purpose == "tallies":
            staged_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(taste, "stage", spy_stage)
    expected = sorted(recommend(events, CUTOFF, size=3).collect())
    assert len(expected) == 180 and sum(staged_counts) < 2 * len(expected)
    original_ballots = taste._ballots

    def spy_ballots(*dfs):
        partitioned_df = original_ballots(*dfs)
        partition_counts_df = (
            partitioned_df.selectExpr("spark_partition_id() AS part")
            .groupBy("part")
            .count()
        )
        partition_sizes.extend(count for _, count in partition_counts_df.collect())
        return partitioned_df

    monkeypatch.setattr(taste, "_ballots", spy_ballots)
    monkeypatch.setattr(taste, "_BALLOTS_PER_TASK", 500)
    assert sorted(recommend(events, CUTOFF, size=3).collect()) == expected
    assert max(partition_sizes) < 2_000 < sum(partition_sizes) / 4


def test_forecast_can_use_full_history(spark):
    # One hour of the week: 5 plays for 22 weeks, then 12 weeks that alternate between 1 and 9.
    counts = [5] * 22 + [1, 9] * 6
    rows = [
        play(0, START_MS - weeks_ago * 7 * DAY)
        for weeks_ago, n in enumerate(counts[::-1], 1)
        for _ in range(n)
    ]
    assert (
        min(
            forecast_week(
                make_dataframe(spark, rows, STORED_PLAY_SCHEMA), CUTOFF
            ).collect()
        ).forecast
        == 5
    )


def test_song_embeddings_are_more_similar_within_genre(genre_events):
    rows = embed_songs(genre_events, CUTOFF).collect()
    vectors = {row.song_id: np.array(row.vector) for row in rows}
    assert "lonely" in vectors and "from the future" not in vectors
    assert all(
        v.shape == (32,) and np.linalg.norm(v) == pytest.approx(1)
        for v in vectors.values()
    )
    similarities = defaultdict(list)
    for song_a, song_b in combinations(vectors, 2):
        similarities[song_a[:2] == song_b[:2]].append(vectors[song_a] @ vectors[song_b])
    assert np.mean(similarities[True]) > np.mean(similarities[False]) + 0.5


def test_predicts_skips_without_leaking_holdout_progress(spark):
    def make_polls(flip_holdout_labels: bool):
        rng = random.Random(19)
        rows = [poll(-1, START_MS, None), poll(-2, START_MS, "<html>")]
        for poll_id in range(1_500):
            polled_at_ms = START_MS + (poll_id - 1_000) * HOUR
            listener = rng.randrange(20 if polled_at_ms < START_MS else 22)
            song = rng.randrange(15)
            skipped = rng.random() < 0.1 + 0.5 * (listener % 2) + 0.3 * (song % 3 == 0)
            skipped ^= flip_holdout_labels and polled_at_ms >= START_MS
            progress = 9 if skipped else 10**6
            overrides = {
                "item.id": f"s{song}",
                "timestamp": polled_at_ms,
                "progress_ms": progress,
            }
            rows.append(poll(poll_id, polled_at_ms, make_payload(overrides), listener))
        # This play is still in progress at the cutoff, so its outcome must not leak into training.
        for polled_at_ms, progress in (
            (START_MS - 1, 0),
            (START_MS + MINUTE, 10**6 * flip_holdout_labels),
        ):
            rows.append(
                poll(
                    polled_at_ms,
                    polled_at_ms,
                    make_payload({"item.id": "s1", "progress_ms": progress}),
                )
            )
        return make_dataframe(spark, rows, POLL_SCHEMA)

    rows, flipped = (
        sorted(score_skips(make_polls(flip), CUTOFF).collect())
        for flip in (False, True)
    )
    assert len(rows) == 500 and compute_auc(rows, "skipped") > 0.75
    assert [row.skipped for row in rows] == [not row.skipped for row in flipped]
    assert [r.probability for r in rows] == pytest.approx(
        [r.probability for r in flipped]
    )


def test_predicts_churn_from_pre_cutoff_data_only(spark):
    rng = random.Random(23)
    rows = []
    days_by_listener = defaultdict(set)
    for listener in range(200):
        churn_day, activity_rate = rng.randrange(-45, 60), rng.uniform(0.2, 0.8)
        days_by_listener[listener] = {
            day
            for day in range(-60, min(churn_day, 20))
            if rng.random() < activity_rate
        }
        rows += [
            make_polled_event(0, START_MS + d * DAY, listener, song_id=None)
            for d in days_by_listener[listener]
        ]
    events = make_dataframe(spark, rows, POLLED_EVENT_SCHEMA)

    scored = sorted(score_churn(events, CUTOFF).collect())
    assert {row.listener_id: row.lapsed for row in scored} == {
        listener: not active_days & set(range(14))
        for listener, active_days in days_by_listener.items()
        if active_days & set(range(-28, 0))
    }
    assert compute_auc(scored, "lapsed") > 0.8
    without_holdout = sorted(
        score_churn(events.filter(f"polled_at_ms < {START_MS}"), CUTOFF).collect()
    )
    assert [row.probability for row in scored] == pytest.approx(
        [row.probability for row in without_holdout]
    )


def test_churn_probability_defaults_to_half_without_history(spark):
    events = make_dataframe(spark, EDGE_CASE_EVENTS, POLLED_EVENT_SCHEMA)
    assert score_churn(events, CUTOFF).collect() == [(-1, True, 0.5)]


def test_habits_are_clustered_by_local_hour(spark):
    rng = random.Random(29)
    rows = [*EDGE_CASE_EVENTS, make_listen_event(99, "too few plays", START_MS)]
    for listener in range(40):
        peak_hour_utc = 6 * (listener % 4) + 2 - (9 if listener < 8 else 0)
        hours = [peak_hour_utc + rng.choice([-1, 0, 0, 0, 0, 1]) for _ in range(30)]
        rows += [
            make_listen_event(listener, "s", START_MS + d * DAY + h * HOUR)
            for d, h in enumerate(hours)
        ]
    time_zones = [
        {"listener_id": listener, "time_zone": "Asia/Tokyo"} for listener in range(8)
    ]
    events = make_dataframe(spark, rows, POLLED_EVENT_SCHEMA)
    listeners = make_dataframe(spark, time_zones, LISTENER_SCHEMA)

    assignments = sorted(cluster_habits(events, listeners).collect())
    assert [row[:3] for row in assignments] == [
        (i, 30, 6 * (i % 4) + 2) for i in range(40)
    ]
    assert len({(row.listener_id % 4, row.cluster) for row in assignments}) == 4
    assert {row.cluster for row in assignments} == {0, 1, 2, 3}
    assert all(0 < row.distance < 0.4 for row in assignments)
    single_listener_df = cluster_habits(events.filter("listener_id = 0"), listeners)
    assert single_listener_df.collect() == [(0, 30, 2, 0, 0)]


def test_flags_looped_playback_and_shared_accounts_as_outliers(spark):
    rng = random.Random(31)
    rows = list(EDGE_CASE_EVENTS)
    for listener in range(30):
        for day in range(5):
            session_start_ms = START_MS + day * DAY + rng.randrange(20) * HOUR
            songs = rng.sample(range(200), rng.randint(3, 40))
            rows += [
                make_listen_event(listener, str(s), session_start_ms + i * 4 * MINUTE)
                for i, s in enumerate(songs)
            ]
    rows += [
        make_listen_event(100, "loop", START_MS + i * 3 * MINUTE) for i in range(900)
    ]
    rows += [
        make_listen_event(101, str(i), START_MS + i, device_name=f"shop {i}")
        for i in range(12)
    ]
    scored = score_outliers(make_dataframe(spark, rows, POLLED_EVENT_SCHEMA)).collect()
    flagged = {row.listener_id: row.reason for row in scored if row.unusual}
    assert len(scored) == 33 and flagged == {
        100: "longest_day_hours",
        101: "peak_devices",
    }


def test_forecast_beats_seasonal_naive_baseline(spark):
    rng = np.random.default_rng(37)
    counts = rng.poisson(
        [1 + 6 * (17 <= hour % 24 <= 21) for hour in range(168)], (12, 168)
    )
    rows = [
        play(0, START_MS + (week - 11) * 7 * DAY + hour * HOUR)
        for (week, hour), count in np.ndenumerate(counts)
        for _ in range(count)
    ]
    edge_case_rows = [play(0, 0), play(0, month=2, day=31), play(0, hour=24), {"id": 0}]
    plays = make_dataframe(spark, rows + edge_case_rows, STORED_PLAY_SCHEMA)

    forecast_rows = sorted(forecast_week(plays, CUTOFF).collect())
    assert [row.actual for row in forecast_rows] == counts[-1].tolist()
    forecast = np.array([row.forecast for row in forecast_rows])
    assert (
        np.abs(forecast - counts[-1]).mean()
        < 0.9 * np.abs(counts[-2] - counts[-1]).mean()
    )
    without_holdout = sorted(
        forecast_week(plays.filter("timestamp < '2024-03-04'"), CUTOFF).collect()
    )
    assert [row.forecast for row in without_holdout] == forecast.tolist()
