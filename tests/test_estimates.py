"""Compare sketch estimates with exact counts, on input large enough to trigger approximation."""

from __future__ import annotations

import bisect
from collections import defaultdict
from datetime import date

import pytest

from playlog.reports.estimates import (
    DailyListenerSketches,
    approx_artist_listeners,
    approx_delay_quantiles,
    estimate_artist_listeners,
    estimate_heavy_songs,
)
from playlog.reports.estimates_sql import ASCENDING_DELAYS, EXACT_ARTIST_LISTENERS
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.rows import DAY, START_MS


def test_small_listener_counts_are_exact(spark, awkward_data):
    estimates = approx_artist_listeners(spark, awkward_data).collect()
    assert_same_rows(estimates, fetch_sql_rows(awkward_data, EXACT_ARTIST_LISTENERS))


def test_large_listener_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    events = spark.range(0, 100_000, numPartitions=1).selectExpr(
        "id AS listener_id",
        f"{START_MS} AS polled_at_ms",
        "array('star') AS artists_id",
    )
    estimate = estimate_artist_listeners(events).first().listeners
    assert estimate == pytest.approx(100_000, rel=0.05)
    assert (
        estimate_artist_listeners(events.union(events).repartition(5)).first().listeners
        == estimate
    )


def test_rolling_listener_counts_merge_overlapping_loads(spark, tmp_path):
    listeners_by_day = {
        0: range(30_000),
        1: range(20_000, 45_000),
        9: range(3),
        40: range(5),
    }

    def make_polls(*days):
        df = spark.range(45_000).selectExpr(
            "id AS listener_id", f"explode(array{days}) AS day"
        )
        is_active = " OR ".join(
            f"day = {day} AND listener_id BETWEEN {listeners_by_day[day][0]} AND {listeners_by_day[day][-1]}"
            for day in days
        )
        return df.filter(is_active).selectExpr(
            "listener_id", f"{START_MS} + day * {DAY}L AS polled_at_ms"
        )

    DailyListenerSketches(spark, str(tmp_path)).add(make_polls(1, 9, 40), "first")
    DailyListenerSketches(spark, str(tmp_path)).add(make_polls(0, 1), "late")
    rows = sorted(DailyListenerSketches(spark, str(tmp_path)).rolling().collect())

    assert [(row.poll_date - date(2024, 3, 4)).days for row in rows] == list(range(41))
    for today, row in enumerate(rows):
        windows = (
            [ids for day, ids in listeners_by_day.items() if 0 <= today - day < n]
            for n in (1, 7, 28)
        )
        assert list(row[1:]) == pytest.approx(
            [len(set().union(*ids)) for ids in windows], rel=0.05
        )


def test_finds_heavy_hitters_in_long_tail_distribution(spark):
    song_expr = """CASE WHEN id % 3 = 0 AND id % 1000 > 9 THEN 'hit' WHEN id % 1000 < 5 THEN 'at the bar'
        WHEN id % 1000 < 8 THEN 'below' ELSE string(id) END"""
    ids = spark.range(0, 201_000, numPartitions=7)
    rows = estimate_heavy_songs(
        ids.selectExpr(f"if(id < 200000, {song_expr}, NULL) song_id")
    ).collect()
    assert {row.total_plays for row in rows} == {200_000}
    counts = {row.song_id: row.plays for row in rows}
    assert counts == pytest.approx({"hit": 66_000, "at the bar": 1_000}, abs=200)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, awkward_data):
    delays = defaultdict(list)
    for day, delay in fetch_sql_rows(awkward_data, ASCENDING_DELAYS):
        delays[day].append(delay)

    rows = approx_delay_quantiles(spark, awkward_data).collect()
    assert {row.sent_date: row.messages for row in rows} == {
        d: len(v) for d, v in delays.items()
    }
    for day, count, *quantiles in rows:
        for fraction, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect.bisect_left(delays[day], value),
                bisect.bisect(delays[day], value),
            )
            assert (
                min(abs(rank + 1 - fraction * count) for rank in ranks)
                <= 0.005 * count + 1
            )
