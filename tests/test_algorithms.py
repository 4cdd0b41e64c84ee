"""Test distributed algorithms against brute force, forcing partitioning on small inputs."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import desc

from playlog.operators.graphs import detect_communities, connected_components
from playlog.operators.joins import join_lookup
from playlog.operators.overlaps import most_similar_sets, signature_candidates
from playlog.operators.ranking import with_global_row_number
from playlog.operators.sequences import pair_with_previous
from playlog.reports.affinity import find_similar_listeners
from playlog.reports.collaborations import detect_artist_communities
from playlog.reports.flows import song_flow_rank
from playlog.reports.flows_sql import PLAY_STEPS
from playlog.reports.songs import build_title_history
from playlog.schemas import POLLED_EVENT_SCHEMA, STORED_PLAY_SCHEMA
from tests.comparing import (
    assert_same_rows,
    modularity,
    get_physical_plan,
    fetch_sql_rows,
)
from tests.rows import START_MS, make_dataframe, play, make_polled_event


def test_salted_lookup_matches_left_join(spark):
    skewed_df = spark.range(600).selectExpr(
        "id", "if(id < 400, 1, if(id < 590, id, NULL)) AS k"
    )
    lookup_df = spark.range(500).selectExpr("id AS k", "-id AS found")
    salted_df = join_lookup(
        skewed_df, lookup_df, "k", spread_by="id", broadcast_bytes=0, rows_per_task=50
    )
    assert_same_rows(
        salted_df.collect(), skewed_df.join(lookup_df, "k", "left").collect()
    )
    assert "salt" in get_physical_plan(salted_df)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE coalescing so that small shuffle partitions run as separate tasks."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_global_row_numbers_are_contiguous_across_partitions(spark, many_tasks):
    numbered_rows = with_global_row_number(spark.range(500), [desc("id")]).collect()
    assert sorted(numbered_rows) == [(i, 499 - i) for i in range(500)]


def test_title_versions_continue_across_partitions(spark, many_tasks):
    titles = ["Demo"] * 500 + ["Final", None] * 20 + ["Demo"] * 300
    rows = [play(i, song_name=title) for i, title in enumerate(titles)]
    versions = sorted(
        build_title_history(make_dataframe(spark, rows, STORED_PLAY_SCHEMA)).collect()
    )
    runs = [(title, len(list(run))) for title, run in groupby(titles)]
    assert [(row.song_name, row.plays) for row in versions] == runs
    assert [row.version for row in versions] == list(range(1, len(runs) + 1))


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(10_000), 400)
    chain, star = nodes[:150], nodes[150:]
    edges = [*pairwise(chain), *((max(star), node) for node in star), (-1, -1)]
    roots = connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert sorted(roots) == sorted(expected)


def test_flow_scores_match_reference_pagerank(spark, awkward_data):
    transitions = fetch_sql_rows(awkward_data, PLAY_STEPS)
    song_index = {
        song: i for i, song in enumerate({song for _, song, _ in transitions})
    }
    counts = np.zeros((len(song_index), len(song_index)))
    for prev_song, next_song, is_consecutive in transitions:
        if is_consecutive and prev_song != next_song:
            counts[song_index[prev_song], song_index[next_song]] += 1
    out_degree = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, counts / np.maximum(out_degree, 1), 1 / len(song_index)
    )
    expected_scores = np.linalg.matrix_power(
        0.85 * transition_matrix + 0.15 / len(song_index), 512
    )[0]

    rows = song_flow_rank(spark, awkward_data).collect()
    assert {row.song_id: row.incoming for row in rows} == dict(
        zip(song_index, counts.sum(axis=0))
    )
    scores = {row.song_id: row.score for row in rows}
    assert scores == pytest.approx(dict(zip(song_index, expected_scores)), rel=1e-3)
    assert sum(row.score for row in rows) == pytest.approx(1)


def test_detects_planted_communities(spark):
    rng = random.Random(5)
    communities = [
        [f"s{community}-{member}" for member in range(12)] for community in range(8)
    ]
    edges = {
        pair
        for community in communities
        for pair in combinations(community, 2)
        if rng.random() < 0.5
    }
    edges |= {(left[0], right[1]) for left, right in pairwise(communities[:-1])}
    artist_lists = [*map(list, edges), ["alone", None, "alone"], [], None]
    plays_df = make_dataframe(
        spark,
        [play(i, artists_id=ids) for i, ids in enumerate(artist_lists)],
        STORED_PLAY_SCHEMA,
    )

    rows = detect_artist_communities(plays_df).collect()
    community_by_artist = {row.artist_id: row.community_id for row in rows}
    members = defaultdict(list)
    for artist, community in community_by_artist.items():
        members[community].append(artist)
    assert len(rows) == len(community_by_artist) == 97 and members["alone"] == ["alone"]
    assert all(row.community_id == min(members[row.community_id]) for row in rows)
    assert all(row.community_size == len(members[row.community_id]) for row in rows)
    assert all(
        len({artist in communities[-1] for artist in group}) == 1
        for group in members.values()
    )
    assert modularity(edges, community_by_artist) > 0.7


SPARSE_GRAPHS = {
    "chain": list(pairwise(range(400))),
    "ring": list(pairwise([*range(400), 0])),
    "tree": [(child, (child - 1) // 2) for child in range(1, 400)],
}


def test_sparse_graph_communities_are_independent_of_partitioning(spark, configure):
    edges = [
        (f"{name}{a:03}", f"{name}{b:03}")
        for name, graph in SPARSE_GRAPHS.items()
        for a, b in graph
    ]
    edges_df = spark.createDataFrame(edges, "a string, b string")
    community_by_node = dict(detect_communities(edges_df).collect())
    for name in SPARSE_GRAPHS:
        assert (
            modularity(
                [edge for edge in edges if edge[0].startswith(name)], community_by_node
            )
            > 0.8
        )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        dict(detect_communities(edges_df.repartition(5)).collect()) == community_by_node
    )


def test_pair_with_previous_splits_one_listener_across_slices(spark):
    plays_df = spark.range(100).selectExpr("id div 60 AS listener", "id AS time")
    pairs_df = pair_with_previous(
        plays_df, ["listener"], ["time"], 2, reach=3, slice_rows=7
    )
    expected = [
        (a, b) for a in range(100) for b in (a - 2, a - 1) if a // 60 == b // 60
    ]
    assert sorted(pairs_df.select("time", "previous.time").collect()) == expected
    assert pairs_df.filter("listener = 0").select("slice").distinct().count() == 9


def test_song_shared_by_all_listeners_generates_no_candidates(spark):
    libraries_df = spark.range(4_000).selectExpr(
        "id AS set_id",
        "10L AS size",
        "explode(array_append(sequence(id * 9, id * 9 + 8), -1)) AS member",
    )
    assert signature_candidates(libraries_df, 0.3).isEmpty()


@pytest.mark.parametrize("heavy_sets", [1_000, 12])
def test_most_similar_sets_is_exact_when_sharded(spark, heavy_sets):
    rng = random.Random(11)
    sets = {
        f"set-{i}": {0, *rng.sample(range(40), rng.choice([1, 2, 4, 8, 30]))}
        for i in range(60)
    }
    sets |= {f"twin-{i}": {0, 41, 100 + i} for i in range(30)}
    expected = []
    for set_id, query_set in sets.items():
        overlaps = {
            other_id: len(query_set & members)
            for other_id, members in sets.items()
            if other_id != set_id
        }
        ranked = sorted(
            (-n * n / len(sets[key]), key, n) for key, n in overlaps.items() if n >= 2
        )
        expected += [
            (
                set_id,
                rank,
                other_id,
                n,
                n / math.sqrt(len(query_set) * len(sets[other_id])),
            )
            for rank, (_, other_id, n) in enumerate(ranked[:3], 1)
        ]
    pairs = [(set_id, member) for set_id, members in sets.items() for member in members]
    memberships_df = spark.createDataFrame(pairs, "set_id string, member bigint")
    result_df = most_similar_sets(
        memberships_df, 3, 2, 2_000, members_per_shard=7, heavy_sets=heavy_sets
    )
    assert_same_rows(result_df.collect(), expected)


def test_similar_listeners_match_brute_force(spark):
    rng = random.Random(13)
    libraries = [
        set(rng.sample(range(i // 10 * 20, i // 10 * 20 + 30), 15)) for i in range(60)
    ]
    libraries += [libraries[0]] * 3 + [set(range(9))] * 2
    rows = [
        make_polled_event(0, START_MS, listener, song_id=song and str(song))
        for listener, songs in enumerate(libraries)
        for song in [None, *(song + 1 for song in songs)] * 2
    ]
    metrics_by_pair = {
        (a, b): (len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(libraries), 2)
        if min(len(left), len(right)) >= 10
    }
    expected = {
        pair: metrics for pair, metrics in metrics_by_pair.items() if metrics[1] >= 0.3
    }

    result_rows = find_similar_listeners(
        make_dataframe(spark, rows, POLLED_EVENT_SCHEMA)
    ).collect()
    actual = {
        (a, b): (overlap, similarity) for a, b, overlap, similarity in result_rows
    }
    assert len(result_rows) == len(actual) == len(expected) > 50
    assert actual.items() <= expected.items()
    assert all(pair in actual for pair, metrics in expected.items() if metrics[1] == 1)


def test_sorting_large_sets_in_ranges_gives_same_candidates(spark):
    rng = random.Random(5)
    sizes = [rng.randint(3, 14) for _ in range(40)] + [200]
    rows = [
        (set_id, member, size)
        for set_id, size in enumerate(sizes)
        for member in rng.sample(range(max(size, 25)), size)
    ]
    memberships_df = spark.createDataFrame(rows, "set_id long, member long, size long")
    unsplit_pairs, split_pairs = (
        sorted(signature_candidates(memberships_df, 0.5, n).collect())
        for n in (1_000, 8)
    )
    assert unsplit_pairs == split_pairs and 10 < len(unsplit_pairs) < 780


def test_candidate_join_prunes_false_positives(spark):
    rng = random.Random(6)
    sets = [set(rng.sample(range(70), rng.randint(10, 25))) for _ in range(80)]
    similar_pairs = {
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if 10 * len(left & right) >= 3 * len(left | right)
    }
    rows = [
        (set_id, member, len(members))
        for set_id, members in enumerate(sets)
        for member in members
    ]
    memberships_df = spark.createDataFrame(rows, "set_id long, member long, size long")

    def get_candidate_pairs(**limits):
        pairs = (
            signature_candidates(memberships_df, 0.3, **limits)
            .select("a", "b")
            .collect()
        )
        return {tuple(sorted(pair)) for pair in pairs}

    assert similar_pairs and get_candidate_pairs(carried=25) == similar_pairs
    assert similar_pairs < get_candidate_pairs(carried=18, members_per_sort=22)
