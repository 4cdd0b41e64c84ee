"""Test top-k inner product search against brute-force scoring of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from playlog.llm import nearest
from playlog.llm.kd_tree import KDTree, TopKCandidates
from playlog.workspace import stage
from tests.llm.corpus import embeddings, assert_rows_equal, write_embeddings


def brute_force_knn(vectors, k):
    for query_id, query in vectors.items():
        if query_id % 20 == 0:
            ranked = sorted(
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in vectors.items()
                if vec_id != query_id
            )
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1):
                yield query_id, rank, vec_id, -neg_score


def search(spark, rows, *sizes, scored=None):
    vectors = stage(nearest.quantise(embeddings(spark, rows), 64), "vectors")
    index = nearest.build_index(vectors, *sizes)
    return nearest.top_inner_products(
        index, vectors.filter("vec_id % 20 = 0"), 20, scored
    ).collect()


def quantize_vectors(vectors):
    return {
        vec_id: [math.floor(64 * float(np.float32(x))) for x in vector]
        for vec_id, vector in vectors.items()
    }


@pytest.mark.parametrize("count, sizes", [(900, (300,)), (900, (70, 4)), (7, (2,))])
def test_matches_brute_force_with_ties_and_edge_case_vectors(spark, count, sizes):
    rng = random.Random(10)
    valid_vectors = {
        n: [rng.randint(-40, 40) / 128 for _ in range(4)]
        for n in range(-20, count - 20)
    }
    valid_vectors |= {n: [0.25, 0.25, -0.25, 0.0] for n in range(1, count - 20, 3)}
    valid_vectors |= {
        2_000: [0.0] * 4,
        2_020: [],
        2_021: [0.5],
        2_040: [2.0**22, 3.0, 1.0, 1.0],
    }
    valid_vectors |= {2_041: [4e7, 0.0], 2_042: [0.0, 1.0, 0.0, 0.0, 1e30]}
    invalid_rows = [
        (3_000, None),
        (3_020, [1.0, None]),
        (3_040, [math.nan]),
        (3_060, [-math.inf]),
        (None, [1.0]),
    ]
    actual = search(
        spark, [*valid_vectors.items(), (2_021, [0.5]), *invalid_rows], *sizes
    )
    assert_rows_equal(actual, brute_force_knn(quantize_vectors(valid_vectors), 20))


def test_int64_overflow_raises_only_for_returned_scores(spark, tmp_path):
    vectors = {n: [1.0, 1.0, n / 64] for n in range(25)}
    vectors |= {31: [-1e30, 0.0], 32: [3e38, -3e38, 900.0]}
    data_dir = write_embeddings(embeddings(spark, list(vectors.items())), tmp_path)
    assert_rows_equal(
        nearest.nearest_vectors(spark, data_dir).collect(),
        brute_force_knn(quantize_vectors(vectors), 20),
    )
    with pytest.raises(SparkRuntimeException, match="score of 0 and 1 exceeds 64 bits"):
        search(spark, [(0, [1.0]), (1, [1e30])])


def test_search_prunes_most_pairs_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(20, 64))[rng.integers(20, size=12_000)]
    points += rng.normal(scale=0.1, size=points.shape)
    points = (8 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
        np.float32
    )
    scored_pairs = spark.sparkContext.accumulator(0)
    actual = search(spark, list(enumerate(points.tolist())), 750, scored=scored_pairs)

    scores = np.floor(64 * points[::20]).astype(float) @ np.floor(64 * points).T
    scores[np.arange(600), np.arange(0, 12_000, 20)] = -math.inf
    expected_ids = np.argsort(-scores, axis=1, kind="stable")[:, :20]
    assert [row.vec_id for row in sorted(actual)] == expected_ids.ravel().tolist()
    assert scored_pairs.value < 0.3 * scores.size


def test_kd_tree_prunes_nodes_that_cannot_improve_top_k():
    points = np.random.default_rng(0).integers(-1_000, 1_000, (8_192, 2)).astype(float)
    for vectors in (points, np.ones_like(points)):
        top_k = TopKCandidates(np.array([-(2**63)]), np.array([0]), 5)
        tree = KDTree.from_bytes(
            KDTree.build(np.arange(8_192), vectors, leaf_rows=16).to_bytes()
        )
        tree.search(np.array([-1]), points[:1], top_k)
        assert top_k.scores[0].tolist() == sorted(vectors @ points[0], reverse=True)[:5]
        assert top_k.scored <= 5 * 16
