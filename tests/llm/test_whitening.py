"""Test whitening and eigendecomposition against a float64 solver and exact integer arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from playlog.llm import eigen, whitening
from tests.llm.corpus import embeddings, write_embeddings

SPECTRA = {
    "spread": np.linspace(1, 2, 40),
    "graded": np.logspace(0, -12, 40),
    "closer than single precision": np.r_[
        1 + 1e-9 * np.arange(10), 0.5 + 1e-11 * np.arange(10), 3
    ],
    "clusters within a cluster": np.r_[
        1 + 1e-6 * np.arange(5), 1 + 1e-13 * np.arange(1, 6), 0.1
    ],
    "repeated and zero": np.r_[np.full(12, 2.0), np.zeros(12), 1],
    "all equal": np.ones(9),
    "beyond single precision's range": 1e200 * np.linspace(1, 2, 7),
    "zero": np.zeros(3),
    "single": np.array([4.0]),
}


def make_matrix_with_spectrum(eigenvalues):
    eigenvectors, _ = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues),) * 2)
    )
    matrix = eigenvectors * eigenvalues @ eigenvectors.T
    return (matrix + matrix.T) / 2, eigenvectors


@pytest.mark.parametrize("name", SPECTRA)
def test_refined_eigenpairs_reach_double_precision(name):
    matrix, _ = make_matrix_with_spectrum(SPECTRA[name])
    eigenvalues, eigenvectors = eigen.compute_eigenpairs(matrix)
    scale = SPECTRA[name].max()
    assert eigen.float32_eigenvectors(matrix).dtype == np.float32
    assert np.abs(eigenvalues - np.sort(SPECTRA[name])[::-1]).max() <= 1e-13 * scale
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= 1e-13 * scale
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() <= 1e-13
    )


def test_refinement_resolves_eigenvectors_of_clustered_eigenvalues():
    spectrum = np.r_[0.1, 1 + 1e-9 * np.arange(6)]
    matrix, expected = make_matrix_with_spectrum(spectrum)
    approximate, (_, refined) = eigen.float32_eigenvectors(
        matrix
    ), eigen.compute_eigenpairs(matrix)
    assert np.abs((approximate * expected).sum(axis=0)).min() < 0.9
    assert np.abs((refined[:, ::-1] * expected).sum(axis=0)).min() > 1 - 1e-10


def test_whitened_embeddings_match_numpy_reference(spark, tmp_path):
    points = np.random.default_rng(1).normal(size=(300, 40)) * np.linspace(0.1, 2, 40)
    valid_rows = list(enumerate(points.astype(np.float32).tolist()))
    valid_rows += [valid_rows[0], (None, valid_rows[1][1]), (400, [0.5]), (401, [])]
    invalid_rows = [
        (500, None),
        (501, [1.0, None]),
        (502, [math.nan] * 40),
        (503, [math.inf] * 50),
    ]
    data_dir = write_embeddings(
        embeddings(spark, valid_rows + invalid_rows).repartition(3), tmp_path
    )
    actual = whitening.whitened_embeddings(spark, data_dir).collect()

    padded = [vector + [0] * (40 - len(vector)) for _, vector in valid_rows]
    quantized = np.array(
        [[math.floor(64 * c) + 1_000_000 for c in vector] for vector in padded]
    )
    count = len(quantized)
    scaled = count * quantized - quantized.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(scaled.T @ scaled / count**3)
    expected = (scaled / count @ eigenvectors / np.sqrt(eigenvalues))[:, ::-1]
    index_by_id = {vec_id: index for index, (vec_id, _) in enumerate(valid_rows)}
    signs = {
        r.component: r.whitened / expected[2, r.component - 1]
        for r in actual
        if r.vec_id == 2
    }
    assert len(actual) == 32 * count and sorted(signs) == list(range(1, 33))
    for row in actual:
        index, sign = index_by_id[row.vec_id], round(signs[row.component])
        assert (row.n, row.deviation) == (count, (scaled[index] ** 2).sum())
        assert abs(row.whitened - sign * expected[index, row.component - 1]) < 1e-10
        assert math.isclose(
            row.explained,
            eigenvalues[-row.component] / eigenvalues.sum(),
            rel_tol=1e-12,
        )
        assert row.identity_error < 1e-12


def test_drops_zero_variance_components_and_returns_null_for_invalid_vectors(spark):
    collinear_rows = [(n, [n / 2, 3.0, float(n)]) for n in range(5)]
    df = embeddings(spark, [*collinear_rows, (9, None), (10, [math.nan])]).selectExpr(
        "*", "1 AS whitened"
    )
    model = whitening.fit_whitening(df, "embedding")
    whitened_df = whitening.whiten(df, "embedding", model)
    actual = dict(whitened_df.select("vec_id", "whitened").collect())
    assert model.explained == pytest.approx([1])
    assert [actual[n][0] for n in range(5)] == pytest.approx(
        (np.arange(5) - 2) / math.sqrt(2)
    )
    assert (actual[9], actual[10], len(actual[0])) == (None, None, 1)
    assert whitening.identity_error(df, "embedding") == pytest.approx(1)

    constant_df = embeddings(spark, [(n, [0.1, 0.7]) for n in range(7)])
    model = whitening.fit_whitening(constant_df, "embedding")
    assert whitening.whiten(constant_df, "embedding", model).first().whitened == []


def test_int64_overflow_returns_null_or_raises(spark, tmp_path):
    data_dir = write_embeddings(
        embeddings(spark, [(1, [4e9]), (2, [0.0]), (3, [-4e9])]), tmp_path
    )
    actual = whitening.whitened_embeddings(spark, data_dir).orderBy("vec_id").collect()
    assert [row.deviation for row in actual] == [None, 0, None]
    assert [row.whitened for row in actual] == pytest.approx([1.5**0.5, 0, -(1.5**0.5)])
    with pytest.raises(SparkRuntimeException, match="too large for a 64-bit grid"):
        whitening.quantise_with_offset(
            embeddings(spark, [(1, [1e30])]), 64, 0
        ).collect()
