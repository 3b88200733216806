"""Tests for embedding whitening. All vectors are synthetic except those from the sample dataset."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.tables import read_rows
from tieout.llm import queries
from tieout.llm.eigen import leading_eigenpairs
from tieout.llm.whitening import (
    MAX_DIMENSION,
    fit_whitening,
    identity_error,
    whiten_embeddings,
)

SPECTRA = st.lists(
    st.sampled_from([0, 1e-12, 1, 1 + 1e-15, 1 + 1e-9, 1.001, 3, -2]), min_size=1
)


def embeddings(spark, vectors, element_type="double"):
    rows = [
        (vec_id if vec_id % 50 else None, vector)
        for vec_id, vector in enumerate(vectors, 1)
    ]
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")


def assert_top_eigenpairs(matrix, count):
    values, vectors = leading_eigenpairs(matrix, count)
    tolerance = 1e-12 * (np.abs(matrix).max() or 1)
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1][:count]).max() <= tolerance
    assert np.abs(matrix @ vectors - vectors * values).max() <= tolerance
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() <= 1e-12


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(SPECTRA, st.booleans(), st.sampled_from([1e-150, 1, 1e150]), st.integers(1, 12))
def test_repeated_and_clustered_eigenvalues_have_orthogonal_eigenvectors(
    spectrum, is_rotated, scale, count
):
    size = len(spectrum)
    random_matrix = np.random.default_rng(size).normal(size=(size, size))
    basis = np.linalg.qr(random_matrix)[0] if is_rotated else np.eye(size)
    matrix = basis * spectrum @ basis.T
    assert_top_eigenpairs((matrix + matrix.T) * scale, count)


def test_eigensolver_handles_pathological_matrices():
    wilkinson = (
        np.diag(np.abs(np.arange(-10.0, 11))) + np.eye(21, k=1) + np.eye(21, k=-1)
    )
    glued_wilkinson = np.kron(np.eye(5), wilkinson) + 1e-14 * (
        np.eye(105, k=1) + np.eye(105, k=-1)
    )
    hilbert = 1 / (np.arange(40)[:, None] + np.arange(40) + 1)
    for matrix in (wilkinson, glued_wilkinson, hilbert, np.ones((30, 30))):
        assert_top_eigenpairs(matrix, len(matrix))


def test_whitening_matches_dense_solver_with_large_mean(spark):
    valid = np.random.default_rng(0).normal(size=(300, 12)) * np.arange(1, 13) + 1e8
    valid = np.concatenate([valid, np.repeat(valid[:1], 150, axis=0)])
    invalid = [
        None,
        [],
        [1.0] * 5,
        *([element] + [1.0] * 11 for element in (None, np.nan, np.inf, 1e200)),
    ]
    df = embeddings(spark, valid.tolist() + invalid)
    df = df.selectExpr("1 AS whitened", "*", "null AS vector", "2 AS EMBEDDING")
    whitening = fit_whitening(df, 5)
    result = whiten_embeddings(df, whitening)
    rows = [row.whitened for row in result.collect()]

    eigenvalues, components = np.linalg.eigh(np.cov(valid.T, bias=True))
    expected = ((valid - valid.mean(axis=0)) @ components / np.sqrt(eigenvalues))[
        :, :-6:-1
    ]
    actual = np.array(rows[: len(valid)])
    assert (whitening.n, rows[len(valid) :]) == (len(valid), [None] * len(invalid))
    assert np.abs(actual - expected * np.sign(actual[0] * expected[0])).max() < 1e-6
    assert whitening.explained == pytest.approx(
        eigenvalues[:-6:-1] / eigenvalues.sum(), rel=1e-9
    )
    assert identity_error(result, whitening) < 1e-12


@pytest.mark.parametrize(
    ("vectors", "n_components"),
    [
        ([], 0),
        ([None, [np.nan]], 0),
        ([[0.1, 0.7, 1e5]] * 7, 0),
        ([[0.1 * n, 0.3 * n, 5.0] for n in range(9)], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
    ids=["empty", "unusable", "all equal", "on a line", "tied"],
)
def test_drops_zero_variance_components(spark, vectors, n_components):
    whitening = fit_whitening(embeddings(spark, vectors))
    result = whiten_embeddings(embeddings(spark, vectors), whitening)
    assert len(whitening.variances) == n_components
    assert [len(row.whitened or []) for row in result.collect()] == [
        n_components
    ] * len(vectors)
    assert identity_error(result, whitening) < 1e-12


def test_rejects_embeddings_above_max_dimension(spark):
    with pytest.raises(ValueError, match="exceed"):
        fit_whitening(embeddings(spark, [[0.0] * (MAX_DIMENSION + 1)]))


def test_audit_is_exact_for_integer_vectors(spark):
    vectors = [[10**15 + 1, 0], [10**15, 10**8], [10**15, 1], [None, 1], [5], None]
    audit = queries.audit_whitening(embeddings(spark, vectors, "long"), 1).collect()
    column_sums = [sum(column) for column in zip(*vectors[:3])]
    expected = [
        sum((3 * x - total) ** 2 for x, total in zip(row, column_sums))
        for row in vectors[:3]
    ]
    assert [row[:4] for row in audit] == [
        (n, 1, 3, squared_norm) for n, squared_norm in enumerate(expected, 1)
    ]
    assert queries.audit_whitening(embeddings(spark, [], "long")).collect() == []


def test_whitened_sample_has_identity_covariance(spark, sample_dir):
    result = queries.whitened_embeddings(spark, sample_dir)
    rows = np.array([row.whitened for row in result.collect()])
    assert rows.shape == (len(read_rows(sample_dir, "embeddings")), 8)
    assert np.abs(rows.T @ rows / len(rows) - np.eye(8)).max() < 1e-12
