"""Check whitening against NumPy's eigensolver. All vectors are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pricesieve.llm import queries, spectral
from pricesieve.llm.spectral import eigenpairs, polar_factor
from pricesieve.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.corpora import collect_by_id, read_table_rows, write_corpus
from tests.made_up import INF, NAN, make_df

SCHEMA = "vec_id long, embedding array<double>"


def make_matrix_with_eigenvalues(eigenvalues, seed=0):
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    ).Q
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


def assert_valid_eigendecomposition(matrix):
    eigenvalues, eigenvectors = map(np.array, zip(*eigenpairs(matrix)))
    tolerance = 1e-12 * max(np.abs(eigenvalues).max(), 1e-300)
    assert eigenvalues == pytest.approx(np.linalg.eigvalsh(matrix)[::-1], abs=tolerance)
    assert eigenvectors @ eigenvectors.T == pytest.approx(
        np.eye(len(matrix)), abs=1e-12
    )
    assert matrix @ eigenvectors.T == pytest.approx(
        eigenvectors.T * eigenvalues, abs=tolerance
    )


def test_polar_factor_equals_matrix_sign_function():
    eigenvalues = np.array([9, 1, 1e-9, -1e-3, -4])
    assert polar_factor(make_matrix_with_eigenvalues(eigenvalues)) == pytest.approx(
        make_matrix_with_eigenvalues(np.sign(eigenvalues)), abs=1e-10
    )


@pytest.mark.parametrize(
    "matrix",
    [
        make_matrix_with_eigenvalues(np.linspace(1, 2, 96)),
        make_matrix_with_eigenvalues(10.0 ** np.arange(-14, 6)),
        make_matrix_with_eigenvalues(1 + 1e-13 * np.arange(12)),
        np.diag([1.0, 3.0, 2.0]),
        np.ones((9, 9)),
        np.zeros((4, 4)),
        np.eye(7, k=1) + np.eye(7, k=-1),
        np.array([[5.0]]),
    ],
    ids=[
        "close",
        "graded",
        "clustered",
        "diagonal",
        "rank one",
        "zero",
        "median is an eigenvalue",
        "single",
    ],
)
def test_edge_case_spectra(matrix):
    assert_valid_eigendecomposition(matrix)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([0.0, 1.0, 1.0 + 1e-14, 2.0, 1e-8, 1e6]),
        min_size=1,
        max_size=12,
    ),
    st.integers(0, 99),
)
def test_repeated_eigenvalues(eigenvalues, seed):
    assert_valid_eigendecomposition(
        make_matrix_with_eigenvalues(np.array(eigenvalues), seed)
    )


def test_first_eigenpair_does_not_require_full_decomposition(monkeypatch):
    matrix_sizes = []
    monkeypatch.setattr(
        spectral,
        "polar_factor",
        lambda matrix: matrix_sizes.append(len(matrix)) or polar_factor(matrix),
    )
    assert next(eigenpairs(make_matrix_with_eigenvalues(np.arange(64.0))))[
        0
    ] == pytest.approx(63)
    assert 3 <= len(matrix_sizes) <= 8


def test_whitens_correlated_vectors_with_large_mean(spark):
    matrix = 1e9 + np.random.default_rng(1).standard_normal(
        (900, 12)
    ) @ make_matrix_with_eigenvalues(np.geomspace(0.1, 50, 12))
    df = make_df(spark, list(enumerate(matrix.tolist())), SCHEMA).repartition(5)
    whitened_df = whiten(df, fit_whitening(df))
    actual = np.array(list(collect_by_id(whitened_df, "whitened").values()))
    assert np.cov(actual.T, bias=True) == pytest.approx(np.eye(12), abs=1e-7)
    assert identity_error(whitened_df) < 1e-7
    assert identity_error(df, "embedding") == pytest.approx(
        np.abs(np.cov(matrix.T, bias=True) - np.eye(12)).max()
    )


def test_returns_null_for_invalid_vectors_and_preserves_extra_columns(spark):
    valid_vectors = [
        [1.0, 0.0, 5.0],
        [-1.0, 0.0, 5.0],
        [0.0, 1.0, 5.0],
        [0.0, -1.0, 5.0],
    ] * 2
    invalid_vectors = [
        None,
        [],
        [1.0, None, 5.0],
        [NAN, 0.0, 5.0],
        [-INF, 0.0, 5.0],
        [1e300, 0.0, 5.0],
        [1.0] * 9000,
    ]
    df = make_df(
        spark, [(None, vector) for vector in valid_vectors + invalid_vectors], SCHEMA
    )
    df = df.withColumns(
        {
            name: lit("mine")
            for name in ("vector", "entries", "input0", "a.b", "whitened")
        }
    )
    whitening = fit_whitening(df)
    assert (whitening.moments.n, whitening.explained.tolist()) == (8, [0.5, 0.5])
    actual = whiten(df, whitening).collect()
    assert [row.whitened for row in actual[8:]] == [None] * len(invalid_vectors)
    assert actual[:4] == actual[4:8]
    assert [np.linalg.norm(row.whitened) for row in actual[:8]] == pytest.approx(
        [2**0.5] * 8
    )
    assert all(
        row[name] == "mine"
        for row in actual
        for name in ("vector", "entries", "input0", "a.b")
    )


@pytest.mark.parametrize(
    "vectors",
    [[], [None], [[0.1, 0.7]], [[0.1, 0.7]] * 7],
    ids=["none", "null", "one", "copies"],
)
def test_zero_variance_input_has_no_components(spark, tmp_path, vectors):
    df = make_df(spark, list(enumerate(vectors)), SCHEMA)
    assert list(collect_by_id(whiten(df, fit_whitening(df)), "whitened").values()) == [
        vector and [] for vector in vectors
    ]
    assert queries.embedding_whitening(
        spark, write_corpus(tmp_path, embeddings=list(enumerate(vectors)))
    ).isEmpty()


def test_report_matches_numpy_reference(spark, sample_dir):
    ids, vectors = zip(
        *sorted(read_table_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    )
    x = np.floor(1024 * np.array(vectors)).astype(np.int64) + 100_000
    n = len(ids)
    eigenvalues, components = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(x.T, bias=True))
    )
    expected = (x - x.mean(axis=0)) @ components[:, :8] / np.sqrt(eigenvalues[:8])

    report = (
        queries.embedding_whitening(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    assert (
        report.column_names
        == "vec_id component n deviation whitened explained identity_error".split()
    )
    actual = {
        name: report[name].to_numpy().reshape(n, 8) for name in report.column_names
    }
    assert (
        (actual["vec_id"].T == ids).all()
        and (actual["component"] == range(1, 9)).all()
        and (actual["n"] == n).all()
    )
    assert (actual["deviation"].T == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert actual["whitened"] == pytest.approx(
        expected * np.sign(expected[0] * actual["whitened"][0]), abs=1e-9
    )
    assert actual["explained"][0] == pytest.approx(eigenvalues[:8] / eigenvalues.sum())
    assert actual["identity_error"].max() < 1e-12
