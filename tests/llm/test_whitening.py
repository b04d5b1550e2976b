"""Test spectrum slicing against LAPACK eigenvalues and whitening against a NumPy reference."""

import math

import numpy as np
import pytest

from lotloom.llm import spectrum
from lotloom.llm.spectrum import EigenvalueCounter, leading_eigenpairs
from lotloom.llm.whitening import (
    Moments,
    exact_deviation,
    fit_whitening,
    identity_error,
    compute_moments,
    whiten,
)
from tests.building import bag, table
from tests.llm.corpus import embeddings, with_conflicting_columns

SPECTRA = {
    "spread": np.linspace(9, 1, 40),
    "graded": 10.0 ** -np.arange(10),
    "close": 1 + 1e-9 * np.arange(12)[::-1],
    "too close to tell": 1 + 1e-14 * np.arange(12)[::-1],
    "repeated": np.repeat([5.0, 3.0, 1.0], 4),
    "huge": 1e100 * np.linspace(9, 1, 9),
    "deficient": np.r_[4.0, 4.0, 1.0, np.zeros(9)],
    "single": np.ones(1),
    "zero": np.zeros(3),
}


def make_matrix_with_spectrum(eigenvalues, is_rotated=True):
    basis, _ = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    matrix = basis * eigenvalues @ basis.T if is_rotated else np.diag(eigenvalues[::-1])
    return (matrix + matrix.T) / 2


def test_counts_eigenvalues_above_shift():
    eigenvalues = np.linspace(-0.3, 0.3, 31)
    counter = EigenvalueCounter(make_matrix_with_spectrum(eigenvalues))
    assert [counter.above(shift) for shift in eigenvalues - 1e-9] == list(
        range(31, 0, -1)
    )
    assert EigenvalueCounter(np.array([[0.0, 0.5], [0.5, 0.0]])).above(0.0) == 1


@pytest.mark.parametrize("is_rotated", [True, False])
@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_are_accurate_to_double_precision(name, is_rotated):
    expected = SPECTRA[name]
    matrix = make_matrix_with_spectrum(expected, is_rotated)
    tolerance = 1e-12 * expected[0]
    values, vectors = leading_eigenpairs(matrix, 8)
    assert values == pytest.approx(expected[expected > 0][:8], rel=0, abs=tolerance)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-13)
    assert vectors @ matrix == pytest.approx(
        values[:, None] * vectors, rel=0, abs=tolerance
    )


def test_isolated_eigenvalues_converge_in_few_iterations(monkeypatch):
    calls = []
    original_solve = spectrum._solve_shifted
    monkeypatch.setattr(
        spectrum,
        "_solve_shifted",
        lambda *args: calls.append(1) or original_solve(*args),
    )
    leading_eigenpairs(make_matrix_with_spectrum(SPECTRA["spread"]), 8)
    assert len(calls) <= 8 * 7


def test_whitens_vectors_with_large_mean(spark):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(600, 6)) @ rng.integers(-40, 40, (6, 6))).astype(
        np.int64
    ) + 10**9
    points[::3] = points[0]
    df = table(
        spark, "vec_id bigint, embedding array<bigint>", enumerate(points.tolist())
    ).repartition(5)
    model = fit_whitening(df, 4)
    values, vectors = (
        part[..., :-5:-1] for part in np.linalg.eigh(np.cov(points.T, bias=True))
    )
    assert (
        model.moments.count == 600
        and model.moments.sums.tolist() == points.sum(axis=0).tolist()
    )
    assert model.explained == pytest.approx(values / points.var(axis=0).sum(), rel=1e-9)

    whitened = whiten(df, model)
    expected = (
        (points - points.mean(axis=0))
        @ vectors
        / np.sqrt(values)
        * np.sign(np.diag(model.components @ vectors))
    )
    assert np.array(
        [row.whitened for row in whitened.orderBy("vec_id").collect()]
    ) == pytest.approx(expected, abs=1e-6)
    assert identity_error(whitened) < 1e-9
    assert identity_error(
        whiten(df, model._replace(variances=2 * model.variances))
    ) == pytest.approx(0.5)


def test_handles_invalid_vectors_duplicate_rows_and_column_name_conflicts(spark):
    valid = [(1, [1.0, 5.0]), (1, [1.0, 5.0]), (None, [3.0, 5.0]), (2, [3.0, 5.0])]
    invalid = list(enumerate([None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]], 3))
    model = fit_whitening(
        with_conflicting_columns(
            embeddings(spark, valid + invalid), "vector", "position"
        ),
        8,
    )
    whitened = whiten(
        with_conflicting_columns(
            embeddings(spark, [*valid, *invalid, (7, [1.0])]), "whitened", "vector"
        ),
        model,
    )
    expected = {(1, "[-1.0]"): 2, (None, "[1.0]"): 1, (2, "[1.0]"): 1} | {
        (vec_id, None): 1 for vec_id in range(3, 8)
    }
    assert (
        bag(whitened.filter("vector = 'mine'").selectExpr("vec_id", "string(whitened)"))
        == expected
    )


@pytest.mark.parametrize(
    "vectors",
    [[], [[]], [[0.1, 0.7]], [[0.1, 0.7]] * 7],
    ids=["none", "empty", "one", "copies"],
)
def test_zero_variance_vectors_have_no_components(spark, vectors):
    df = table(spark, "vec_id bigint, embedding array<double>", enumerate(vectors))
    whitened = whiten(df, fit_whitening(df, 8))
    assert [row.whitened for row in whitened.collect()] == [[]] * len(vectors)
    assert identity_error(whitened) == 0


@pytest.mark.parametrize("other", [[], [1.0]])
def test_rejects_vectors_of_different_lengths(spark, other):
    with pytest.raises(ValueError, match="different lengths"):
        compute_moments(embeddings(spark, [(1, [1.0, 2.0]), (2, other)]))


@pytest.mark.parametrize(
    ("n", "reach"),
    [(7, 500), (10**12, 500), (10**12, 10**6), (5, 10**15), (10**12, 10**9)],
)
def test_exact_deviation_matches_arbitrary_precision_up_to_38_digits(spark, n, reach):
    rng = np.random.default_rng(n % 100)
    points = 100_000 + rng.integers(-reach, reach, (30, 16))
    sums = 100_000 * n + rng.integers(-9 * n, 9 * n, 16)
    expected = [
        sum((n * x - total) ** 2 for x, total in zip(point, sums.tolist()))
        for point in points.tolist()
    ]
    df = table(spark, "id int, vector array<bigint>", list(enumerate(points.tolist())))
    result = df.select(
        "id", exact_deviation("vector", Moments(n, sums, sums / n, np.eye(16)))
    )
    assert dict(result.collect()) == {
        i: value if value < 10**38 else None for i, value in enumerate(expected)
    }
