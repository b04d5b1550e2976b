"""Computes the leading eigenpairs of a covariance matrix by spectrum slicing.

By Sylvester's law of inertia, ``V - shift * I = L D L^T`` has as many positive pivots in ``D`` as ``V`` has eigenvalues
above the shift. Bisection on that count isolates each eigenvalue, Rayleigh quotient iteration then converges to it
cubically, and two more counts, just below and just above the result, certify its rank in the spectrum.
"""

import math
from itertools import count

import numpy as np

_EPSILON = float(np.finfo(float).eps)
_MAX_ITERATIONS = 200


class EigenvalueCounter:
    """Counts the eigenvalues above a shift for a symmetric matrix with a norm of about 1.

    Householder reflections first reduce the matrix to tridiagonal form, which preserves the inertia at every shift.
    In that form the factorization is reliable without pivoting and takes one step per row.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        self._diagonal, self._beside = [], [0.0]
        while len(matrix):
            self._diagonal.append(float(matrix[0, 0]))
            reflector = matrix[1:, 0].copy()
            matrix = matrix[1:, 1:]
            self._beside.append(norm := float(np.linalg.norm(reflector)))
            if norm > _EPSILON**2:
                reflector[0] += math.copysign(norm, reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = 2 * (matrix @ reflector)
                update = np.outer(
                    reflector, product - (reflector @ product) * reflector
                )
                matrix = matrix - update - update.T

    def above(self, shift: float) -> int:
        pivot, n_positive = 1.0, 0
        for diagonal, off_diagonal in zip(self._diagonal, self._beside):
            pivot = diagonal - shift - off_diagonal * off_diagonal / pivot
            if abs(pivot) < _EPSILON**2:
                pivot = -(_EPSILON**2)
            n_positive += pivot > 0
        return n_positive


def leading_eigenpairs(
    covariance: np.ndarray, n_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``n_pairs`` largest eigenvalues in descending order, and their unit eigenvectors as rows.

    Eigenvalues that are indistinguishable from zero in double precision are omitted. Numerically equal eigenvalues
    get orthogonal vectors from their shared eigenspace. Each vector's largest-magnitude entry is positive.
    """
    n_dims = len(covariance)
    norm = float(np.linalg.norm(covariance))
    matrix = covariance / (norm or 1.0)
    tolerance = 8 * n_dims * _EPSILON
    inertia = EigenvalueCounter(matrix)
    values = []
    vectors = np.zeros((0, n_dims))
    for _ in range(min(n_pairs, inertia.above(4 * tolerance))):
        value, vector = _next_eigenpair(matrix, inertia, vectors, tolerance)
        values.append(min([value, *values]))
        vectors = np.vstack(
            [vectors, vector * np.sign(vector[np.abs(vector).argmax()])]
        )
    return norm * np.array(values), vectors


def _next_eigenpair(
    matrix: np.ndarray, inertia: EigenvalueCounter, found: np.ndarray, tolerance: float
) -> tuple[float, np.ndarray]:
    rank = len(found) + 1

    def bisect_interval(low: float, high: float) -> tuple[float, float]:
        midpoint = (low + high) / 2
        return (midpoint, high) if inertia.above(midpoint) >= rank else (low, midpoint)

    low, high = 0.0, 2.0
    while inertia.above(low) - inertia.above(high) > 1 and high - low > tolerance:
        low, high = bisect_interval(low, high)

    value = math.nan
    vector = np.random.default_rng(rank).normal(size=len(matrix))
    was_certified = False
    for _ in range(_MAX_ITERATIONS):
        # A Rayleigh quotient outside the interval would converge to another eigenvalue, so fall back to the midpoint.
        vector = _solve_shifted(
            matrix, value if low <= value <= high else (low + high) / 2, vector
        )
        for _ in range(2):
            vector -= found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        has_converged = np.linalg.norm(matrix @ vector - value * vector) <= tolerance
        has_expected_rank = (
            inertia.above(value + 2 * tolerance)
            < rank
            <= inertia.above(value - 2 * tolerance)
        )
        # Run one more iteration after the first certified one to refine the vector to full precision.
        if has_converged and has_expected_rank and was_certified:
            return value, vector
        was_certified, (low, high) = (
            has_converged and has_expected_rank,
            bisect_interval(low, high),
        )
    raise ArithmeticError(f"eigenvalue {rank} could not be certified")


def _solve_shifted(matrix: np.ndarray, shift: float, vector: np.ndarray) -> np.ndarray:
    """Solve ``(matrix - shift * I) x = vector`` up to scale, perturbing the shift if it is exactly an eigenvalue."""
    for attempt in count():
        try:
            solution = np.linalg.solve(
                matrix - (shift + attempt * _EPSILON) * np.eye(len(matrix)), vector
            )
        except np.linalg.LinAlgError:
            continue
        return solution / np.abs(solution).max()
