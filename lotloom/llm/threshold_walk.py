"""Nearest-centroid search using Fagin's threshold algorithm, in exact integer arithmetic.

Each dimension has a list of the centroids sorted by that coordinate. A query scans every list outward from its own
coordinate and computes the full distance to each centroid it visits. In every dimension, an unvisited centroid is at
least as far away as the scan frontier. The scan therefore stops once the sum of squared frontier gaps strictly exceeds
the best distance; on equality, an unvisited centroid with a lower index could still tie.
"""

import math

import numpy as np

UNKNOWN_DISTANCE = np.iinfo(np.int64).max

# Pads both ends of each list so that a scan never goes out of bounds.
_DISTANCE_SENTINEL = 1 << 62
_VALUES_PER_BATCH = 1 << 18


class SortedLists:
    """Per-dimension sorted lists over the rows of ``centroids``. Requires at least one centroid."""

    def __init__(self, centroids: np.ndarray) -> None:
        self._centroids = _validate_range(centroids)
        centroid_ids = np.argsort(centroids.T, axis=1, kind="stable")
        self._numbers = np.pad(centroid_ids, ((0, 0), (1, 1)))
        self._values = np.pad(
            np.sort(centroids.T, axis=1),
            ((0, 0), (1, 1)),
            constant_values=(-_DISTANCE_SENTINEL, _DISTANCE_SENTINEL),
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each point's nearest centroid, breaking ties by lowest index."""
        k, n_dims = self._centroids.shape
        n_batches = (
            len(points) * max(k, n_dims * min(k, n_dims)) // _VALUES_PER_BATCH + 1
        )
        distance_batches = map(
            self.walk,
            np.array_split(
                _validate_range(points), min(n_batches, max(len(points), 1))
            ),
        )
        centroid_ids, distances = zip(
            *((batch.argmin(axis=1), batch.min(axis=1)) for batch in distance_batches)
        )
        return np.concatenate(centroid_ids), np.concatenate(distances)

    def walk(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each centroid, or ``UNKNOWN_DISTANCE`` if not visited."""
        (k, n_dims), values, centroid_ids = (
            self._centroids.shape,
            self._values.ravel(),
            self._numbers.ravel(),
        )
        distances = np.full((len(points), k), UNKNOWN_DISTANCE)
        active = np.arange(len(points))
        upper = np.column_stack(
            list(map(np.searchsorted, self._values, points.T))
        ) + np.arange(n_dims) * (k + 2)
        for depth in range(k):
            lower = upper - depth - 1
            upper_gap = values[upper] - points
            lower_gap = points - values[lower]
            use_upper = upper_gap <= lower_gap
            frontier = np.minimum(upper_gap, lower_gap)
            should_continue = np.square(frontier).sum(axis=1) <= distances[active].min(
                axis=1
            )
            if not should_continue.any():
                break
            positions = np.where(use_upper, upper, lower)[should_continue]
            upper = (upper + use_upper)[should_continue]
            points = points[should_continue]
            active = active[should_continue]

            is_visited = np.zeros((len(points), k), bool)
            np.put_along_axis(is_visited, centroid_ids[positions], True, axis=1)
            point, centroid = np.nonzero(
                is_visited & (distances[active] == UNKNOWN_DISTANCE)
            )
            distances[active[point], centroid] = np.square(
                points[point] - self._centroids[centroid]
            ).sum(axis=1)
        return distances


def _validate_range(points: np.ndarray) -> np.ndarray:
    limit = math.isqrt(UNKNOWN_DISTANCE // points.shape[1]) // 2
    if points.size and not -limit <= points.min() <= points.max() <= limit:
        raise OverflowError(
            f"components beyond ±{limit} have no exact squared distance in 64 bits; lower the scale"
        )
    return points
