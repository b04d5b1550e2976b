"""Test threshold-algorithm clustering against brute-force k-means."""

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from lotloom.llm.clustering import cluster_embeddings
from lotloom.llm.threshold_walk import UNKNOWN_DISTANCE, SortedLists
from tests.building import bag
from tests.llm.corpus import embeddings, with_conflicting_columns


def pairwise_squared_distances(points, centroids):
    return np.square(points[:, None] - centroids).sum(axis=2)


def reference_kmeans(rows, k, rounds, seed):
    """Return each row's (id, cluster, squared distance) and the final centroids."""
    ids, vectors = zip(*rows)
    points = np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(
        np.int64
    )
    sampling_keys = [
        "last" if vec_id is None else sha256(f"{seed}:{vec_id}".encode()).hexdigest()
        for vec_id in ids
    ]
    centroids = np.array(
        [point for _, point in sorted(zip(sampling_keys, points.tolist()))[:k]]
    )
    for _ in range(rounds):
        nearest = pairwise_squared_distances(points, centroids).argmin(axis=1)
        for cluster in set(nearest):
            centroids[cluster] = (
                points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
            )
    distances = pairwise_squared_distances(points, centroids)
    return (
        list(
            zip(ids, distances.argmin(axis=1).tolist(), distances.min(axis=1).tolist())
        ),
        centroids.tolist(),
    )


def assert_matches_reference_kmeans(clustering, rows, k, rounds, seed):
    assignments, centroids = reference_kmeans(rows, k, rounds, seed)
    assert bag(clustering.members) == Counter(assignments)
    distances_by_cluster = [
        [distance for _, label, distance in assignments if label == cluster]
        for cluster in range(len(centroids))
    ]
    expected = [
        (cluster, centroids[cluster], len(distances), sum(distances))
        for cluster, distances in enumerate(distances_by_cluster)
    ]
    assert sorted(map(tuple, clustering.clusters.collect())) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 4).flatmap(
        lambda dimension: arrays(np.int64, (24, dimension), elements=st.integers(-4, 4))
    ),
    st.data(),
)
def test_search_finds_nearest_centroid_and_breaks_ties_by_index(points, data):
    centroids = points[: data.draw(st.integers(1, 12))]
    labels, distances = SortedLists(centroids).nearest(points)
    exact_distances = pairwise_squared_distances(points, centroids)
    assert (labels == exact_distances.argmin(axis=1)).all() and (
        distances == exact_distances.min(axis=1)
    ).all()


def test_search_continues_when_lower_bound_equals_best_distance():
    assert SortedLists(np.array([[-3], [3], [9]])).walk(np.array([[0]])).tolist() == [
        [9, 9, UNKNOWN_DISTANCE]
    ]


def test_search_prunes_most_well_separated_centroids():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-100_000, 100_000, (500, 4))
    points = centroids[rng.integers(500, size=200)] + rng.integers(-300, 300, (200, 4))
    distances = SortedLists(centroids).walk(points)
    assert (
        distances.argmin(axis=1)
        == pairwise_squared_distances(points, centroids).argmin(axis=1)
    ).all()
    assert (distances != UNKNOWN_DISTANCE).mean() < 0.03


def test_raises_on_distance_overflow():
    with pytest.raises(OverflowError, match="lower the scale"):
        SortedLists(np.zeros((1, 64), np.int64)).nearest(np.full((1, 64), -(2**40)))


@pytest.mark.parametrize("rounds", [0, 4])
def test_matches_reference_with_many_duplicate_vectors(spark, rounds):
    vectors = np.random.default_rng(1).normal(size=(900, 5))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -20))
    clustering = cluster_embeddings(
        embeddings(spark, rows), k=12, dimension=5, rounds=rounds, seed=3
    )
    assert_matches_reference_kmeans(clustering, rows, 12, rounds, 3)


def test_excludes_invalid_vectors_and_keeps_null_or_duplicate_ids(spark):
    valid_rows = [
        (1, [0.5, 1.0]),
        (1, [0.5, 1.0]),
        (1, [-0.3, 1.0]),
        (None, [0.0, -0.0]),
        (2, [-0.0001, 7.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [9.0, 9.0, 9.0],
    ]
    df = with_conflicting_columns(
        embeddings(spark, [*valid_rows, *enumerate(invalid_vectors, 3)]),
        "vector",
        "cluster",
        "distance",
        "draw",
    )
    assert_matches_reference_kmeans(
        cluster_embeddings(df, k=8, dimension=2), valid_rows, 8, 10, 0
    )


def test_empty_input_returns_empty_results(spark):
    assignments_df, clusters_df = cluster_embeddings(
        embeddings(spark, []), k=8, dimension=2
    )
    assert assignments_df.collect() == clusters_df.collect() == []
