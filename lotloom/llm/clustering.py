"""K-means clustering of embeddings: Lloyd's algorithm, with the threshold algorithm for nearest-centroid search.

Vectors are quantized to fixed point, so sums are exact and the result is independent of partitioning and task retries.
Vectors are never shuffled: each task pre-aggregates its rows into one sum per cluster, so skewed cluster sizes add no
cost. Only the ``k`` centroids pass through the driver.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    lit,
    posexplode,
    sha2,
)

from lotloom.llm.arrays import to_list_array
from lotloom.llm.frames import map_batches, with_struct_fields
from lotloom.llm.threshold_walk import SortedLists
from lotloom.llm.vectors import to_numpy_matrix, quantize_vector, is_valid_vector
from lotloom.storage import materialize, scratch_scope

_EXACT_SUM_TYPE = "decimal(38,0)"


class ClusteringResult(NamedTuple):
    """``members`` has ``vec_id``, ``cluster`` and the squared ``distance`` of each vector.

    ``clusters`` has ``cluster``, ``centroid``, ``size`` and ``cluster_inertia``, in at most ``k`` rows.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_embeddings(
    df: DataFrame,
    k: int,
    dimension: int,
    rounds: int = 10,
    seed: int = 0,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> ClusteringResult:
    """Cluster the vectors that have exactly ``dimension`` finite components, each quantized to ``floor(scale * x)``.

    Other rows are filtered out, and other columns are ignored. Rows with null or duplicate ids are included. With
    fewer than ``k`` vectors there are as many clusters as vectors, so empty input returns empty DataFrames. Components
    too large for an exact 64-bit distance raise an error.
    """
    if k < 1 or dimension < 1:
        raise ValueError("k and dimension must be positive")
    valid_df = df.filter(
        is_valid_vector(vector_column) & (F.size(vector_column) == dimension)
    )
    vectors = valid_df.select(
        col(id_column).alias("vec_id"),
        quantize_vector(vector_column, scale).alias("vector"),
    )
    with scratch_scope(df.sparkSession):
        materialized = materialize(vectors)
        centroids = fit_centroids(
            materialized, init_centroids(materialized, k, dimension, seed), rounds
        )
    members = materialize(assign_clusters(vectors, centroids).drop("vector"))
    return ClusteringResult(members, _summarize_clusters(members, centroids))


def init_centroids(vectors: DataFrame, k: int, dimension: int, seed: int) -> np.ndarray:
    """Select the ``k`` vectors with the lowest SHA-256 of ``seed:vec_id``. Null ids sort last; ties break by vector."""
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sample = (
        vectors.select(sample_key.alias("draw"), "vector")
        .orderBy(asc_nulls_last("draw"), "vector")
        .limit(k)
    )
    return np.array([row.vector for row in sample.collect()], np.int64).reshape(
        -1, dimension
    )


def fit_centroids(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> np.ndarray:
    """Iteratively update each centroid to the floored mean of its cluster. Empty clusters keep their centroid."""
    for _ in range(rounds if len(centroids) else 0):
        new_centroids = centroids.copy()
        for cluster, position, total, size in _cluster_sums(
            vectors, centroids
        ).collect():
            new_centroids[cluster, position] = int(total) // size
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest ``cluster`` and squared ``distance`` for each integer ``vector``. Ties use the lowest index."""

    def make_assigner() -> Callable[[pa.Array], pa.Array]:
        centroid_index = SortedLists(centroids)

        def assign(batch: pa.Array) -> pa.Array:
            clusters, distances = centroid_index.nearest(
                to_numpy_matrix(batch, centroids.shape[1])
            )
            return pa.StructArray.from_arrays(
                [clusters.astype(np.int32), distances], ["cluster", "distance"]
            )

        return assign

    return with_struct_fields(
        vectors, map_batches("vector", "cluster int, distance bigint", make_assigner)
    )


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return ``cluster``, ``position``, ``total`` and ``size`` for each component of each non-empty cluster."""
    k, dimension = centroids.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        centroid_index = SortedLists(centroids)
        totals = np.zeros_like(centroids)
        sizes = np.zeros(k, np.int64)
        for batch in batches:
            points = to_numpy_matrix(batch["vector"], dimension)
            clusters, _ = centroid_index.nearest(points)
            np.add.at(totals, clusters, points)
            sizes += np.bincount(clusters, minlength=k)
        yield pa.record_batch(
            {
                "cluster": np.arange(k),
                "totals": _matrix_to_list_array(totals),
                "size": sizes,
            }
        ).filter(sizes > 0)

    partial_sums = vectors.select("vector").mapInArrow(
        aggregate_partition, "cluster bigint, totals array<bigint>, size bigint"
    )
    components = partial_sums.select(
        "cluster", "size", posexplode("totals").alias("position", "total")
    )
    return components.groupBy("cluster", "position").agg(
        F.sum(col("total").cast(_EXACT_SUM_TYPE)), F.sum("size")
    )


def _summarize_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    sizes, inertias = np.zeros((2, len(centroids)), np.int64)
    for cluster, size, inertia in (
        members.groupBy("cluster").agg(count("*"), F.sum("distance")).collect()
    ):
        sizes[cluster], inertias[cluster] = size, inertia
    columns = {
        "cluster": np.arange(len(centroids), dtype=np.int32),
        "centroid": _matrix_to_list_array(centroids),
    }
    return members.sparkSession.createDataFrame(
        pa.table(columns | {"size": sizes, "cluster_inertia": inertias})
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
