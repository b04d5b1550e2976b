"""PCA whitening: project embeddings onto their leading principal components and scale to unit variance.

Fitting takes two passes over the data, one for the mean and one for the scatter matrix. Each task aggregates its rows
into a single matrix, so no vectors are shuffled and the driver collects only O(dim ** 2) values. ``spectrum`` computes
the principal components from that matrix.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode_outer, size, when

from lotloom.llm.arrays import to_list_array, lengths_to_offsets
from lotloom.llm.frames import map_batches
from lotloom.llm.spectrum import leading_eigenpairs
from lotloom.llm.vectors import to_numpy_matrix, is_valid_vector

_DECIMAL_PRECISION = 38


class Moments(NamedTuple):
    """Vector count, per-dimension ``sums`` (exact for integers), mean and population covariance."""

    count: int
    sums: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray


class WhiteningModel(NamedTuple):
    """Principal ``components`` (one per row, by descending variance) and the ``moments`` they were fitted on."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def compute_moments(df: DataFrame, vector_column: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors, which must have the same length.

    Duplicate rows are included. Empty input returns empty moments.
    """
    vectors_df = df.filter(is_valid_vector(vector_column)).select(
        col(vector_column).alias("vector")
    )
    elements_df = vectors_df.select(
        posexplode_outer("vector").alias("position", "value")
    )
    stats_df = elements_df.groupBy("position").agg(
        F.count("*"), F.sum("value"), F.min("value"), F.max("value")
    )
    stats = (
        stats_df.toDF("position", "n", "sum", "least", "greatest")
        .toArrow()
        .sort_by("position")
    )
    if stats["position"].null_count == len(stats):
        return Moments(
            sum(stats["n"].to_pylist()), np.zeros(0), np.zeros(0), np.zeros((0, 0))
        )
    if stats["position"].null_count or len(stats["n"].unique()) > 1:
        raise ValueError(
            "vectors of different lengths have no common covariance; fit each length by itself"
        )
    count = stats["n"][0].as_py()
    sums = stats["sum"].to_numpy()
    dim = len(stats)
    # Clip the mean so that rounding error in the sum cannot give a constant dimension nonzero variance.
    mean = np.clip(
        sums / count, stats["least"].to_numpy(), stats["greatest"].to_numpy()
    )

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((dim, dim))
        for batch in batches:
            centred = to_numpy_matrix(batch["vector"], dim) - mean
            scatter += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(scatter))
        yield pa.record_batch(
            {"cell": flat_indices, "product": scatter.ravel()[flat_indices]}
        )

    scatter_sums = (
        vectors_df.mapInArrow(compute_partial_scatter, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    upper_triangle = np.zeros((dim, dim))
    upper_triangle.flat[scatter_sums["cell"].to_numpy()] = (
        scatter_sums["sum(product)"].to_numpy() / count
    )
    return Moments(count, sums, mean, upper_triangle + np.triu(upper_triangle, 1).T)


def fit_whitening(
    df: DataFrame, n_components: int, vector_column: str = "embedding"
) -> WhiteningModel:
    """Fit the leading principal components on all non-null vectors that contain only finite numbers.

    Zero-variance directions cannot be scaled to unit variance, so the model has fewer than ``n_components`` if the
    data has lower rank, and none if the input is empty or all vectors are identical. Components with equal variance
    form an orthonormal basis of their shared eigenspace. Raises ``ValueError`` if vector lengths differ.
    """
    moments = compute_moments(df, vector_column)
    return WhiteningModel(
        moments, *leading_eigenpairs(moments.covariance, n_components)
    )


def whiten(
    df: DataFrame, model: WhiteningModel, vector_column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column: the centred vector projected onto each component, divided by its standard deviation.

    The result is null if the vector is null, contains a null or non-finite value, or does not match the model's
    dimension. An existing ``whitened`` column is overwritten; other columns and duplicate rows are preserved. Empty
    input returns no rows.
    """
    mean = model.moments.mean
    projection = model.components.T / np.sqrt(model.variances)

    def whiten_batch(vectors: pa.Array) -> pa.Array:
        whitened = (to_numpy_matrix(vectors, len(mean)) - mean) @ projection
        lengths = np.asarray(vectors.is_valid()) * projection.shape[1]
        return to_list_array(
            whitened.ravel(), lengths_to_offsets(lengths), vectors.is_null()
        )

    valid_vector = when(
        is_valid_vector(vector_column) & (size(vector_column) == len(mean)),
        col(vector_column),
    )
    return df.withColumn(
        "whitened", map_batches(valid_vector, "array<double>", lambda: whiten_batch)
    )


def exact_deviation(vector: Column | str, moments: Moments) -> Column:
    """Compute the exact squared distance of a valid integer vector from the mean, scaled by ``n ** 2``.

    This is the sum of ``(n * x - S) ** 2``, where ``S`` is ``moments.sums``. It overflows 64 bits at a few million
    vectors, so the result is a decimal that is null only beyond 38 digits. Decomposing ``S`` into
    ``n * centre + remainder`` keeps the per-element terms small, as they are products of deviations from the centre.
    """
    n, (centre, remainder) = moments.count, np.divmod(
        moments.sums, max(moments.count, 1)
    )
    remainder_sq_norm = sum(x * x for x in remainder.tolist())

    def compute_deviations(vectors: pa.Array) -> pa.Array:
        deltas = to_numpy_matrix(vectors, len(centre)) - centre
        max_abs_delta = int(np.abs(deltas).max(initial=0))
        if len(centre) * max_abs_delta * max(max_abs_delta, n) >= 1 << 63:
            deltas = deltas.astype(object)
        sq_norms = (deltas * deltas).sum(axis=1).astype(object)
        cross_terms = (deltas @ remainder).astype(object)
        result = n * n * sq_norms - 2 * n * cross_terms + remainder_sq_norm
        return pa.array(
            np.where(result < 10**_DECIMAL_PRECISION, result, None).tolist(),
            pa.decimal128(_DECIMAL_PRECISION),
        )

    return map_batches(
        vector, f"decimal({_DECIMAL_PRECISION},0)", lambda: compute_deviations
    )


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute difference between the ``whitened`` column's covariance and the identity matrix."""
    covariance = compute_moments(whitened_df, "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))
