"""Helpers for vector columns: validation, fixed-point quantization and NumPy conversion."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, floor, forall, lit, transform


def is_valid_vector(vector: Column | str) -> Column:
    """Check that the vector is non-null and all of its elements are finite numbers."""
    return coalesce(
        forall(vector, lambda value: F.abs(value.cast("double")) < math.inf), lit(False)
    )


def quantize_vector(vector: Column | str, scale: int, offset: int = 0) -> Column:
    """Quantize each element ``x`` of a valid vector to the 64-bit integer ``floor(scale * x) + offset``."""
    return transform(vector, lambda value: floor(value.cast("double") * scale) + offset)


def get_distinct_dimensions(df: DataFrame, vector_column: str) -> list[int]:
    """Return the distinct vector lengths in ascending order. The maximum length bounds the number of rows collected."""
    return sorted(
        length
        for (length,) in df.select(array_size(vector_column))
        .dropna()
        .distinct()
        .collect()
    )


def to_numpy_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert to a matrix with one row per non-null vector. Each must have ``dim`` elements."""
    return np.asarray(pc.list_flatten(vectors)).reshape(
        len(vectors) - vectors.null_count, dim
    )
