"""Exact quantiles per group, without holding a group's values in one task as ``percentile`` does."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from lotloom.operators.ordered import group_sum, running_sum, apply_window_measures
from lotloom.storage import materialize


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, **probabilities: Fraction
) -> DataFrame:
    """Return ``value_count`` and one quantile column per probability for each key.

    Each quantile is the value at 1-based rank ``ceil(probability * n)``. Nulls are ignored, and keys with only
    null values are omitted.
    """
    histogram_df = (
        df.filter(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(count("*").alias("_rows"))
    )
    cumulative_df = apply_window_measures(
        materialize(histogram_df),
        keys,
        [value],
        _reached=running_sum("_rows"),
        _total=group_sum("_rows"),
    )
    quantiles = []
    for name, probability in probabilities.items():
        reaches_rank = (
            col("_reached") * probability.denominator
            >= col("_total") * probability.numerator
        )
        quantiles.append(F.min(when(reaches_rank, col(value))).alias(name))
    return cumulative_df.groupBy(*keys).agg(
        F.sum("_rows").alias("value_count"), *quantiles
    )
