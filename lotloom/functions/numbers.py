"""Numeric helpers for handling null, NaN and infinity, and for summing quantities exactly."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from lotloom.functions.columns import ColumnLike, as_column

TOTAL_QUANTITY_TYPE = "decimal(28,3)"


def is_finite(value: ColumnLike) -> Column:
    """Return false for null, NaN and both infinities. Spark sorts NaN above infinity, so two comparisons suffice."""
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def zero_non_finite(value: ColumnLike) -> Column:
    return when(is_finite(value), as_column(value)).otherwise(0.0)


def safe_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide two columns, returning 0 if the result is null, undefined or infinite."""
    return zero_non_finite(try_divide(numerator, denominator))


def sum_quantity(quantity: ColumnLike) -> Column:
    """Sum a quantity column exactly, returning 0 for empty or all-null input."""
    return coalesce(F.sum(quantity), lit(0)).cast(TOTAL_QUANTITY_TYPE)


def sum_counts(count: ColumnLike) -> Column:
    """Sum partial counts, returning 0 for empty or all-null input."""
    return coalesce(F.sum(count), lit(0))
