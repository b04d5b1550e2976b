"""Range partitioning of a table into evenly sized slices, using sampled quantiles of any sortable column."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from lotloom.functions.times import timestamp_ntz_lit
from lotloom.sources.database import quote_identifier

# This sample size gives a standard error of about 2% in slice size.
SAMPLES_PER_SLICE = 2_000


@dataclass(frozen=True)
class Slicing:
    """A range partitioning on ``column``. Slice 0 holds nulls, and ``bounds`` are inclusive upper bounds from slice 1.

    The last slice holds any rows above all ``bounds``. Equal values always fall in the same slice.
    """

    column: str
    bounds: Sequence[object]

    @classmethod
    def from_sample(cls, sample_df: DataFrame, n_slices: int) -> "Slicing":
        """Build at most ``n_slices`` quantile ranges from ``sample_df``, a single column small enough to collect."""
        if n_slices < 1:
            raise ValueError("at least one slice is needed")
        (column,) = sample_df.columns
        values = sample_df.toArrow()[column].drop_null().sort()
        bound_indices = [
            math.ceil(i * len(values) / n_slices) - 1
            for i in range(1, n_slices)
            if len(values)
        ]
        return cls(
            column,
            values.take(bound_indices).unique().to_pylist() if bound_indices else [],
        )

    def number(self) -> Column:
        """Return each row's slice number, found by binary search. Strings are compared by code point."""
        value = col(self.column)

        def binary_search(low: int, high: int) -> Column:
            if low == high:
                return lit(low + 1)
            bound = self.bounds[mid := (low + high) // 2]
            is_naive_datetime = isinstance(bound, datetime) and bound.tzinfo is None
            in_lower_half = value <= (
                timestamp_ntz_lit(bound) if is_naive_datetime else lit(bound)
            )
            return when(in_lower_half, binary_search(low, mid)).otherwise(
                binary_search(mid + 1, high)
            )

        return when(value.isNull(), 0).otherwise(binary_search(0, len(self.bounds)))

    def conditions(self) -> list[str]:
        """Return one SQL predicate per slice, to push down to the database.

        Each predicate checks all preceding bounds, so every row matches exactly one even if the database's
        collation differs from Spark's.
        """
        column = quote_identifier(self.column)
        literals = list(filter(None, map(_to_sql_literal, self.bounds)))
        lower_predicates = [
            f"{column} IS NOT NULL",
            *(f"{column} > {literal}" for literal in literals),
        ]
        ranges = (
            [*lower_predicates[: i + 1], f"{column} <= {literal}"]
            for i, literal in enumerate(literals)
        )
        return [f"{column} IS NULL", *map(" AND ".join, [*ranges, lower_predicates])]


def _to_sql_literal(bound: object) -> str | None:
    """Return the SQL literal for ``bound``, or ``None`` if it has none. Altering or omitting a bound drops no rows."""
    match bound:
        case str():
            # Databases handle backslashes and control characters differently, so truncate before the first one.
            return "'" + re.match(r"[^\\\x00-\x1f]*", bound)[0].replace("'", "''") + "'"
        case datetime():
            return f"{{ts '{bound.replace(tzinfo=None).isoformat(sep=' ')}'}}"
        case date():
            return f"{{d '{bound}'}}"
        case float():
            return f"{bound:.16E}" if math.isfinite(bound) else None
        case Decimal():
            return f"{bound:f}"
        case bytes():
            return f"X'{bound.hex()}'"
        case int():
            return str(bound)
    raise TypeError(f"a database cannot be sliced by values such as {bound!r}")
