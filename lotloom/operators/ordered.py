"""Skew-tolerant window functions: running totals, row numbers and lag/lead over groups of any size.

A standard window sorts each group in one task, which stalls when one order or lot holds a third of the table.
``apply_window_measures`` samples the table to find such groups and range-partitions them into slices. Each slice gets
its own window, and a small table of per-slice aggregates supplies the carry-over from the rest of the group.
Sampling only affects load balancing: the result does not depend on the slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    from_json,
    get,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from lotloom.functions.columns import ColumnLike, as_column
from lotloom.operators.joins import join_lookup
from lotloom.storage import materialize

SLICE_ROWS_SETTING = "spark.lotloom.sliceRows"
DEFAULT_SLICE_ROWS = 25_000

# Limits everything this module collects or broadcasts. Larger inputs get larger slices rather than more of them.
MAX_SLICE_BOUNDARIES = 16_384

# Slicing takes two extra passes, so it is only worthwhile if a group spans at least this many slices.
_MIN_SLICES = 4

_SAMPLES_PER_SLICE = 20
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be evaluated per slice and then combined."""

    within: Callable[[WindowSpec], Column]
    """Computes the slice-local value, given the slice's window."""
    summary: Callable[[Column], Column]
    """Aggregates a whole slice, given each row's sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over, given the slice aggregates and a window over the group's slices."""
    combine: Callable[[Column, Column], Column]
    """Computes the final value from the slice-local value and the carry-over, which may be null."""


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def running_sum(value: ColumnLike) -> WindowMeasure:
    """Return the cumulative sum up to and including the current row, treating nulls as 0."""
    return WindowMeasure(
        lambda window: F.sum(value).over(_running_frame(window)),
        lambda _: F.sum(value),
        lambda slice_sums, window: F.sum(slice_sums).over(_before(window)),
        _null_safe_add,
    )


def group_sum(value: ColumnLike) -> WindowMeasure:
    """Return the sum over the whole group, treating nulls as 0."""
    return WindowMeasure(
        lambda window: F.sum(value).over(_unbounded_frame(window)),
        lambda _: F.sum(value),
        lambda slice_sums, window: F.sum(slice_sums).over(_unbounded_frame(window)),
        lambda own, group_total: coalesce(group_total, own, lit(0)),
    )


def preceding_max(value: ColumnLike) -> WindowMeasure:
    """Return the maximum value over the preceding rows in the group."""
    return WindowMeasure(
        lambda window: F.max(value).over(_before(window)),
        lambda _: F.max(value),
        lambda slice_maxima, window: F.max(slice_maxima).over(_before(window)),
        greatest,
    )


def last_non_null(value: ColumnLike) -> WindowMeasure:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return WindowMeasure(
        lambda window: last(value, ignorenulls=True).over(_running_frame(window)),
        lambda sort_key: max_by(value, when(as_column(value).isNotNull(), sort_key)),
        lambda last_values, window: last(last_values, ignorenulls=True).over(
            _before(window)
        ),
        coalesce,
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a struct of ``columns`` from the previous row, or null for the first row in a group."""
    return WindowMeasure(
        lambda window: lag(struct(*columns)).over(window),
        lambda sort_key: max_by(struct(*columns), sort_key),
        lambda last_rows, window: lag(last_rows).over(window),
        coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Return a struct of ``columns`` from the next row, or null for the last row in a group."""
    return WindowMeasure(
        lambda window: lead(struct(*columns)).over(window),
        lambda sort_key: min_by(struct(*columns), sort_key),
        lambda first_rows, window: lead(first_rows).over(window),
        coalesce,
    )


def nulls_last(*columns: str) -> list[Column]:
    """Return sort expressions for ``apply_window_measures`` that order each column with nulls last."""
    return [expr for name in columns for expr in (col(name).isNull(), col(name))]


def apply_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted by ``order_by`` ascending, nulls first.

    Ties are ordered arbitrarily, so ``order_by`` should distinguish all rows that are not
    interchangeable. ``df`` is read more than once: materialize it first if it is expensive to compute.
    """
    boundaries = _sample_slice_boundaries(df, keys, order_by)
    if not boundaries:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {
                name: m.combine(m.within(window), lit(None))
                for name, m in measures.items()
            }
        )
    if len(set(boundaries)) < len(boundaries):
        # More rows share a sort key than fit in one slice. A materialized row ID breaks ties so they can be split.
        df = materialize(df.withColumn("_serial", monotonically_increasing_id()))
        order_by = [*order_by, "_serial"]
        boundaries = _sample_slice_boundaries(df, keys, order_by)
    return _apply_measures_by_slice(df, keys, order_by, boundaries, measures).drop(
        "_serial"
    )


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> list[str]:
    """Return JSON-encoded sort keys that split oversized groups into slices of roughly equal size."""
    rows_per_slice = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    fraction = stride / rows_per_slice
    group_sizes_df = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_sampled"))
    )
    slices_per_group = floor(col("_sampled") / stride)
    total_slices, max_slices = group_sizes_df.agg(
        F.sum(slices_per_group), F.max(slices_per_group)
    ).first()
    if (max_slices or 0) < _MIN_SLICES:
        return []
    sample_df = df.select(*keys, _position(keys, order_by)).sample(
        fraction * min(1.0, MAX_SLICE_BOUNDARIES / 2 / total_slices), seed=0
    )
    ranked_df = sample_df.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_position"))
    )
    boundaries_df = ranked_df.filter(col("_rank") % stride == 0).select(
        to_json("_position", _JSON_TIMESTAMP_OPTIONS)
    )
    return [boundary for (boundary,) in boundaries_df.take(MAX_SLICE_BOUNDARIES)]


def _apply_measures_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    boundaries: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    keyed_df = df.select("*", _position(keys, order_by))
    boundary_schema = ArrayType(keyed_df.schema["_position"].dataType)
    boundary_array = sort_array(
        from_json(
            lit(f"[{','.join(boundaries)}]"), boundary_schema, _JSON_TIMESTAMP_OPTIONS
        )
    )

    # At most MAX_SLICE_BOUNDARIES groups are split, into at most twice as many slices, which bounds both broadcasts.
    split_keys_df = (
        df.sparkSession.range(1, numPartitions=1)
        .select(inline(boundary_array))
        .select(*keys)
    )
    split_rows_df = join_lookup(
        keyed_df, broadcast(split_keys_df), keys, "left_semi", nulls_match=True
    )
    summaries_df = (
        _assign_slice_id(split_rows_df, boundary_array, len(boundaries))
        .groupBy("_slice", *keys)
        .agg(*(m.summary(col("_position")).alias(name) for name, m in measures.items()))
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_struct = struct(
        *(m.carry(col(name), group_window).alias(name) for name, m in measures.items())
    )
    carry_df = summaries_df.select("_slice", *keys, carry_struct.alias("_carried"))

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    partial_df = _assign_slice_id(
        keyed_df, boundary_array, len(boundaries)
    ).withColumns({name: m.within(slice_window) for name, m in measures.items()})
    return (
        join_lookup(
            partial_df, broadcast(carry_df), ["_slice", *keys], nulls_match=True
        )
        .withColumns(
            {
                name: m.combine(col(name), col("_carried")[name])
                for name, m in measures.items()
            }
        )
        .drop("_position", "_slice", "_carried")
    )


def _position(keys: Sequence[str], order_by: Sequence[ColumnLike]) -> Column:
    sort_exprs = (
        as_column(expr).alias(f"_term{index}") for index, expr in enumerate(order_by)
    )
    return struct(*keys, *sort_exprs).alias("_position")


def _assign_slice_id(
    df: DataFrame, boundary_array: Column, n_boundaries: int
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before the row's sort key, using binary search."""
    slice_id = col("_slice")
    df = df.withColumn("_slice", lit(0))
    for power in reversed(range(n_boundaries.bit_length())):
        step = 2**power
        reaches_boundary = get(boundary_array, slice_id + (step - 1)) <= col(
            "_position"
        )
        df = df.withColumn(
            "_slice", slice_id + when(reaches_boundary, step).otherwise(0)
        )
    return df


def _null_safe_add(own: Column, inherited: Column) -> Column:
    return coalesce(own, lit(0)) + coalesce(inherited, lit(0))


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
