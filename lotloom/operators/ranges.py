"""Aggregation of points over many, possibly overlapping, ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
)

from lotloom.functions.numbers import sum_counts

# Points are pre-aggregated into buckets of 1, 512 and 512**2 positions.
_BITS_PER_LEVEL = 9
_TOP_LEVEL = 2


def aggregate_ranges(
    ranges_df: DataFrame,
    points_df: DataFrame,
    keys: Sequence[str],
    begin: Column,
    end: Column,
    position: str,
    value: str,
) -> DataFrame:
    """Add ``count``, ``total``, ``least`` and ``greatest`` of the key's values with ``begin <= position < end``.

    ``ranges_df`` must have no duplicate rows, and positions must be non-negative integers. A direct range join would
    approach a cross join on a hot key. Instead each range is decomposed into segments of the largest buckets that
    fit, so it joins to at most about two thousand pre-aggregated rows, however many points it covers.
    """
    segments_df = _decompose_ranges(ranges_df, begin, end).alias("tile")
    buckets_df = _aggregate_buckets(points_df, keys, position, value).alias("cell")
    key_conditions = [
        col(f"tile.{name}") == col(f"cell.{name}")
        for name in ("_parent", "_level", *keys)
    ]
    in_segment = (col("_cell") >= col("_from")) & (col("_cell") < col("_to"))
    return (
        segments_df.join(buckets_df, [*key_conditions, in_segment], "left")
        .groupBy(*(f"tile.{name}" for name in ranges_df.columns))
        .agg(
            sum_counts("count").alias("count"),
            F.sum("total").alias("total"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
    )


def _aggregate_buckets(
    points_df: DataFrame, keys: Sequence[str], position: str, value: str
) -> DataFrame:
    """Aggregate the points in each non-empty bucket at every level."""
    grouped = _explode_levels(points_df).groupBy(
        _cell(col(position)).alias("_cell"), "_level", *keys
    )
    return grouped.agg(
        count(value).alias("count"),
        F.sum(value).alias("total"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    ).withColumn("_parent", _parent("_cell"))


def _decompose_ranges(ranges_df: DataFrame, begin: Column, end: Column) -> DataFrame:
    """Return, per range and level, the segments ``[_from, _to)`` on either side of what coarser buckets cover."""
    start_bucket = _cell(col("_begin") - 1) + 1
    end_bucket = _cell(col("_end"))
    aligned_start = shiftleft(
        shiftright(start_bucket - 1, _BITS_PER_LEVEL) + 1, _BITS_PER_LEVEL
    )
    aligned_end = shiftleft(shiftright(end_bucket, _BITS_PER_LEVEL), _BITS_PER_LEVEL)

    def make_segment(start: Column, stop: Column) -> Column:
        return struct(start.alias("_from"), stop.alias("_to"))

    edge_segments = array(
        make_segment(start_bucket, least(aligned_start, end_bucket)),
        make_segment(greatest(aligned_start, aligned_end), end_bucket),
    )
    segments = when(
        col("_level") == _TOP_LEVEL, array(make_segment(start_bucket, end_bucket))
    ).otherwise(edge_segments)
    segments_df = _explode_levels(
        ranges_df.withColumns({"_begin": begin, "_end": end})
    ).select("*", inline(segments))
    # Keep the top-level segment even if it is empty, so a range without points still gets an output row.
    should_keep = (col("_from") < col("_to")) | (col("_level") == _TOP_LEVEL)
    return segments_df.filter(should_keep).withColumn("_parent", _parent("_from"))


def _explode_levels(df: DataFrame) -> DataFrame:
    return df.withColumn("_level", explode(lit(list(range(_TOP_LEVEL + 1)))))


def _cell(position: Column) -> Column:
    """Return the index of the bucket containing ``position`` at the row's level."""
    return call_function("shiftright", position, col("_level") * _BITS_PER_LEVEL)


def _parent(bucket_column: str) -> Column:
    """Return the parent bucket index. A segment never spans multiple parents, so this works as an equi-join key."""
    return when(
        col("_level") < _TOP_LEVEL, shiftright(bucket_column, _BITS_PER_LEVEL)
    ).otherwise(0)
