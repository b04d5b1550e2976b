"""Deduplication and per-group row selection. These use aggregations, so hot keys are reduced before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct

from lotloom.functions.columns import ColumnLike
from lotloom.operators.joins import join_lookup


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. Null keys form one group, and nulls sort first."""
    return _deduplicate(df, keys, order_by, max_by)


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Null keys form one group, and nulls sort first."""
    return _deduplicate(df, keys, order_by, min_by)


def keep_max_with_ties(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return all rows with their group's maximum non-null value of ``column``."""
    max_df = df.groupBy(*keys).agg(F.max(column).alias(column))
    return join_lookup(
        df.filter(col(column).isNotNull()),
        max_df,
        [*keys, column],
        "left_semi",
        nulls_match=True,
    )


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(payload, struct(*order_by)).alias("_picked")
    )
    return deduplicated_df.select(*keys, "_picked.*").select(*df.columns)
