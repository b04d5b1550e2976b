"""Joins between a large, possibly skewed table and a lookup table with one row per key."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lotloom.operators.skew import SALT_COLUMN, salt_hot_keys


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to a per-key aggregate in a way that lets Spark split a hot key across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. A table
    aggregated by the join key does not: the aggregation shares the join's stage, so the hot key lands in one task.
    Null-safe equality hashes differently from the grouping, which forces a separate shuffle of the lookup side.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    if not nulls_match:
        lookup_df = lookup_df.filter(
            reduce(operator.and_, (col(key).isNotNull() for key in keys))
        )
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return rows whose key is in ``keys_df``, which may be any size and contain duplicate keys."""
    return join_lookup(
        df, keys_df.select(*keys).distinct(), keys, "left_semi", nulls_match
    )


def anti_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return rows whose key is not in ``keys_df``, which may be any size and contain duplicate keys."""
    return join_lookup(
        df, keys_df.select(*keys).distinct(), keys, "left_anti", nulls_match
    )


def lookup_with_default(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object],
    salted: bool = False,
) -> DataFrame:
    """Left join ``lookup_df``, which must have one row per key, and fill missing values from ``defaults``.

    With ``salted``, hot keys in ``df`` are detected first and salted across all tasks, regardless of partition size.
    """
    filled_columns = {
        name: coalesce(name, lit(default)) for name, default in defaults.items()
    }
    joined_df = (
        join_lookup(*salt_hot_keys(df, lookup_df, keys)).drop(SALT_COLUMN)
        if salted
        else join_lookup(df, lookup_df, keys)
    )
    return joined_df.withColumns(filled_columns)


def add_exists_flag(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    salted: bool = False,
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row's key exists in ``other_df``. Never duplicates rows."""
    existing_keys_df = (
        other_df.select(*keys).distinct().withColumn(flag_column, lit(True))
    )
    return lookup_with_default(df, existing_keys_df, keys, {flag_column: False}, salted)
