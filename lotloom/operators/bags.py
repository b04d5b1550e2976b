"""Multiset (bag) operations on whole rows. Duplicates are significant and comparisons are null-safe."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, least, lit, sequence

_COPIES_PER_CHUNK = 1 << 16


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def split_by_tag(
    df: DataFrame, column: str, tags: Iterable[str]
) -> dict[str, DataFrame]:
    """Return one DataFrame per tag, filtered on ``column == tag``. Each filter is pushed down to the scan."""
    return {tag: df.filter(col(column) == tag) for tag in tags}


def count_occurrences(**dfs: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in each DataFrame, with one count column per keyword argument."""
    columns = next(iter(dfs.values())).columns
    tagged_df = union_all(
        *(df.withColumn("_bag", lit(index)) for index, df in enumerate(dfs.values()))
    )
    counts = (
        count_if(col("_bag") == index).alias(name) for index, name in enumerate(dfs)
    )
    return tagged_df.groupBy(*columns).agg(*counts)


def except_rows(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the rows that occur exactly once in ``df`` and never in ``other_df``."""
    counts_df = count_occurrences(_own=df, _other=other_df)
    return counts_df.filter((col("_own") == 1) & (col("_other") == 0)).select(
        *df.columns
    )


def except_all(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the multiset difference: each row in ``other_df`` removes one match from ``df``. NaN equals NaN.

    Duplicates are pre-aggregated before the shuffle. Unlike ``exceptAll``, this also distributes the remaining copies
    of a heavily duplicated row across tasks.
    """
    counts_df = count_occurrences(_own=df, _other=other_df).withColumn(
        "_left", col("_own") - col("_other")
    )
    remaining_counts = sequence("_left", lit(1), lit(-_COPIES_PER_CHUNK))
    chunks_df = counts_df.filter("_left > 0").withColumn(
        "_left", explode(remaining_counts)
    )
    # Each chunk is a single small row until it is exploded, so fix the partition count to stop AQE from coalescing.
    repartitioned_df = chunks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_left"
    )
    copy_indices = sequence(lit(1), least("_left", lit(_COPIES_PER_CHUNK)))
    return repartitioned_df.withColumn("_left", explode(copy_indices)).select(
        *df.columns
    )
