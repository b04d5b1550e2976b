"""Hot key detection and selective salting for skewed joins.

Adaptive query execution (AQE) splits a join partition only above 256 MB, and only in some plans. Salting distributes a
key at any size and keeps it distributed for downstream operations, at the cost of counting a sample first.
"""

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from lotloom.functions.columns import ColumnLike

SALT_COLUMN = "_salt"

# Keys below this fraction of rows are never treated as hot, which limits how many are collected to the driver.
MIN_HOT_KEY_FRACTION = 1 / 4096

ROWS_PER_TASK = 500_000

_SAMPLES_PER_HOT_KEY = 200
# Salts are hash-partitioned across tasks, so several per task are needed to balance the load.
_SALTS_PER_TASK = 16


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], least_share: float, n_rows: int | None = None
) -> dict[int, float]:
    """Map the ``xxhash64`` of each key with roughly ``least_share`` of the rows or more to its estimated fraction.

    Pass ``n_rows``, if known, to avoid a ``count()``.
    """
    least_share = max(least_share, MIN_HOT_KEY_FRACTION)
    n_rows = max(df.count() if n_rows is None else n_rows, 1)
    sample_size = min(n_rows, _SAMPLES_PER_HOT_KEY / least_share)
    sample_df = df.select(xxhash64(*keys).alias("key")).sample(
        sample_size / n_rows, seed=0
    )
    hot_keys_df = (
        sample_df.groupBy("key")
        .count()
        .filter(col("count") >= max(least_share * sample_size, 2))
    )
    return {key_hash: count / sample_size for key_hash, count in hot_keys_df.collect()}


def key_hash_in(keys: Sequence[ColumnLike], hashes: Sequence[int]) -> Column:
    return xxhash64(*keys).isin(list(hashes)) if hashes else lit(False)


def estimate_num_partitions(
    df: DataFrame, n_rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Estimate the number of partitions needed for ``n_rows``.

    Narrow rows compress so well that a partition sized by bytes would hold many millions of them.
    """
    return max(
        math.ceil(n_rows / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def aggregate_high_cardinality(
    df: DataFrame,
    keys: Sequence[str],
    agg_expr: Column,
    n_rows: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute ``groupBy(*keys).agg(agg_expr)`` in bounded-size tasks, for ``n_rows`` rows with mostly unique keys.

    Map-side aggregation of such keys would save nothing and hold a whole input split in memory, so it is used only
    for hot keys that would fill a task. ``df`` is read more than once.
    """
    hot_keys = (
        detect_hot_keys(df, keys, rows_per_task / n_rows, n_rows)
        if n_rows > rows_per_task
        else {}
    )
    is_hot_key = key_hash_in(keys, list(hot_keys))
    non_skewed_df = df.filter(~is_hot_key).withColumn("_key_hash", xxhash64(*keys))
    repartitioned_df = non_skewed_df.repartition(
        estimate_num_partitions(df, n_rows, rows_per_task), "_key_hash"
    )
    aggregated_df = (
        repartitioned_df.groupBy("_key_hash", *keys).agg(agg_expr).drop("_key_hash")
    )
    return aggregated_df.unionByName(df.filter(is_hot_key).groupBy(*keys).agg(agg_expr))


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, Sequence[str]]:
    """Return both join sides and the join keys, adding ``SALT_COLUMN`` if any key exceeds one task's share of rows.

    A hot key's rows are distributed across many salt values, and its rows in ``lookup_df`` are replicated for each.
    All other keys get a single salt and are not replicated. ``df`` is read more than once.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not (hot_keys := detect_hot_keys(df, keys, least_share=1 / n_partitions)):
        return df, lookup_df, keys
    n_salts = math.ceil(max(hot_keys.values()) * n_partitions * _SALTS_PER_TASK)
    dtypes = dict(df.dtypes)
    is_hot_key = key_hash_in(
        [col(key).try_cast(dtypes[key]) for key in keys], list(hot_keys)
    )
    row_salt = when(
        is_hot_key, pmod(F.hash(*_stable_row_id_columns(df)), lit(n_salts))
    ).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot_key, n_salts - 1).otherwise(0))
    return (
        df.withColumn(SALT_COLUMN, row_salt),
        lookup_df.withColumn(SALT_COLUMN, explode(all_salts)),
        [*keys, SALT_COLUMN],
    )


def _stable_row_id_columns(df: DataFrame) -> list[Column]:
    """Return columns that identify rows deterministically. A random salt could drop or duplicate rows on task retry.

    Rows read directly from Parquet use their file name and row index, so even exact duplicates are distributed.
    Other rows fall back to their column values.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        df.select(metadata["row_index"])
    except AnalysisException:
        return [col(name) for name, dtype in df.dtypes if "map<" not in dtype]
    return [metadata["file_name"], metadata["row_index"]]
