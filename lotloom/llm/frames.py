"""Spark helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from lotloom.llm.arrays import iter_text_chunks
from lotloom.session import SMALL_ARROW_BATCH_CONF, preferring
from lotloom.storage import new_scratch_path, scratch_scope

# Shuffle files are about as large as the corpus and are no longer needed once a step's result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Runs once per task, and returns the function that the task applies to each batch.
BatchFunctionFactory = Callable[[], Callable[[pa.Array], pa.Array]]


def map_batches(
    column: Column | str, result_type: str, factory: BatchFunctionFactory
) -> Column:
    """Compute a column from Arrow batches of ``column``. All other columns stay in the JVM."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(factory(), batches)

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in each filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(column)


def map_texts(
    text: Column | str,
    result_type: str,
    factory: BatchFunctionFactory,
    chunk_bytes: int = 1 << 20,
) -> Column:
    """Apply ``map_batches`` in chunks of about ``chunk_bytes``, without splitting individual texts."""

    def make_chunked_fn() -> Callable[[pa.Array], pa.Array]:
        batch_fn = factory()
        return lambda texts: pa.concat_arrays(
            [batch_fn(chunk) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    return map_batches(text, result_type, make_chunked_fn)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, overwriting any existing column of the same name."""
    temp_column = unique_column_name(df, "fields")
    df = df.withColumn(temp_column, struct)
    return df.withColumns(
        {
            field: col(temp_column)[field]
            for field in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null key that distinguishes documents even when their ids are null or duplicated."""
    numeric_id = coalesce(col(id_column).cast("bigint"), lit(0))
    return F.struct(
        numeric_id.alias("number"), xxhash64(id_column, text_column).alias("checksum")
    )


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_round_robin(df: DataFrame, column: str, n_groups: int) -> GroupedData:
    """Group by an ``int`` group id, partitioning similarly sized groups round-robin to avoid hash partitioning skew."""
    return df.repartitionById(
        min(n_groups, shuffle_tasks(df.sparkSession)), column
    ).groupBy(column)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``build`` to shared storage, and clean up its intermediate tables and shuffle files."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark), preferring(
        spark, _SHUFFLE_CLEANUP_CONF | SMALL_ARROW_BATCH_CONF
    ):
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
