"""Helpers for reading file streams and running checkpointed, resumable streaming queries."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotloom.session import preferring
from lotloom.sinks.tables import VersionedTable
from lotloom.sources.tables import SCHEMAS
from lotloom.storage import new_scratch_path, scratch_scope

BatchHandler = Callable[[DataFrame, str], None]
"""Writes one micro-batch under its run ID. After a crash it is called again with the same rows and run ID."""

TableReader = Callable[[str], DataFrame]
"""Reads a table by name. A DataFrame caches its file listing, so streams reload lookup tables for every batch."""

# By default Spark skips a file that is a week older than the newest one.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

# Without a watermark, state is never evicted, so it must be able to grow beyond executor memory.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition of each operator preallocates megabytes of disk while still empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # With this format, a stream-stream join opens one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet data from the directory or single file at ``path``, using ``table``'s declared schema."""
    return read_parquet_stream(spark, path, SCHEMAS[table], files_per_batch)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema).options(
        **NO_FILE_AGE_LIMIT_OPTIONS, recursiveFileLookup="true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark can stream a single file only if its path is a glob pattern.
    parent, name = posixpath.split(path.rstrip("/"))
    return reader.parquet(posixpath.join(parent, f"{{{name}}}"))


def start(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler`` and commits it only after the handler returns.

    With a trigger interval ``every``, such as ``"1 minute"``, the query keeps running. Otherwise it stops after
    processing all available data.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            handler(batch, f"batch-{batch_id:010d}")

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(run_batch).start()


def start_stateful(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    every: str | None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Like ``start``, but for a stateful stream. ``handler`` receives the rows added or updated by each batch.

    The rows are materialized first, so state is updated exactly once even if ``handler`` reads them repeatedly or never.
    """
    spark = stream.sparkSession

    def materialize_and_handle(batch: DataFrame, run_id: str) -> None:
        path = new_scratch_path(spark, "batch")
        batch.write.parquet(path)
        # Use the outer session: the batch's session has adaptive execution disabled and cannot split skewed keys.
        handler(spark.read.schema(batch.schema).parquet(path), run_id)

    with preferring(spark, _ROCKSDB_STATE_CONF):
        return start(stream, checkpoint, materialize_and_handle, every, output_mode)


def start_upserts(
    aggregate: DataFrame, checkpoint: str, table: VersionedTable, every: str | None
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting the groups that each batch changes."""

    def upsert(updates: DataFrame, run_id: str) -> None:
        if table.has(run_id):
            # The rows are already written, but Spark commits a batch's state only if the batch is evaluated.
            updates.write.format("noop").mode("append").save()
        else:
            table.amend(updates, run_id)

    with preferring(aggregate.sparkSession, _ROCKSDB_STATE_CONF):
        return start(aggregate, checkpoint, upsert, every, output_mode="update")
