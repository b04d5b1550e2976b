"""Keyed streaming state, which lets a batch access only the state of its own keys without rereading history.

Spark does not support a stateful operator downstream of one that emits updates. A job with two stateful steps, such
as one per document and one per order, therefore runs as a ``ChainedQuery``: two queries linked by a ``Relay`` table.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, struct, to_json
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lotloom.session import preferring
from lotloom.sinks.tables import AppendTable
from lotloom.storage import child_names
from lotloom.streaming import runner

StateUpdateFunction = Callable[
    [dict[str, Any], Iterator[dict[str, Any]]], Iterable[dict[str, Any]]
]
"""Updates one key's state in place from that key's rows in a batch, and yields the output rows."""

_RELAYS_DIR = "relays"
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}

# The second query polls the relay table often, so file listing must not launch a Spark job however many runs it holds.
_DRIVER_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": 2**31 - 1
}


def apply_with_state(
    df: DataFrame, keys: Sequence[str], update_state: StateUpdateFunction, schema: str
) -> DataFrame:
    """Call ``update_state`` for each key with rows in a batch. The output ``schema`` may include the key columns.

    State starts as an empty dictionary and is stored as JSON. Timestamps are passed as strings that sort
    chronologically. Decimals are passed without loss of precision, but are read back from state as strings.
    """

    def process_group(
        key: tuple[str], batches: Iterable[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state = json.loads(group_state.get[0]) if group_state.exists else {}
        key_values = json.loads(key[0])
        input_rows = (
            json.loads(row, parse_float=Decimal)
            for batch in batches
            for row in batch["row"]
        )
        output_rows = [
            json.dumps(key_values | row, default=str)
            for row in update_state(state, input_rows)
        ]
        group_state.update((json.dumps(state, default=str),))
        if output_rows:
            yield pd.DataFrame({"row": output_rows})

    serialized = df.select(
        *(to_json(struct(*cols), _JSON_OPTIONS) for cols in (keys, df.columns))
    ).toDF("key", "row")
    grouped = serialized.groupBy("key")
    output = grouped.applyInPandasWithState(
        process_group,
        "row string",
        "state string",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return output.select(
        inline(array(from_json("row", schema, _JSON_OPTIONS | {"mode": "FAILFAST"})))
    )


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, keeping the first row regardless of how late duplicates arrive."""
    # Streaming dropDuplicates shuffles every duplicate, so deduplicate locally in each task first.
    return df.mapInArrow(_deduplicate_batches, df.schema).dropDuplicates(list(keys))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


@dataclass(frozen=True)
class Relay:
    """The intermediate table written by the first chained query, and the downstream ``follower`` that reads it."""

    table: AppendTable
    follower: StreamingQuery

    def send(self, df: DataFrame, run_id: str) -> None:
        """Append ``df`` unless ``run_id`` is already written, then block until the downstream query has processed it."""
        self.table.append(df, run_id)
        self.follower.processAllAvailable()


@dataclass(frozen=True)
class ChainedQuery:
    """Two streaming queries managed as one. The first commits a batch only after the second has processed it."""

    first: StreamingQuery
    second: StreamingQuery

    def processAllAvailable(self) -> None:
        self.first.processAllAvailable()

    def awaitTermination(self) -> None:
        try:
            self.first.awaitTermination()
            if self.second.isActive:
                self.second.processAllAvailable()
        finally:
            self.stop()

    def stop(self) -> None:
        self.first.stop()
        self.second.stop()


def start_chained_query(
    stream: DataFrame,
    store: str,
    name: str,
    every: str | None,
    *,
    prepare: Callable[[DataFrame, str, Relay], None],
    relay_schema: str,
    follow: Callable[[DataFrame], DataFrame],
    finish: runner.BatchHandler,
) -> ChainedQuery:
    """Start two queries linked by a relay table.

    ``prepare`` writes each batch of ``stream`` to the relay, ``follow`` transforms the stream read from the relay, and
    ``finish`` writes the result.
    """
    spark = stream.sparkSession
    checkpoint_root = f"{store}/checkpoints/{name}"
    table = AppendTable(spark, f"{store}/{_RELAYS_DIR}/{name}", relay_schema)
    relay_stream = runner.read_parquet_stream(spark, table.root, relay_schema)
    poll_interval = "1 second" if every else "100 milliseconds"
    with preferring(spark, _DRIVER_LISTING_CONF):
        relay = Relay(
            table,
            runner.start_stateful(
                follow(relay_stream), f"{checkpoint_root}/second", finish, poll_interval
            ),
        )
    try:
        first_query = runner.start_stateful(
            stream,
            f"{checkpoint_root}/first",
            lambda *args: prepare(*args, relay),
            every,
        )
    except BaseException:
        relay.follower.stop()
        raise
    return ChainedQuery(first_query, relay.follower)


def get_consumed_relay_patterns(spark: SparkSession, store: str) -> list[str]:
    """Return glob patterns for the relay batches that have already been consumed.

    A batch is sent only after the previous one is processed, so this covers all but each relay's latest batch.
    """
    patterns = []
    for root in (
        f"{store}/{_RELAYS_DIR}/{name}"
        for name in child_names(spark, f"{store}/{_RELAYS_DIR}")
    ):
        batches = [
            name for name in child_names(spark, root) if name.startswith("run=batch-")
        ]
        patterns += [f"{root}/{name}/*.parquet" for name in batches[:-1]]
    return patterns
