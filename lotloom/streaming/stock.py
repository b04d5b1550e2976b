"""Streaming stock jobs over ERP documents and pack lines. Related rows may arrive out of order and arbitrarily late."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by, pmod, sequence, struct
from pyspark.sql.streaming import StreamingQuery

from lotloom.functions.text import is_non_empty
from lotloom.operators.bags import union_by_name
from lotloom.plans.stock.messages import expand_commands
from lotloom.plans.stock.movements import (
    FEED_COLUMNS,
    IN_OUT,
    OUT,
    RECEIPT_KEY,
    Cursors,
    flag_duplicate_returns,
    is_finished_receipt,
)
from lotloom.plans.stock.sync import StockSync, select_reversals
from lotloom.sinks.tables import AppendTable, VersionedTable
from lotloom.sources.parameters import Scope
from lotloom.sources.tables import create_empty_df
from lotloom.storage import materialize
from lotloom.streaming import netting, runner
from lotloom.streaming.netting import RETURN_SCHEMA
from lotloom.streaming.state import (
    ChainedQuery,
    Relay,
    deduplicate_stream,
    start_chained_query,
)

MOVEMENT_SCHEMA = (
    f"{RETURN_SCHEMA}, direction string, box_no string, customer_lot string"
)
COMMAND_SCHEMA = f"{MOVEMENT_SCHEMA}, movement string, step int, is_sent boolean"
BOX_SCHEMA = """
    batch_id string, order_no string, material string, receipt_no string, event_ts timestamp_ntz, box_no string,
    customer_lot string"""

_COMMAND_KEY = ["order_no", "event_ts", "box_no", "customer_lot", "direction"]
_STREAM_RUN_ID_PREFIX = "stock_stream-"


@dataclass(frozen=True)
class MovementStream:
    """Maintains a stored feed of the netted movements of all documents and pack lines received so far.

    Each batch replaces the boxes of the affected documents, and inserts, updates or deletes individual returns. Data
    needed from earlier batches is held in keyed state. Returns are looked up in the feed, by key, only when their
    order's first reversal arrives after them. Work orders must exist before their documents arrive.
    """

    spark: SparkSession
    store: str
    lookup: runner.TableReader
    scope: Scope
    cursors: Cursors
    n_slices: int = 1

    @property
    def boxes(self) -> VersionedTable:
        keys = ["batch_id", "box_no"]
        return VersionedTable(
            self.spark, f"{self.store}/stock_feed_boxes", MOVEMENT_SCHEMA, keys=keys
        )

    @property
    def returns(self) -> VersionedTable:
        keys = ["order_no", "batch_id"]
        return VersionedTable(
            self.spark, f"{self.store}/stock_feed_returns", RETURN_SCHEMA, keys=keys
        )

    def start(
        self, docs: DataFrame, pack_lines: DataFrame, every: str | None = None
    ) -> ChainedQuery:
        movements = netting.aggregate_document_movements(
            docs, pack_lines, self.scope, self.cursors, self.n_slices
        )
        steps = {
            "prepare": self._store_boxes,
            "follow": self._recall_take_backs,
            "finish": self._store_returns,
        }
        schema = f"{RETURN_SCHEMA}, direction string, turn string"
        return start_chained_query(
            movements, self.store, "stock_feed", every, relay_schema=schema, **steps
        )

    def read(self) -> DataFrame:
        """Return the current feed, deduplicating movements that appear in multiple documents."""
        stored = union_by_name(
            self.boxes.read(), self.returns.read().withColumn("direction", lit(OUT))
        )
        return stored.drop("batch_id").distinct().select(*FEED_COLUMNS)

    def _store_boxes(self, batch: DataFrame, run_id: str, relay: Relay) -> None:
        movements = materialize(
            netting.filter_to_scope(batch, self.lookup("work_orders"), self.scope)
        )
        self.boxes.amend(movements.filter(col("direction") != OUT), run_id)
        grouped_returns = movements.filter(col("direction") == OUT).groupBy(
            "batch_id", "order_no", "direction"
        )
        reversals = netting.get_first_reversals(
            movements.filter(col("direction") == IN_OUT)
        )
        updates = union_by_name(
            grouped_returns.agg(F.max("event_ts").alias("event_ts")), reversals
        )
        relay.send(updates.withColumn("turn", lit(run_id)), run_id)

    def _recall_take_backs(self, relay_stream: DataFrame) -> DataFrame:
        reversals = netting.track_first_reversals(
            relay_stream, netting.may_cancel_earlier_returns().alias("is_late")
        )
        return union_by_name(relay_stream.filter(col("direction") == OUT), reversals)

    def _store_returns(self, updates: DataFrame, run_id: str) -> None:
        reversals = updates.filter(col("direction") == IN_OUT)
        late_reversals = updates.filter("is_late")
        returns = flag_duplicate_returns(
            updates.filter(col("direction") == OUT), reversals
        )
        cancelled = returns.filter("is_duplicate")
        if not late_reversals.isEmpty():
            stored_returns = flag_duplicate_returns(
                self.returns.read_keys(late_reversals, n_keys=1), late_reversals
            )
            cancelled = union_by_name(cancelled, stored_returns.filter("is_duplicate"))
        self.returns.amend(
            returns.filter(~col("is_duplicate")), run_id, cleared=cancelled
        )


@dataclass(frozen=True)
class StockSyncStream:
    """Nets each batch of documents after the ``initial`` cursors and sends its commands through ``sync``.

    The stream's checkpoint determines what is new, so unlike the scheduled job it also sends late documents. Each box
    is sent as soon as both its receipt and its pack line have arrived. Commands already sent by any job are skipped,
    a return is sent only with the first of its lines, and earlier reversals still cancel later returns. All of this
    is tracked in keyed state. Work orders must exist before their documents arrive.
    """

    sync: StockSync
    lookup: runner.TableReader
    scope: Scope
    initial: Cursors
    clock: Callable[[], datetime] = datetime.now
    n_slices: int = 1

    def start(
        self, docs: DataFrame, pack_lines: DataFrame, every: str | None = None
    ) -> ChainedQuery:
        movements = netting.aggregate_document_movements(
            docs, pack_lines, self.scope, self.initial, self.n_slices
        )
        steps = {
            "prepare": self._relay_commands,
            "follow": self._unsent,
            "finish": self._send,
        }
        return start_chained_query(
            movements,
            self.sync.store,
            "stock_sync",
            every,
            relay_schema=COMMAND_SCHEMA,
            **steps,
        )

    def _relay_commands(self, batch: DataFrame, run_id: str, relay: Relay) -> None:
        requests = self.sync.outbox.requests
        if external_runs := {
            name
            for name in requests.runs()
            if not name.startswith(_STREAM_RUN_ID_PREFIX)
        }:
            for name in external_runs - set(relay.table.runs()):
                relay.table.append(
                    self._with_take_backs(requests.read(name), is_sent=True), name
                )
            # Commands sent by other jobs must be in state before this batch is deduplicated against them.
            relay.follower.processAllAvailable()

        movements = materialize(
            netting.filter_to_scope(batch, self.lookup("work_orders"), self.scope)
        )
        grouped_returns = movements.filter(col("direction") == OUT).groupBy(
            "batch_id", "order_no", "direction"
        )
        initial_event_ts = max_by(
            "event_ts", struct(-col("arrival"), "event_ts")
        ).alias("event_ts")
        candidates = union_by_name(
            movements.filter(col("direction") != OUT),
            grouped_returns.agg(initial_event_ts),
        )
        relay.send(
            self._with_take_backs(expand_commands(candidates), is_sent=False), run_id
        )

    def _with_take_backs(self, commands: DataFrame, is_sent: bool) -> DataFrame:
        reversals = netting.get_first_reversals(select_reversals(commands))
        flagged = commands.withColumn("is_sent", lit(is_sent))
        return union_by_name(
            create_empty_df(self.sync.spark, COMMAND_SCHEMA), flagged, reversals
        )

    def _unsent(self, relay_stream: DataFrame) -> DataFrame:
        is_reversal = col("direction") == IN_OUT
        commands = (
            relay_stream.filter(~is_reversal)
            .dropDuplicates(_COMMAND_KEY)
            .filter(~col("is_sent"))
        )
        reversals = netting.track_first_reversals(
            relay_stream.filter(is_reversal | (col("movement") == OUT))
        )
        return union_by_name(commands, reversals)

    def _send(self, updates: DataFrame, run_id: str) -> None:
        is_return = col("movement") == OUT
        returns = flag_duplicate_returns(
            updates.filter(is_return), updates.filter(col("direction") == IN_OUT)
        )
        commands = updates.filter(~is_return).union(
            returns.filter(~col("is_duplicate")).select(*updates.columns)
        )
        if not commands.isEmpty():
            self.sync.send(
                _STREAM_RUN_ID_PREFIX + run_id, self.clock(), lambda: commands
            )


@dataclass(frozen=True)
class ReceiptBoxStream:
    """Joins receipts with pack lines, regardless of arrival order, and appends each received box once.

    Each distinct receipt and pack line is a separate row in the stream-stream join state, so a batch reads no history
    and no receipt has to fit in memory. A receipt's lines are salted across ``n_slices`` join keys to spread them over
    tasks; this number must never change for an existing store.
    """

    spark: SparkSession
    store: str
    scope: Scope
    n_slices: int = 4

    @property
    def boxes(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.store}/received_boxes", BOX_SCHEMA)

    def start(
        self, docs: DataFrame, pack_lines: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        receipts = (
            docs.filter(is_finished_receipt(self.scope))
            .select(*RECEIPT_KEY, "event_ts")
            .dropna()
        )
        valid_lines = pack_lines.dropna(subset=RECEIPT_KEY).filter(
            is_non_empty("box_no")
        )
        lines = valid_lines.select(*RECEIPT_KEY, "box_no", "customer_lot")
        all_salts = explode(sequence(lit(0), lit(self.n_slices - 1)))
        row_salt = pmod(F.hash("box_no", "customer_lot"), lit(self.n_slices))
        # Both sides are deduplicated before the join, so each match is emitted once.
        boxes = (
            deduplicate_stream(lines, lines.columns)
            .withColumn("slice", row_salt)
            .join(
                deduplicate_stream(receipts, receipts.columns).withColumn(
                    "slice", all_salts
                ),
                [*RECEIPT_KEY, "slice"],
            )
        )
        checkpoint = f"{self.store}/checkpoints/received_boxes"
        return runner.start_stateful(
            boxes, checkpoint, self.boxes.append, every, output_mode="append"
        )
