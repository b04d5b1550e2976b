"""Stock sync job: build the feed, send its commands to the MES and log the outcomes."""

import posixpath
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lotloom.plans.stock.messages import SenderConfig, expand_commands, render_requests
from lotloom.plans.stock.movements import (
    IN_OUT,
    Cursors,
    StockTables,
    compute_net_movements,
    received_boxes,
)
from lotloom.plans.stock.outcomes import (
    SYNC_JOB,
    derive_call_outcomes,
    outcome_log,
    read_cursors,
    select_rows_to_log,
)
from lotloom.sinks.dispatch import DEFAULT_CONNECTIONS, Response, Outbox, Transport
from lotloom.sinks.pacing import DispatchPolicy
from lotloom.sinks.tables import AppendTable, format_run_name, find_unfinished_runs
from lotloom.sources.parameters import Scope
from lotloom.storage import child_names, materialize, scratch_scope, write_text

REPLAY_JOB = "stock_replay"
SYNC_OUTBOX = "stock_outbox"
BACKLOG_OUTBOX = "backlog_outbox"

_CALL_COLUMNS = """
    transaction_id string, run_ts timestamp_ntz, direction string, order_no string, box_no string,
    event_ts timestamp_ntz"""
_PAYLOAD_COLUMNS = (
    "customer_lot string, movement string, function_id string, request_xml string"
)


class RequestsDeferredError(ConnectionError):
    """Raised when the MES is unavailable and a run's requests are deferred to the next run."""


def stock_outbox(spark: SparkSession, store: str, name: str = SYNC_OUTBOX) -> Outbox:
    return Outbox(
        spark,
        f"{store}/{name}",
        "order_no",
        ["transaction_id"],
        _CALL_COLUMNS,
        _PAYLOAD_COLUMNS,
    )


def select_reversals(requests: DataFrame) -> DataFrame:
    return requests.filter(col("movement") == IN_OUT).select("order_no", "event_ts")


def save_requests(
    commands: DataFrame,
    outbox: Outbox,
    run_name: str,
    run_ts: datetime,
    sender: SenderConfig = SenderConfig(),
) -> None:
    """Render commands with IDs above any the store has issued, and enqueue them in ``outbox`` under ``run_name``."""
    commands = materialize(commands)
    position_col = "place_in_lane" if commands.count() <= outbox.wave_size else None
    store = posixpath.dirname(outbox.root)
    last_issued_id = max(
        _get_last_issued_id(stock_outbox(outbox.spark, store, name))
        for name in (SYNC_OUTBOX, BACKLOG_OUTBOX)
    )
    requests = render_requests(commands, run_ts, sender, last_issued_id)
    outbox.enqueue(
        requests if position_col else materialize(requests), run_name, position_col
    )


def _get_last_issued_id(outbox: Outbox) -> str:
    """Return the highest transaction ID in ``outbox``, cached in marker file names so each run is scanned only once."""
    marker_dir = f"{outbox.root}/issued_ids"
    cached_ids = dict(name.split("@") for name in child_names(outbox.spark, marker_dir))
    if uncached_runs := set(outbox.requests.runs()) - set(cached_ids):
        max_id = (
            outbox.requests.read_runs(uncached_runs)
            .agg(F.max("transaction_id"))
            .first()[0]
            or ""
        )
        for run_name in uncached_runs:
            write_text(outbox.spark, f"{marker_dir}/{run_name}@{max_id}", "")
            cached_ids[run_name] = max_id
    return max(cached_ids.values(), default="")


def send_if_rendered(transport: Transport, request: Mapping[str, Any]) -> Response:
    if request["request_xml"] is None:
        raise ValueError(
            "the command has a character that XML cannot carry, and was not sent"
        )
    return transport(request)


@dataclass(frozen=True)
class StockSync:
    """Sends stock commands through ``transport`` and persists requests, responses and the outcome log under ``store``.

    Requests are persisted before they are sent, and responses before they are logged. After a crash, the next run
    first completes the interrupted one with the same transaction IDs, regardless of its own timestamp. The same
    applies to a run that raised ``RequestsDeferredError`` because the ``pacing`` policy deferred requests.
    """

    spark: SparkSession
    store: str
    transport: Transport
    sender: SenderConfig = SenderConfig()
    senders: int | None = None
    connections: int = DEFAULT_CONNECTIONS
    pacing: DispatchPolicy = DispatchPolicy()

    @property
    def outbox(self) -> Outbox:
        return stock_outbox(self.spark, self.store)

    @property
    def log(self) -> AppendTable:
        return outcome_log(self.spark, self.store)

    def cursors(self, initial_cursors: Cursors = Cursors()) -> Cursors:
        """Return the next run's cursors. Replays are excluded because they would skip other orders' unsent receipts."""
        return read_cursors(
            self.log.read().filter(col("job") == SYNC_JOB), initial_cursors
        )

    def run(
        self,
        tables: StockTables,
        scope: Scope,
        run_ts: datetime,
        initial_cursors: Cursors = Cursors(),
        net_across_runs: bool = False,
    ) -> DataFrame:
        """Send all movements after the cursors and return the new log rows. An empty log uses ``initial_cursors``.

        A return dropped as a duplicate in one run can fall after the new cursor, so the next run would send it.
        With ``net_across_runs``, reversals from all previous runs continue to suppress later returns.
        """

        def build_commands() -> DataFrame:
            prior_reversals = (
                select_reversals(self.outbox.requests.read())
                if net_across_runs
                else None
            )
            return expand_commands(
                compute_net_movements(
                    tables, scope, self.cursors(initial_cursors), prior_reversals
                )
            )

        return self.send(format_run_name(SYNC_JOB, run_ts), run_ts, build_commands)

    def replay(
        self, tables: StockTables, scope: Scope, orders: DataFrame, run_ts: datetime
    ) -> DataFrame:
        """Resend all receipts of ``orders``, regardless of timestamp or planner, and return the new log rows."""
        return self.send(
            format_run_name(REPLAY_JOB, run_ts),
            run_ts,
            lambda: expand_commands(
                received_boxes(tables, scope, orders, when=lit(True))
            ),
        )

    def branch(self, store: str) -> "StockSync":
        """Copy completed runs to a separate ``store`` and return a sync that resumes from them, to test other settings."""
        branched_sync = replace(self, store=store)
        for run_name in self.log.runs():
            branched_sync.log.append(self.log.read(run_name), run_name)
            if self.outbox.requests.has(run_name):
                branched_sync.outbox.requests.append(
                    self.outbox.requests.read(run_name), run_name
                )
        return branched_sync

    def send(
        self, run_name: str, run_ts: datetime, build_commands: Callable[[], DataFrame]
    ) -> DataFrame:
        """Execute a run and return its log rows. Its commands are built only once, after all previous runs are logged."""
        for unfinished_run in find_unfinished_runs(self.outbox.requests, self.log):
            self._finish(unfinished_run)
        if not self.outbox.requests.has(run_name):
            with scratch_scope(self.spark):
                save_requests(
                    build_commands(), self.outbox, run_name, run_ts, self.sender
                )
            self._finish(run_name)
        return self.log.read(run_name)

    def _finish(self, run_name: str) -> None:
        transport = partial(send_if_rendered, self.transport)
        calls = self.outbox.dispatch(
            run_name, transport, self.senders, self.connections, self.pacing
        )
        if n_deferred := self.outbox.count_waiting(run_name):
            raise RequestsDeferredError(
                f"{n_deferred} requests of {run_name} wait for the MES to answer again"
            )
        if run_name.startswith(REPLAY_JOB):
            # Rejections are expected during a replay, so ignore the MES response body.
            outcomes = derive_call_outcomes(
                calls.withColumn("body", lit("")), "ok_replay"
            )
            job = REPLAY_JOB
            group_keys = ["order_no", "direction"]
        else:
            outcomes = derive_call_outcomes(calls)
            job = SYNC_JOB
            group_keys = ["direction"]
        with scratch_scope(self.spark):
            self.log.append(
                select_rows_to_log(materialize(outcomes), group_keys).withColumn(
                    "job", lit(job)
                ),
                run_name,
            )
