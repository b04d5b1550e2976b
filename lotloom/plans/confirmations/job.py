"""Confirmation job: reconcile the ledger with ERP results, then post outstanding confirmations."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lotloom.functions.text import is_digits
from lotloom.functions.times import parse_day
from lotloom.operators.identifiers import BATCH_ID_DIGITS
from lotloom.operators.pruning import semi_join_with_pruning
from lotloom.plans.confirmations import ledger as rules
from lotloom.plans.confirmations.postings import (
    POSTING_SCHEMA,
    ConfirmationTables,
    build_ledger_rows,
    assign_batch_ids_and_counters,
)
from lotloom.sinks.tables import (
    AppendTable,
    VersionedTable,
    format_run_name,
    find_unfinished_runs,
)
from lotloom.sources.parameters import (
    CLIENT_PARAMETER,
    lookup_parameter,
    require_non_blank,
)
from lotloom.sources.tables import SCHEMAS
from lotloom.storage import materialize
from lotloom.systems import System


@dataclass(frozen=True)
class ConfirmationJob:
    """Maintains the ledger and the ERP input tables under ``store``. ``initial_ledger`` seeds an empty store.

    A run first persists its postings with their batch ids and counters, and derives all later writes from them.
    After a crash, the next run completes the remaining writes before reading the ledger, so no order-day is
    duplicated or left partially posted. If ``target`` is set, an order-day is added to the ledger only after its
    rows have been delivered there.
    """

    spark: SparkSession
    store: str
    initial_ledger: DataFrame | None = None
    target: System | None = None

    @property
    def ledger(self) -> VersionedTable:
        return rules.get_ledger_table(self.spark, self.store, self.initial_ledger)

    @property
    def staging(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.store}/ledger_staging", SCHEMAS["posting_ledger"]
        )

    @property
    def unreadable_results(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.store}/unreadable_results", SCHEMAS["erp_results"]
        )

    @property
    def postings(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.store}/confirmation_postings", POSTING_SCHEMA
        )

    @property
    def outputs(self) -> ConfirmationTables:
        return ConfirmationTables.under(self.spark, self.store)

    def run_nightly(
        self,
        parameters: DataFrame,
        plant: str,
        results: DataFrame,
        ops: DataFrame,
        run_ts: datetime,
    ) -> str:
        """Reconcile, then post, for the client configured in ``parameters``. Return the posting run's name."""
        client = lookup_parameter(parameters, CLIENT_PARAMETER)
        self.settle(results, client, plant, run_ts)
        return self.post(ops, client, run_ts)

    def settle(
        self, results: DataFrame, client: str, plant: str, run_ts: datetime
    ) -> None:
        """Update the status of the client's pending ledger rows from the plant's ERP result lines."""
        run_name = format_run_name(
            f"settle-{require_non_blank('client', client)}", run_ts
        )
        self._finish_interrupted_runs()
        self.stage_settlements(results, client, plant, run_name)
        self.ledger.amend(self.staging.read(), run_name)

    def stage_settlements(
        self, results: DataFrame, client: str, plant: str, run_name: str
    ) -> None:
        """Overwrite the staging table with the reconciled pending rows, and quarantine malformed result lines."""
        scoped_results = results.filter(
            (col("client") == client) & (col("plant") == plant)
        )
        self.unreadable_results.replace(
            rules.unreadable_results(scoped_results), run_name
        )
        self.staging.replace(
            rules.settle(
                rules.get_pending_rows(self.ledger.read(), client), scoped_results
            ),
            run_name,
        )

    def post(
        self,
        ops: DataFrame,
        client: str,
        run_ts: datetime,
        initial_day: date | None = None,
    ) -> str:
        """Post every complete day after the last posted day, and return the run name.

        A client with no posted days starts after ``initial_day``. If that is also unset, nothing is posted.
        """

        def is_outstanding(last_posted_day: date | None) -> Column:
            return (
                col("posting_date")
                > _format_posting_date(last_posted_day or initial_day)
            ) & (col("posting_date") < _format_posting_date(run_ts.date()))

        return self._post("post", ops, client, run_ts, is_outstanding)

    def repost(
        self, ops: DataFrame, client: str, orders: DataFrame, run_ts: datetime
    ) -> str:
        """Backfill the days of ``orders`` missing from the ERP, through the last posted day. Return the run name."""
        selected_ops = semi_join_with_pruning(ops, orders, ["order_no"])
        return self._post(
            "repost",
            selected_ops,
            client,
            run_ts,
            lambda last_posted_day: col("posting_date")
            <= _format_posting_date(last_posted_day),
        )

    def _post(
        self,
        run_type: str,
        ops: DataFrame,
        client: str,
        run_ts: datetime,
        is_due: Callable[[date | None], Column],
    ) -> str:
        run_name = format_run_name(
            f"{run_type}-{require_non_blank('client', client)}", run_ts
        )
        self._finish_interrupted_runs()
        if not self.postings.has(run_name):
            ledger = self.ledger.read()
            last_posted_day, last_batch_id = ledger.agg(
                F.max(when(col("client") == client, rules.regular_posting_day())),
                F.max(
                    when(
                        is_digits("batch_id", BATCH_ID_DIGITS, BATCH_ID_DIGITS),
                        col("batch_id"),
                    )
                ),
            ).first()
            due_ops = ops.filter(
                is_due(last_posted_day) & parse_day("posting_date").isNotNull()
            )
            # Materialize the due orders for accurate size statistics, so that a small nightly set is broadcast
            # and filters the ledger at scan time.
            history = ledger.join(
                materialize(due_ops.select("order_no").distinct()),
                "order_no",
                "left_semi",
            )
            self.postings.append(
                assign_batch_ids_and_counters(
                    due_ops, history, client, run_ts, last_batch_id
                ),
                run_name,
            )
            self._finish(run_name)
        return run_name

    def _finish_interrupted_runs(self) -> None:
        for run_name in find_unfinished_runs(self.postings, self.ledger):
            self._finish(run_name)

    def _finish(self, run_name: str) -> None:
        postings = self.postings.read(run_name)
        self.outputs.write(postings, run_name)
        if self.target:
            self.outputs.deliver(self.target, run_name)
        self.ledger.extend(build_ledger_rows(postings), run_name)


def _format_posting_date(day: date | None) -> Column:
    """Return a yyyyMMdd literal. Valid posting dates sort as strings, and comparing strings allows filter pushdown."""
    return lit(day and day.isoformat().replace("-", "")).cast("string")
