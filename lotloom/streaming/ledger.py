"""Streaming settlement of ledger postings from ERP result lines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from lotloom.operators.bags import union_by_name
from lotloom.plans.confirmations import ledger as rules
from lotloom.plans.confirmations.ledger import (
    ACCEPTED,
    LEDGER_KEY,
    PENDING,
    REJECTED,
    RESULT_ERROR,
)
from lotloom.sinks.tables import VersionedTable
from lotloom.sources.parameters import Scope
from lotloom.sources.tables import create_empty_df
from lotloom.streaming.state import ChainedQuery, Relay, start_chained_query

_KEY_SCHEMA = "batch_id string, order_no string, counter bigint, posting_date string, client string, exec_type string"
_UPDATE_SCHEMA = f"""
    {_KEY_SCHEMA}, line_count bigint, is_bad boolean, is_pending boolean, original_posting_date string, turn string"""

_SETTLEMENT_RUN_PREFIX = "settlement-"
_LEDGER_RUN_PREFIX = "ledger-"


@dataclass(frozen=True)
class SettlementStream:
    """Settles pending rows in the ledger under ``store``, which the confirmation job also posts from.

    Result lines are matched to pending rows in streaming state, which holds a few aggregates per ledger key. A row is
    therefore settled even if its lines arrive first, and a late error line rejects a previously accepted row. The
    ledger is read in full once at startup. Later batches read only what other jobs have written since the previous
    batch, regardless of how long a row stays pending. The ledger supports a single writer, so batches and
    confirmation runs must not overlap. ``initial_ledger`` seeds an empty store.
    """

    spark: SparkSession
    store: str
    initial_ledger: DataFrame | None
    scope: Scope

    @property
    def ledger(self) -> VersionedTable:
        return rules.get_ledger_table(self.spark, self.store, self.initial_ledger)

    @property
    def line_counts(self) -> VersionedTable:
        """The result line count for each row settled by this stream."""
        schema = f"{_KEY_SCHEMA}, line_count bigint"
        return VersionedTable(
            self.spark, f"{self.store}/settled_line_counts", schema, keys=LEDGER_KEY
        )

    def start(self, results: DataFrame, every: str | None = None) -> ChainedQuery:
        scoped_results = results.filter(
            (col("client") == self.scope.client) & (col("plant") == self.scope.plant)
        )
        steps = {
            "prepare": self._relay_news,
            "follow": _derive_statuses,
            "finish": self._store,
        }
        return start_chained_query(
            scoped_results,
            self.store,
            "settlement",
            every,
            relay_schema=_UPDATE_SCHEMA,
            **steps,
        )

    def followed_rows(self) -> DataFrame:
        """Return the ledger rows that are pending or were settled by this stream, with their ``line_count``."""
        client_rows = self.ledger.read().filter(col("client") == self.scope.client)
        with_counts = client_rows.join(self.line_counts.read(), LEDGER_KEY, "left")
        return with_counts.filter(
            (col("status") == PENDING) | col("line_count").isNotNull()
        ).fillna({"line_count": 0})

    def _relay_news(self, results: DataFrame, run_id: str, relay: Relay) -> None:
        def send_updates(news: DataFrame, relay_run_id: str) -> None:
            relay.send(
                union_by_name(
                    create_empty_df(self.spark, _UPDATE_SCHEMA),
                    news.withColumn("turn", lit(run_id)),
                ),
                relay_run_id,
            )

        # The run ID of relayed ledger rows encodes the ledger's write count at that time, which serves as an offset.
        ledger_runs = self.ledger.runs()
        offsets = [
            int(name.removeprefix(_LEDGER_RUN_PREFIX))
            for name in relay.table.runs()
            if name.startswith(_LEDGER_RUN_PREFIX)
        ]
        new_runs = [
            name
            for name in ledger_runs[max(offsets, default=0) :]
            if not name.startswith(_SETTLEMENT_RUN_PREFIX)
        ]
        if new_runs or not offsets:
            ledger_rows = (
                self.ledger.written_by(new_runs) if offsets else self.ledger.read()
            )
            status = col("status")
            relevant_rows = ledger_rows.filter(
                (col("client") == self.scope.client) & status.isin(PENDING, REJECTED)
            )
            flags = {"is_pending": status == PENDING, "is_bad": status == REJECTED}
            send_updates(
                relevant_rows.withColumns(flags),
                f"{_LEDGER_RUN_PREFIX}{len(ledger_runs):010d}",
            )
        send_updates(
            rules.aggregate_erp_results(results).withColumn(
                "is_bad", col("erp_result") == RESULT_ERROR
            ),
            run_id,
        )

    def _store(self, statuses: DataFrame, run_id: str) -> None:
        n_settled, n_changed = statuses.agg(count("*"), count_if("is_changed")).first()
        if n_settled:
            self.line_counts.amend(statuses, run_id)
        if n_changed:
            self.ledger.amend(
                statuses.filter("is_changed"), _SETTLEMENT_RUN_PREFIX + run_id
            )


def _derive_statuses(news: DataFrame) -> DataFrame:
    """Derive the status of each ledger key updated in a batch, provided it has been pending and has result lines."""

    def first_run_where(condition: Column) -> Column:
        return F.min(when(condition, col("turn")))

    pending_run, result_run, error_run = map(
        first_run_where, [col("is_pending"), col("line_count") > 0, col("is_bad")]
    )
    statuses = news.groupBy(*LEDGER_KEY).agg(
        when(error_run.isNull(), ACCEPTED).otherwise(REJECTED).alias("status"),
        F.max("original_posting_date").alias("original_posting_date"),
        F.sum("line_count").alias("line_count"),
        (pending_run.isNotNull() & result_run.isNotNull()).alias("is_settled"),
        (greatest(pending_run, result_run, error_run) == F.max("turn")).alias(
            "is_changed"
        ),
    )
    return statuses.filter("is_settled")
