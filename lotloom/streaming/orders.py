"""Incremental tracking of work order completion as lots arrive."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, greatest, lit, struct, when

from lotloom.operators.bags import union_by_name
from lotloom.operators.joins import join_lookup
from lotloom.operators.ordered import running_sum, apply_window_measures
from lotloom.operators.pruning import (
    build_key_filter,
    apply_key_filter,
    semi_join_with_pruning,
)
from lotloom.plans.closing.selection import get_received_lots
from lotloom.sinks.tables import AppendTable, VersionedTable
from lotloom.storage import materialize
from lotloom.streaming import runner
from lotloom.streaming.state import (
    ChainedQuery,
    Relay,
    apply_with_state,
    start_chained_query,
)

RECEIPT_SCHEMA = "mo_no string, received_ts timestamp_ntz, qty decimal(18,3)"
COMPLETION_SCHEMA = "mo_no string, ordered_qty decimal(18,3), received_qty decimal(28,3), filled_ts timestamp_ntz"

_SUMMARY_SCHEMA = """
    mo_no string, ordered_qty decimal(18,3), received_qty decimal(28,3), gained_qty decimal(28,3),
    earliest array<struct<received_ts: timestamp_ntz, qty: decimal(28,3)>>"""


def completion(receipts: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Sum ``receipts`` per work order and find when the running total first reached the ordered quantity."""
    order_quantities = work_orders.select(
        "mo_no", col("order_qty").alias("ordered_qty")
    )
    qty_by_ts = receipts.groupBy("mo_no", "received_ts").agg(F.sum("qty").alias("qty"))
    matched = materialize(join_lookup(qty_by_ts, order_quantities, ["mo_no"], "inner"))
    running_totals = apply_window_measures(
        matched, ["mo_no"], ["received_ts"], so_far=running_sum("qty")
    )
    return running_totals.groupBy("mo_no", "ordered_qty").agg(
        F.sum("qty").alias("received_qty"),
        F.min(when(col("so_far") >= col("ordered_qty"), col("received_ts"))).alias(
            "filled_ts"
        ),
    )


@dataclass(frozen=True)
class CompletionStream:
    """Maintains each work order's ``completion``. A late lot can change its order's ``filled_ts``.

    An order's state holds its totals and the quantities at its earliest ``kept_times`` timestamps. Each batch is
    pre-aggregated to the same form, so both state and input are bounded even for hot keys. Stored receipts are reread
    only for an order that needs more timestamps than that to fill: when it is filled, and when a lot from before that
    point arrives late.
    """

    spark: SparkSession
    store: str
    lookup: runner.TableReader
    kept_times: int = 1_000

    @property
    def receipts(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.store}/order_receipts", RECEIPT_SCHEMA)

    @property
    def orders(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.store}/order_completion",
            COMPLETION_SCHEMA,
            keys=["mo_no"],
        )

    def start(self, wip_lots: DataFrame, every: str | None = None) -> ChainedQuery:
        receipts = (
            get_received_lots(wip_lots).select("mo_no", "received_ts", "qty").dropna()
        )
        steps = {
            "prepare": self._summarise,
            "follow": self._track,
            "finish": self._store,
        }
        return start_chained_query(
            receipts,
            self.store,
            "order_completion",
            every,
            relay_schema=_SUMMARY_SCHEMA,
            **steps,
        )

    def _summarise(self, receipts: DataFrame, run_id: str, relay: Relay) -> None:
        self.receipts.append(receipts.sortWithinPartitions("mo_no"), run_id)
        qty_by_ts = receipts.groupBy("mo_no", "received_ts").agg(
            F.sum("qty").alias("qty")
        )
        row_number = F.row_number().over(
            Window.partitionBy("mo_no").orderBy("received_ts")
        )
        earliest_rows = qty_by_ts.withColumn("place", row_number).filter(
            col("place") <= self.kept_times
        )
        earliest = earliest_rows.groupBy("mo_no").agg(
            collect_list(struct("received_ts", "qty")).alias("earliest")
        )
        totals = receipts.groupBy("mo_no").agg(
            F.sum("qty").alias("received_qty"),
            F.sum(greatest("qty", lit(0))).alias("gained_qty"),
        )
        order_quantities = self._work_orders(receipts).select(
            "mo_no", col("order_qty").alias("ordered_qty")
        )
        relay.send(
            totals.join(earliest, "mo_no").join(order_quantities, "mo_no"), run_id
        )

    def _track(self, summaries: DataFrame) -> DataFrame:
        schema = (
            f"{COMPLETION_SCHEMA}, is_undecided boolean, first_new_ts timestamp_ntz"
        )
        return apply_with_state(
            summaries, ["mo_no"], partial(_update_order_state, self.kept_times), schema
        )

    def _store(self, updates: DataFrame, run_id: str) -> None:
        resolved = updates.filter(~col("is_undecided"))
        unresolved = updates.filter("is_undecided").drop("filled_ts")
        if not unresolved.isEmpty():
            resolved = union_by_name(resolved, self._decide(unresolved))
        self.orders.amend(resolved, run_id)

    def _decide(self, unresolved: DataFrame) -> DataFrame:
        """Reuse the stored ``filled_ts`` if it precedes all new lots; otherwise recompute it from receipt history."""
        stored = self.orders.read_keys(unresolved).select("mo_no", "filled_ts")
        orders = materialize(unresolved.join(stored, "mo_no", "left"))
        is_still_valid = (col("filled_ts") < col("first_new_ts")).eqNullSafe(True)
        if (to_recompute := orders.filter(~is_still_valid)).isEmpty():
            return orders
        history = semi_join_with_pruning(self.receipts.read(), to_recompute, ["mo_no"])
        return union_by_name(
            orders.filter(is_still_valid),
            completion(history, self._work_orders(to_recompute)),
        )

    def _work_orders(self, order_keys: DataFrame) -> DataFrame:
        return apply_key_filter(
            self.lookup("work_orders"), build_key_filter(order_keys, "mo_no")
        )


def _update_order_state(
    kept_times: int, state: dict[str, Any], rows: Iterator[dict[str, Any]]
) -> Iterator[dict[str, Any]]:
    qty_by_ts = Counter()
    for row in rows:
        qty_by_ts.update(
            {receipt["received_ts"]: receipt["qty"] for receipt in row["earliest"]}
        )
        state.update(
            {
                name: Decimal(state.get(name, 0)) + row[name]
                for name in ("received_qty", "gained_qty")
            }
        )
        ordered_qty = row["ordered_qty"]
    first_new_ts = min(qty_by_ts)
    qty_by_ts.update({ts: Decimal(qty) for ts, qty in state.get("earliest", [])})
    state["earliest"] = sorted(qty_by_ts.items())[:kept_times]

    # The sum of the positive quantities is an upper bound on the running total.
    may_be_filled = ordered_qty is not None and state["gained_qty"] >= ordered_qty
    timestamps, quantities = zip(*state["earliest"])
    filled_timestamps = (
        ts
        for ts, running_total in zip(timestamps, accumulate(quantities))
        if running_total >= ordered_qty
    )
    filled_ts = next(filled_timestamps, None) if may_be_filled else None
    yield {
        "ordered_qty": ordered_qty,
        "received_qty": state["received_qty"],
        "filled_ts": filled_ts,
        "is_undecided": may_be_filled
        and filled_ts is None
        and len(timestamps) == kept_times,
        "first_new_ts": first_new_ts,
    }
