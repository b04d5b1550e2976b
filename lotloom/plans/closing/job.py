"""Order closing job: write a header and item rows for each order that is ready to be closed."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, count_if, lit

from lotloom.functions.times import (
    Period,
    start_of_day,
    timestamp_ntz_lit,
    reporting_window,
)
from lotloom.operators.bags import union_by_name
from lotloom.operators.identifiers import assign_batch_ids
from lotloom.operators.joins import anti_join, join_lookup
from lotloom.plans.closing import selection
from lotloom.plans.stock.outcomes import FAIL, outcome_log
from lotloom.sinks.tables import (
    AppendTable,
    format_run_name,
    parse_run_time,
    find_unfinished_runs,
)
from lotloom.sources.parameters import Scope
from lotloom.systems import System, ExternalTable

# Outcome log codes for a closing and its two stages.
CLOSING_DIRECTION = "DLV"
HEADER_STAGE = "28A"
ITEM_STAGE = "28B"

_LOT_COLUMNS = "order_no string, mo_no string, lot_no string, qty decimal(18,3), received_ts timestamp_ntz"
LINE_SCHEMA = f"{_LOT_COLUMNS}, order_qty decimal(18,3), first_day date, run_ts timestamp_ntz, client string"
HEADER_SCHEMA = "batch_id string, client string, order_no string, order_qty decimal(28,3), run_ts timestamp_ntz"
ITEM_SCHEMA = f"batch_id string, client string, {_LOT_COLUMNS}"
CLOSING_SCHEMA = f"""
    {HEADER_SCHEMA}, item_count bigint, header_ok boolean, items_ok boolean, first_day date, retried boolean,
    had_header boolean, had_items boolean"""

CLOSING = ExternalTable("CLOSING", HEADER_SCHEMA)
CLOSING_ITEM = ExternalTable("CLOSING_ITEM", ITEM_SCHEMA)


@dataclass(frozen=True)
class ClosingJob:
    """Writes order closings to tables under ``store``. Each entry point returns its run's rows of ``closings``.

    A run first persists the selected work orders and lots, and derives all later writes from them. After a
    crash, the next run completes the remaining writes, so no order is duplicated or left partially written.
    Headers and items are also delivered to ``target``, if set.

    Windows overlap, so several runs can close the same order. With ``skip_closed``, a run instead skips orders
    that are already closed in the ERP or had both stages written by earlier runs. A previously failed order is
    retried with its existing batch id, and only its missing stage is written.
    """

    spark: SparkSession
    store: str
    wip_lots: DataFrame
    work_orders: DataFrame
    scope: Scope
    skip_closed: bool = False
    target: System | None = None

    @property
    def lines(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.store}/closing_lines", LINE_SCHEMA)

    @property
    def closings(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.store}/closings", CLOSING_SCHEMA)

    @property
    def headers(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.store}/closing_headers", HEADER_SCHEMA)

    @property
    def items(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.store}/closing_items", ITEM_SCHEMA)

    @property
    def log(self) -> AppendTable:
        return outcome_log(self.spark, self.store)

    def close_daily(self, run_date: date) -> DataFrame:
        """Close the orders with stock received yesterday. On the last day of the month, also include today."""
        return self._close_period(
            "close_daily", reporting_window(run_date, "closing"), run_date
        )

    def close_month_to_date(self, run_date: date) -> DataFrame:
        """Close the orders with stock received so far this month."""
        return self._close_period(
            "close_month", reporting_window(run_date, "month_to_date"), run_date
        )

    def catch_up(self, run_date: date) -> DataFrame:
        """Close the orders with stock received from the last closing date through yesterday."""
        last_closing_date = lit(
            selection.get_last_closing_date(self.work_orders, self.scope)
        ).cast("date")
        return self._close_period(
            "close_catch_up", Period(last_closing_date, lit(run_date)), run_date
        )

    def close_listed(self, orders: DataFrame, run_ts: datetime) -> DataFrame:
        """Close the orders listed in the ``order_no`` column of ``orders``."""
        return self._close(
            "close_listed", selection.listed(orders, self.work_orders), run_ts
        )

    def _close_period(self, job_name: str, period: Period, run_date: date) -> DataFrame:
        return self._close(
            job_name,
            selection.get_orders_received_in_period(
                period, self.wip_lots, self.work_orders
            ),
            start_of_day(run_date),
        )

    def _close(
        self, job_name: str, selected_orders: DataFrame, run_ts: datetime
    ) -> DataFrame:
        run_name = format_run_name(job_name, run_ts)
        self._finish_started_runs()
        if self.skip_closed:
            fully_written = self._earlier_attempts().filter("had_header AND had_items")
            closed_orders = union_by_name(
                fully_written, self.work_orders.dropna(subset="closed_ts")
            )
            selected_orders = anti_join(selected_orders, closed_orders, ["order_no"])
        lots = selection.get_received_lots(self.wip_lots).select(
            "mo_no", "lot_no", "qty", "received_ts"
        )
        lines = union_by_name(
            selected_orders.select("order_no", "mo_no", "order_qty", "first_day"),
            join_lookup(
                lots, selected_orders.select("mo_no", "order_no"), ["mo_no"], "inner"
            ),
        )
        self.lines.append(
            lines.withColumns(
                {"run_ts": timestamp_ntz_lit(run_ts), "client": lit(self.scope.client)}
            ),
            run_name,
        )
        self._finish_started_runs()
        return self.closings.read(run_name)

    def _finish_started_runs(self) -> None:
        for run_name in find_unfinished_runs(self.lines, self.log):
            self._finish(run_name)

    def _finish(self, run_name: str) -> None:
        lines = self.lines.read(run_name)
        last_batch_id = self.closings.read().agg(F.max("batch_id")).first()[0]
        with_batch_ids = assign_batch_ids(
            _validate_stages(lines),
            "order_no",
            [],
            parse_run_time(run_name),
            last_batch_id,
        )
        with_history = with_batch_ids.join(
            self._earlier_attempts(), "order_no", "left"
        ).fillna(False, ["had_header", "had_items"])
        retry_columns = {
            "batch_id": coalesce("earlier_id", "batch_id"),
            "retried": col("earlier_id").isNotNull(),
        }
        self.closings.append(with_history.withColumns(retry_columns), run_name)

        closings = self.closings.read(run_name)
        self.headers.append(closings.filter("header_ok AND NOT had_header"), run_name)
        batches = closings.filter("items_ok AND NOT had_items").select(
            "order_no", "batch_id"
        )
        self.items.append(
            lines.dropna(subset="lot_no").join(batches, "order_no"), run_name
        )
        if self.target:
            self.target.append(CLOSING, self.headers.read(run_name), run_name)
            self.target.append(CLOSING_ITEM, self.items.read(run_name), run_name)
        self.log.append(_build_failure_rows(closings), run_name)

    def _earlier_attempts(self) -> DataFrame:
        """Return each order's latest batch id and the stages written so far. Empty unless ``skip_closed`` is set."""
        previous_closings = self.closings.read().filter(lit(self.skip_closed))
        return previous_closings.groupBy("order_no").agg(
            F.max("batch_id").alias("earlier_id"),
            bool_or("header_ok").alias("had_header"),
            bool_or("items_ok").alias("had_items"),
        )


def _validate_stages(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per order, with separate validation flags for its header and its items."""
    is_item = col("lot_no").isNotNull()
    return lines.groupBy("order_no", "client", "run_ts").agg(
        F.sum("order_qty").alias("order_qty"),
        count_if(is_item).alias("item_count"),
        bool_and(is_item | col("order_qty").isNotNull()).alias("header_ok"),
        bool_and(~is_item | col("qty").isNotNull()).alias("items_ok"),
        F.min("first_day").alias("first_day"),
    )


def _build_failure_rows(closings: DataFrame) -> DataFrame:
    stage_flags = [
        col("header_ok").alias(HEADER_STAGE),
        col("items_ok").alias(ITEM_STAGE),
    ]
    failed_stages = closings.unpivot(
        ["order_no", "run_ts"], stage_flags, "message", "ok"
    ).filter(~col("ok"))
    return failed_stages.withColumns(
        {
            "job": lit("closing"),
            "status": lit(FAIL),
            "direction": lit(CLOSING_DIRECTION),
            "event_ts": col("run_ts"),
            "transaction_id": lit(None),
            "box_no": lit(None),
        }
    )
