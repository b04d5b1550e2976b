"""Stock movement feed: boxes that entered or left stock, derived from ERP documents."""

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, explode, lit

from lotloom.functions.text import equals_or_false, is_non_empty
from lotloom.functions.times import timestamp_ntz_lit
from lotloom.operators.bags import union_by_name
from lotloom.operators.joins import anti_join, add_exists_flag, join_lookup, semi_join
from lotloom.operators.pruning import build_key_filter, apply_key_filter
from lotloom.sources.parameters import Scope
from lotloom.sources.tables import read_tables
from lotloom.storage import materialize

RECEIPT = "RECEIPT"
RETURN_HEAD = "RETURN_HEAD"
RETURN_LINE = "RETURN_LINE"

STATUS_FINISHED = "F"
STATUS_DELETED = "D"

IN = "IN"
OUT = "OUT"
IN_OUT = "IN_OUT"

RECEIPT_KEY = ["batch_id", "order_no", "material", "receipt_no"]
FEED_COLUMNS = ["order_no", "box_no", "event_ts", "direction"]


class Cursors(NamedTuple):
    """High-water marks for processed receipts and returns. A ``None`` cursor matches no rows."""

    receipts: datetime | None = None
    returns: datetime | None = None


@dataclass(frozen=True)
class StockTables:
    docs: DataFrame
    pack_lines: DataFrame
    work_orders: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "StockTables":
        return cls(
            *read_tables(spark, data_dir, "stock_docs", "pack_lines", "work_orders")
        )


def is_finished_receipt(scope: Scope) -> Column:
    return _is_doc_in_scope(RECEIPT, scope) & (col("status") == STATUS_FINISHED)


def is_return_line(scope: Scope) -> Column:
    return _is_doc_in_scope(RETURN_LINE, scope)


def is_return_header(scope: Scope) -> Column:
    """Match the plant's return headers. A header reverses a receipt regardless of which client booked it."""
    return (col("doc_type") == RETURN_HEAD) & (col("plant") == scope.plant)


def is_after(cursor: datetime | None) -> Column:
    return col("event_ts") > timestamp_ntz_lit(cursor)


def filter_planned_orders(work_orders: DataFrame, scope: Scope) -> DataFrame:
    """Filter work orders to the scope's plant and planner."""
    return work_orders.filter(
        (col("plant") == scope.plant) & (col("planner") == scope.planner)
    )


def find_deleted_orders(work_orders: DataFrame, scope: Scope) -> DataFrame:
    """Return the plant's orders that have at least one status line and only deleted statuses."""
    status_lines = work_orders.filter(col("plant") == scope.plant).select(
        "order_no", explode("statuses").alias("status")
    )
    return (
        status_lines.groupBy("order_no")
        .agg(bool_and(equals_or_false("status", STATUS_DELETED)).alias("deleted"))
        .filter("deleted")
    )


def received_boxes(
    tables: StockTables, scope: Scope, orders: DataFrame, when: Column
) -> DataFrame:
    """Return one row per box, customer lot and timestamp for the receipts of ``orders`` that match ``when``.

    ``direction`` is ``IN_OUT`` if the receipt was reversed, otherwise ``IN``. Deleted orders are excluded.
    """
    return (
        get_boxes_by_document(tables, scope, orders, when).drop("batch_id").distinct()
    )


def get_boxes_by_document(
    tables: StockTables, scope: Scope, orders: DataFrame, when: Column
) -> DataFrame:
    """Return each ``received_boxes`` row once per receipt that lists it, with that receipt's ``batch_id``."""
    active_orders = anti_join(
        orders, find_deleted_orders(tables.work_orders, scope), ["order_no"]
    )
    receipt_docs = tables.docs.filter(is_finished_receipt(scope) & when).select(
        *RECEIPT_KEY, "event_ts"
    )
    # Materialize for accurate size statistics, so an hourly run's few receipts are broadcast and pack lines aren't shuffled.
    receipts = materialize(
        semi_join(receipt_docs, active_orders, ["order_no"]).distinct()
    )
    # Document numbers increase over time, so these key ranges prune historical data even if a few documents are old.
    batch_filter = build_key_filter(receipts, "batch_id")
    return_headers = apply_key_filter(tables.docs, batch_filter).filter(
        is_return_header(scope)
    )
    boxed_lines = apply_key_filter(tables.pack_lines, batch_filter).filter(
        is_non_empty("box_no")
    )
    lines = boxed_lines.select(*RECEIPT_KEY, "box_no", "customer_lot")
    direction = F.when(col("taken_back"), IN_OUT).otherwise(IN).alias("direction")
    # Deduplicate lines before the join fans them out per receipt timestamp. All three steps share one shuffle.
    return (
        lines.join(receipts, RECEIPT_KEY, "left_semi")
        .distinct()
        .join(
            add_exists_flag(receipts, return_headers, ["batch_id"], "taken_back"),
            RECEIPT_KEY,
        )
        .select("batch_id", "order_no", "box_no", "customer_lot", "event_ts", direction)
    )


def get_dated_returns(docs: DataFrame, scope: Scope) -> DataFrame:
    """Return one row per return document and order, with the timestamp of its latest line."""
    return (
        docs.filter(is_return_line(scope))
        .groupBy("batch_id", "order_no")
        .agg(F.max("event_ts").alias("event_ts"))
    )


def get_returned_orders(
    tables: StockTables, scope: Scope, cursor: datetime | None
) -> DataFrame:
    """Return one ``OUT`` row per planned order and return timestamp after ``cursor``."""
    returns = get_dated_returns(tables.docs.filter(is_after(cursor)), scope)
    planned_order_returns = semi_join(
        returns, filter_planned_orders(tables.work_orders, scope), ["order_no"]
    )
    return planned_order_returns.select(
        "order_no", "event_ts", lit(OUT).alias("direction")
    ).distinct()


def flag_duplicate_returns(returns: DataFrame, reversals: DataFrame) -> DataFrame:
    """Add ``first_in_out_ts`` and ``is_duplicate``, which is true if an earlier reversal already cleared the order's stock."""
    first_reversals = reversals.groupBy("order_no").agg(
        F.min("event_ts").alias("first_in_out_ts")
    )
    is_duplicate = coalesce(col("event_ts") > col("first_in_out_ts"), lit(False))
    return join_lookup(returns, first_reversals, ["order_no"]).withColumn(
        "is_duplicate", is_duplicate
    )


def get_new_boxes(
    tables: StockTables, scope: Scope, cursor: datetime | None
) -> DataFrame:
    """Return boxes received for planned orders after ``cursor``, materialized because netting reads them twice."""
    return materialize(
        received_boxes(
            tables,
            scope,
            filter_planned_orders(tables.work_orders, scope),
            is_after(cursor),
        )
    )


def compute_net_movements(
    tables: StockTables,
    scope: Scope,
    cursors: Cursors,
    prior_reversals: DataFrame | None = None,
) -> DataFrame:
    """Return the ``IN``, ``IN_OUT`` and ``OUT`` movements after the cursors, excluding duplicate returns.

    The output columns are ``FEED_COLUMNS`` and ``customer_lot``. Netting considers only these movements unless
    ``prior_reversals`` supplies the order numbers and timestamps of earlier reversals.
    """
    boxes = get_new_boxes(tables, scope, cursors.receipts)
    reversals = boxes.filter(col("direction") == IN_OUT)
    if prior_reversals is not None:
        reversals = union_by_name(reversals, prior_reversals)
    returns = get_returned_orders(tables, scope, cursors.returns)
    net_returns = flag_duplicate_returns(returns, reversals).filter(
        ~col("is_duplicate")
    )
    return union_by_name(boxes, net_returns.select(*returns.columns))


def _is_doc_in_scope(doc_type: str, scope: Scope) -> Column:
    return (
        (col("doc_type") == doc_type)
        & (col("client") == scope.client)
        & (col("plant") == scope.plant)
    )
