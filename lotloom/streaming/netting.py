"""The two stateful steps of the stock streams: assembling documents and netting their returns.

A row that completes a document can arrive arbitrarily late, so state is never evicted. Rows are keyed by document.
A single order may hold a third of all rows, so per-order state is only a few timestamps, pre-aggregated in each task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    concat,
    current_timestamp,
    explode,
    flatten,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    unix_micros,
    when,
)

from lotloom.functions.text import is_non_empty
from lotloom.operators.bags import union_by_name
from lotloom.operators.joins import add_exists_flag, semi_join
from lotloom.operators.pruning import build_key_filter, apply_key_filter
from lotloom.plans.stock import movements as rules
from lotloom.plans.stock.movements import IN, IN_OUT, OUT, RECEIPT_KEY, Cursors
from lotloom.sources.parameters import Scope

RETURN_SCHEMA = "batch_id string, order_no string, event_ts timestamp_ntz"


def aggregate_document_movements(
    docs: DataFrame, pack_lines: DataFrame, scope: Scope, cursors: Cursors, n_salts: int
) -> DataFrame:
    """Emit all boxes and return lines so far for each (document, salt) key that gets a row or pack line in a batch.

    Columns are ``batch_id``, ``order_no``, ``event_ts``, ``direction``, ``box_no``, ``customer_lot`` and, for return
    lines, ``arrival``, which increases with each batch. Rows are deduplicated before the shuffle. A document's boxes
    are salted across ``n_salts`` state keys; this number must never change for an existing store.
    """
    item = struct(*RECEIPT_KEY[1:]).alias("item")
    is_receipt = rules.is_finished_receipt(scope) & rules.is_after(cursors.receipts)
    is_return = rules.is_return_line(scope) & rules.is_after(cursors.returns)
    is_header = rules.is_return_header(scope)
    # In a stream this is the time the batch was first planned, so it stays the same when the batch is retried.
    arrival = unix_micros(current_timestamp()).alias("arrival")
    doc_rows = docs.filter(is_receipt | is_return | is_header).select(
        "batch_id",
        when(is_receipt, struct(item, "event_ts")).alias("receipt"),
        when(is_return, struct(item, "event_ts", arrival)).alias("return"),
        is_header.alias("is_header"),
    )
    valid_lines = pack_lines.dropna(subset=RECEIPT_KEY).filter(is_non_empty("box_no"))
    combined = union_by_name(
        doc_rows,
        valid_lines.select(
            "batch_id", struct(item, "box_no", "customer_lot").alias("line")
        ),
    )
    is_salted = isnotnull("line") | isnotnull("return")
    salt_hash = F.hash("line.box_no", "return.item.order_no")
    salted = combined.withColumn("slice", _explode_salts(is_salted, salt_hash, n_salts))
    documents = salted.groupBy("batch_id", "slice").agg(
        *(
            collect_set(name).alias(f"{name}s")
            for name in ("receipt", "return", "line")
        ),
        when(bool_or("is_header"), IN_OUT).otherwise(IN).alias("direction"),
    )

    def build_box_movements(receipt: Column) -> Column:
        lines = F.filter("lines", lambda line: line["item"] == receipt["item"])
        return transform(
            lines,
            lambda line: _build_movement_struct(
                receipt, col("direction"), line.box_no, line.customer_lot
            ),
        )

    returns = transform(
        "returns", lambda line: _build_movement_struct(line, OUT, arrival=line.arrival)
    )
    return documents.select(
        "batch_id",
        inline(concat(flatten(transform("receipts", build_box_movements)), returns)),
    )


def filter_to_scope(
    movements: DataFrame, work_orders: DataFrame, scope: Scope
) -> DataFrame:
    """Keep movements of planned orders, excluding boxes of deleted orders. Only the batch's orders are looked up."""
    orders = apply_key_filter(work_orders, build_key_filter(movements, "order_no"))
    planned = semi_join(
        movements, rules.filter_planned_orders(orders, scope), ["order_no"]
    )
    flagged = add_exists_flag(
        planned, rules.find_deleted_orders(orders, scope), ["order_no"], "is_deleted"
    )
    return flagged.filter((col("direction") == OUT) | ~col("is_deleted")).drop(
        "is_deleted"
    )


def get_first_reversals(reversals: DataFrame) -> DataFrame:
    """Return one ``IN_OUT`` row per order with its earliest reversal timestamp, which is all that netting needs."""
    return reversals.groupBy("order_no").agg(
        F.min("event_ts").alias("event_ts"), lit(IN_OUT).alias("direction")
    )


def track_first_reversals(movements: DataFrame, *measures: Column) -> DataFrame:
    """Compute ``get_first_reversals`` over a whole stream, for each order with a row of any direction in a batch."""
    first_reversal_ts = F.min(when(col("direction") == IN_OUT, col("event_ts"))).alias(
        "event_ts"
    )
    orders = (
        movements.groupBy("order_no")
        .agg(first_reversal_ts, *measures)
        .dropna(subset="event_ts")
    )
    return orders.withColumn("direction", lit(IN_OUT))


def may_cancel_earlier_returns() -> Column:
    """Check whether an order's first reversal arrived in its latest batch and may predate an earlier batch's return."""
    is_return = col("direction") == OUT
    is_reversal = col("direction") == IN_OUT
    first_reversal = F.min(when(is_reversal, struct("event_ts", "turn")))
    latest_run = F.max("turn")
    has_earlier_returns = F.min(when(is_return, col("turn"))) < latest_run
    last_return_ts = F.max(when(is_return, col("event_ts")))
    return (
        (first_reversal["turn"] == latest_run)
        & has_earlier_returns
        & (first_reversal["event_ts"] < last_return_ts)
    )


def _explode_salts(is_salted: Column, salt_hash: Column, n_salts: int) -> Column:
    row_salt = array(pmod(salt_hash, lit(n_salts)))
    all_salts = sequence(lit(0), lit(n_salts - 1))
    return explode(when(is_salted, row_salt).otherwise(all_salts))


def _build_movement_struct(
    row: Column,
    direction: Column | str,
    box_no: Column | None = None,
    customer_lot: Column | None = None,
    arrival: Column | None = None,
) -> Column:
    return struct(
        row["item"]["order_no"].alias("order_no"),
        row["event_ts"].alias("event_ts"),
        lit(direction).alias("direction"),
        lit(box_no).cast("string").alias("box_no"),
        lit(customer_lot).cast("string").alias("customer_lot"),
        lit(arrival).cast("bigint").alias("arrival"),
    )
