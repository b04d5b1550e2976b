"""Extracts of stock documents, pack lines and MES calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, lit

from lotloom.functions.text import is_non_empty
from lotloom.functions.times import format_slash_timestamp, format_compact_timestamp
from lotloom.operators.bags import union_all
from lotloom.operators.identifiers import BATCH_ID_DIGITS, TRANSACTION_ID_DIGITS
from lotloom.operators.joins import anti_join, add_exists_flag, join_lookup, semi_join
from lotloom.operators.picking import keep_max_with_ties
from lotloom.plans.stock import movements
from lotloom.plans.stock.messages import evaluate_responses
from lotloom.plans.stock.movements import IN, OUT, RECEIPT_KEY, Cursors, StockTables
from lotloom.plans.stock.outcomes import (
    FAIL,
    LOG_COLUMNS,
    SYNC_JOB,
    derive_call_outcomes,
    outcome_log,
)
from lotloom.plans.stock.queries import CURSORS
from lotloom.plans.stock.sql import EVALUATED_CALLS_CTES, STOCK_MOVEMENTS
from lotloom.sources.parameters import LIVE_SCOPE, Scope
from lotloom.sources.tables import read_table
from lotloom.storage import new_scratch_path

_IN_SCOPE_DOCS = "stock_docs WHERE client = '500' AND plant = '1031'"
_RECEIPTS_SUBQUERY = f"""(
SELECT batch_id, order_no, material, receipt_no, event_ts FROM {_IN_SCOPE_DOCS} AND doc_type = 'RECEIPT' AND status = 'F')"""


def receipts_in_time_order(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Return the finished receipts, oldest first."""
    return _read_finished_receipts(spark, data_dir, scope).orderBy(
        "event_ts", *RECEIPT_KEY
    )


RECEIPTS_IN_TIME_ORDER_SQL = f"FROM {_RECEIPTS_SUBQUERY}"


def receipts_with_box_lines(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Count the pack lines with a box number for each finished receipt; null if it has no pack lines at all."""
    lines = read_table(spark, data_dir, "pack_lines")
    line_counts = lines.groupBy(*RECEIPT_KEY).agg(
        count_if(is_non_empty("box_no")).alias("box_lines")
    )
    return join_lookup(
        _read_finished_receipts(spark, data_dir, scope), line_counts, RECEIPT_KEY
    )


RECEIPTS_WITH_BOX_LINES_SQL = f"""
FROM {_RECEIPTS_SUBQUERY} LEFT JOIN (
    SELECT batch_id, order_no, material, receipt_no, count(*) FILTER (box_no <> '') AS box_lines
    FROM pack_lines GROUP BY ALL) USING (batch_id, order_no, material, receipt_no)"""


def receipts_of_planned_orders(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Return the finished receipts that pass the feed's plant and planner filter."""
    planned_orders = movements.filter_planned_orders(
        read_table(spark, data_dir, "work_orders"), scope
    )
    return semi_join(
        _read_finished_receipts(spark, data_dir, scope), planned_orders, ["order_no"]
    )


RECEIPTS_OF_PLANNED_ORDERS_SQL = f"""
FROM {_RECEIPTS_SUBQUERY} WHERE order_no IN (SELECT order_no FROM work_orders WHERE plant = '1031' AND planner = '3AA')"""


def receipts_of_live_orders(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Return the finished receipts that remain after the feed filters out deleted orders."""
    deleted_orders = movements.find_deleted_orders(
        read_table(spark, data_dir, "work_orders"), scope
    )
    return anti_join(
        _read_finished_receipts(spark, data_dir, scope), deleted_orders, ["order_no"]
    )


RECEIPTS_OF_LIVE_ORDERS_SQL = f"""
WITH lines AS (SELECT order_no, unnest(statuses) AS line FROM work_orders WHERE plant = '1031')
FROM {_RECEIPTS_SUBQUERY} r WHERE NOT EXISTS (FROM lines WHERE order_no = r.order_no)
    OR EXISTS (FROM lines WHERE order_no = r.order_no AND line IS DISTINCT FROM 'D')"""


def receipts_with_take_backs(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Flag whether each finished receipt has been reversed by a return header."""
    headers = read_table(spark, data_dir, "stock_docs").filter(
        movements.is_return_header(scope)
    )
    return add_exists_flag(
        _read_finished_receipts(spark, data_dir, scope),
        headers,
        ["batch_id"],
        "taken_back",
    )


RECEIPTS_WITH_TAKE_BACKS_SQL = f"""
SELECT *, batch_id IN (SELECT batch_id FROM stock_docs WHERE doc_type = 'RETURN_HEAD' AND plant = '1031') AS taken_back
FROM {_RECEIPTS_SUBQUERY}"""


def latest_receipts(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Return the latest finished receipts for each order, including ties."""
    return keep_max_with_ties(
        _read_finished_receipts(spark, data_dir, scope), ["order_no"], "event_ts"
    )


LATEST_RECEIPTS_SQL = f"FROM {_RECEIPTS_SUBQUERY} QUALIFY event_ts = max(event_ts) OVER (PARTITION BY order_no)"


def return_times(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Get the completion timestamp for each return document and order."""
    return movements.get_dated_returns(read_table(spark, data_dir, "stock_docs"), scope)


RETURN_TIMES_SQL = f"""
SELECT batch_id, order_no, max(event_ts) AS event_ts FROM {_IN_SCOPE_DOCS} AND doc_type = 'RETURN_LINE' GROUP BY ALL"""


def document_journal(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Union receipts and returns, before any netting."""
    receipts = _read_finished_receipts(spark, data_dir, scope).select(
        "batch_id", "order_no", "event_ts"
    )
    returns = return_times(spark, data_dir, scope)
    return union_all(
        receipts.withColumn("direction", lit(IN)),
        returns.withColumn("direction", lit(OUT)),
    )


DOCUMENT_JOURNAL_SQL = f"""
SELECT batch_id, order_no, event_ts, 'IN' AS direction FROM {_RECEIPTS_SUBQUERY}
UNION ALL SELECT *, 'OUT' FROM ({RETURN_TIMES_SQL})"""


def netted_returns(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = LIVE_SCOPE,
    cursors: Cursors = CURSORS,
) -> DataFrame:
    """Get the returns after the cursor that are not offset by an earlier receipt reversal for the same order."""
    net_movements = movements.compute_net_movements(
        StockTables.read(spark, data_dir), scope, cursors
    )
    return net_movements.filter(col("direction") == OUT).select("order_no", "event_ts")


NETTED_RETURNS_SQL = (
    f"SELECT order_no, event_ts FROM ({STOCK_MOVEMENTS}) WHERE direction = 'OUT'"
)


def boxes_per_customer_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's boxes with one row per customer lot in the box, matching how the feed sends them."""
    lines = read_table(spark, data_dir, "pack_lines").filter(is_non_empty("box_no"))
    return (
        lines.select("order_no", "box_no", "customer_lot")
        .distinct()
        .drop("customer_lot")
    )


BOXES_PER_CUSTOMER_LOT_SQL = """
SELECT order_no, box_no FROM pack_lines WHERE box_no <> '' GROUP BY order_no, box_no, customer_lot"""


def latest_accepted_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call for the latest movement accepted by the MES."""
    accepted = evaluate_responses(read_table(spark, data_dir, "mes_calls")).filter(
        "ok_strict"
    )
    newest_first = accepted.orderBy(desc("event_ts"), desc("transaction_id"))
    return newest_first.select(
        "transaction_id", "direction", "order_no", "event_ts"
    ).limit(1)


LATEST_ACCEPTED_CALL_SQL = f"""
WITH {EVALUATED_CALLS_CTES}
SELECT transaction_id, direction, order_no, event_ts FROM calls WHERE ok
ORDER BY event_ts DESC NULLS LAST, transaction_id DESC LIMIT 1"""


def call_time_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's movement timestamp in the MES and ERP formats, for searching their logs."""
    return read_table(spark, data_dir, "mes_calls").select(
        "transaction_id",
        format_compact_timestamp("event_ts", 8).alias("as_posting_date"),
        format_slash_timestamp("event_ts").alias("as_send_time"),
        format_compact_timestamp("event_ts", TRANSACTION_ID_DIGITS).alias(
            "as_transaction_id"
        ),
        format_compact_timestamp("event_ts", BATCH_ID_DIGITS).alias("as_batch_id"),
    )


CALL_TIME_SPELLINGS_SQL = """
SELECT transaction_id, strftime(event_ts, '%Y%m%d') AS as_posting_date,
    strftime(event_ts, '%Y/%m/%d %H:%M:%S') AS as_send_time, strftime(event_ts, '%Y%m%d%H%M%S%g') AS as_transaction_id,
    strftime(event_ts, '%Y%m%d%H%M%S%f') AS as_batch_id
FROM mes_calls"""


def logged_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append failed stock-in calls, then all other failed calls, to a scratch outcome log and read it back."""
    failed_calls = derive_call_outcomes(
        read_table(spark, data_dir, "mes_calls")
    ).filter(col("status") == FAIL)
    log_entries = failed_calls.select(
        lit(SYNC_JOB).alias("job"), "transaction_id", *LOG_COLUMNS
    ).distinct()
    log = outcome_log(spark, new_scratch_path(spark, "stock"))
    is_stock_in = col("direction").eqNullSafe(IN)
    log.append(log_entries.filter(is_stock_in), "failed-stock-ins")
    log.append(log_entries.filter(~is_stock_in), "other-failures")
    return log.read().select(
        "transaction_id", "direction", "order_no", "box_no", "message"
    )


LOGGED_FAILURES_SQL = f"""
WITH {EVALUATED_CALLS_CTES}
SELECT transaction_id, direction, order_no, box_no, message FROM calls WHERE NOT ok"""


def _read_finished_receipts(
    spark: SparkSession, data_dir: str, scope: Scope
) -> DataFrame:
    docs = read_table(spark, data_dir, "stock_docs")
    return docs.filter(movements.is_finished_receipt(scope)).select(
        *RECEIPT_KEY, "event_ts"
    )
