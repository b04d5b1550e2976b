"""Posting ledger: one row per confirmation sent to the ERP, with its processing status."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, when

from lotloom.functions.text import equals_or_false, map_codes, parse_unsigned_int
from lotloom.functions.times import parse_day
from lotloom.operators.joins import lookup_with_default
from lotloom.operators.picking import deduplicate_keep_last
from lotloom.operators.pruning import build_key_filter, apply_key_filter
from lotloom.sinks.tables import VersionedTable
from lotloom.sources.tables import SCHEMAS

PENDING = "001"
REJECTED = "002"
ACCEPTED = "003"
WRITE_FAILED = "004"

EXEC_TYPE_ADD = "A"
EXEC_TYPE_CANCEL = "C"

RESULT_OK = "F"
RESULT_ERROR = "E"

LEDGER_KEY = ["batch_id", "order_no", "counter", "posting_date", "client", "exec_type"]
ORDER_DAY_KEY = ["order_no", "posting_date"]

_RESULT_COUNTER_DIGITS = 18


def get_ledger_table(
    spark: SparkSession, store: str, initial_ledger: DataFrame | None = None
) -> VersionedTable:
    return VersionedTable(
        spark,
        f"{store}/posting_ledger",
        SCHEMAS["posting_ledger"],
        initial_ledger,
        LEDGER_KEY,
    )


def in_state(exec_type: str, *statuses: str) -> Column:
    return (col("exec_type") == exec_type) & col("status").isin(*statuses)


def get_pending_rows(ledger: DataFrame, client: str) -> DataFrame:
    return ledger.filter((col("client") == client) & (col("status") == PENDING))


def regular_posting_day() -> Column:
    """Return the posting date used for the nightly run's high-water mark, or null for manually re-dated rows."""
    return when(col("original_posting_date").isNull(), parse_day("posting_date"))


def get_latest_states(ledger: DataFrame, client: str) -> DataFrame:
    """Return the client's latest row per order-day. Within a batch, a cancellation supersedes an addition."""
    client_rows = ledger.filter(col("client") == client).select(
        *ORDER_DAY_KEY, "batch_id", "exec_type", "counter", "status"
    )
    return deduplicate_keep_last(
        client_rows, ORDER_DAY_KEY, ["batch_id", "exec_type", "counter"]
    )


def with_counter_offset(df: DataFrame, ledger: DataFrame, client: str) -> DataFrame:
    """Add ``counter_offset``: the highest counter used by each row's order, excluding failed writes."""
    offsets = (
        ledger.filter((col("client") == client) & (col("status") != WRITE_FAILED))
        .groupBy("order_no")
        .agg(F.max("counter").alias("counter_offset"))
    )
    return lookup_with_default(df, offsets, ["order_no"], {"counter_offset": 0})


def check_posting_eligibility(
    order_days: DataFrame, ledger: DataFrame, client: str
) -> DataFrame:
    """Add each order-day's latest state, posting eligibility flag (``admitted``) and ``counter_offset``.

    An order-day is eligible unless it is already posted in the ERP or may still be accepted.
    """
    latest_states = (
        get_latest_states(ledger, client)
        .drop("counter")
        .withColumnRenamed("batch_id", "last_batch_id")
    )
    is_eligible = (
        col("status").isNull()
        | in_state(EXEC_TYPE_CANCEL, ACCEPTED)
        | in_state(EXEC_TYPE_ADD, REJECTED, WRITE_FAILED)
    )
    with_eligibility = order_days.join(latest_states, ORDER_DAY_KEY, "left").withColumn(
        "admitted", is_eligible
    )
    return with_counter_offset(with_eligibility, ledger, client)


def with_numeric_counter(results: DataFrame) -> DataFrame:
    """Parse each result line's zero-padded ``counter`` as an integer. Invalid values become null."""
    return results.withColumn("counter", _parse_result_counter())


def unreadable_results(results: DataFrame) -> DataFrame:
    """Return the result lines with an unparseable counter, which cannot match any ledger row."""
    return results.filter(_parse_result_counter().isNull())


def aggregate_erp_results(results: DataFrame) -> DataFrame:
    """Compute ``line_count`` and ``erp_result`` per ledger key. The result is OK only if every line is OK."""
    erp_result = when(
        bool_and(equals_or_false("status", RESULT_OK)), RESULT_OK
    ).otherwise(RESULT_ERROR)
    return (
        with_numeric_counter(results)
        .dropna(subset=["counter", "posting_date"])
        .groupBy(*LEDGER_KEY)
        .agg(erp_result.alias("erp_result"), count("*").alias("line_count"))
    )


def status_from_erp_result() -> Column:
    """Map ``erp_result`` to the new status of a pending ledger row."""
    return map_codes(
        "erp_result", {RESULT_OK: ACCEPTED, RESULT_ERROR: REJECTED}, default=PENDING
    )


def settle(pending: DataFrame, results: DataFrame) -> DataFrame:
    """Return the ``pending`` ledger rows with their status updated from the matching ERP result lines."""
    # Pending rows span only a few dates, so the scan skips most of the ERP history, even if an old row
    # still has no result.
    pruned_results = apply_key_filter(
        results, build_key_filter(pending, "posting_date")
    )
    joined = pending.join(aggregate_erp_results(pruned_results), LEDGER_KEY, "left")
    return joined.withColumn("status", status_from_erp_result()).select(
        *pending.columns
    )


def _parse_result_counter() -> Column:
    return parse_unsigned_int("counter", _RESULT_COUNTER_DIGITS)
