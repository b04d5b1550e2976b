"""Ledger audits: internal consistency checks and reconciliation with ERP results and production data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    explode,
    inline,
    lit,
    struct,
    when,
)

from lotloom.functions.numbers import sum_quantity
from lotloom.functions.text import first_matching_label
from lotloom.functions.times import date_range, parse_day, format_compact_timestamp
from lotloom.operators.ordered import preceding_max, apply_window_measures
from lotloom.plans.confirmations.ledger import (
    ACCEPTED,
    EXEC_TYPE_ADD,
    EXEC_TYPE_CANCEL,
    LEDGER_KEY,
    ORDER_DAY_KEY,
    PENDING,
    REJECTED,
    WRITE_FAILED,
    in_state,
    get_latest_states,
    regular_posting_day,
    aggregate_erp_results,
    status_from_erp_result,
)
from lotloom.storage import materialize


def find_unposted_days(ledger: DataFrame, ops: DataFrame, run_date: date) -> DataFrame:
    """Return the complete days not yet posted for each client, with their operation and order counts."""
    last_posted_days = ledger.groupBy("client").agg(
        F.max(regular_posting_day()).alias("last_day")
    )
    unposted_range = date_range(date_add("last_day", 1), date_sub(lit(run_date), 1))
    unposted_days = last_posted_days.select(
        "client", explode(unposted_range).alias("posting_day")
    )
    daily_counts = ops.groupBy("posting_date").agg(
        count("*").alias("op_rows"), count_distinct("order_no").alias("order_count")
    )
    join_condition = format_compact_timestamp("posting_day", 8) == col("posting_date")
    return (
        unposted_days.join(daily_counts, join_condition, "left")
        .drop("posting_date")
        .fillna(0)
    )


def audit_counters(ledger: DataFrame) -> DataFrame:
    """Find gaps in each order's counter sequence and counters reused across batches."""
    order_key = ["client", "order_no"]
    counter = col("counter")
    used_counters = (
        ledger.filter(
            (col("exec_type") == EXEC_TYPE_ADD)
            & (col("status") != WRITE_FAILED)
            & (counter >= 1)
        )
        .groupBy(*order_key, "counter")
        .agg(count_distinct("batch_id").alias("batches"))
    )
    expected_counter = coalesce("previous", lit(0)) + 1

    def build_finding(
        name: str, first_counter: Column, last_counter: Column, batch_count: Column
    ) -> Column:
        return struct(
            first_counter.alias("first_counter"),
            last_counter.alias("last_counter"),
            lit(name).alias("finding"),
            batch_count.alias("batch_count"),
        )

    findings = array(
        when(
            expected_counter < counter,
            build_finding("GAP", expected_counter, counter - 1, lit(0)),
        ),
        when(
            col("batches") > 1,
            build_finding("REUSED", counter, counter, col("batches")),
        ),
    )
    with_previous = apply_window_measures(
        materialize(used_counters),
        order_key,
        ["counter"],
        previous=preceding_max("counter"),
    )
    return with_previous.select(*order_key, inline(findings)).dropna(subset="finding")


def find_result_mismatches(ledger: DataFrame, results: DataFrame) -> DataFrame:
    """Return every ledger key on which the ledger and the ERP result lines disagree."""
    status = col("ledger_status")
    has_result = col("erp_result").isNotNull()
    finding = first_matching_label(
        {
            "NO_LEDGER": status.isNull(),
            "NO_RESULT": ~has_result & status.isin(PENDING, REJECTED, ACCEPTED),
            "UNSETTLED": has_result & (status == PENDING),
            "CONTRADICTED": has_result
            & status.isin(REJECTED, ACCEPTED, WRITE_FAILED)
            & (status != status_from_erp_result()),
        }
    )
    joined = ledger.withColumnRenamed("status", "ledger_status").join(
        aggregate_erp_results(results), LEDGER_KEY, "full"
    )
    return joined.select(
        *LEDGER_KEY, status, "erp_result", finding.alias("finding")
    ).dropna(subset="finding")


def compute_posting_balance(
    ops: DataFrame, ledger: DataFrame, client: str
) -> DataFrame:
    """Sum the good quantity per day, broken down by each order-day's latest posting status."""
    stage_conditions = {
        "accepted_qty": in_state(EXEC_TYPE_ADD, ACCEPTED),
        "pending_qty": in_state(EXEC_TYPE_ADD, PENDING),
        "rejected_qty": in_state(EXEC_TYPE_ADD, REJECTED),
        "failed_qty": in_state(EXEC_TYPE_ADD, WRITE_FAILED),
        "cancelled_qty": in_state(EXEC_TYPE_CANCEL, ACCEPTED),
        "other_qty": col("status").isNotNull(),
        "unposted_qty": col("status").isNull(),
    }
    order_day_totals = ops.groupBy(*ORDER_DAY_KEY).agg(
        F.sum("good_qty").alias("good_qty")
    )
    with_stage = order_day_totals.join(
        get_latest_states(ledger, client), ORDER_DAY_KEY, "left"
    ).withColumn("stage", first_matching_label(stage_conditions))
    stage_sums = (
        sum_quantity(when(col("stage") == name, col("good_qty"))).alias(name)
        for name in stage_conditions
    )
    daily_totals = with_stage.groupBy("posting_date").agg(*stage_sums)
    return daily_totals.select(
        parse_day("posting_date").alias("posting_day"), *stage_conditions
    ).dropna(subset="posting_day")
