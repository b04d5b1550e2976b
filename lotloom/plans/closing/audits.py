"""Reports that reconcile work orders against production, posting, receipt and packing records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    date_sub,
    explode,
    inline,
    lag,
    lit,
    to_date,
    when,
)

from lotloom.functions.numbers import TOTAL_QUANTITY_TYPE, sum_counts, sum_quantity
from lotloom.functions.text import equals_or_false, is_non_empty
from lotloom.functions.times import (
    Period,
    date_range,
    reporting_window,
    reporting_windows,
)
from lotloom.operators.bags import union_by_name
from lotloom.plans.closing.selection import (
    STATE_COMPLETED,
    get_completed_orders,
    get_received_lots,
)
from lotloom.plans.confirmations.ledger import get_pending_rows
from lotloom.sinks.reports import DatedReport, build_alert_from_count, get_alert_table

MISMATCH_SCHEMA = """
    mo_no string, order_no string, mo_state string, received_qty decimal(28,3), ordered_qty decimal(18,3)"""


def quantity_mismatches(wip_lots: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Return work orders from either table whose received quantity differs from the ordered quantity."""
    joined_df = _sum_received_quantities(wip_lots).join(work_orders, "mo_no", "full")
    mismatches_df = joined_df.filter(~col("received_qty").eqNullSafe(col("order_qty")))
    return mismatches_df.select(
        "mo_no",
        "order_no",
        "mo_state",
        "received_qty",
        col("order_qty").alias("ordered_qty"),
    )


def get_mismatch_report(spark: SparkSession, store_path: str) -> DatedReport:
    return DatedReport(
        spark, f"{store_path}/reports/quantity_mismatches", MISMATCH_SCHEMA
    )


def check_quantities(
    wip_lots: DataFrame, work_orders: DataFrame, store_path: str, run_date: date
) -> DataFrame:
    """Write the quantity mismatch report and a single alert for ``run_date``, and return the mismatches.

    The tables are compared once, with mismatches counted during the write. No report or alert is created for a day
    without mismatches. A rerun overwrites both, leaving them empty if no mismatches remain.
    """
    spark = wip_lots.sparkSession
    report = get_mismatch_report(spark, store_path)
    detail = f"received and ordered quantities differ on {run_date}"
    n_mismatches = report.save(
        quantity_mismatches(wip_lots, work_orders), run_date, report.has(run_date)
    )
    if report.has(run_date):
        alert_df = build_alert_from_count(
            spark, n_mismatches, "check_quantities", detail
        )
        get_alert_table(spark, store_path).restate(
            alert_df, f"check_quantities-{run_date}"
        )
    return report.read(run_date)


def build_window_plan(
    wip_lots: DataFrame, work_orders: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Count the receipts and completed orders a closing run would select, per run date and reporting window type."""
    first_window, last_window = (
        reporting_window(run_date, "month_to_date")
        for run_date in (first_run, last_run)
    )
    daily_receipts_df = (
        get_received_lots(wip_lots)
        .filter(Period(first_window.begin, last_window.end).contains("received_ts"))
        .groupBy("mo_no", to_date("received_ts").alias("day"))
        .agg(count("*").alias("receipts"))
        .join(
            get_completed_orders(work_orders).select("mo_no", "order_no"),
            "mo_no",
            "left",
        )
        .groupBy("order_no", "day")
        .agg(F.sum("receipts").alias("receipts"))
    )
    # Count each order on its first receipt date in a window, i.e. when no previous receipt date falls in that window.
    # This allows pre-aggregating to one row per (day, day_before) before joining to the overlapping windows.
    day_pairs_df = (
        daily_receipts_df.withColumn(
            "day_before", lag("day").over(Window.partitionBy("order_no").orderBy("day"))
        )
        .groupBy("day", "day_before")
        .agg(F.sum("receipts").alias("receipts"), count("order_no").alias("orders"))
    )
    windows_df = _build_reporting_windows(wip_lots.sparkSession, first_run, last_run)
    is_first_in_window = col("day_before").isNull() | (
        col("day_before") < col("begin_day")
    )
    return (
        windows_df.withColumn(
            "day", explode(date_range("begin_day", date_sub("end_day", 1)))
        )
        .join(day_pairs_df, "day", "left")
        .groupBy(*windows_df.columns)
        .agg(
            sum_counts("receipts").alias("receipt_rows"),
            sum_counts(when(is_first_in_window, col("orders"))).alias("order_count"),
        )
    )


def build_order_lifecycle(
    work_orders: DataFrame,
    operations: DataFrame,
    ledger: DataFrame,
    wip_lots: DataFrame,
    pack_lines: DataFrame,
    client: str,
) -> DataFrame:
    """Return one summary row per ERP order. Tables are unioned and aggregated rather than joined to avoid fan-out."""
    orders_df = work_orders.join(
        _sum_received_quantities(wip_lots), "mo_no", "left"
    ).select(
        "order_no",
        equals_or_false("mo_state", STATE_COMPLETED).alias("completed"),
        "order_qty",
        "received_qty",
        "closed_ts",
    )
    boxes_df = (
        pack_lines.filter(is_non_empty("box_no"))
        .select("order_no", "box_no")
        .distinct()
    )
    facts_df = union_by_name(
        orders_df.dropna(subset="order_no"),
        operations.select("order_no", "event_ts", "scrap_qty"),
        get_pending_rows(ledger, client).select(
            "order_no", lit(True).alias("is_pending")
        ),
        boxes_df.select("order_no", lit(True).alias("is_box")),
    )
    summary_df = facts_df.groupBy("order_no").agg(
        bool_or("completed").alias("completed"),
        sum_quantity("order_qty").alias("ordered_qty"),
        F.min("event_ts").alias("first_op_ts"),
        F.max("event_ts").alias("last_op_ts"),
        sum_quantity("scrap_qty").alias("scrap_qty"),
        count("is_pending").alias("pending_postings"),
        sum_quantity("received_qty").alias("received_qty"),
        count("is_box").alias("box_count"),
        F.max("closed_ts").alias("closed_ts"),
    )
    return summary_df.dropna(subset="completed")


def _sum_received_quantities(wip_lots: DataFrame) -> DataFrame:
    return (
        get_received_lots(wip_lots)
        .groupBy("mo_no")
        .agg(F.sum("qty").cast(TOTAL_QUANTITY_TYPE).alias("received_qty"))
    )


def _build_reporting_windows(
    spark: SparkSession, first_run: date, last_run: date
) -> DataFrame:
    run_dates_df = spark.range((last_run - first_run).days + 1, numPartitions=1).select(
        date_add(lit(first_run), col("id").cast("int")).alias("run_date")
    )
    return run_dates_df.select("run_date", inline(reporting_windows(col("run_date"))))
