"""Entry points that run the closing jobs and order reports on a data directory. Jobs write to a scratch store."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotloom.plans.closing import audits
from lotloom.plans.closing.job import ClosingJob
from lotloom.plans.closing.selection import get_completed_orders
from lotloom.sources.parameters import LIVE_SCOPE, Scope
from lotloom.sources.tables import read_tables
from lotloom.storage import new_scratch_path

RUN_DATE = date(2024, 2, 29)

_SUMMARY_COLUMNS = ["order_no", "batch_id", "item_count", "header_ok", "items_ok"]


def create_scratch_job(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> ClosingJob:
    """Create a job that reads the tables in ``data_dir`` and writes to a new scratch store."""
    wip_lots, work_orders = read_tables(spark, data_dir, "wip_lots", "work_orders")
    return ClosingJob(
        spark, new_scratch_path(spark, "closing"), wip_lots, work_orders, scope
    )


def close_orders(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily closing and return a summary row per order."""
    return (
        create_scratch_job(spark, data_dir)
        .close_daily(run_date)
        .select(*_SUMMARY_COLUMNS)
    )


def close_orders_month_to_date(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 3, 1)
) -> DataFrame:
    """Run the month-to-date closing and return a summary row per order."""
    return (
        create_scratch_job(spark, data_dir)
        .close_month_to_date(run_date)
        .select(*_SUMMARY_COLUMNS)
    )


def close_orders_once(
    spark: SparkSession,
    data_dir: str,
    daily_date: date = RUN_DATE,
    run_date: date = date(2024, 3, 1),
) -> DataFrame:
    """Run the daily closing, then close and return the remaining month-to-date orders, flagging retries."""
    job = create_scratch_job(spark, data_dir)
    job.close_daily(daily_date)
    return (
        replace(job, skip_closed=True)
        .close_month_to_date(run_date)
        .select(*_SUMMARY_COLUMNS, "retried")
    )


def close_orders_catch_up(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill closings after an outage and return a summary row per order, with the date it became due."""
    return (
        create_scratch_job(spark, data_dir)
        .catch_up(run_date)
        .select(*_SUMMARY_COLUMNS, "first_day")
    )


def close_orders_listed(
    spark: SparkSession, data_dir: str, run_ts: datetime = datetime(2024, 3, 2)
) -> DataFrame:
    """Run a manual closing for every completed order that has never been closed."""
    job = create_scratch_job(spark, data_dir)
    unclosed_orders = get_completed_orders(job.work_orders).filter(
        col("closed_ts").isNull()
    )
    return job.close_listed(unclosed_orders, run_ts).select(*_SUMMARY_COLUMNS)


def check_quantities(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 3, 2)
) -> DataFrame:
    """Report the work orders whose received quantity differs from the ordered quantity."""
    wip_lots, work_orders = read_tables(spark, data_dir, "wip_lots", "work_orders")
    return audits.check_quantities(
        wip_lots, work_orders, new_scratch_path(spark, "closing"), run_date
    )


def closing_window_plan(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2024, 1, 1),
    last_run: date = date(2024, 3, 2),
) -> DataFrame:
    """Return the receipt and order counts for each closing window type and run date."""
    return audits.build_window_plan(
        *read_tables(spark, data_dir, "wip_lots", "work_orders"), first_run, last_run
    )


def order_lifecycle(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Summarize each order's lifecycle: ordered, produced, posted, received, packed and closed."""
    tables = read_tables(
        spark,
        data_dir,
        "work_orders",
        "production_ops",
        "posting_ledger",
        "wip_lots",
        "pack_lines",
    )
    return audits.build_order_lifecycle(*tables, scope.client)
