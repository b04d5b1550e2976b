"""Run the confirmation, closing and standard-time jobs from a source to a target system, and summarize the load."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lotloom.functions.times import start_of_day
from lotloom.operators.bags import union_all
from lotloom.plans.closing.job import CLOSING, CLOSING_ITEM, ClosingJob
from lotloom.plans.confirmations.job import ConfirmationJob
from lotloom.plans.confirmations.postings import COMPONENT, CONFIRMATION, CONTROL
from lotloom.plans.standards.times import STANDARD_TIME, publish_standard_times
from lotloom.sources.parameters import Scope
from lotloom.systems import System, read_input

# (interface table, grouping column, quantity column to sum or None)
INTERFACES = [
    (CONFIRMATION, "order_no", "good_qty"),
    (COMPONENT, "order_no", None),
    (CONTROL, "order_no", None),
    (CLOSING, "order_no", None),
    (CLOSING_ITEM, "order_no", "qty"),
    (STANDARD_TIME, "product_no", None),
]


def load_interfaces(
    spark: SparkSession,
    source: System,
    target: System,
    store: str,
    scope: Scope,
    day: date,
) -> None:
    """Load the confirmations, closings and standard times due on ``day`` into ``target``.

    The jobs checkpoint their progress under ``store``, so the load can be restarted at any point without writing
    duplicate rows.
    """
    confirmation_job = ConfirmationJob(
        spark, store, read_input(source, "posting_ledger"), target
    )
    confirmation_job.post(
        read_input(source, "production_ops"), scope.client, start_of_day(day)
    )
    wip_lots = read_input(source, "wip_lots")
    work_orders = read_input(source, "work_orders")
    ClosingJob(spark, store, wip_lots, work_orders, scope, target=target).close_daily(
        day
    )
    publish_standard_times(
        read_input(source, "time_settings"), store, start_of_day(day), target
    )


def arrivals(target: System) -> DataFrame:
    """Return the row count and total quantity in ``target`` per interface table and order or product."""
    tables = (
        target.read(table).select(
            lit(table.name).alias("target_table"),
            col(group_col).alias("subject_no"),
            (col(quantity_col) if quantity_col else lit(None)).alias("qty"),
        )
        for table, group_col, quantity_col in INTERFACES
    )
    aggregations = count("*").alias("row_count"), F.sum("qty").alias("qty_sum")
    return union_all(*tables).groupBy("target_table", "subject_no").agg(*aggregations)
