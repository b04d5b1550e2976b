"""Work order selection for closing runs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from lotloom.functions.text import extract_work_order
from lotloom.functions.times import Period
from lotloom.operators.joins import semi_join
from lotloom.plans.stock.movements import filter_planned_orders
from lotloom.sources.parameters import Scope

STATE_COMPLETED = "99"
STATUS_RECEIVED = "02"


def get_completed_orders(work_orders: DataFrame) -> DataFrame:
    """Return the completed work orders that have an ERP order number."""
    return work_orders.filter(
        (col("mo_state") == STATE_COMPLETED) & col("order_no").isNotNull()
    )


def get_received_lots(wip_lots: DataFrame) -> DataFrame:
    """Return the lots received into stock, with the work order that produced each as ``mo_no``."""
    return wip_lots.filter(col("status") == STATUS_RECEIVED).withColumn(
        "mo_no", extract_work_order("lot_no")
    )


def get_orders_received_in_period(
    period: Period, wip_lots: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """Return completed work orders with receipts in ``period``, with the date of the earliest as ``first_day``."""
    first_receipt_dates = (
        get_received_lots(wip_lots)
        .filter(period.contains("received_ts"))
        .groupBy("mo_no")
        .agg(to_date(F.min("received_ts")).alias("first_day"))
    )
    return get_completed_orders(work_orders).join(first_receipt_dates, "mo_no")


def listed(orders: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Return all work orders for ``orders``, regardless of state or receipts."""
    return semi_join(work_orders, orders, ["order_no"]).withColumn(
        "first_day", lit(None).cast("date")
    )


def get_last_closing_date(work_orders: DataFrame, scope: Scope) -> date | None:
    """Return the latest date on which the ERP closed an order in ``scope``."""
    scoped_orders = semi_join(
        work_orders, filter_planned_orders(work_orders, scope), ["order_no"]
    )
    return scoped_orders.agg(to_date(F.max("closed_ts"))).first()[0]
