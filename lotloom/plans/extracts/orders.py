"""Extracts of work orders and their lots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_add, inline, to_date

from lotloom.functions.times import reporting_window, reporting_windows
from lotloom.operators.bags import except_rows
from lotloom.operators.joins import anti_join
from lotloom.plans.closing.queries import RUN_DATE
from lotloom.plans.closing.selection import (
    STATE_COMPLETED,
    get_completed_orders,
    get_received_lots,
)
from lotloom.plans.closing.sql import WINDOWS_CTE
from lotloom.plans.stock.movements import filter_planned_orders
from lotloom.sinks.reports import DatedReport, build_alert_from_rows
from lotloom.sources.parameters import LIVE_SCOPE, Scope
from lotloom.sources.tables import query_tables, read_table, read_tables
from lotloom.storage import new_scratch_path


def order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every work order with its product and quantity."""
    return read_table(spark, data_dir, "work_orders").select(
        "mo_no", "order_no", "mo_state", "product_no", "order_qty"
    )


ORDER_BOOK_SQL = (
    "SELECT mo_no, order_no, mo_state, product_no, order_qty FROM work_orders"
)


def receipts_by_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received lots by plant and work order state."""
    sql = """
        SELECT plant, mo_state, count(*) AS lots
        FROM {wip_lots} JOIN {work_orders} ON mo_no = left(lot_no, 12)
        WHERE status = '02' GROUP BY plant, mo_state"""
    return query_tables(spark, data_dir, sql)


RECEIPTS_BY_ORDER_STATE_SQL = """
SELECT plant, mo_state, count(*) AS lots FROM wip_lots JOIN work_orders ON mo_no = left(lot_no, 12)
WHERE status = '02' GROUP BY ALL"""


def unfinished_orders(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Return the planner's work orders that are in a state other than completed."""
    orders = filter_planned_orders(read_table(spark, data_dir, "work_orders"), scope)
    return orders.filter(col("mo_state") != STATE_COMPLETED).select(
        "mo_no", "order_no", "mo_state"
    )


UNFINISHED_ORDERS_SQL = """
SELECT mo_no, order_no, mo_state FROM work_orders WHERE plant = '1031' AND planner = '3AA' AND mo_state <> '99'"""


def orders_without_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work orders with an ERP order number but a null quantity, whose closing header would fail."""
    orders = read_table(spark, data_dir, "work_orders")
    return orders.filter(
        col("order_no").isNotNull() & col("order_qty").isNull()
    ).select("mo_no", "order_no")


ORDERS_WITHOUT_QUANTITY_SQL = "SELECT mo_no, order_no FROM work_orders WHERE order_no IS NOT NULL AND order_qty IS NULL"


def receipts_of_the_month(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the lots received in the month-to-date closing window for ``run_date``."""
    lots = get_received_lots(read_table(spark, data_dir, "wip_lots"))
    is_in_window = reporting_window(run_date, "month_to_date").contains("received_ts")
    return lots.filter(is_in_window).select("lot_no", "received_ts", "qty")


RECEIPTS_OF_THE_MONTH_SQL = """
SELECT lot_no, received_ts, qty FROM wip_lots
WHERE status = '02' AND received_ts >= DATE '2024-02-01' AND received_ts < DATE '2024-03-01'"""


def windows_after_receipt_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting windows for a run on the day after each receipt date."""
    lots = get_received_lots(read_table(spark, data_dir, "wip_lots"))
    run_dates = (
        lots.select(date_add(to_date("received_ts"), 1).alias("run_date"))
        .dropna()
        .distinct()
    )
    return run_dates.select("run_date", inline(reporting_windows(col("run_date"))))


WINDOWS_AFTER_RECEIPT_DAYS_SQL = f"""
WITH run_dates AS (SELECT DISTINCT received_ts::DATE + 1 AS d FROM wip_lots WHERE status = '02' AND d IS NOT NULL),
{WINDOWS_CTE} FROM windows"""


def lots_per_work_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts per work order number, which is derived from the lot number prefix."""
    return (
        get_received_lots(read_table(spark, data_dir, "wip_lots"))
        .groupBy("mo_no")
        .agg(count("*").alias("receipts"))
    )


LOTS_PER_WORK_ORDER_SQL = """
SELECT left(lot_no, 12) AS mo_no, count(*) AS receipts FROM wip_lots WHERE status = '02' GROUP BY ALL"""


def lots_of_completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipts of completed orders, which are the candidates for closing items."""
    wip_lots, work_orders = read_tables(spark, data_dir, "wip_lots", "work_orders")
    items = get_received_lots(wip_lots).join(get_completed_orders(work_orders), "mo_no")
    return items.select("order_no", "lot_no", "received_ts", "qty")


LOTS_OF_COMPLETED_ORDERS_SQL = """
SELECT order_no, lot_no, received_ts, qty FROM wip_lots JOIN work_orders ON mo_no = left(lot_no, 12)
WHERE status = '02' AND mo_state = '99' AND order_no IS NOT NULL"""


def unlabelled_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lots ready for labelling: received exactly once and absent from the label log."""
    wip_lots, label_log = read_tables(spark, data_dir, "wip_lots", "label_log")
    return except_rows(
        get_received_lots(wip_lots).select("lot_no"), label_log.select("lot_no")
    )


UNLABELLED_LOTS_SQL = """
SELECT lot_no FROM wip_lots WHERE status = '02' GROUP BY ALL HAVING count(*) = 1 EXCEPT SELECT lot_no FROM label_log"""


def orphan_lot_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Save the received lots with no matching work order as a dated report and read it back."""
    schema = (
        "lot_no string, received_ts timestamp_ntz, qty decimal(18,3), remark string"
    )
    report = DatedReport(spark, new_scratch_path(spark, "orphan_lots"), schema)
    report.save(_find_orphan_lots(spark, data_dir), run_date)
    return report.read(run_date)


ORPHAN_LOT_REPORT_SQL = """
SELECT lot_no, received_ts, qty, remark FROM wip_lots
WHERE status = '02' AND left(lot_no, 12) NOT IN (SELECT mo_no FROM work_orders)"""


def orphan_lot_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert row if any received lot has no matching work order."""
    return build_alert_from_rows(
        _find_orphan_lots(spark, data_dir),
        "orphan_lots",
        "lots were received for unknown work orders",
    )


ORPHAN_LOT_ALERT_SQL = f"""
SELECT 'orphan_lots' AS job, 'lots were received for unknown work orders' AS detail, count(*) AS row_count
FROM ({ORPHAN_LOT_REPORT_SQL}) HAVING count(*) > 0"""


def _find_orphan_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    wip_lots, work_orders = read_tables(spark, data_dir, "wip_lots", "work_orders")
    return anti_join(get_received_lots(wip_lots), work_orders, ["mo_no"])
