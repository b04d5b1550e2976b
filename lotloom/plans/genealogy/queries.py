"""Entry points for running the genealogy reports on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from lotloom.plans.genealogy import tracing
from lotloom.plans.holds.periods import get_current_holds, is_open
from lotloom.sources.tables import read_tables


def trace_held_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders that directly or transitively consumed a lot with an open hold."""
    hold_log, ops, work_orders = read_tables(
        spark, data_dir, "hold_log", "production_ops", "work_orders"
    )
    open_holds = get_current_holds(hold_log).filter(is_open())
    return tracing.trace_lots(open_holds, ops, work_orders).withColumnRenamed(
        "lot_no", "held_lot_no"
    )


def order_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of connected orders that bound the scope of a recall."""
    return tracing.find_order_families(
        *read_tables(spark, data_dir, "production_ops", "work_orders")
    )


def order_genealogy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's ancestors at any depth."""
    return tracing.find_order_ancestors(
        *read_tables(spark, data_dir, "production_ops", "work_orders")
    )
