"""Entry points that run the production reports on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from lotloom.plans.production import flow, usage
from lotloom.sources.tables import read_table, read_tables


def scrap_by_product_and_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return good quantity, scrap and rework per product and operation, with subtotals and a grand total."""
    return usage.summarize_scrap(
        *read_tables(spark, data_dir, "production_ops", "work_orders")
    )


def material_where_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage counts, first and last use, and the producing order for each material lot."""
    return usage.build_where_used_report(
        *read_tables(spark, data_dir, "production_ops", "work_orders")
    )


def rolling_activity_approx(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Estimate distinct active orders and consumed lots per plant over a trailing window, one week by default."""
    return usage.estimate_rolling_activity(
        read_table(spark, data_dir, "production_ops"), days
    )


def frequent_components_approx(
    spark: SparkSession, data_dir: str, least_share: float = 0.002
) -> DataFrame:
    """Return the materials and lots that account for at least ``least_share`` of component usage."""
    return usage.find_frequent_components(
        read_table(spark, data_dir, "production_ops"), least_share
    )


def component_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumed component with its lot's origin (in-house or purchased) and hold count."""
    return usage.get_component_origins(
        *read_tables(spark, data_dir, "production_ops", "wip_lots", "hold_log")
    )


def operation_flow_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flow times between consecutive operations per product, flagging the slowest transition."""
    return flow.compute_flow_times(
        *read_tables(spark, data_dir, "production_ops", "work_orders")
    )
