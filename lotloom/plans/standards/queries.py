"""Entry points for running the standard-time job and its reports on a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotloom.operators import formulas
from lotloom.plans.standards import times
from lotloom.sources.tables import read_table, read_tables
from lotloom.storage import new_scratch_path


def standard_times(
    spark: SparkSession, data_dir: str, run_ts: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Publish standard times to a scratch store and return the appended rows."""
    settings = read_table(spark, data_dir, "time_settings")
    return times.publish_standard_times(
        settings, new_scratch_path(spark, "standards"), run_ts
    )


def evaluate_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each setting's formula and return its validity flag and value."""
    settings = read_table(spark, data_dir, "time_settings")
    evaluated = formulas.evaluate_formulas(
        settings, "formula", times.FORMULA_VARIABLES, into="formula_value"
    )
    return evaluated.select(
        "setting_id",
        col("formula_value").isNotNull().alias("accepted"),
        "formula_value",
    )


def standard_time_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settings that produce no standard time, with the exclusion reason for each."""
    return times.find_excluded_settings(read_table(spark, data_dir, "time_settings"))


def earned_standard_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earned standard machine and labour time per day and operation."""
    ops, work_orders, settings = read_tables(
        spark, data_dir, "production_ops", "work_orders", "time_settings"
    )
    return times.compute_earned_time(
        ops, work_orders, times.compute_unit_times(times.evaluate_settings(settings))
    )
