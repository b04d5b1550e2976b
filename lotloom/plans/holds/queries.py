"""Entry points that run the hold reports on a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotloom.plans.holds import periods
from lotloom.sources.tables import read_table


def hold_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hold counts per hold code, with duration statistics for released holds."""
    return periods.summarize_durations_by_code(_read_current_holds(spark, data_dir))


def open_holds_by_day(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 2),
    last_day: date = date(2024, 3, 2),
) -> DataFrame:
    """Return the daily backlog of holds and held lots per hold code."""
    return periods.compute_daily_backlog(
        _read_current_holds(spark, data_dir), first_day, last_day
    )


def lot_hold_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous intervals during which each lot was on hold."""
    return periods.merge_hold_intervals(_read_current_holds(spark, data_dir))


def receipts_during_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lots that were received into stock while on hold."""
    return periods.find_receipts_during_holds(
        read_table(spark, data_dir, "wip_lots"), _read_current_holds(spark, data_dir)
    )


def _read_current_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.get_current_holds(read_table(spark, data_dir, "hold_log"))
