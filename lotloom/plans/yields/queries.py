"""Entry points that run the yield jobs and analyses on a directory of tables. Exports go to a scratch outbox."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lotloom.plans.yields import analysis, export
from lotloom.sources.tables import read_table
from lotloom.storage import new_scratch_path


def export_yield(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 2, 29)
) -> DataFrame:
    """Export the yield file for ``run_date`` and return its header and records."""
    return export.export_day(
        read_table(spark, data_dir, "wip_lots"),
        new_scratch_path(spark, "outbox"),
        run_date,
    )


def validate_yield_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the yield files for all dates and return the records that fail validation."""
    return export.export_and_validate(
        read_table(spark, data_dir, "wip_lots"), new_scratch_path(spark, "outbox")
    )


def yield_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yield over a cube of week, product and machine."""
    return analysis.build_yield_cube(read_table(spark, data_dir, "wip_lots"))


def low_yield_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lots whose yield is a low outlier for their product."""
    return analysis.find_low_yield_lots(read_table(spark, data_dir, "wip_lots"))


def lot_reject_model(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = datetime(2024, 2, 15)
) -> DataFrame:
    """Compare newer lots' reject rates with predictions from a model trained on lots before ``train_cutoff``."""
    return analysis.score_reject_rates(
        read_table(spark, data_dir, "wip_lots"), train_cutoff
    )
