"""Entry points that run the interface load and table import on a directory of tables, writing to a scratch path."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotloom.operators.bags import union_all
from lotloom.plans.interfaces.imports import TableImport
from lotloom.plans.interfaces.load import arrivals, load_interfaces
from lotloom.sources.parameters import LIVE_SCOPE, Scope
from lotloom.storage import new_scratch_path
from lotloom.systems import FolderSystem, get_input_table

TABLES_WITHOUT_TIMESTAMPS = {
    "posting_ledger": "batch_id",
    "erp_results": "posting_date",
    "time_settings": "process_no",
}
"""Maps each table without a timestamp column to the column used to partition its reads instead."""


def load_interface_tables(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = LIVE_SCOPE,
    run_date: date = date(2024, 2, 29),
) -> DataFrame:
    """Run one nightly load into empty interface tables and summarize the loaded rows."""
    target = FolderSystem(spark, new_scratch_path(spark, "interfaces"))
    load_interfaces(
        spark,
        FolderSystem(spark, data_dir),
        target,
        new_scratch_path(spark, "load"),
        scope,
        run_date,
    )
    return arrivals(target)


def import_source_tables(
    spark: SparkSession, data_dir: str, slices: int = 16
) -> DataFrame:
    """Copy the ``UNTIMED_TABLES`` in even slices, and describe each slice of the stored copies."""
    source = FolderSystem(spark, data_dir)
    store = new_scratch_path(spark, "imports")
    imports = [
        TableImport(spark, store, get_input_table(name), column)
        for name, column in TABLES_WITHOUT_TIMESTAMPS.items()
    ]
    for table_import in imports:
        table_import.run(source, slices)
    return union_all(*(table_import.summary() for table_import in imports))
