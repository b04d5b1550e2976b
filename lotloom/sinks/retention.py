"""Find obsolete files in a store. Jobs never delete them, but list them for the site's retention policy to expire."""

import re
from collections.abc import Iterable
from datetime import date

import pyarrow as pa
from pyspark.sql import SparkSession

from lotloom import storage
from lotloom.sinks.buffers import BufferTable
from lotloom.sinks.dispatch import find_obsolete_journals
from lotloom.sinks.reports import DatedReport
from lotloom.sinks.tables import VersionedTable
from lotloom.streaming.state import get_consumed_relay_patterns

PATH_SCHEMA = "path string, is_live boolean"


def find_superseded_table_files(spark: SparkSession, store: str) -> list[str]:
    """Return glob patterns for obsolete files of the tables, buffers, outboxes and relays directly under ``store``."""
    patterns = get_consumed_relay_patterns(spark, store)
    for root in (f"{store}/{name}" for name in storage.child_names(spark, store)):
        entries = storage.child_names(spark, root)
        patterns += (
            find_obsolete_journals(spark, root)
            + BufferTable(spark, root, schema="").superseded_files()
        )
        if entries and all(re.match(r"\d{10}-\w+-", name) for name in entries):
            patterns += VersionedTable(spark, root, schema="").superseded_files()
    return patterns


def save_retention_report(
    spark: SparkSession,
    root: str,
    run_date: date,
    superseded_paths: Iterable[str],
    live_paths: Iterable[str] = (),
) -> None:
    """Save the superseded and live paths as the CSV report for ``run_date`` under ``root``."""
    is_live = dict.fromkeys(superseded_paths, False) | dict.fromkeys(live_paths, True)
    paths = pa.table(
        {
            "path": pa.array(list(is_live), pa.string()),
            "is_live": pa.array(is_live.values(), pa.bool_()),
        }
    )
    DatedReport(spark, root, PATH_SCHEMA).save(spark.createDataFrame(paths), run_date)
