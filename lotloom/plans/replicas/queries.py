"""Entry points that run the replica jobs and log reports on a directory of tables. Jobs write to a scratch path."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotloom.functions.times import timestamp_ntz_lit
from lotloom.operators.changes import BASE, CHANGE_OPS, replay_change_log, has_op
from lotloom.plans.replicas import history
from lotloom.plans.replicas.layouts import HOLDS, LABELS, ReplicaLayout
from lotloom.sinks.tables import VersionedTable
from lotloom.sources.tables import read_table, read_tables
from lotloom.storage import new_scratch_path

SNAPSHOT_TS = datetime(2024, 1, 21)


def diff_label_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes between the label table's initial snapshot and its current state."""
    log = read_table(spark, data_dir, "label_log")
    old = replay_change_log(log.filter(has_op(BASE)), LABELS.keys)
    new = replay_change_log(log, LABELS.keys)
    return history.capture_label_changes(old, new)


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the history table, which stores every label version with its validity interval."""
    table = VersionedTable(
        spark, new_scratch_path(spark, "label_history"), history.HISTORY_SCHEMA
    )
    table.replace(
        history.build_label_versions(read_table(spark, data_dir, "label_log")),
        "rebuilt",
    )
    return table.read()


def label_at_receipt(
    spark: SparkSession, data_dir: str, since: datetime = SNAPSHOT_TS
) -> DataFrame:
    """Check whether each received quantity matched the lot's label at the time of receipt."""
    return history.get_labels_as_of_receipt(
        *read_tables(spark, data_dir, "wip_lots", "label_log"), since
    )


def change_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown operations, unpaired updates, duplicate inserts and stale before-images in the label log."""
    return history.find_label_log_anomalies(read_table(spark, data_dir, "label_log"))


def replay_label_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label replica that daily syncs would have produced."""
    return history.replay_daily_syncs(read_table(spark, data_dir, "label_log"))


def hold_replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hold rows that the three-phase sync drops, duplicates or leaves stale."""
    return history.find_replica_drift(read_table(spark, data_dir, "hold_log"), HOLDS)


def lot_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's receipt, label and hold events, numbered in chronological order."""
    return history.build_lot_timeline(
        history.union_lot_events(
            *read_tables(spark, data_dir, "wip_lots", "label_log", "hold_log")
        )
    )
