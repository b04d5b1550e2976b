"""Extracts of the label and hold change logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit, to_date

from lotloom.functions.sql import blank_to_null_sql
from lotloom.operators.bags import union_all
from lotloom.operators.changes import (
    BASE,
    CHANGE_OPS,
    DELETE_OPS,
    replay_change_log,
    has_op,
    get_latest_changes,
    split_into_phases,
    upsert_by_key,
    resolve_upserts,
)
from lotloom.operators.cleaning import normalize_nulls
from lotloom.operators.joins import anti_join
from lotloom.plans.replicas import history
from lotloom.plans.replicas.layouts import HOLDS, LABELS
from lotloom.plans.replicas.queries import trial_sync
from lotloom.plans.replicas.sql import (
    CURRENT_LABELS,
    HOLD_COLUMNS,
    HOLD_KEY,
    LOT_EVENTS,
)
from lotloom.sources.tables import read_table, read_tables


def base_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label snapshot mapped to the replica's columns, without cleaning the source text."""
    snapshot = read_table(spark, data_dir, "label_log").filter(has_op(BASE))
    return snapshot.drop(
        "seq", "op", "modify_ts", "ro_no", "component_no"
    ).withColumnsRenamed(dict(LABELS.renamed))


BASE_LABELS_SQL = """
SELECT lot_no, qty AS lot_qty, product_no, datecode, mfg_date, label_text FROM label_log WHERE op = 'BASE'"""


def label_changes_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending label change with the phase (1 to 3) in which the next sync will apply it."""
    phases = split_into_phases(
        read_table(spark, data_dir, "label_log").select("seq", "op", "lot_no")
    )
    return union_all(
        *(
            changes.withColumn("phase", lit(phase))
            for phase, changes in enumerate(phases, 1)
        )
    )


LABEL_CHANGES_BY_PHASE_SQL = """
SELECT seq, op, lot_no, CASE op WHEN 'UPDATE-DEL' THEN 1 WHEN 'DELETE' THEN 3 ELSE 2 END AS phase
FROM label_log WHERE op IN ('INSERT', 'DELETE', 'UPDATE-DEL', 'UPDATE-INS')"""


def waiting_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the label changes pending for the next sync, by day and operation type."""
    changes = read_table(spark, data_dir, "label_log").filter(has_op(*CHANGE_OPS))
    counts = (
        count_if(has_op(op)).alias(f"{op.lower().replace('-', '_')}_rows")
        for op in CHANGE_OPS
    )
    return changes.groupBy(to_date("modify_ts").alias("change_day")).agg(*counts)


WAITING_LABEL_CHANGES_SQL = """
SELECT modify_ts::DATE AS change_day, count(*) FILTER (op = 'INSERT') AS insert_rows,
    count(*) FILTER (op = 'DELETE') AS delete_rows, count(*) FILTER (op = 'UPDATE-DEL') AS update_del_rows,
    count(*) FILTER (op = 'UPDATE-INS') AS update_ins_rows
FROM label_log WHERE op IN ('INSERT', 'DELETE', 'UPDATE-DEL', 'UPDATE-INS') GROUP BY ALL"""


def cleaned_label_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's free-text columns with the replica's null normalization applied."""
    log = read_table(spark, data_dir, "label_log")
    return normalize_nulls(log.select("seq", *LABELS.free_text), LABELS.free_text)


CLEANED_LABEL_TEXTS_SQL = f"""
SELECT seq, {", ".join(f"{blank_to_null_sql(name)} AS {name}" for name in LABELS.free_text)} FROM label_log"""


def labels_ever_printed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each lot's after-image, if any, into the snapshot. Deleted labels are retained."""
    log = read_table(spark, data_dir, "label_log").select("seq", "op", "lot_no", "qty")
    return upsert_by_key(
        log.filter(has_op(BASE)), resolve_upserts(log, LABELS.keys), LABELS.keys
    )


LABELS_EVER_PRINTED_SQL = """
SELECT seq, op, lot_no, qty FROM label_log WHERE op IN ('BASE', 'INSERT', 'UPDATE-INS')
QUALIFY bool_and(op = 'BASE') OVER (PARTITION BY lot_no)
    OR row_number() OVER (PARTITION BY lot_no ORDER BY op = 'BASE', op, seq DESC) = 1"""


def current_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label replica that results from replaying the change log in strict sequence order."""
    return LABELS.convert(
        replay_change_log(read_table(spark, data_dir, "label_log"), LABELS.keys)
    )


CURRENT_LABELS_SQL = CURRENT_LABELS


def stored_hold_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hold replica after its initial load, with temporal types inferred from column names."""
    replica = trial_sync(spark, data_dir, HOLDS).replica
    replica.replace(replica.read(), "first-load")
    return replica.read()


STORED_HOLD_SNAPSHOT_SQL = f"SELECT {HOLD_COLUMNS} FROM hold_log WHERE op = 'BASE'"


def untouched_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hold snapshot rows that the next sync will not delete."""
    log = read_table(spark, data_dir, "hold_log").select("seq", "op", *HOLDS.keys)
    return anti_join(
        log.filter(has_op(BASE)), log.filter(has_op(*DELETE_OPS)), HOLDS.delete_keys
    ).drop("op")


UNTOUCHED_HOLDS_SQL = f"""
SELECT seq, {HOLD_KEY} FROM hold_log
WHERE op = 'BASE' AND hold_no NOT IN (SELECT hold_no FROM hold_log WHERE op IN ('DELETE', 'UPDATE-DEL'))"""


def last_hold_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change log entry for each hold key."""
    log = read_table(spark, data_dir, "hold_log")
    return get_latest_changes(
        log.select(*HOLDS.keys, "seq", "op", "modify_ts"), HOLDS.keys
    )


LAST_HOLD_CHANGES_SQL = f"""
SELECT {HOLD_KEY}, seq, op, modify_ts FROM hold_log WHERE op IN ('BASE', 'INSERT', 'DELETE', 'UPDATE-DEL', 'UPDATE-INS')
QUALIFY seq = max(seq) OVER (PARTITION BY {HOLD_KEY})"""


def lot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union receipts, label changes and hold changes into one unordered table."""
    return history.union_lot_events(
        *read_tables(spark, data_dir, "wip_lots", "label_log", "hold_log")
    )


LOT_EVENTS_SQL = LOT_EVENTS
