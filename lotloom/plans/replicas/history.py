"""Change log analysis: version history, anomaly detection and replica reconciliation."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lit, to_date, when

from lotloom.functions.text import equals_or_false, first_matching_label
from lotloom.functions.times import timestamp_ntz_lit
from lotloom.operators.bags import count_occurrences, union_by_name
from lotloom.operators.changes import (
    BASE,
    DELETE,
    UPSERT_OPS,
    INSERT,
    KNOWN_OPS,
    DELETE_OPS,
    UPDATE_AFTER,
    UPDATE_BEFORE,
    replay_change_log,
    diff_snapshots,
    has_op,
    resolve_upserts,
)
from lotloom.operators.digests import prune_matching_ranges
from lotloom.operators.joins import join_lookup
from lotloom.operators.ordered import (
    next_row,
    nulls_last,
    previous_row,
    row_number,
    running_sum,
    apply_window_measures,
)
from lotloom.operators.temporal import join_as_of
from lotloom.plans.closing.selection import get_received_lots
from lotloom.plans.replicas.layouts import ReplicaLayout

_LABEL_VALUE_COLUMNS = ["qty", "product_no", "datecode", "mfg_date", "label_text"]

HISTORY_SCHEMA = """
    seq bigint, lot_no string, version_no bigint, qty decimal(18,3), valid_from timestamp_ntz,
    valid_to timestamp_ntz, end_seq bigint, is_current boolean"""


def build_label_versions(label_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per label version, valid until the lot's next known operation."""
    versioned = apply_window_measures(
        label_log.filter(has_op(*KNOWN_OPS)),
        ["lot_no"],
        ["seq"],
        version_no=running_sum(has_op(*UPSERT_OPS).cast("int")),
        successor=next_row("seq", "modify_ts"),
    )
    return versioned.filter(has_op(*UPSERT_OPS)).select(
        "seq",
        "lot_no",
        "version_no",
        "qty",
        col("modify_ts").alias("valid_from"),
        col("successor.modify_ts").alias("valid_to"),
        col("successor.seq").alias("end_seq"),
        col("successor").isNull().alias("is_current"),
    )


def find_label_log_anomalies(label_log: DataFrame) -> DataFrame:
    """Return log rows that have an unknown operation or are inconsistent with adjacent rows for the same lot.

    ``problem`` names the first check that each row fails.
    """
    known = label_log.filter(has_op(*KNOWN_OPS))
    with_adjacent = apply_window_measures(
        known,
        ["lot_no"],
        ["seq"],
        before=previous_row("op", "qty"),
        after=next_row("op"),
    )
    existed_before = coalesce(col("before.op").isin(*UPSERT_OPS), lit(False))
    missing_after_image = has_op(UPDATE_BEFORE) & ~equals_or_false(
        "after.op", UPDATE_AFTER
    )
    missing_before_image = has_op(UPDATE_AFTER) & ~equals_or_false(
        "before.op", UPDATE_BEFORE
    )
    problem = first_matching_label(
        {
            "ALREADY_THERE": has_op(BASE, INSERT) & existed_before,
            "NOT_THERE": has_op(*DELETE_OPS) & ~existed_before,
            "HALF_UPDATE": missing_after_image | missing_before_image,
            "STALE_IMAGE": has_op(*DELETE_OPS)
            & ~equals_or_false("qty", col("before.qty")),
        }
    )
    unknown = label_log.filter(~has_op(*KNOWN_OPS)).select(
        "seq", "lot_no", "op", lit("UNKNOWN_OP").alias("problem")
    )
    return (
        with_adjacent.select("seq", "lot_no", "op", problem.alias("problem"))
        .dropna(subset="problem")
        .unionByName(unknown)
    )


def get_labels_as_of_receipt(
    wip_lots: DataFrame, label_log: DataFrame, since: datetime
) -> DataFrame:
    """Compare each receipt at or after ``since`` with the lot's label quantity as of the receipt time."""
    receipts = (
        get_received_lots(wip_lots)
        .filter(col("received_ts") >= timestamp_ntz_lit(since))
        .select("lot_no", "received_ts", col("qty").alias("received_qty"))
    )
    labels = label_log.filter(has_op(*KNOWN_OPS)).select(
        "lot_no", "modify_ts", "seq", "qty", has_op(*UPSERT_OPS).alias("is_shown")
    )
    has_label = coalesce("label.is_shown", lit(False))
    match_status = first_matching_label(
        {
            "NO_LABEL": ~has_label,
            "MATCH": equals_or_false("received_qty", col("label.qty")),
        },
        "DIFFERENT",
    )
    return join_as_of(
        receipts, labels, ["lot_no"], "received_ts", "modify_ts", "seq", into="label"
    ).select(
        *receipts.columns,
        when(has_label, col("label.seq")).alias("label_seq"),
        when(has_label, col("label.qty")).alias("label_qty"),
        match_status.alias("verdict"),
    )


def capture_label_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the CDC rows between two label snapshots. Labels with a null quantity are treated as not yet created."""
    return diff_snapshots(
        old.dropna(subset="qty"),
        new.dropna(subset="qty"),
        ["lot_no"],
        _LABEL_VALUE_COLUMNS,
    )


def capture_sparse_label_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Run ``capture_label_changes`` on mostly identical stored snapshots, shuffling only key ranges that differ."""
    return capture_label_changes(
        *prune_matching_ranges(old, new, ["lot_no"], _LABEL_VALUE_COLUMNS)
    )


def replay_daily_syncs(label_log: DataFrame) -> DataFrame:
    """Compute, in a single pass, the replica that one three-phase sync per day would produce.

    An update removes rows added on earlier days, and a delete also removes rows added on the same day. A row is
    therefore retained if and only if it was added on or after its lot's latest cutoff.
    """
    added_day = when(~has_op(BASE), to_date("modify_ts")).alias("added_day")
    log = label_log.select("seq", "op", "lot_no", "qty", added_day)
    cutoffs = (
        log.filter(has_op(*DELETE_OPS))
        .groupBy("lot_no")
        .agg(F.max(date_add("added_day", has_op(DELETE).cast("int"))).alias("cut_off"))
    )
    added_rows = log.filter(has_op(BASE)).unionByName(
        resolve_upserts(log, ["lot_no", "added_day"])
    )
    return (
        join_lookup(added_rows, cutoffs, ["lot_no"])
        .filter(col("cut_off").isNull() | (col("added_day") >= col("cut_off")))
        .select(
            col("seq").alias("source_seq"),
            "lot_no",
            col("qty").alias("lot_qty"),
            "added_day",
        )
    )


def find_replica_drift(export: DataFrame, layout: ReplicaLayout) -> DataFrame:
    """Return rows whose occurrence counts differ between a three-phase sync and an ordered log replay."""
    counts = count_occurrences(
        phased_count=layout.apply(*layout.split(export)),
        ordered_count=layout.convert(replay_change_log(export, layout.keys)),
    )
    return counts.filter(col("phased_count") != col("ordered_count"))


def union_lot_events(
    wip_lots: DataFrame, label_log: DataFrame, hold_log: DataFrame
) -> DataFrame:
    """Union receipts, label changes and hold changes. Columns missing from a source are filled with nulls."""

    def to_events(
        df: DataFrame, origin: str, timestamp_col: str, code_col: str, *detail_cols: str
    ) -> DataFrame:
        event_cols = (
            lit(origin).alias("origin"),
            col(timestamp_col).alias("event_ts"),
            col(code_col).alias("event_code"),
        )
        return df.select("lot_no", *event_cols, *detail_cols)

    events = union_by_name(
        to_events(wip_lots, "RECEIPT", "received_ts", "status", "qty"),
        to_events(
            label_log.filter(~has_op(BASE)), "LABEL", "modify_ts", "op", "seq", "qty"
        ),
        to_events(
            hold_log.filter(~has_op(BASE)), "HOLD", "modify_ts", "op", "seq", "hold_no"
        ),
    )
    return events.select(
        "lot_no", "origin", "event_ts", "event_code", "seq", "qty", "hold_no"
    )


def build_lot_timeline(events: DataFrame) -> DataFrame:
    """Number each lot's events from ``union_lot_events`` in chronological order."""
    order_by = nulls_last("event_ts", "origin", "seq", "event_code", "qty")
    numbered = apply_window_measures(events, ["lot_no"], order_by, step_no=row_number())
    return numbered.select("lot_no", "step_no", *events.columns[1:])
