"""Tests for syncing replicas from their change logs."""

from collections import Counter
from datetime import datetime
from itertools import groupby

import pytest

from lotloom.plans.replicas import queries
from lotloom.plans.replicas.layouts import HOLDS
from tests.building import bag, table
from tests.comparing import connect


def label_log(spark, rows):
    records = [dict(zip(["seq", "op", "lot_no", "label_text"], row)) for row in rows]
    return table(spark, "label_log", records, modify_ts=datetime(2024, 2, 1))


def test_hold_delete_removes_all_rows_with_same_hold_no(spark):
    rows = [
        (1, "BASE", "L1", "H1", "C1"),
        (2, "BASE", "L1", "H1", "C2"),
        (3, "BASE", "L2", "H2", "C1"),
        (4, "BASE", "L2", "H3", "C1"),
        (5, "UPDATE-DEL", "L1", "H1", "C1"),
        (6, "UPDATE-INS", "L1", "H1", "C1"),
        (7, "DELETE", "L2", "H2", "C1"),
    ]
    hold_log_df = table(
        spark,
        "hold_log",
        [
            dict(zip(["seq", "op", "lot_no", "hold_no", "hold_code"], row))
            for row in rows
        ],
    )
    assert bag(
        HOLDS.apply(*HOLDS.split(hold_log_df)), "hold_no", "hold_code"
    ) == Counter([("H1", "C1"), ("H3", "C1")])


def test_single_pass_replay_matches_daily_incremental_sync(strained_spark, rough_dir):
    change_log = (
        connect(rough_dir)
        .sql("SELECT modify_ts::DATE, seq, op, lot_no FROM label_log ORDER BY 1, 2")
        .fetchall()
    )
    replica = {seq: lot for _, seq, op, lot in change_log if op == "BASE"}
    for _, daily_changes in groupby(change_log, key=lambda row: row[0]):
        batch = list(daily_changes)
        last_seq = {
            op_type: {lot: seq for _, seq, op, lot in batch if op == op_type}
            for op_type in ("UPDATE-DEL", "UPDATE-INS", "INSERT", "DELETE")
        }
        replica = {
            seq: lot
            for seq, lot in replica.items()
            if lot not in last_seq["UPDATE-DEL"]
        }
        replica |= {
            seq: lot
            for lot, seq in (last_seq["UPDATE-INS"] | last_seq["INSERT"]).items()
        }
        replica = {
            seq: lot for seq, lot in replica.items() if lot not in last_seq["DELETE"]
        }
    replayed_df = queries.replay_label_batches(strained_spark, rough_dir)
    assert bag(replayed_df, "source_seq", "lot_no") == Counter(replica.items())
