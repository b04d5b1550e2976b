"""Test lookup joins, deduplication, multiset operations and change data capture (CDC)."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lotloom.operators import changes
from lotloom.operators.bags import except_rows
from lotloom.operators.joins import anti_join, add_exists_flag, join_lookup
from lotloom.operators.picking import (
    deduplicate_keep_first,
    deduplicate_keep_last,
    keep_max_with_ties,
)
from tests.building import bag, table

LOG_SCHEMA = "seq int, op string, lot string, qty int"
SNAPSHOT = [
    (-4, "BASE", "A", 1),
    (-3, "BASE", "B", 2),
    (-2, "BASE", "C", 3),
    (-1, "BASE", "F", 6),
]
CHANGE_LOG = [
    (1, "UPDATE-DEL", "A", 1),
    (2, "UPDATE-INS", "A", 10),
    (3, "DELETE", "B", 2),
    (4, "INSERT", "B", 20),
    (5, "INSERT", "D", 4),
    (6, "UPDATE-DEL", "D", 4),
    (7, "UPDATE-INS", "D", 40),
    (8, "INSERT", "C", 30),
    (9, "OTHER", "F", 60),
]


def apply_log_in_phases(target, change_log):
    return changes.apply_cdc_batch(
        target, change_log, ["lot"], ["lot"], lambda df: df.select(*target.columns)
    )


def test_null_safe_matching_is_opt_in_and_duplicate_keys_do_not_fan_out(spark):
    left_df = table(spark, "key string", [("a",), ("a",), ("b",), (None,)])
    right_df = table(spark, "key string", [("a",), ("a",), (None,)])
    assert bag(add_exists_flag(left_df, right_df, ["key"], "found")) == {
        ("a", True): 2,
        ("b", False): 1,
        (None, False): 1,
    }
    assert bag(anti_join(left_df, right_df, ["key"], nulls_match=True)) == {("b",): 1}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_join_to_own_aggregate_splits_skewed_partition(spark, capsys, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = session.range(60_000, numPartitions=8).selectExpr(
        "string(if(id % 10 = 0, id, 1)) AS key", "id"
    )
    joined = join_lookup(
        df, df.groupBy("key").agg(F.max("id").alias("top")), ["key"], how
    )
    assert joined.toArrow().num_rows == 60_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_deduplication_treats_null_keys_as_one_group(spark):
    rows = [(None, 1, "x"), (None, 2, "y"), (None, 2, "z"), ("a", None, "w")]
    df = table(spark, "key string, at int, tag string", rows)
    assert set(bag(deduplicate_keep_first(df, ["key"], ["at", "tag"]), "tag")) == {
        ("x",),
        ("w",),
    }
    assert set(bag(deduplicate_keep_last(df, ["key"], ["at", "tag"]), "tag")) == {
        ("z",),
        ("w",),
    }
    assert set(bag(keep_max_with_ties(df, ["key"], "at"), "tag")) == {("y",), ("z",)}


def test_except_rows_also_drops_all_copies_of_duplicate_rows(spark):
    df = table(spark, "a int", [(1,), (2,), (2,), (3,), (None,)])
    assert bag(except_rows(df, table(spark, "a int", [(3,), (None,), (4,)]))) == {
        (1,): 1
    }


def test_apply_cdc_batch_ignores_log_order(spark):
    replica = apply_log_in_phases(
        table(spark, LOG_SCHEMA, SNAPSHOT), table(spark, LOG_SCHEMA, CHANGE_LOG)
    )
    assert bag(replica, "lot", "qty") == Counter(
        [("A", 10), ("C", 3), ("C", 30), ("D", 4), ("F", 6)]
    )


def test_replay_change_log_keeps_latest_record_per_key(spark):
    replica = changes.replay_change_log(
        table(spark, LOG_SCHEMA, CHANGE_LOG + SNAPSHOT), ["lot"]
    )
    assert bag(replica, "lot", "qty") == Counter(
        [("A", 10), ("B", 20), ("C", 30), ("D", 40), ("F", 6)]
    )


@pytest.mark.parametrize("changed", [0, 1_001, 2_500])
def test_applying_diff_reproduces_new_snapshot_for_any_key_count(spark, changed):
    old = [(f"L{n}", None if n % 5 == 0 else n) for n in range(3_000)]
    new = [
        (f"L{n if n % 3 else -n - 1}", None if n % 7 == 0 else n + 1)
        for n in range(changed)
    ] + old[changed:]
    before, after = (table(spark, "lot string, qty int", rows) for rows in (old, new))
    diff = changes.diff_snapshots(before, after, ["lot"], ["qty"]).withColumn(
        "seq", lit(0)
    )
    assert bag(apply_log_in_phases(before, diff)) == Counter(new)
    assert diff.isEmpty() == (changed == 0)
