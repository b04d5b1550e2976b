"""Tests for co-bucketed tables and their shuffle-free joins."""

import pytest

from lotloom.plans.stock.packing import BucketedReceipts
from lotloom.plans.stock.queries import load_scratch_bucketed_receipts
from lotloom.plans.stock.sql import BUCKETED_RECEIPT_BOXES, BUCKETED_RECEIPT_TOTALS
from lotloom.sinks.catalogue import CoBucketedTables
from lotloom.sources.parameters import LIVE_SCOPE
from tests.building import Crash, bag, crashing_after
from tests.comparing import assert_matches_sql

SCHEMAS = {"facts": "key string, n bigint", "names": "key string, name string"}


def joined(facts, names):
    return facts.join(names, "key", "left")


def test_new_session_joins_receipts_and_pack_lines_without_shuffle(
    spark, small_dir, capsys
):
    receipts = BucketedReceipts(
        spark.newSession(), load_scratch_bucketed_receipts(spark, small_dir).store
    )
    for report, sql in [
        (receipts.boxes, BUCKETED_RECEIPT_BOXES),
        (receipts.totals, BUCKETED_RECEIPT_TOTALS),
    ]:
        report(LIVE_SCOPE).explain("formatted")
        plan = capsys.readouterr().out
        assert (
            "SortMergeJoin" in plan
            and plan.count("Bucketed: true") == 2
            and "Exchange" not in plan
        )
        assert_matches_sql(report(LIVE_SCOPE), sql, small_dir)


def test_hot_key_is_excluded_from_buckets_and_still_joins(spark, tmp_path):
    facts = spark.range(3_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN '8' WHEN 1 THEN string(id) END AS key", "id AS n"
    )
    names = spark.range(0, 3_000, 2).selectExpr("string(id) AS key", "hex(id) AS name")
    tables = CoBucketedTables(spark, str(tmp_path / "it's stored"), ["key"], SCHEMAS)
    tables.replace({"facts": facts, "names": names}, n_buckets=8)
    assert bag(tables.per_key(joined)) == bag(joined(facts, names))
    (buckets_dir,) = tmp_path.glob("*/*/facts")
    assert (
        max(bag(spark.read.parquet(str(buckets_dir)), "_metadata.file_name").values())
        < 200
    )


def test_replace_is_atomic_across_tables(spark, store):
    def make_snapshot(version):
        return {
            "facts": spark.sql(f"SELECT 'k' AS key, {version} AS n"),
            "names": spark.sql(f"SELECT 'k' key, '{version}' name"),
        }

    tables = CoBucketedTables(spark, store, ["key"], SCHEMAS)
    with pytest.raises(FileNotFoundError):
        tables.per_key(joined)
    tables.replace(make_snapshot(1), n_buckets=2)
    with pytest.raises(Crash), crashing_after(0):
        tables.replace(make_snapshot(2), n_buckets=3)
    assert bag(tables.per_key(joined)) == {("k", 1, "1"): 1}
    tables.replace(make_snapshot(3), n_buckets=5)
    assert bag(tables.per_key(joined)) == {("k", 3, "3"): 1}
