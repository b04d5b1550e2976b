"""Test that key filters keep all matching rows and let scans skip most non-matching rows."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lotloom.operators import pruning
from lotloom.operators.pruning import (
    build_key_filter,
    semi_join_with_pruning,
    write_sorted_with_bloom_filter,
)
from lotloom.plans.stock.movements import StockTables, get_boxes_by_document
from lotloom.sinks.tables import VersionedTable
from lotloom.sources.parameters import LIVE_SCOPE
from lotloom.systems import FolderSystem, ExternalTable
from tests.building import bag, table
from tests.measuring import count_scanned_rows
from tests.plans.samples import documents, receipt, stock_tables
from tests.rough_tables import EDGE_CASE_TEXTS

SCHEMA = "code string, n bigint"


@pytest.mark.parametrize("kind", ["string", "bigint"])
@pytest.mark.parametrize("step", [100, 7, 2], ids=["compared", "listed", "in cells"])
def test_key_filter_has_no_false_negatives_for_any_key_count(
    spark, monkeypatch, kind, step
):
    monkeypatch.setattr(pruning, "MAX_CELLS", 2_500)
    df = spark.range(-3_000, 3_000).select(
        "id", (col("id") * F.abs("id")).cast(kind).alias("key")
    )
    keys_df = df.filter(col("id") % step == 0)
    filtered_rows = bag(df.filter(build_key_filter(keys_df, "key")))
    assert filtered_rows >= bag(keys_df) and (
        step == 2 or filtered_rows == bag(keys_df)
    )


def test_handles_edge_case_strings_nulls_empty_key_sets_and_date_keys(spark):
    df = table(
        spark,
        "code string, day date",
        [(text, date(2024, 2, 1)) for text in [*EDGE_CASE_TEXTS, "\0", None]],
    )
    keys_df = df.filter("code IS DISTINCT FROM ' '")
    assert bag(df.filter(build_key_filter(keys_df, "code"))) == bag(keys_df.dropna())
    assert df.filter(build_key_filter(df.limit(0), "code")).isEmpty()
    assert bag(semi_join_with_pruning(df, df, ["day"])) == bag(df)


def test_bloom_filters_skip_files_when_key_is_in_range_but_absent(spark, store):
    write_sorted_with_bloom_filter(
        spark.range(40_000, numPartitions=20).selectExpr("md5(string(id)) AS code"),
        ["code"],
        store,
    )
    result = semi_join_with_pruning(
        spark.read.parquet(store), spark.sql("SELECT md5('123') AS code"), ["code"]
    )
    assert count_scanned_rows(result) == 2_000 and result.count() == 1


def test_merge_reads_at_most_one_page_per_changed_key(spark, store, monkeypatch):
    df = spark.range(2_000_000, numPartitions=4).selectExpr(
        "md5(string(id)) AS code", "id AS n"
    )
    system = FolderSystem(spark, store)
    large_table = ExternalTable("large", SCHEMA, ["code"])
    system.append(large_table, df, "load")
    updates_df = spark.range(0, 2_000_000, 20_000).selectExpr(
        "md5(string(id)) AS code", "id + 1 AS n"
    )
    scanned_row_counts = []
    original_amend = VersionedTable.amend

    def amend_spy(table, rows, run, cleared):
        scanned_row_counts.append(count_scanned_rows(rows))
        original_amend(table, rows, run, cleared)

    monkeypatch.setattr(VersionedTable, "amend", amend_spy)
    system.merge(large_table, updates_df.filter("n = 1"), updates_df, "change")
    assert 100 < scanned_row_counts[0] <= 100 * 2_000
    expected = [*range(20_000, 2_000_000, 20_000), *range(1, 2_000_000, 20_000)]
    stored_table = VersionedTable(spark, f"{store}/large", SCHEMA, keys=["code"])
    assert bag(stored_table.read_keys(updates_df), "n") == Counter(zip(expected))


def test_old_receipt_does_not_force_scan_of_all_later_pack_lines(spark, store):
    key_exprs = (
        "format_string('2024%016d', id) AS batch_id",
        "'O1' AS order_no",
        "'M' AS material",
        "'1' AS receipt_no",
    )
    pack_lines = spark.range(400_000, numPartitions=20).selectExpr(
        *key_exprs, "string(id) AS box_no", "'L' AS customer_lot"
    )
    pack_lines.write.parquet(store)
    batch_numbers = [7, *range(397_000, 400_000)]
    docs = documents(
        spark, [receipt(f"2024{number:016d}", "O1", 31) for number in batch_numbers]
    )
    tables = StockTables(
        docs, spark.read.parquet(store), stock_tables(spark).work_orders
    )
    boxes = get_boxes_by_document(tables, LIVE_SCOPE, tables.work_orders, lit(True))
    assert count_scanned_rows(boxes) < 50_000
    assert bag(boxes, "box_no") == Counter((str(number),) for number in batch_numbers)
