"""Tests for approximate and rollup production reports."""

from datetime import datetime, timedelta

import pytest

from lotloom.functions.sql import parse_date_sql
from lotloom.plans.production import flow, queries, usage
from tests.building import bag, table
from tests.comparing import connect


@pytest.mark.parametrize("tables", ["large_dir", "rough_dir"])
def test_rolling_estimates_are_close_to_exact_counts(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = connect(data_dir).sql(
        f"""
        WITH ops AS (
            SELECT plant, {parse_date_sql("posting_date")} AS day, order_no,
                unnest(list_append(components, NULL)).material_lot AS lot
            FROM production_ops)
        SELECT d.plant, d.day, count(DISTINCT order_no), count(DISTINCT lot)
        FROM (SELECT DISTINCT plant, day FROM ops) d
        JOIN ops ON ops.plant IS NOT DISTINCT FROM d.plant AND ops.day BETWEEN d.day - 6 AND d.day GROUP BY ALL"""
    )
    estimates = {
        row[:2]: row[2:]
        for row in queries.rolling_activity_approx(spark, data_dir).collect()
    }
    assert estimates == {
        row[:2]: pytest.approx(row[2:], rel=0.03, abs=1)
        for row in exact_counts.fetchall()
    }


def test_rolling_estimates_count_empty_strings_and_ignore_null_lots(spark):
    rows = [
        {"plant": "a", "components": [{"material_lot": ""}]},
        {"plant": "b", "components": [None, {}]},
    ]
    ops_df = table(spark, "production_ops", rows, order_no="", posting_date="20240201")
    estimates = bag(
        usage.estimate_rolling_activity(ops_df, days=7),
        "plant",
        "order_estimate",
        "lot_estimate",
    )
    assert set(estimates) == {("a", 1, 1), ("b", 1, 0)}


def test_scrap_report_has_total_row_for_empty_input(spark):
    report_df = usage.summarize_scrap(
        table(spark, "production_ops", []), table(spark, "work_orders", [])
    )
    assert bag(report_df) == {("TOTAL", None, None, 0, 0, 0, 0, None): 1}


def test_flow_times_match_hand_computed_values(spark):
    completions_by_order = {
        "A": [("10", 0), ("20", 10.9), ("30", 30.9), ("30", 30.9), (None, 99)],
        "B": [("10", 0), ("20", 20), ("30", 40)],
        "C": [("10", 0), ("20", 5), ("20", 70)],
        "unknown": [("20", 1), ("10", 1)],
    }
    rows = [
        {
            "order_no": order,
            "op_no": op_no,
            "event_ts": datetime(2024, 2, 1) + timedelta(seconds=offset),
        }
        for order, completions in completions_by_order.items()
        for op_no, offset in completions
    ]
    orders_df = table(
        spark,
        "work_orders",
        [{"order_no": order} for order in "ABC"],
        mo_no="M",
        product_no="P",
    )
    assert set(
        bag(flow.compute_flow_times(table(spark, "production_ops", rows), orders_df))
    ) == {
        ("P", "10", "20", 3, 100, 20, 70, True),
        ("P", "20", "30", 2, 40, 20, 20, True),
        (None, "10", "20", 1, 0, 0, 0, True),
    }
