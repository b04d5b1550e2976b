"""Tests for standard times, compared with a row-by-row reference implementation in plain Python."""

import math
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest

from lotloom.functions.sql import parse_date_sql
from lotloom.plans.standards import queries, times
from tests.building import bag, table
from tests.comparing import assert_tables_equal, connect
from tests.plain_formulas import reference_evaluate_formula


def finite_or_zero(number):
    return number if number is not None and math.isfinite(number) else 0.0


def route_problem(row, active_rows):
    referenced_steps = [
        step for step in ("S059", "S081") if step in (row["attr"] or "")
    ]
    if not referenced_steps:
        return None, None
    route = [
        other["op_group"]
        for other in active_rows
        if other["process_no"] == row["process_no"] is not None
    ]
    if "1" in (row["attr_value"] or ""):
        return (
            (None, None)
            if referenced_steps[-1] in route
            else ("STEP_MISSING", referenced_steps[-1])
        )
    return (
        ("STEP_PRESENT", referenced_steps[-1])
        if "0" in (row["attr_value"] or "") and referenced_steps[-1] in route
        else (None, None)
    )


@pytest.fixture(scope="module", params=["medium_dir", "rough_dir"])
def by_hand(request):
    """Return a data directory and a DuckDB connection to it, with the reference results registered as ``judged``."""
    data_dir = request.getfixturevalue(request.param)
    connection = connect(data_dir)
    rows = (
        connection.sql("FROM time_settings ORDER BY setting_id")
        .to_arrow_table()
        .to_pylist()
    )
    active_rows = [row for row in rows if row["keep_flag"] == "1"]
    first_id_by_key = {}
    for row in rows:
        value = reference_evaluate_formula(
            row["formula"],
            {name: row[column] for name, column in times.FORMULA_VARIABLES.items()},
        )
        labour = finite_or_zero(value / row["mmr"]) if value and row["mmr"] else 0.0
        row |= {
            "value": value,
            "labour": labour,
            "reason": "NOT_KEPT",
            "kept_setting_id": None,
            "rule_step": None,
        }
    for row in active_rows:
        first_id = first_id_by_key.setdefault(
            tuple(row[name] for name in times.SETTING_KEY), row["setting_id"]
        )
        if first_id != row["setting_id"]:
            row |= {"reason": "DUPLICATE", "kept_setting_id": first_id}
        else:
            violation, step = route_problem(row, active_rows)
            row |= {
                "reason": violation
                or ("BAD_FORMULA" if row["value"] is None else None),
                "rule_step": step,
            }
    connection.register("judged", pa.Table.from_pylist(rows))
    return data_dir, connection


EXPECTED_SQL = {
    queries.evaluate_formulas: "SELECT setting_id, value IS NOT NULL AS accepted, value AS formula_value FROM judged",
    queries.standard_time_exclusions: """
        SELECT setting_id, reason, kept_setting_id, rule_step FROM judged WHERE reason IS NOT NULL""",
    queries.standard_times: """
        SELECT product_no, product_version, area_no, op_no, equipment_no, equipment_type, labour AS std_unit_emp_time,
            value AS std_unit_eqp_time, 1 AS count_eqp_unit_qty,
            if(isfinite(count_op_unit_qty), count_op_unit_qty, 0) AS count_op_unit_qty, 0e0 AS std_queue_time,
            'AUTO' AS creator, TIMESTAMP '2024-03-01' AS create_date, 0e0 AS fix_emp_time, 0e0 AS var_emp_time,
            0e0 AS fix_eqp_time, 0e0 AS var_eqp_time, 1 AS work_price_type, 0e0 AS work_price
        FROM judged WHERE reason IS NULL""",
    queries.earned_standard_time: f"""
        WITH products AS (FROM work_orders QUALIFY mo_no = min(mo_no) OVER (PARTITION BY order_no)),
        rates AS (
            SELECT product_no, product_version, op_no, avg(value) AS machine, avg(labour) AS labour
            FROM judged WHERE reason IS NULL GROUP BY ALL)
        SELECT {parse_date_sql("posting_date")} AS posting_day, op_no, count(*) AS op_rows,
            count(*) - count(machine) AS rows_without_standard, coalesce(sum(good_qty * machine), 0) AS machine_time,
            coalesce(sum(good_qty * labour), 0) AS labour_time
        FROM production_ops LEFT JOIN products USING (order_no)
        LEFT JOIN rates USING (product_no, product_version, op_no)
        WHERE posting_day IS NOT NULL GROUP BY ALL""",
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_implementation(spark, by_hand, query):
    data_dir, connection = by_hand
    assert_tables_equal(
        query(spark, data_dir).toArrow(),
        connection.sql(EXPECTED_SQL[query]).to_arrow_table(),
    )


def test_route_rule_uses_last_matching_step(spark):
    expected = {
        ("S059", "1"): None,
        ("S059", "10"): None,
        ("S059", "x"): None,
        ("S059", "0"): "STEP_PRESENT",
        ("S081", "1"): "STEP_MISSING",
        ("S081", "0"): None,
        ("S059,S081", "0"): None,
        ("S081,S059", "1"): "STEP_MISSING",
        ("s081", "1"): None,
        ("S081", None): None,
        (None, "1"): None,
    }
    rules = [{"attr": attr, "attr_value": value} for attr, value in expected]
    settings = table(spark, "time_settings", rules, process_no="route", op_group="S059")
    results = times.apply_route_rules(settings, settings).collect()
    assert {
        (row.attr, row.attr_value): row.route_problem for row in results
    } == expected


def test_publish_is_idempotent_writes_matching_report_and_rejects_invalid_formulas(
    spark, store
):
    rows = [
        {
            "setting_id": 1,
            "op_group": "a",
            "formula": "GROSSDIE/FRAMEDIE*2",
            "mmr": 4.0,
        },
        {"setting_id": 2, "op_group": "b", "formula": "FRAMEDIE**2"},
        {"setting_id": 3, "op_group": "c", "formula": "open('x')"},
    ]
    settings = table(
        spark, "time_settings", rows, keep_flag="1", gross_die=1200.0, frame_die=40.0
    )
    run_ts = datetime(2024, 3, 1, 6)
    for _ in range(2):
        times.publish_standard_times(settings, store, run_ts)
    standards, rejected, report = times.get_standard_time_tables(spark, store)
    assert bag(standards.read(), "std_unit_eqp_time", "std_unit_emp_time") == Counter(
        [(60, 15), (1600, 0)]
    )
    assert bag(report.read(run_ts.date())) == bag(standards.read())
    assert bag(rejected.read(), "setting_id") == {(3,): 1}
