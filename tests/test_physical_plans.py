"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from lotloom.plans.closing import queries as closing
from lotloom.plans.confirmations import queries as confirmations
from lotloom.plans.extracts.orders import receipts_of_the_month
from lotloom.plans.holds import queries as holds
from lotloom.plans.production import queries as production
from lotloom.plans.sensors import queries as sensors
from lotloom.plans.standards import queries as standards
from lotloom.plans.stock import queries as stock


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query):
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (stock.stock_movements, "GreaterThan(event_ts,2024-02-01", "order_qty"),
        (receipts_of_the_month, "LessThan(received_ts,2024-03-01", "remark"),
        (confirmations.resend_gate, "EqualTo(client,500)", "components"),
        (holds.open_holds_by_day, "In(op,", "hold_desc"),
    ],
)
def test_predicate_pushdown_and_column_pruning(plan_of, query, pushed, unread):
    plan = plan_of(query)
    assert pushed in "".join(re.findall("PushedFilters: .*", plan))
    assert unread not in "".join(re.findall("ReadSchema: .*", plan))


@pytest.mark.parametrize(
    "query",
    [
        closing.closing_window_plan,
        confirmations.catch_up_days,
        holds.open_holds_by_day,
        holds.receipts_during_hold,
        production.rolling_activity_approx,
        sensors.lot_sensor_exposure,
        sensors.sensor_excursions,
        standards.evaluate_formulas,
        stock.returns_to_receipts,
    ],
)
def test_range_and_formula_queries_avoid_cross_joins_python_udfs_and_single_partition(
    plan_of, query
):
    assert not re.findall(
        "CartesianProduct|NestedLoop|Python|Arguments: SinglePartition", plan_of(query)
    )


def test_sensor_timestamp_is_filtered_at_scan_and_parsed_once(plan_of):
    plan = plan_of(sensors.sensor_gaps)
    assert "GreaterThanOrEqual(read_time,2024-02-24" in plan
    assert plan.count("RLIKE") == 1
