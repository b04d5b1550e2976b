"""Test that the backlog retries commands until accepted, preserving their sequence per work order across loads."""

import time
from collections import Counter
from datetime import datetime

from lotloom.plans.stock.backlog import CommandBacklog
from lotloom.plans.stock.sync import StockSync
from lotloom.sinks.dispatch import DEFAULT_CONNECTIONS, Response
from lotloom.sources.parameters import LIVE_SCOPE
from tests.building import bag, run_with_injected_failures, table
from tests.plans.samples import CURSORS, at, mes, stock_tables

MONDAY = datetime(2024, 3, 4)
TUESDAY = datetime(2024, 3, 5)


def commands(spark, rows):
    schema = "order_no string, event_ts timestamp_ntz, box_no string, direction string"
    return table(
        spark,
        schema,
        [
            (order, minute and at(minute), box, direction)
            for order, minute, box, direction in rows
        ],
    )


def make_timestamping_transport(is_down=lambda request: False):
    """Return a fake MES transport that responds with each request's arrival time."""
    return lambda request: Response(503 if is_down(request) else 200, str(time.time()))


def test_later_load_adds_only_new_commands_and_queues_them_behind_blocked_ones(
    spark, store
):
    backlog = CommandBacklog(spark, store)
    first_batch = [
        ("held", 1, "B1", "OUT"),
        ("held", 1, "B1", "IN"),
        ("free", None, None, "OUT"),
    ]
    backlog.load(commands(spark, first_batch * 2), MONDAY)
    second_batch = commands(
        spark, [*first_batch, ("held", 2, "B2", "IN"), ("free", 2, "B3", "IN")]
    )
    run_with_injected_failures(lambda: backlog.load(second_batch, TUESDAY))
    assert backlog.count_waiting() == 5

    assert (
        backlog.work_off(
            make_timestamping_transport(lambda request: request["box_no"] == "B1"),
            None,
            tries=2,
            pause_seconds=0,
        )
        == 3
    )
    assert (
        backlog.work_off(make_timestamping_transport(), None, pause_seconds=0)
        == backlog.work_off(make_timestamping_transport(), None)
        == 0
    )

    calls = sorted(
        backlog.calls().collect(), key=lambda call: (call.order_no, float(call.body))
    )
    assert [
        (call.box_no, call.direction, call.run_no, call.http_code) for call in calls
    ] == [
        (None, "OUT", 1, 200),
        ("B3", "IN", 1, 200),
        *[("B1", "IN", 1, 503)] * 2,
        ("B1", "IN", 2, 200),
        ("B1", "OUT", 2, 200),
        ("B2", "IN", 2, 200),
    ]
    assert sorted(Counter(call.transaction_id for call in calls).values()) == [
        1,
        1,
        1,
        1,
        3,
    ]


def test_renders_requests_with_ids_that_do_not_collide_with_stock_sync(spark, store):
    backlog = CommandBacklog(spark, store)
    sync = StockSync(spark, store, mes())
    backlog.load(commands(spark, [("O1", 1, "A&B", "IN")]), MONDAY)
    sync.run(stock_tables(spark), LIVE_SCOPE, MONDAY, CURSORS)
    (request,) = backlog.outbox.requests.read().collect()
    assert (
        f"<transactionid>{request.transaction_id}<" in request.request_xml
        and "A&amp;B" in request.request_xml
    )
    assert (request.transaction_id,) < min(
        bag(sync.outbox.requests.read(), "transaction_id")
    )


def test_circuit_breaker_limits_calls_when_mes_is_down(spark, store):
    backlog = CommandBacklog(spark, store)
    n_tasks = spark.sparkContext.defaultParallelism
    backlog.load(
        commands(spark, [(str(order), 1, "B", "IN") for order in range(50 * n_tasks)]),
        MONDAY,
    )
    assert (
        backlog.work_off(
            make_timestamping_transport(lambda request: True),
            None,
            pause_seconds=0,
            breaks_after=3,
        )
        == 50 * n_tasks
    )
    assert backlog.calls().count() <= (3 + DEFAULT_CONNECTIONS) * n_tasks
