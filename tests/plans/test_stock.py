"""Tests for the stock feed and its sync runs. MES responses are synthetic."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import col, when

from lotloom.plans.stock import queries
from lotloom.plans.stock.audits import find_stock_discrepancies
from lotloom.plans.stock.messages import (
    SenderConfig,
    expand_commands,
    evaluate_responses,
    render_requests,
)
from lotloom.plans.stock.movements import FEED_COLUMNS, Cursors, compute_net_movements
from lotloom.plans.stock.outcomes import LOG_SCHEMA, read_cursors
from lotloom.plans.stock.sql import STOCK_COMMANDS
from lotloom.plans.stock.sync import RequestsDeferredError, StockSync
from lotloom.sinks.pacing import DispatchPolicy
from lotloom.sources.parameters import LIVE_SCOPE
from tests.building import Crash, bag, crashing_after, table
from tests.comparing import connect
from tests.plans.samples import (
    CURSORS,
    at,
    documents,
    mes,
    receipt,
    make_return_header,
    make_return_line,
    stock_tables,
)

RUN_TS = datetime(2024, 2, 1, 9)
LATER_RUN_TS = datetime(2024, 2, 1, 10)
OUTCOME_COLUMNS = ["order_no", "box_no", "event_ts", "direction", "status", "message"]


@pytest.fixture(scope="module")
def tables(spark):
    return stock_tables(spark)


def test_feed_applies_all_rules(tables):
    assert bag(compute_net_movements(tables, LIVE_SCOPE, CURSORS), *FEED_COLUMNS) == {
        ("O1", "B1", at(31), "IN"): 1,
        ("O2", "B2", at(32), "IN_OUT"): 1,
        ("O4", "B5", at(34), "IN"): 1,
        ("O1", "B8", at(37), "IN"): 2,
        ("O2", None, at(32), "OUT"): 1,
        ("O1", None, at(45), "OUT"): 1,
        ("O3", None, at(46), "OUT"): 1,
    }


def test_feed_is_empty_without_cursors(tables):
    assert compute_net_movements(tables, LIVE_SCOPE, Cursors()).isEmpty()


def test_feed_is_sorted_by_event_time(spark, small_dir):
    event_times = [
        row.event_ts for row in queries.stock_movements(spark, small_dir).collect()
    ]
    assert event_times and event_times == sorted(event_times)


def test_evaluate_responses_applies_both_success_rules(spark):
    expected = {
        (200, "&lt;result&gt;success&lt;/result&gt;"): ("success", "XML", True, True),
        (200, "<result>fail</result><sysmsg> no &amp; box</sysmsg>"): (
            "fail",
            " no &amp; box",
            False,
            True,
        ),
        (200, "<result>SUCCESS</result><result>success</result>"): (
            "SUCCESS",
            "XML",
            False,
            True,
        ),
        (200, "<result><result>success</result>"): (
            "<result>success",
            "XML",
            False,
            True,
        ),
        (200, "success</result>"): (None, "XML", False, True),
        (200, "<result>success</res"): (None, "XML", False, True),
        (500, "<result>success</result>"): ("success", "XML", False, False),
        (None, None): (None, "XML", False, False),
    }
    calls = table(
        spark,
        "http_code int, body string, raw string",
        [(code, body, body) for code, body in expected],
    )
    assert {row[:2]: row[2:] for row in evaluate_responses(calls).collect()} == expected


def test_return_cursor_defaults_to_receipt_cursor(spark):
    rows = [
        {
            "status": "SUCCESS",
            "direction": "IN",
            "event_ts": datetime(2024, 2, 1, 8, 31, 0, 999999),
        },
        {"status": "FAIL", "direction": "OUT", "event_ts": at(50)},
    ]
    assert read_cursors(table(spark, LOG_SCHEMA, rows)) == Cursors(at(31), at(31))
    assert read_cursors(table(spark, LOG_SCHEMA, [])) == Cursors(None, None)


def parse_request(request_xml):
    return ElementTree.fromstring(
        ElementTree.fromstring(request_xml).find(".//{*}InXml").text
    )


def test_requests_preserve_values_and_transaction_ids_define_send_order(
    strained_spark, rough_dir
):
    requests = sorted(queries.render_requests(strained_spark, rough_dir).collect())
    commands = connect(rough_dir).sql(
        f"SELECT order_no, box_no, event_ts, direction FROM ({STOCK_COMMANDS})"
    )
    directions = {"FinishGoodsIn": "IN", "FinishGoodsOut": "OUT"}
    assert Counter(
        (*row[1:4], directions[row.function_id]) for row in requests
    ) == Counter(commands.fetchall())
    assert len({row.transaction_id for row in requests}) == len(requests)

    event_times_by_order = defaultdict(list)
    box_balances = Counter()
    for row in requests:
        request, send_ts = parse_request(row.request_xml), datetime.strptime(
            row.transaction_id, "%Y%m%d%H%M%S%f"
        )
        header_fields = [
            request.findtext(f".//{name}")
            for name in ("transactionid", "moduleid", "functionid", "sendtime")
        ]
        assert header_fields == [
            row.transaction_id,
            "ERP",
            row.function_id,
            f"{send_ts:%Y/%m/%d %H:%M:%S}",
        ]
        assert send_ts >= queries.RUN_TS
        if row.function_id == "FinishGoodsIn":
            fields = [
                request.findtext(f".//{name}")
                for name in ("fgdinno", "fgdinitemno", "boxno")
            ]
            assert fields == [row.order_no, "1", row.box_no]
            box_balances[row[1:4]] += 1
        else:
            assert (
                request.findtext(".//fgdinno/value") == row.order_no
                and request.find(".//boxno") is None
            )
            box_balances[row[1:4]] -= row.box_no is not None
            assert box_balances[row[1:4]] >= 0
        event_times_by_order[row.order_no].append(row.event_ts)
    assert all(
        event_times == sorted(event_times)
        for event_times in event_times_by_order.values()
    )


def test_custom_header_fields_are_escaped(spark):
    schema = "order_no string, direction string, box_no string, customer_lot string, event_ts timestamp_ntz"
    commands = expand_commands(table(spark, schema, [("O1", "OUT")]))
    sender = SenderConfig(user="R&D", host={"lang": 'a"]]>'}, service={"id": "<1>"})
    request = parse_request(
        render_requests(commands, RUN_TS, sender).first().request_xml
    )
    assert (request.findtext(".//curuserno"), request.find("host").attrib) == (
        "R&D",
        {"lang": 'a"]]>'},
    )
    assert request.find("service").attrib == {"id": "<1>", "name": "FinishGoodsOut"}


def test_run_logs_failures_and_latest_successes_and_advances_cursors(
    spark, store, tables
):
    sync = StockSync(spark, store, mes(locked=["O2"], unreachable=["O4"]), senders=2)
    assert bag(sync.run(tables, LIVE_SCOPE, RUN_TS, CURSORS), *OUTCOME_COLUMNS) == {
        ("O2", "B2", at(32), "IN", "FAIL", "locked"): 1,
        ("O2", "B2", at(32), "OUT", "FAIL", "locked"): 1,
        ("O2", None, at(32), "OUT", "FAIL", "locked"): 1,
        ("O4", "B5", at(34), "IN", "FAIL", "XML"): 1,
        ("O1", "B8", at(37), "IN", "SUCCESS", "XML"): 2,
        ("O3", None, at(46), "OUT", "SUCCESS", "XML"): 1,
    }
    assert sync.cursors(CURSORS) == Cursors(at(37), at(46))
    assert sync.run(tables, LIVE_SCOPE, LATER_RUN_TS, CURSORS).isEmpty()


def test_interrupted_run_resumes_with_same_transaction_ids(spark, store, tables):
    sync = StockSync(spark, store, mes(), senders=2)
    with pytest.raises(Crash), crashing_after(1):
        sync.run(tables, LIVE_SCOPE, RUN_TS, CURSORS)
    issued_ids = bag(sync.outbox.requests.read(), "transaction_id")
    with pytest.raises(Crash), crashing_after(1):
        sync.run(tables, LIVE_SCOPE, RUN_TS, CURSORS)
    sync.run(tables, LIVE_SCOPE, LATER_RUN_TS, CURSORS)
    assert len(issued_ids) == 9
    assert bag(sync.outbox.answers.read(), "transaction_id") == issued_ids
    assert bag(sync.log.read(), "run_ts", "direction") == {
        (RUN_TS, "IN"): 2,
        (RUN_TS, "OUT"): 1,
    }


def test_replay_ignores_cursor_and_planner_filters_and_leaves_cursors_unchanged(
    spark, store, tables
):
    sync = StockSync(spark, store, mes(locked=["O2", "O5"]), senders=2)
    orders = table(
        spark, "order_no string", [("O2",), ("O3",), ("O5",), ("O5",), (None,)]
    )
    assert bag(sync.replay(tables, LIVE_SCOPE, orders, RUN_TS), *OUTCOME_COLUMNS) == {
        ("O2", "B2", at(32), "IN", "SUCCESS", "XML"): 1,
        ("O2", "B2", at(32), "OUT", "SUCCESS", "XML"): 1,
        ("O5", "B6", at(35), "IN", "SUCCESS", "XML"): 1,
    }
    assert sync.cursors(CURSORS) == CURSORS


@pytest.mark.parametrize(("net_across_runs", "sent_later"), [(False, 1), (True, 0)])
def test_netted_return_is_sent_later_unless_netting_across_runs(
    spark, store, tables, net_across_runs, sent_later
):
    docs = documents(
        spark,
        [
            receipt("R2", "O2", 32),
            make_return_header("R2"),
            make_return_line("R2", "O2", 40),
        ],
    )
    sync = StockSync(spark, store, mes(), senders=1)
    for run_ts in (RUN_TS, LATER_RUN_TS):
        outcomes = sync.run(
            replace(tables, docs=docs), LIVE_SCOPE, run_ts, CURSORS, net_across_runs
        )
    assert outcomes.count() == sent_later


def test_box_with_invalid_xml_character_fails_without_being_sent(spark, store, tables):
    box_no = when(col("box_no") == "B5", "B\x1d5").otherwise(col("box_no"))
    tables = replace(tables, pack_lines=tables.pack_lines.withColumn("box_no", box_no))
    sync = StockSync(spark, store, mes(), senders=1)
    outcomes = sync.run(tables, LIVE_SCOPE, RUN_TS, CURSORS)
    assert bag(outcomes.filter("status = 'FAIL'"), "box_no") == {("B\x1d5",): 1}
    assert bag(sync.outbox.answers.read().filter("http_code IS NULL"), "box_no") == {
        ("B\x1d5",): 1
    }


def test_boxes_are_reconciled_with_accepted_mes_calls(spark, tables):
    # O1 is emptied at 8:45, after the last run; B2 was returned; the MES emptied O4 without a matching document.
    accepted_calls = [
        ("IN", "O1", "B1"),
        ("IN", "O2", "B2"),
        ("IN", "O4", "B5"),
        ("OUT", "O4", None),
        ("IN", "O9", "B0"),
    ]
    rows = [(str(index), at(41), *call) for index, call in enumerate(accepted_calls)]
    calls = table(
        spark, "mes_calls", rows * 2, http_code=200, body="<result>success</result>"
    )
    assert set(bag(find_stock_discrepancies(tables, calls, LIVE_SCOPE))) == {
        ("O1", "B8", "NEVER_ACCEPTED", at(37), None),
        ("O1", "B3", "NEVER_ACCEPTED", at(30), None),
        ("O2", "B2", "SURPLUS", at(32), "1"),
        ("O4", "B5", "REMOVED", at(34), "2"),
        ("O9", "B0", "SURPLUS", None, "4"),
    }


def test_undated_box_is_expected_only_if_order_was_never_emptied(spark, tables):
    undated_receipts = [
        receipt(*ids, 31) | {"event_ts": None} for ids in [("R1", "O1"), ("R5", "O4")]
    ]
    modified_tables = replace(
        tables,
        docs=documents(spark, [*undated_receipts, make_return_line("T3", "O1", 41)]),
    )
    calls = table(
        spark,
        "mes_calls",
        [{"transaction_id": "1", "order_no": "O9", "direction": "IN"}],
        run_ts=RUN_TS,
    )
    assert bag(find_stock_discrepancies(modified_tables, calls, LIVE_SCOPE)) == {
        ("O4", "B5", "NEVER_ACCEPTED", None, None): 1
    }
    assert find_stock_discrepancies(
        modified_tables, calls.limit(0), LIVE_SCOPE
    ).isEmpty()


def test_run_after_outage_sends_deferred_requests_first(spark, store, tables):
    policy = DispatchPolicy(tries=2, pause_seconds=0, breaks_after=2)
    failing_sync = StockSync(
        spark,
        store,
        mes(unreachable=["O1", "O2", "O3", "O4"]),
        senders=1,
        connections=1,
        pacing=policy,
    )
    with pytest.raises(RequestsDeferredError, match="9 requests"):
        failing_sync.run(tables, LIVE_SCOPE, RUN_TS, CURSORS)
    assert (
        failing_sync.outbox.answers.read().count() == 2
        and failing_sync.cursors(CURSORS) == CURSORS
    )

    replace(failing_sync, transport=mes()).run(
        tables, LIVE_SCOPE, LATER_RUN_TS, CURSORS, net_across_runs=True
    )
    accepted_calls = failing_sync.outbox.answers.read().filter("http_code = 200")
    assert bag(accepted_calls, "transaction_id") == bag(
        failing_sync.outbox.requests.read(), "transaction_id"
    )
    assert bag(accepted_calls, "run_ts") == {(RUN_TS,): 9} and set(
        bag(failing_sync.log.read(), "status")
    ) == {("SUCCESS",)}
