"""Test that each stream converges to the batch result regardless of arrival order or failure point."""

from collections import Counter
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import array_repeat, explode, flatten, lit, sequence

from lotloom.operators.bags import union_all
from lotloom.operators.changes import BASE, has_op
from lotloom.plans.confirmations.job import ConfirmationJob
from lotloom.plans.replicas.layouts import HOLDS, LABELS
from lotloom.plans.replicas.sql import CURRENT_HOLDS, CURRENT_LABELS
from lotloom.plans.stock.movements import (
    FEED_COLUMNS,
    StockTables,
    compute_net_movements,
)
from lotloom.plans.stock.queries import CURSORS as FEBRUARY
from lotloom.plans.stock.sync import StockSync
from lotloom.sinks.tables import VersionedTable
from lotloom.sources.parameters import LIVE_SCOPE
from lotloom.sources.tables import read_table
from lotloom.streaming.ledger import SettlementStream
from lotloom.streaming.monitors import CallHealthMonitor, SensorHourMonitor
from lotloom.streaming.orders import CompletionStream, completion
from lotloom.streaming.replicas import ReplicaStream
from lotloom.streaming.runner import read_stream
from lotloom.streaming.stock import MovementStream, ReceiptBoxStream, StockSyncStream
from tests.building import bag, run_with_injected_failures, table
from tests.comparing import assert_matches_sql
from tests.plans.samples import (
    CURSORS,
    at,
    documents,
    ledger,
    mes,
    receipt,
    make_erp_results,
    make_return_header,
    make_return_line,
    stock_tables,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to each named source table, restarts the job and waits for it to process all available data."""

    def append_and_process(job, inject_failures=False, **batch):
        for name, df in batch.items():
            df.coalesce(1).write.mode("append").parquet(str(tmp_path / name))

        def run_stream():
            job.start(
                *(read_stream(spark, str(tmp_path / name), name) for name in batch)
            ).awaitTermination()

        return (
            run_with_injected_failures(run_stream) if inject_failures else run_stream()
        )

    return append_and_process


@pytest.mark.parametrize(
    ("layout", "sql"),
    [(LABELS, CURRENT_LABELS), (HOLDS, CURRENT_HOLDS)],
    ids=["labels", "holds"],
)
def test_replica_is_independent_of_arrival_order(
    spark, store, deliver, rough_dir, layout, sql
):
    change_log_df = read_table(spark, rough_dir, layout.log_table)
    job = ReplicaStream(
        spark, store, layout, snapshot=change_log_df.filter(has_op(BASE))
    )
    for batch_df in change_log_df.filter(~has_op(BASE)).randomSplit([0.5, 0.5], seed=8):
        deliver(job, inject_failures=True, **{layout.log_table: batch_df})
    assert_matches_sql(job.read(), sql, rough_dir)
    unknown_ops_sql = f"FROM {layout.log_table} WHERE op NOT IN ('BASE', 'INSERT', 'DELETE', 'UPDATE-DEL', 'UPDATE-INS')"
    assert_matches_sql(job.unknown_changes.read(), unknown_ops_sql, rough_dir)


def test_later_documents_correct_stored_feed(spark, store, deliver):
    tables = stock_tables(spark)
    job = MovementStream(spark, store, vars(tables).get, LIVE_SCOPE, CURSORS)
    unchanged_row = ("O4", "B5", at(34), "IN")

    first_batch = [
        receipt("R2", "O2", 32),
        receipt("R5", "O4", 34),
        make_return_line("T2", "O2", 44),
        make_return_line("T3", "O1", 41),
    ]
    deliver(job, stock_docs=documents(spark, first_batch), pack_lines=tables.pack_lines)
    expected = [
        unchanged_row,
        ("O2", "B2", at(32), "IN"),
        ("O2", None, at(44), "OUT"),
        ("O1", None, at(41), "OUT"),
    ]
    assert bag(job.read()) == Counter(expected)

    second_batch = [
        make_return_header("R2"),
        make_return_line("T3", "O1", 45),
        make_return_line("T3", "O1", 41),
    ]
    deliver(
        job,
        inject_failures=True,
        stock_docs=documents(spark, second_batch),
        pack_lines=tables.pack_lines.limit(0),
    )
    assert bag(job.read()) == Counter(
        [unchanged_row, ("O2", "B2", at(32), "IN_OUT"), ("O1", None, at(45), "OUT")]
    )


def test_stored_returns_are_looked_up_only_when_earliest_reversal_changes(
    spark, store, deliver, monkeypatch
):
    tables = stock_tables(spark)
    lookups = []
    read_keys = VersionedTable.read_keys
    monkeypatch.setattr(
        VersionedTable,
        "read_keys",
        lambda *args, **kwargs: lookups.append(1) or read_keys(*args, **kwargs),
    )
    job = MovementStream(spark, store, vars(tables).get, LIVE_SCOPE, CURSORS)
    return_lines = [make_return_line(f"T{n}", "O1", 31 + n % 10) for n in range(500)]
    steps = [
        (return_lines, range(31, 41), 0),
        ([receipt("R8", "O1", 37), make_return_header("R8")], range(31, 38), 1),
        (
            [make_return_header("R8"), make_return_line("late", "O1", 50)],
            range(31, 38),
            1,
        ),
        ([receipt("R1", "O1", 31), make_return_header("R1")], [31], 2),
    ]
    for docs, expected_minutes, n_lookups in steps:
        deliver(job, stock_docs=documents(spark, docs), pack_lines=tables.pack_lines)
        assert bag(job.read().filter("direction = 'OUT'"), "event_ts") == Counter(
            (at(minute),) for minute in expected_minutes
        )
        assert len(lookups) == n_lookups


def test_feed_matches_batch_job_after_each_out_of_order_batch(
    spark, store, deliver, rough_dir
):
    tables = StockTables.read(spark, rough_dir)
    job = MovementStream(
        spark, store, vars(tables).get, LIVE_SCOPE, FEBRUARY, n_slices=3
    )
    doc_batches, line_batches = (
        df.randomSplit([1.0] * 3, seed=5) for df in (tables.docs, tables.pack_lines)
    )
    for n in (1, 2, 3):
        deliver(job, stock_docs=doc_batches[n - 1], pack_lines=line_batches[n - 1])
        cumulative_tables = StockTables(
            union_all(*doc_batches[:n]),
            union_all(*line_batches[:n]),
            tables.work_orders,
        )
        assert (
            bag(job.read())
            == bag(
                compute_net_movements(cumulative_tables, LIVE_SCOPE, FEBRUARY),
                *FEED_COLUMNS,
            )
            != {}
        )


def test_streaming_sync_sends_late_documents_without_duplicates(spark, store, deliver):
    tables = stock_tables(spark)
    sync = StockSync(spark, store, mes(), senders=2)
    job = StockSyncStream(
        sync, vars(tables).get, LIVE_SCOPE, CURSORS, lambda: datetime(2024, 2, 2)
    )
    first_batch = [
        receipt("R2", "O2", 32),
        make_return_header("R2"),
        receipt("R5", "O4", 34),
    ]
    second_batch = [
        receipt("R5", "O4", 34),
        receipt("R1", "O1", 31),
        make_return_line("R2", "O2", 40),
        make_return_line("T3", "O1", 41),
    ]
    deliver(
        job,
        stock_docs=documents(spark, first_batch),
        pack_lines=tables.pack_lines.filter("batch_id <> 'R1'"),
    )
    deliver(
        job,
        inject_failures=True,
        stock_docs=documents(spark, second_batch),
        pack_lines=tables.pack_lines,
    )

    responses_df = sync.outbox.answers.read()
    expected = [
        ("O2", "B2", "IN"),
        ("O2", "B2", "OUT"),
        ("O4", "B5", "IN"),
        ("O1", "B1", "IN"),
        ("O1", None, "OUT"),
    ]
    assert bag(responses_df, "order_no", "box_no", "direction") == Counter(expected)
    assert len(bag(responses_df, "transaction_id")) == len(expected)
    assert sync.cursors() == (at(34), at(41))


def test_split_return_is_sent_once_and_boxes_are_sent_when_pack_lines_arrive(
    spark, store, deliver
):
    tables = stock_tables(spark)
    sync = StockSync(spark, store, mes(), senders=1)
    job = StockSyncStream(
        sync, vars(tables).get, LIVE_SCOPE, CURSORS, lambda: datetime(2024, 2, 2)
    )
    first_batch_df = documents(
        spark,
        [
            receipt("R5", "O4", 34),
            receipt("R8", "O1", 37),
            make_return_line("T3", "O1", 41),
        ],
    )
    late_lines_df = tables.pack_lines.filter("batch_id = 'R5' OR customer_lot = 'L2'")
    deliver(
        job,
        stock_docs=first_batch_df,
        pack_lines=tables.pack_lines.exceptAll(late_lines_df),
    )
    deliver(
        job,
        inject_failures=True,
        stock_docs=documents(spark, [make_return_line("T3", "O1", 45)]),
        pack_lines=late_lines_df,
    )
    expected = [
        ("O1", None, None),
        ("O1", "B8", "L1"),
        ("O1", "B8", "L2"),
        ("O4", "B5", "L1"),
    ]
    assert bag(
        sync.outbox.requests.read(), "order_no", "box_no", "customer_lot"
    ) == Counter(expected)
    assert sync.outbox.answers.read().count() == len(expected)


def test_streaming_sync_resumes_from_scheduled_sync(spark, store, deliver):
    tables = stock_tables(spark)
    sync = StockSync(spark, store, mes(), senders=1)
    synced_docs = [
        receipt("R2", "O2", 32),
        make_return_header("R2"),
        receipt("R5", "O4", 34),
        make_return_line("T3", "O1", 41),
    ]
    sync.run(
        replace(tables, docs=documents(spark, synced_docs)),
        LIVE_SCOPE,
        datetime(2024, 2, 2),
        CURSORS,
    )

    job = StockSyncStream(
        sync, vars(tables).get, LIVE_SCOPE, CURSORS, lambda: datetime(2024, 2, 3)
    )
    incoming_docs = [
        *synced_docs[2:],
        make_return_line("T2", "O2", 44),
        receipt("R1", "O1", 31),
    ]
    deliver(
        job, stock_docs=documents(spark, incoming_docs), pack_lines=tables.pack_lines
    )
    assert bag(
        sync.outbox.answers.read().filter("day(run_ts) = 3"), "order_no", "box_no"
    ) == {("O1", "B1"): 1}


def test_box_is_emitted_once_whichever_join_side_arrives_first(spark, store, deliver):
    job = ReceiptBoxStream(spark, store, LIVE_SCOPE)
    pack_lines_df = stock_tables(spark).pack_lines
    first_batch_df = documents(
        spark, [receipt("R1", "O1", 31), receipt("R2", "O2", 32)]
    )
    deliver(
        job,
        stock_docs=first_batch_df,
        pack_lines=pack_lines_df.filter("box_no <> 'B2'"),
    )
    assert bag(job.boxes.read(), "box_no") == {("B1",): 1}

    second_batch_df = documents(
        spark, [receipt("R1", "O1", 31), receipt("R8", "O1", 37)]
    )
    deliver(
        job, inject_failures=True, stock_docs=second_batch_df, pack_lines=pack_lines_df
    )
    expected = [("B1", "L1"), ("B2", "L1"), ("B8", "L1"), ("B8", "L2")]
    assert bag(job.boxes.read(), "box_no", "customer_lot") == Counter(expected)


def test_large_receipt_emits_each_box_once_per_event_time(spark, store, deliver):
    job = ReceiptBoxStream(spark, store, LIVE_SCOPE)
    template_df = stock_tables(spark).pack_lines.filter("box_no = 'B1'")

    def make_pack_lines(first, last):
        box_numbers = flatten(array_repeat(sequence(lit(first), lit(last)), 3)).cast(
            "array<string>"
        )
        return template_df.withColumn("box_no", explode(box_numbers)).withColumn(
            "customer_lot", lit(None).cast("string")
        )

    deliver(
        job,
        stock_docs=documents(spark, [receipt("R1", "O1", 31)] * 2),
        pack_lines=make_pack_lines(0, 1_999),
    )
    second_batch_df = documents(
        spark, [receipt("R1", "O1", 31), receipt("R1", "O1", 33)]
    )
    deliver(job, stock_docs=second_batch_df, pack_lines=make_pack_lines(1_000, 2_999))
    expected = Counter(
        (str(box), None, at(minute)) for box in range(3_000) for minute in (31, 33)
    )
    assert bag(job.boxes.read(), "box_no", "customer_lot", "event_ts") == expected


def test_failed_result_line_rejects_posting_permanently(spark, store, deliver):
    initial_statuses = {
        "fine": "001",
        "sours": "001",
        "stays bad": "001",
        "silent": "001",
        "not pending": "003",
    }
    ledger_df = ledger(
        spark,
        [
            {"order_no": order, "status": status}
            for order, status in initial_statuses.items()
        ],
    )
    job = SettlementStream(spark, store, ledger_df, LIVE_SCOPE)
    for result_statuses in (
        {"fine": "F", "sours": "F", "stays bad": None},
        {"sours": "E", "stays bad": "F", "not pending": "E"},
    ):
        batch = [
            {"order_no": order, "status": status}
            for order, status in result_statuses.items()
        ]
        deliver(job, erp_results=make_erp_results(spark, batch))
    expected = [
        ("fine", "003", 1),
        ("sours", "002", 2),
        ("stays bad", "002", 2),
        ("silent", "001", 0),
    ]
    assert bag(job.followed_rows(), "order_no", "status", "line_count") == Counter(
        expected
    )
    stored_df = ConfirmationJob(spark, store).ledger.read()
    assert bag(stored_df, "order_no", "status") == Counter(
        [*(row[:2] for row in expected), ("not pending", "003")]
    )


def test_later_postings_are_settled_and_rejected_day_can_be_reposted(
    spark, store, deliver
):
    job = SettlementStream(
        spark,
        store,
        ledger(spark, [{"order_no": "first", "status": "001"}]),
        LIVE_SCOPE,
    )
    confirmation_job = ConfirmationJob(spark, store)
    deliver(
        job,
        erp_results=make_erp_results(
            spark, [{"order_no": order, "status": "F"} for order in ("first", "hasty")]
        ),
    )
    posted_df = ledger(
        spark, [{"order_no": order, "status": "001"} for order in ("hasty", "later")]
    )
    confirmation_job.ledger.extend(posted_df, "nightly")
    deliver(
        job,
        inject_failures=True,
        erp_results=make_erp_results(spark, [{"order_no": "later", "status": "E"}]),
    )
    expected = [("first", "003", 1), ("hasty", "003", 1), ("later", "002", 1)]
    assert bag(job.followed_rows(), "order_no", "status", "line_count") == Counter(
        expected
    )

    order_days = [{"order_no": order} for order, *_ in expected]
    ops_df = table(
        spark,
        "production_ops",
        order_days,
        posting_date="20240131",
        counter="1",
        op_no="0010",
    )
    run = confirmation_job.repost(ops_df, "500", ops_df, datetime(2024, 2, 5))
    assert bag(confirmation_job.outputs.headers.read(run), "order_no") == {
        ("later",): 1
    }


def test_successful_result_lines_do_not_override_nightly_rejection(
    spark, store, deliver
):
    job = SettlementStream(
        spark,
        store,
        ledger(spark, [{"order_no": "mixed", "status": "001"}]),
        LIVE_SCOPE,
    )
    deliver(
        job, erp_results=make_erp_results(spark, [{"order_no": "other", "status": "F"}])
    )
    job.ledger.amend(ledger(spark, [{"order_no": "mixed", "status": "002"}]), "nightly")
    deliver(
        job, erp_results=make_erp_results(spark, [{"order_no": "mixed", "status": "F"}])
    )
    assert bag(job.ledger.read(), "order_no", "status") == {("mixed", "002"): 1}


@pytest.mark.parametrize(
    "kept_times", [1, 1_000], ids=["from stored receipts", "from state"]
)
def test_late_lot_updates_order_fill_time(spark, store, deliver, kept_times):
    orders_df = table(
        spark, "work_orders", [{"mo_no": "MO-000000001", "order_qty": Decimal(10)}]
    )
    job = CompletionStream(spark, store, {"work_orders": orders_df}.get, kept_times)
    steps = [
        ([(20, 6), (30, 4)], 10, at(30)),
        ([(10, 5)], 15, at(20)),
        ([(20, -9)], 6, None),
    ]
    for receipts, received_qty, filled_ts in steps:
        rows = [
            {"received_ts": at(minute), "qty": Decimal(qty)} for minute, qty in receipts
        ]
        deliver(
            job,
            wip_lots=table(
                spark, "wip_lots", rows, lot_no="MO-000000001-1", status="02"
            ),
        )
        assert bag(job.orders.read(), "received_qty", "filled_ts") == {
            (received_qty, filled_ts): 1
        }


def test_large_filled_order_is_recomputed_only_for_lots_at_or_before_fill_time(
    spark, store, deliver, monkeypatch
):
    orders_df = table(
        spark, "work_orders", [{"mo_no": "MO-000000001", "order_qty": Decimal(5)}]
    )
    job = CompletionStream(spark, store, {"work_orders": orders_df}.get, kept_times=2)
    recomputations = []
    monkeypatch.setattr(
        "lotloom.streaming.orders.completion",
        lambda *args: recomputations.append(1) or completion(*args),
    )
    steps = [(range(1, 8), 1, 7, 5, 1), ([6, 30], 1, 9, 5, 1), ([5], -1, 8, 6, 2)]
    for minutes, qty, received_qty, filled_minute, n_recomputations in steps:
        rows = [{"received_ts": at(minute), "qty": Decimal(qty)} for minute in minutes]
        deliver(
            job,
            wip_lots=table(
                spark, "wip_lots", rows, lot_no="MO-000000001-1", status="02"
            ),
        )
        assert bag(job.orders.read(), "received_qty", "filled_ts") == {
            (received_qty, at(filled_minute)): 1
        }
        assert len(recomputations) == n_recomputations


def test_outage_detection_deduplicates_calls(spark, store, deliver):
    job = CallHealthMonitor(spark, store)
    for call_ids, expected in [("1234", (4, 4, False, 60)), ("45", (5, 5, True, 60))]:
        calls = [{"transaction_id": call_id} for call_id in call_ids]
        deliver(
            job,
            mes_calls=table(
                spark, "mes_calls", calls, direction="IN", run_ts=at(5), event_ts=at(4)
            ),
        )
        assert bag(job.hours.read()) == {(at(0), "IN", *expected): 1}


def test_written_but_uncommitted_batch_is_counted_once(spark, store, deliver):
    job = SensorHourMonitor(spark, store)

    def make_readings(*pairs):
        return table(
            spark,
            "sensor_readings",
            [("ads", "d", value, str(at(minute))) for minute, value in pairs],
        )

    deliver(job, sensor_readings=make_readings((30, 2.0), (30, 4.0)))
    for commit_file in Path(store, "checkpoints", "sensor_hours", "commits").iterdir():
        commit_file.unlink()
    deliver(job, sensor_readings=make_readings((10, 9.0)))
    assert bag(job.hours.read()) == {("ads", "d", at(0), 3, 5.0, 2.0, 9.0, 4.0): 1}
