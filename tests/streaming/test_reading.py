"""Test that bytes read per micro-batch do not grow with history, even when some rows are never matched.

The orders are synthetic. Order numbers are hashed so that key-range pruning cannot separate new orders from old ones.
"""

from datetime import datetime
from functools import partial
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, struct

from lotloom.operators.bags import union_by_name, union_all
from lotloom.plans.stock.sync import StockSync
from lotloom.sinks.retention import find_superseded_table_files
from lotloom.sinks.tables import AppendTable
from lotloom.sources.parameters import LIVE_SCOPE
from lotloom.sources.tables import SCHEMAS, create_empty_df
from lotloom.streaming.ledger import SettlementStream
from lotloom.streaming.orders import CompletionStream
from lotloom.streaming.runner import read_parquet_stream
from lotloom.streaming.stock import MovementStream, ReceiptBoxStream, StockSyncStream
from tests.measuring import measure_bytes_read
from tests.plans.samples import CURSORS, mes

# The fourth batch is 25 times the size of the others, to simulate a long history.
BATCH_RANGES = list(pairwise([0, 200, 400, 600, 5_600, 5_800, 6_000]))
N_ORDERS = BATCH_RANGES[-1][1]

_COMMON_COLUMN_EXPRS = [
    "md5(string(id)) AS batch_id",
    *(
        f"left(md5(string(-id)), 12) AS {name}"
        for name in ("order_no", "mo_no", "lot_no", "box_no")
    ),
    *(
        "'500' AS client",
        "'1031' AS plant",
        "'3AA' AS planner",
        "'M' AS material",
        "'1' AS receipt_no",
    ),
    *(
        "'20240201' AS posting_date",
        "'A' AS exec_type",
        "1 AS counter",
        "5 AS qty",
        "5 AS order_qty",
    ),
    *(
        f"TIMESTAMP_NTZ '2024-02-02' + make_dt_interval(0, 0, 0, id) AS {name}"
        for name in ("event_ts", "received_ts")
    ),
]


def make_table_rows(
    spark, table_name, first, stop, step=1, status="F", doc_type="RECEIPT"
):
    df = spark.range(first, stop, step, 1).selectExpr(
        *_COMMON_COLUMN_EXPRS, f"'{status}' AS status", f"'{doc_type}' AS doc_type"
    )
    empty_df = create_empty_df(spark, SCHEMAS[table_name])
    return union_by_name(
        empty_df,
        df.select(
            *(col(c).cast(dtype) for c, dtype in empty_df.dtypes if c in df.columns)
        ),
    )


def stock_batch(spark, first, stop):
    """Build a receipt per order, a return for every 10th and a reversal for every 50th. Order 0 has no pack line."""
    step_by_doc_type = {"RECEIPT": 1, "RETURN_LINE": 10, "RETURN_HEAD": 50}
    docs_df = union_all(
        *(
            make_table_rows(spark, "stock_docs", first, stop, step, doc_type=doc_type)
            for doc_type, step in step_by_doc_type.items()
        )
    )
    return {
        "stock_docs": docs_df,
        "pack_lines": make_table_rows(spark, "pack_lines", max(first, 1), stop),
    }


def measure_bytes_per_batch(spark, source_dir, job, make_batch):
    """Stream ``BATCH_RANGES`` through a single run of ``job`` and return bytes read per batch. Each batch is one file holding all input tables."""

    def make_combined_batch(first, stop):
        batch = make_batch(first, stop)
        return union_by_name(
            *(df.select(struct("*").alias(name)) for name, df in batch.items())
        ).coalesce(1)

    columns = make_combined_batch(0, 0).dtypes
    source_table = AppendTable(
        spark, source_dir, ", ".join(f"{name} {dtype}" for name, dtype in columns)
    )
    stream_df = read_parquet_stream(spark, source_dir, source_table.schema)
    query = job.start(
        *(stream_df.dropna(subset=name).select(f"{name}.*") for name, _ in columns),
        "50 milliseconds",
    )

    def process_batch(first, stop):
        source_table.append(make_combined_batch(first, stop), str(first))
        query.processAllAvailable()

    try:
        return [
            measure_bytes_read(spark, partial(process_batch, *bounds))
            for bounds in BATCH_RANGES
        ]
    finally:
        query.stop()


@pytest.fixture
def assert_level(spark, tmp_path):
    def check(job, make_batch):
        bytes_read = measure_bytes_per_batch(
            spark, str(tmp_path / "arrivals"), job, make_batch
        )
        # Spark snapshots state to the checkpoint once a minute, which counts as bytes read. This inflates at most one batch per pair.
        assert min(bytes_read[4:]) < 1.2 * min(bytes_read[1:3]) < bytes_read[3] / 3

    return check


@pytest.fixture
def lookup(spark):
    return {"work_orders": make_table_rows(spark, "work_orders", 0, N_ORDERS)}.get


def test_movement_stream_reads_are_bounded(spark, store, lookup, assert_level):
    assert_level(
        job := MovementStream(spark, store, lookup, LIVE_SCOPE, CURSORS),
        partial(stock_batch, spark),
    )
    assert job.read().count() == N_ORDERS - 1 + N_ORDERS // 10
    assert len(find_superseded_table_files(spark, store)) == len(BATCH_RANGES) - 1


def test_stock_sync_stream_reads_are_bounded(spark, store, lookup, assert_level):
    sync = StockSync(spark, store, mes(), senders=2)
    run_times = (datetime(2024, 3, day) for day in range(1, 31))
    assert_level(
        StockSyncStream(sync, lookup, LIVE_SCOPE, CURSORS, lambda: next(run_times)),
        partial(stock_batch, spark),
    )
    assert (
        sync.outbox.answers.read().count()
        == N_ORDERS - 1 + N_ORDERS // 10 + N_ORDERS // 50 - 1
    )


def test_receipt_box_stream_reads_are_bounded(spark, store, assert_level):
    assert_level(
        job := ReceiptBoxStream(spark, store, LIVE_SCOPE), partial(stock_batch, spark)
    )
    assert job.boxes.read().count() == N_ORDERS - 1


def test_settlement_stream_reads_are_bounded(spark, store, assert_level):
    job = SettlementStream(
        spark,
        store,
        make_table_rows(spark, "posting_ledger", -1, N_ORDERS, status="001"),
        LIVE_SCOPE,
    )
    assert_level(
        job,
        lambda *bounds: {"erp_results": make_table_rows(spark, "erp_results", *bounds)},
    )
    assert dict(job.ledger.read().groupBy("status").count().collect()) == {
        "001": 1,
        "003": N_ORDERS,
    }


def test_completion_stream_reads_are_bounded(spark, store, lookup, assert_level):
    job = CompletionStream(spark, store, lookup)
    assert_level(
        job,
        lambda *bounds: {
            "wip_lots": make_table_rows(spark, "wip_lots", *bounds, status="02")
        },
    )
    assert job.orders.read().dropna(subset="filled_ts").count() == N_ORDERS
