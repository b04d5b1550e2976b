"""Entry points that run the stock feed and its reports against a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotloom.operators.pruning import semi_join_with_pruning
from lotloom.plans.stock import audits, calls, outcomes
from lotloom.plans.stock.messages import expand_commands, evaluate_responses
from lotloom.plans.stock.movements import (
    FEED_COLUMNS,
    Cursors,
    StockTables,
    is_return_header,
    compute_net_movements,
)
from lotloom.plans.stock.packing import BucketedReceipts
from lotloom.plans.stock.sync import save_requests, stock_outbox
from lotloom.sinks.tables import format_run_name
from lotloom.sources.parameters import LIVE_SCOPE, Scope
from lotloom.sources.tables import read_table, read_tables
from lotloom.storage import new_scratch_path

CURSORS = Cursors(receipts=datetime(2024, 2, 1), returns=datetime(2024, 2, 1))
RUN_TS = datetime(2024, 3, 2)


def stock_movements(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = LIVE_SCOPE,
    cursors: Cursors = CURSORS,
) -> DataFrame:
    """Return stock movements after the cursors, excluding duplicate returns, ordered by event time."""
    feed = compute_net_movements(StockTables.read(spark, data_dir), scope, cursors)
    return feed.select(*FEED_COLUMNS).orderBy(
        "event_ts", "order_no", "direction", "box_no"
    )


def stock_commands(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = LIVE_SCOPE,
    cursors: Cursors = CURSORS,
) -> DataFrame:
    """Return the feed's stock-in and stock-out commands without sending them (dry run)."""
    feed = compute_net_movements(StockTables.read(spark, data_dir), scope, cursors)
    return expand_commands(feed).select(
        "order_no", "box_no", "event_ts", "movement", "step", "direction"
    )


def render_requests(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = LIVE_SCOPE,
    cursors: Cursors = CURSORS,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Save the feed's commands to a scratch outbox as XML requests with unique transaction IDs, and return them."""
    commands = expand_commands(
        compute_net_movements(StockTables.read(spark, data_dir), scope, cursors)
    )
    outbox = stock_outbox(spark, new_scratch_path(spark, "stock"))
    save_requests(commands, outbox, format_run_name(outcomes.SYNC_JOB, run_ts), run_ts)
    requests = outbox.requests.read()
    return requests.select(
        "transaction_id", "order_no", "box_no", "event_ts", "function_id", "request_xml"
    )


def extract_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's result, message and success flags under the strict and replay rules."""
    evaluated_calls = evaluate_responses(read_table(spark, data_dir, "mes_calls"))
    return evaluated_calls.select(
        "transaction_id", "result", "message", "ok_strict", "ok_replay"
    ).distinct()


def stock_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next stock run's starting cursor for each direction."""
    return outcomes.compute_high_water_marks(
        outcomes.derive_call_outcomes(read_table(spark, data_dir, "mes_calls"))
    )


def rebuild_outcome_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the outcome log for all previous runs from their raw calls."""
    log = outcomes.outcome_log(spark, new_scratch_path(spark, "stock"))
    return outcomes.rebuild_log(read_table(spark, data_dir, "mes_calls"), log).drop(
        "job"
    )


def missed_receipts(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Return received boxes that need a replay because their receipts arrived late or their calls failed."""
    return audits.missed_receipts(
        StockTables.read(spark, data_dir),
        read_table(spark, data_dir, "mes_calls"),
        scope,
    )


def reconcile_stock(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Reconcile MES stock against ERP documents and return the missing and surplus boxes."""
    return audits.find_stock_discrepancies(
        StockTables.read(spark, data_dir),
        read_table(spark, data_dir, "mes_calls"),
        scope,
    )


def suppressed_returns(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = LIVE_SCOPE,
    cursors: Cursors = CURSORS,
) -> DataFrame:
    """List the returns that netting drops from the feed."""
    return audits.find_suppressed_returns(
        StockTables.read(spark, data_dir), scope, cursors
    )


def daily_receipt_totals(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Return the box count and quantity received per material and day."""
    return audits.compute_daily_receipt_totals(
        *read_tables(spark, data_dir, "stock_docs", "pack_lines"), scope
    )


def receipt_pack_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discrepancies between receipts and pack lines."""
    return audits.audit_receipt_packing(
        *read_tables(spark, data_dir, "stock_docs", "pack_lines")
    )


def returns_to_receipts(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Match returns to receipts to measure how long the goods were in stock."""
    return audits.match_returns_to_receipts(
        read_table(spark, data_dir, "stock_docs"), scope
    )


def command_retry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry history of every command that failed at least once."""
    return calls.build_retry_history(read_table(spark, data_dir, "mes_calls"))


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boxes in MES stock per order."""
    return calls.compute_stock_on_hand(read_table(spark, data_dir, "mes_calls"))


def top_failure_messages(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top ``places`` causes of failed calls per day, ranked by frequency."""
    return calls.rank_failure_causes(read_table(spark, data_dir, "mes_calls"), places)


def taken_back_pack_lines(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Return the pack lines of reversed documents, pruning the scan by document number range."""
    docs, pack_lines = read_tables(spark, data_dir, "stock_docs", "pack_lines")
    return semi_join_with_pruning(
        pack_lines, docs.filter(is_return_header(scope)), ["batch_id"]
    )


def load_scratch_bucketed_receipts(
    spark: SparkSession, data_dir: str
) -> BucketedReceipts:
    """Load receipts and pack lines from ``data_dir`` into a new scratch store, with two buckets per core."""
    bucketed_receipts = BucketedReceipts(spark, new_scratch_path(spark, "packed"))
    bucketed_receipts.load(
        *read_tables(spark, data_dir, "stock_docs", "pack_lines"),
        2 * spark.sparkContext.defaultParallelism
    )
    return bucketed_receipts


def bucketed_receipt_boxes(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Return every received box with its quantity, using a bucketed join."""
    return load_scratch_bucketed_receipts(spark, data_dir).boxes(scope)


def bucketed_receipt_totals(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Return box count and quantity for every finished receipt, packed or not, using a bucketed join."""
    return load_scratch_bucketed_receipts(spark, data_dir).totals(scope)
