"""Entry points that run the confirmation jobs and ledger reports on a data directory. Jobs write to a scratch store."""

from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotloom.plans.closing.selection import get_completed_orders
from lotloom.plans.confirmations import audits
from lotloom.plans.confirmations.job import ConfirmationJob
from lotloom.plans.confirmations.ledger import ORDER_DAY_KEY, check_posting_eligibility
from lotloom.plans.confirmations.postings import (
    ConfirmationTables,
    assign_batch_ids_and_counters,
)
from lotloom.plans.confirmations.risk import score_rejection_risk
from lotloom.sources.parameters import LIVE_SCOPE, Scope
from lotloom.sources.tables import SCHEMAS, create_empty_df, read_table, read_tables
from lotloom.storage import materialize, new_scratch_path

RUN_TS = datetime(2024, 2, 29)


def create_scratch_job(spark: SparkSession, data_dir: str) -> ConfirmationJob:
    """Create a job that is seeded with the ledger in ``data_dir`` and writes to a new scratch store."""
    return ConfirmationJob(
        spark,
        new_scratch_path(spark, "confirmations"),
        read_table(spark, data_dir, "posting_ledger"),
    )


def reconcile_status(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = LIVE_SCOPE,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Reconcile pending rows with the ERP result lines and return the updated ledger."""
    job = create_scratch_job(spark, data_dir)
    job.settle(
        read_table(spark, data_dir, "erp_results"), scope.client, scope.plant, run_ts
    )
    return job.ledger.read()


def post_confirmations(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = LIVE_SCOPE,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Post all outstanding days and return the confirmation headers."""
    job = create_scratch_job(spark, data_dir)
    run_name = job.post(
        read_table(spark, data_dir, "production_ops"), scope.client, run_ts
    )
    return job.outputs.headers.read(run_name)


def confirmation_run_counts(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = LIVE_SCOPE,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Run the posting job and return the per-table row counts collected during its writes."""
    job = create_scratch_job(spark, data_dir)
    counts = job.outputs.row_counts(
        job.post(read_table(spark, data_dir, "production_ops"), scope.client, run_ts)
    )
    return spark.createDataFrame(
        pa.table({"table_name": list(counts), "row_count": list(counts.values())})
    )


def repost_confirmations(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = LIVE_SCOPE,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Run a manual backfill of all completed orders through the last posted day, and return the posted headers."""
    ops, work_orders = read_tables(spark, data_dir, "production_ops", "work_orders")
    job = create_scratch_job(spark, data_dir)
    return job.outputs.headers.read(
        job.repost(ops, scope.client, get_completed_orders(work_orders), run_ts)
    )


def confirmation_dead_letters(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = LIVE_SCOPE,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Run a full load with an empty ledger, so every operation is eligible, and return the dead-letter order-days."""
    empty_ledger = create_empty_df(spark, SCHEMAS["posting_ledger"])
    postings = assign_batch_ids_and_counters(
        read_table(spark, data_dir, "production_ops"),
        empty_ledger,
        scope.client,
        run_ts,
    )
    tables = ConfirmationTables.under(spark, new_scratch_path(spark, "confirmations"))
    tables.write(materialize(postings), "full-load")
    return tables.dead_letters.read()


def resend_gate(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Return each order-day's latest ledger state, posting eligibility and counter offset."""
    ops, ledger = read_tables(spark, data_dir, "production_ops", "posting_ledger")
    return check_posting_eligibility(
        ops.select(*ORDER_DAY_KEY).dropna().distinct(), ledger, scope.client
    )


def catch_up_days(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 3, 4)
) -> DataFrame:
    """Return the days that the confirmation job has not yet posted for each client."""
    return audits.find_unposted_days(
        *read_tables(spark, data_dir, "posting_ledger", "production_ops"), run_date
    )


def ledger_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skipped and reused confirmation counters."""
    return audits.audit_counters(read_table(spark, data_dir, "posting_ledger"))


def ledger_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the ledger and the ERP results, including keys missing from either side."""
    return audits.find_result_mismatches(
        *read_tables(spark, data_dir, "posting_ledger", "erp_results")
    )


def daily_posting_balance(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Return each day's good quantity by posting status."""
    return audits.compute_posting_balance(
        *read_tables(spark, data_dir, "production_ops", "posting_ledger"), scope.client
    )


def posting_rejection_risk(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = LIVE_SCOPE,
    training_cutoff: date = date(2024, 1, 20),
) -> DataFrame:
    """Score the ERP rejection risk of each order-day after the training period."""
    ops, ledger = read_tables(spark, data_dir, "production_ops", "posting_ledger")
    return score_rejection_risk(ops, ledger, scope.client, training_cutoff)
