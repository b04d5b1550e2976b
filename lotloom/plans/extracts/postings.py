"""Extracts of finished operations, the posting ledger and the ERP's results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from lotloom.functions.sql import parse_date_sql, parse_unsigned_int_sql
from lotloom.functions.text import map_codes
from lotloom.functions.times import timestamp_ntz_lit, parse_day
from lotloom.operators.identifiers import assign_batch_ids
from lotloom.operators.joins import join_lookup, semi_join
from lotloom.plans.closing.selection import get_completed_orders
from lotloom.plans.confirmations import ledger as rules
from lotloom.plans.confirmations.ledger import LEDGER_KEY, ORDER_DAY_KEY
from lotloom.plans.confirmations.postings import get_eligible_order_days
from lotloom.plans.confirmations.queries import RUN_TS, create_scratch_job
from lotloom.plans.confirmations.sql import (
    RECONCILE_STATUS,
    latest_states_sql,
    postings_sql,
    results_sql,
)
from lotloom.sources.parameters import LIVE_SCOPE, Scope
from lotloom.sources.tables import query_tables, read_table, read_tables

_KEY_COLUMNS = ", ".join(LEDGER_KEY)
_PENDING_SUBQUERY = "(FROM posting_ledger WHERE client = '500' AND status = '001')"


def operations_in_window(
    spark: SparkSession,
    data_dir: str,
    begin: datetime = datetime(2024, 2, 1),
    end: datetime = RUN_TS,
) -> DataFrame:
    """Return the operations finished in ``[begin, end)``."""
    sql = """
        SELECT order_no, op_no, good_qty, scrap_qty, event_ts FROM {production_ops}
        WHERE event_ts >= CAST(:begin AS timestamp_ntz) AND event_ts < CAST(:end AS timestamp_ntz)"""
    return query_tables(
        spark, data_dir, sql, begin=begin.isoformat(), end=end.isoformat()
    )


OPERATIONS_IN_WINDOW_SQL = """
SELECT order_no, op_no, good_qty, scrap_qty, event_ts FROM production_ops
WHERE event_ts >= DATE '2024-02-01' AND event_ts < DATE '2024-02-29'"""


def operations_of_completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operations of all completed orders, which are the input to a manual backfill."""
    ops, work_orders = read_tables(spark, data_dir, "production_ops", "work_orders")
    return semi_join(ops, get_completed_orders(work_orders), ["order_no"]).select(
        *ORDER_DAY_KEY, "op_no", "good_qty"
    )


OPERATIONS_OF_COMPLETED_ORDERS_SQL = """
SELECT order_no, posting_date, op_no, good_qty FROM production_ops
WHERE order_no IN (SELECT order_no FROM work_orders WHERE mo_state = '99')"""


def order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (order, posting date) pairs, the grain at which operations are posted."""
    return (
        read_table(spark, data_dir, "production_ops").select(*ORDER_DAY_KEY).distinct()
    )


ORDER_DAYS_SQL = "SELECT DISTINCT order_no, posting_date FROM production_ops"


def order_day_batch_ids(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return the batch ID that a full load would assign to each order-day."""
    return assign_batch_ids(
        order_days(spark, data_dir), "order_no", ["posting_date"], run_ts
    )


def stamped_operations(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = LIVE_SCOPE,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Return each operation with the posting run's client, execution type and timestamp as constant columns."""
    ops = read_table(spark, data_dir, "production_ops").select(*ORDER_DAY_KEY, "op_no")
    return ops.withColumns(
        {
            "client": lit(scope.client),
            "exec_type": lit(rules.EXEC_TYPE_ADD),
            "run_ts": timestamp_ntz_lit(run_ts),
        }
    )


STAMPED_OPERATIONS_SQL = """
SELECT order_no, posting_date, op_no, '500' AS client, 'A' AS exec_type, TIMESTAMP '2024-02-29' AS run_ts
FROM production_ops"""


def posting_date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw posting date with its parsed date and operation count."""
    ops_by_date = read_table(spark, data_dir, "production_ops").groupBy("posting_date")
    return ops_by_date.agg(
        parse_day("posting_date").alias("posting_day"), count("*").alias("op_rows")
    )


POSTING_DATE_READINGS_SQL = f"""
SELECT posting_date, {parse_date_sql("posting_date")} AS posting_day, count(*) AS op_rows FROM production_ops GROUP BY ALL"""


def ledger_in_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with status codes mapped to human-readable labels."""
    status_labels = {
        rules.PENDING: "pending",
        rules.REJECTED: "rejected",
        rules.ACCEPTED: "accepted",
        rules.WRITE_FAILED: "write failed",
    }
    ledger = read_table(spark, data_dir, "posting_ledger")
    return ledger.select(
        *LEDGER_KEY,
        map_codes("status", status_labels, default="unknown").alias("status"),
    )


LEDGER_IN_WORDS_SQL = f"""
SELECT {_KEY_COLUMNS}, CASE status WHEN '001' THEN 'pending' WHEN '002' THEN 'rejected' WHEN '003' THEN 'accepted'
    WHEN '004' THEN 'write failed' ELSE 'unknown' END AS status
FROM posting_ledger"""


def pending_date_range(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Return the earliest and latest posting dates still awaiting an ERP response."""
    pending = rules.get_pending_rows(
        read_table(spark, data_dir, "posting_ledger"), scope.client
    )
    return pending.agg(
        F.min("posting_date").alias("first_date"),
        F.max("posting_date").alias("last_date"),
    )


PENDING_DATE_RANGE_SQL = f"SELECT min(posting_date) AS first_date, max(posting_date) AS last_date FROM {_PENDING_SUBQUERY}"


def typed_result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ERP result lines with counters cast to the ledger's type. Unparseable counters become null."""
    return rules.with_numeric_counter(read_table(spark, data_dir, "erp_results"))


TYPED_RESULT_LINES_SQL = f"SELECT * REPLACE ({parse_unsigned_int_sql('counter', 18)} AS counter) FROM erp_results"


def erp_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregated ERP result for each confirmation."""
    return rules.aggregate_erp_results(read_table(spark, data_dir, "erp_results"))


ERP_VERDICTS_SQL = results_sql("true")


def pending_with_verdicts(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Left join pending ledger rows to the ERP results from all plants, using null-safe join keys."""
    pending = rules.get_pending_rows(
        read_table(spark, data_dir, "posting_ledger"), scope.client
    )
    return join_lookup(
        pending.select(*LEDGER_KEY),
        erp_verdicts(spark, data_dir),
        LEDGER_KEY,
        nulls_match=True,
    )


PENDING_WITH_VERDICTS_SQL = f"""
SELECT {_KEY_COLUMNS}, erp_result, line_count FROM {_PENDING_SUBQUERY} LEFT JOIN ({ERP_VERDICTS_SQL}) USING ({_KEY_COLUMNS})"""


def staged_settlements(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Return the rows that a settlement run writes to its staging table."""
    job = create_scratch_job(spark, data_dir)
    job.stage_settlements(
        read_table(spark, data_dir, "erp_results"), scope.client, scope.plant, "preview"
    )
    return job.staging.read()


STAGED_SETTLEMENTS_SQL = (
    f"FROM ({RECONCILE_STATUS}) SEMI JOIN {_PENDING_SUBQUERY} USING ({_KEY_COLUMNS})"
)


def latest_posting_states(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Return the latest ledger row for each order-day."""
    return rules.get_latest_states(
        read_table(spark, data_dir, "posting_ledger"), scope.client
    )


LATEST_POSTING_STATES_SQL = latest_states_sql("posting_ledger")


def counters_used(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Return the highest counter used by each work order's ERP order, or 0 if none."""
    work_orders, ledger = read_tables(spark, data_dir, "work_orders", "posting_ledger")
    return rules.with_counter_offset(
        work_orders.select("mo_no", "order_no"), ledger, scope.client
    )


COUNTERS_USED_SQL = """
SELECT mo_no, order_no, coalesce(max(counter), 0) AS counter_offset
FROM work_orders LEFT JOIN (FROM posting_ledger WHERE client = '500' AND status <> '004') USING (order_no)
GROUP BY ALL"""


def planned_counter_offsets(
    spark: SparkSession, data_dir: str, scope: Scope = LIVE_SCOPE
) -> DataFrame:
    """Return the counter offset of each eligible order-day, assuming all of them are posted in one run."""
    ops, ledger = read_tables(spark, data_dir, "production_ops", "posting_ledger")
    dated_ops = ops.filter(parse_day("posting_date").isNotNull())
    return get_eligible_order_days(dated_ops, ledger, scope.client).select(
        *ORDER_DAY_KEY, "is_sound", "top_counter", "counter_offset"
    )


PLANNED_COUNTER_OFFSETS_SQL = f"""
WITH {postings_sql("posting_ledger", "day IS NOT NULL")}
SELECT * RENAME first_offset AS counter_offset FROM numbered_days"""
