"""Outcome log: stores every failure for replay, and the latest successes as the next run's cursors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lotloom.functions.times import floor_timestamp, timestamp_ntz_lit
from lotloom.operators.picking import keep_max_with_ties
from lotloom.plans.stock.messages import evaluate_responses
from lotloom.plans.stock.movements import IN, OUT, Cursors
from lotloom.sinks.tables import AppendTable

SUCCESS = "SUCCESS"
FAIL = "FAIL"

SYNC_JOB = "stock_sync"

LOG_COLUMNS = [
    "order_no",
    "box_no",
    "event_ts",
    "status",
    "direction",
    "message",
    "run_ts",
]
LOG_SCHEMA = """
    job string, transaction_id string, run_ts timestamp_ntz, direction string, order_no string, box_no string,
    event_ts timestamp_ntz, status string, message string"""


def outcome_log(spark: SparkSession, store: str) -> AppendTable:
    return AppendTable(spark, f"{store}/outcome_log", LOG_SCHEMA)


def derive_call_outcomes(calls: DataFrame, success_col: str = "ok_strict") -> DataFrame:
    """Add each call's ``message`` and a ``status`` derived from the boolean column ``success_col``."""
    return evaluate_responses(calls).withColumn(
        "status", when(col(success_col), SUCCESS).otherwise(FAIL)
    )


def select_rows_to_log(outcomes: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return all failures plus the latest successes by ``event_ts`` per ``group_keys``, including ties."""
    latest_successes = keep_max_with_ties(
        outcomes.filter(col("status") == SUCCESS), group_keys, "event_ts"
    )
    return outcomes.filter(col("status") == FAIL).unionByName(latest_successes)


def rebuild_log(
    calls: DataFrame, log: AppendTable, run_name: str = "rebuilt"
) -> DataFrame:
    """Reconstruct each run's log rows from the raw ``calls``, append them to ``log`` and return them."""
    log_rows = select_rows_to_log(derive_call_outcomes(calls), ["run_ts", "direction"])
    log.append(
        log_rows.select("transaction_id", *LOG_COLUMNS)
        .distinct()
        .withColumn("job", lit(SYNC_JOB)),
        run_name,
    )
    return log.read(run_name)


def compute_high_water_marks(
    outcomes: DataFrame, initial_cursors: Cursors = Cursors()
) -> DataFrame:
    """Return one row per ``direction`` with ``cursor_ts``, its latest successful movement time truncated to seconds.

    A direction with no successes falls back to ``initial_cursors``. If the returns cursor is still unset, it
    defaults to the receipts cursor.
    """

    def latest_event_ts(direction: str) -> Column:
        return floor_timestamp(
            F.max(when(col("direction") == direction, col("event_ts")))
        )

    receipts_cursor = coalesce(
        latest_event_ts(IN), timestamp_ntz_lit(initial_cursors.receipts)
    )
    returns_cursor = coalesce(
        latest_event_ts(OUT),
        timestamp_ntz_lit(initial_cursors.returns),
        receipts_cursor,
    )
    high_water_marks = outcomes.filter(col("status") == SUCCESS).agg(
        receipts_cursor.alias(IN), returns_cursor.alias(OUT)
    )
    return high_water_marks.unpivot([], [IN, OUT], "direction", "cursor_ts")


def read_cursors(outcomes: DataFrame, initial_cursors: Cursors = Cursors()) -> Cursors:
    """Collect the high-water marks to the driver so they can be pushed down to the document scan as literals."""
    high_water_marks = dict(
        compute_high_water_marks(outcomes, initial_cursors).collect()
    )
    return Cursors(high_water_marks[IN], high_water_marks[OUT])
