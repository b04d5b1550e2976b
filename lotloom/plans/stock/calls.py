"""Reports on raw MES calls. Rows that share a ``transaction_id`` are duplicates and are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    max_by,
    min_by,
    regexp_replace,
    row_number,
    to_date,
    when,
)

from lotloom.operators.joins import join_lookup
from lotloom.plans.stock.messages import evaluate_responses
from lotloom.plans.stock.movements import IN, OUT
from lotloom.storage import materialize

COMMAND_KEY = ["order_no", "direction", "box_no", "event_ts"]


def build_retry_history(calls: DataFrame) -> DataFrame:
    """Return the attempt counts, last error and first successful retry time for each command that ever failed."""
    outcomes = evaluate_responses(calls)
    call_id = col("transaction_id")
    run_ts = col("run_ts")
    succeeded = col("ok_strict")
    failed_commands = materialize(
        outcomes.filter(~succeeded)
        .groupBy(*COMMAND_KEY)
        .agg(
            F.min(call_id).alias("first_failed_id"),
            min_by(run_ts, call_id).alias("first_failed_ts"),
            max_by("message", call_id).alias("last_message"),
        )
    )
    attempts = join_lookup(
        outcomes.select(*COMMAND_KEY, call_id, run_ts, succeeded),
        failed_commands,
        COMMAND_KEY,
        "inner",
        nulls_match=True,
    )
    recovery_id = when(succeeded & (call_id > col("first_failed_id")), call_id)
    history = (
        attempts.distinct()
        .groupBy(*COMMAND_KEY, "first_failed_ts", "last_message")
        .agg(
            count("*").alias("attempts"),
            count_if(~succeeded).alias("failures"),
            min_by(run_ts, recovery_id).alias("recovered_ts"),
        )
    )
    return history.select(
        *COMMAND_KEY,
        "attempts",
        "failures",
        "first_failed_ts",
        "last_message",
        "recovered_ts"
    )


def compute_stock_on_hand(calls: DataFrame) -> DataFrame:
    """Count the boxes in MES stock per order."""
    return (
        get_accepted_commands(calls)
        .groupBy("order_no")
        .agg(
            count("box_no").alias("boxes_received"),
            count_if("is_held").alias("boxes_in_stock"),
            count("stock_out_id").alias("stock_outs"),
            F.max("last_id").alias("last_transaction_id"),
        )
    )


def get_accepted_commands(calls: DataFrame) -> DataFrame:
    """Return accepted stock-outs and stocked-in boxes, with ``is_held`` flagging the boxes still in stock.

    A stock-out removes all of the order's boxes.
    """
    accepted = evaluate_responses(calls).filter("ok_strict")
    is_stock_in = col("direction") == IN
    is_stock_out = col("direction") == OUT
    last_stock_outs = (
        accepted.filter(is_stock_out)
        .groupBy("order_no")
        .agg(F.max("transaction_id").alias("emptied_id"))
    )
    events = accepted.groupBy(
        when(is_stock_in, col("box_no")).alias("box_no"),
        when(is_stock_out, col("transaction_id")).alias("stock_out_id"),
        "order_no",
    ).agg(F.max("transaction_id").alias("last_id"))
    is_on_hand = col("emptied_id").isNull() | (col("last_id") > col("emptied_id"))
    return join_lookup(events, last_stock_outs, ["order_no"]).withColumn(
        "is_held", isnotnull("box_no") & is_on_hand
    )


def rank_failure_causes(calls: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent failure messages per day, masking numbers to group similar messages."""
    failed_calls = (
        evaluate_responses(calls)
        .filter(~col("ok_strict"))
        .select(
            to_date("run_ts").alias("run_day"),
            regexp_replace("message", "[0-9]+", "#").alias("cause"),
            "order_no",
            "transaction_id",
        )
    )
    causes = (
        failed_calls.distinct()
        .groupBy("run_day", "cause")
        .agg(
            count("*").alias("failures"),
            count_distinct("order_no").alias("order_count"),
        )
    )
    # Spark applies the rank limit before and after the shuffle, so partitions stay small on days with many causes.
    rank = row_number().over(
        Window.partitionBy("run_day").orderBy(desc("failures"), "cause")
    )
    ranked = causes.select(
        "run_day", rank.alias("place"), "cause", "failures", "order_count"
    )
    return ranked.filter(col("place") <= top_n)
