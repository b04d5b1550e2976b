"""Flow times between the completion of an order's consecutive operations."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from lotloom.functions.times import seconds_between
from lotloom.operators.joins import join_lookup
from lotloom.operators.ordered import previous_row, apply_window_measures
from lotloom.operators.quantiles import exact_quantiles
from lotloom.plans.production.usage import get_order_products
from lotloom.storage import materialize

_TRANSITION_KEY = ["product_no", "from_op", "to_op"]


def get_operation_transitions(ops: DataFrame) -> DataFrame:
    """Return each order's transitions between operations, with their duration in whole ``seconds``.

    An operation finishes at its latest event, so rework delays its finish time.
    """
    finishes = (
        ops.dropna(subset=["op_no", "event_ts"])
        .groupBy("order_no", "op_no")
        .agg(F.max("event_ts").alias("ts"))
    )
    with_previous = apply_window_measures(
        materialize(finishes),
        ["order_no"],
        ["ts", "op_no"],
        before=previous_row("op_no", "ts"),
    )
    return with_previous.filter(col("before").isNotNull()).select(
        "order_no",
        col("before.op_no").alias("from_op"),
        col("op_no").alias("to_op"),
        floor(seconds_between("before.ts", "ts")).cast("bigint").alias("seconds"),
    )


def compute_flow_times(ops: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Return the count and the total, median and p90 duration per product and transition.

    ``is_slowest`` flags the transitions with the highest median for their product.
    """
    transitions = materialize(
        join_lookup(
            get_operation_transitions(ops),
            get_order_products(work_orders),
            ["order_no"],
        ).drop("order_no")
    )
    quantiles = exact_quantiles(
        transitions,
        _TRANSITION_KEY,
        "seconds",
        median_seconds=Fraction(1, 2),
        p90_seconds=Fraction(9, 10),
    )
    totals = transitions.groupBy(*_TRANSITION_KEY).agg(
        count("*").alias("move_count"), F.sum("seconds").alias("total_seconds")
    )
    stats = materialize(
        join_lookup(
            totals, quantiles.drop("value_count"), _TRANSITION_KEY, nulls_match=True
        )
    )
    max_medians = stats.groupBy("product_no").agg(
        F.max("median_seconds").alias("slowest")
    )
    with_max_median = join_lookup(stats, max_medians, ["product_no"], nulls_match=True)
    return with_max_median.select(
        *stats.columns, (col("median_seconds") == col("slowest")).alias("is_slowest")
    )
