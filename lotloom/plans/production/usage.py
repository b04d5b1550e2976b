"""Scrap and material usage reports based on completed MES operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    explode_outer,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from lotloom.functions.numbers import sum_counts, sum_quantity
from lotloom.functions.text import extract_work_order
from lotloom.functions.times import parse_day
from lotloom.operators.bags import union_by_name
from lotloom.operators.joins import add_exists_flag, join_lookup, lookup_with_default
from lotloom.operators.picking import deduplicate_keep_first
from lotloom.storage import materialize

REWORK = "Y"

# 2**14 HyperLogLog registers give a standard error of 0.8%, so an error of 5% is six standard errors away.
_SKETCH_PRECISION = 14


def get_order_products(work_orders: DataFrame) -> DataFrame:
    """Return each ERP order's product and version, using the row with the lowest ``mo_no`` for split orders."""
    products = work_orders.select("order_no", "mo_no", "product_no", "product_version")
    return deduplicate_keep_first(products, ["order_no"], ["mo_no"]).drop("mo_no")


def explode_components(ops: DataFrame) -> DataFrame:
    """Return one row per consumed component with a non-null lot.

    The output columns are ``order_no``, ``event_ts``, ``material`` and ``material_lot``.
    """
    return ops.select("order_no", "event_ts", inline("components")).dropna(
        subset="material_lot"
    )


def get_component_origins(
    ops: DataFrame, wip_lots: DataFrame, hold_log: DataFrame
) -> DataFrame:
    """Enrich each ``explode_components`` row with an in-house production flag and the hold count of its lot.

    Bulk lots are used in a large share of production and skew the join key, so both lookups are salted.
    """
    hold_counts = hold_log.groupBy(col("lot_no").alias("material_lot")).agg(
        count_distinct("hold_no").alias("hold_count")
    )
    own_lots = wip_lots.select(col("lot_no").alias("material_lot"))
    join_keys = ["material_lot"]
    flagged = add_exists_flag(
        materialize(explode_components(ops)),
        own_lots,
        join_keys,
        "is_own_lot",
        salted=True,
    )
    return lookup_with_default(
        materialize(flagged), hold_counts, join_keys, {"hold_count": 0}, salted=True
    )


def summarize_scrap(ops: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Aggregate good quantity, scrap and rework by product and operation, with product subtotals and a grand total."""
    aggregations = [sum_counts(name).alias(name) for name in ("op_rows", "rework_rows")]
    aggregations += [
        sum_quantity(name).alias(name) for name in ("good_qty", "scrap_qty")
    ]
    with_counts = ops.withColumns(
        {"op_rows": lit(1), "rework_rows": (col("rework_flag") == REWORK).cast("int")}
    )
    per_order = with_counts.groupBy("order_no", "op_no").agg(*aggregations)
    operations = join_lookup(per_order, get_order_products(work_orders), ["order_no"])
    grain = lit(["OPERATION", "PRODUCT", "TOTAL"])[bit_count(grouping_id())].alias(
        "grain"
    )
    rolled_up = operations.rollup("product_no", "op_no").agg(grain, *aggregations)
    # A rollup of empty input returns no rows, but the report must always include a grand total.
    default_total = ops.sparkSession.range(1, numPartitions=1).select(
        lit("TOTAL").alias("grain")
    )
    report = (
        union_by_name(rolled_up, default_total)
        .groupBy("grain", "product_no", "op_no")
        .agg(*aggregations)
    )
    total_qty = (col("good_qty") + col("scrap_qty")).cast("double")
    return report.withColumn(
        "scrap_share", try_divide(col("scrap_qty").cast("double"), total_qty)
    )


def build_where_used_report(ops: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Return each material lot's usage count, distinct order count, first and last use, and producing order."""
    usage = (
        explode_components(ops)
        .groupBy("material", "material_lot")
        .agg(
            count("*").alias("use_count"),
            count_distinct("order_no").alias("order_count"),
            F.min("event_ts").alias("first_use_ts"),
            F.max("event_ts").alias("last_use_ts"),
        )
    )
    producing_orders = work_orders.select(
        "mo_no", col("order_no").alias("made_by_order")
    )
    return usage.join(
        producing_orders, extract_work_order("material_lot") == col("mo_no"), "left"
    ).drop("mo_no")


def estimate_rolling_activity(ops: DataFrame, days: int) -> DataFrame:
    """Estimate distinct orders and material lots per plant over a trailing window of ``days`` days.

    Each plant-day is aggregated into two fixed-size HyperLogLog sketches, so only the sketches are replicated
    across the overlapping windows.
    """
    usage = ops.select(
        "plant",
        "posting_date",
        "order_no",
        explode_outer("components.material_lot").alias("lot"),
    )
    # Hash the values first because sketches ignore empty strings.
    sketches = (
        hll_sketch_agg(
            when(col(name).isNotNull(), xxhash64(name)), _SKETCH_PRECISION
        ).alias(name)
        for name in ("order_no", "lot")
    )
    daily = (
        usage.groupBy("plant", "posting_date")
        .agg(*sketches)
        .withColumn("day", parse_day("posting_date"))
    )
    windows = (
        daily.withColumn(
            "posting_day", explode(sequence("day", date_add("day", days - 1)))
        )
        .groupBy("plant", "posting_day")
        .agg(
            hll_sketch_estimate(hll_union_agg("order_no")).alias("order_estimate"),
            hll_sketch_estimate(hll_union_agg("lot")).alias("lot_estimate"),
            F.max("day").alias("last_active_day"),
        )
    )
    return windows.filter(col("last_active_day") == col("posting_day")).drop(
        "last_active_day"
    )


def find_frequent_components(ops: DataFrame, min_share: float) -> DataFrame:
    """Return the materials and lots that account for at least ``min_share`` of the total usage for their ``kind``.

    Counts are exact. Partial aggregation combines frequent values before the shuffle, so a sketch would save little.
    """
    usage = ops.select(inline("components")).select(
        col("material").alias("MATERIAL"), col("material_lot").alias("LOT")
    )
    counts = (
        usage.unpivot([], usage.columns, "kind", "component_value")
        .dropna(subset="component_value")
        .groupBy("kind", "component_value")
        .agg(count("*").alias("use_estimate"))
    )
    totals_by_kind = counts.groupBy("kind").agg(
        F.sum("use_estimate").alias("total_uses")
    )
    is_frequent = col("use_estimate") / col("total_uses") >= min_share
    # Safe to broadcast: there are at most two rows, one per kind.
    return counts.join(broadcast(totals_by_kind), "kind").filter(is_frequent)
