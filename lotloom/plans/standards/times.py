"""Compute standard times from stored formulas and route rules."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from lotloom.functions.numbers import safe_ratio, zero_non_finite
from lotloom.functions.text import equals_or_false, first_matching_label
from lotloom.functions.times import timestamp_ntz_lit, parse_day
from lotloom.operators.bags import union_by_name
from lotloom.operators.formulas import evaluate_formulas
from lotloom.operators.joins import add_exists_flag, join_lookup
from lotloom.operators.picking import deduplicate_keep_first
from lotloom.plans.production.usage import get_order_products
from lotloom.sinks.reports import DatedReport
from lotloom.sinks.tables import AppendTable, format_run_name
from lotloom.storage import materialize
from lotloom.systems import System, ExternalTable

# Maps formula variable names to settings columns.
FORMULA_VARIABLES = {
    "GROSSDIE": "gross_die",
    "FRAMEDIE": "frame_die",
    "ProductSize": "product_size",
}

# Steps that a route rule can reference. If a rule references several, the last one listed here takes precedence.
RULE_STEPS = ("S059", "S081")

ACTIVE_FLAG = "1"
SETTING_KEY = [
    "product_no",
    "product_version",
    "process_no",
    "op_group",
    "unit_no",
    "attr_value",
]

STANDARD_TIME_SCHEMA = """
    product_no string, product_version string, area_no string, op_no string, equipment_no string,
    equipment_type string, std_unit_emp_time double, std_unit_eqp_time double, count_eqp_unit_qty int,
    count_op_unit_qty double, std_queue_time double, creator string, create_date timestamp_ntz, fix_emp_time double,
    var_emp_time double, fix_eqp_time double, var_eqp_time double, work_price_type int, work_price double"""
REJECTED_SCHEMA = "setting_id bigint, product_no string, product_version string, op_no string, formula string"

STANDARD_TIME = ExternalTable("STANDARD_TIME", STANDARD_TIME_SCHEMA)

# Constants the MES expects in columns that are not derived from a formula.
FIXED_VALUES = {
    "count_eqp_unit_qty": 1,
    "std_queue_time": 0.0,
    "creator": "AUTO",
    "fix_emp_time": 0.0,
    "var_emp_time": 0.0,
    "fix_eqp_time": 0.0,
    "var_eqp_time": 0.0,
    "work_price_type": 1,
    "work_price": 0.0,
}


def filter_active_settings(settings: DataFrame) -> DataFrame:
    return settings.filter(col("keep_flag") == ACTIVE_FLAG)


def apply_route_rules(
    settings: DataFrame, routes: DataFrame, steps: Sequence[str] = RULE_STEPS
) -> DataFrame:
    """Add ``rule_step`` and ``route_problem``, which is null unless the setting's route violates its rule.

    ``attr`` identifies the step. If ``attr_value`` contains 1, the step must be among the ``op_group`` values in
    ``routes`` for the same ``process_no``. Otherwise, if it contains 0, the step must be absent.
    """
    with_rule = settings.withColumn(
        "rule_step",
        first_matching_label(
            {step: col("attr").contains(step) for step in reversed(steps)}
        ),
    )
    route_steps = routes.filter(col("op_group").isin(*steps)).withColumn(
        "rule_step", col("op_group")
    )
    has_step = col("route_has_step")
    is_required = col("attr_value").contains("1")
    is_forbidden = ~is_required & col("attr_value").contains("0")
    violation = first_matching_label(
        {
            "STEP_MISSING": is_required & ~has_step,
            "STEP_PRESENT": is_forbidden & has_step,
        }
    )
    flagged = add_exists_flag(
        with_rule, route_steps, ["process_no", "rule_step"], "route_has_step"
    )
    return flagged.withColumn(
        "route_problem", when(col("rule_step").isNotNull(), violation)
    )


def evaluate_settings(settings: DataFrame) -> DataFrame:
    """Return the first active setting per key with its route check and ``machine_time`` (null for invalid formulas)."""
    active = filter_active_settings(settings)
    evaluated = evaluate_formulas(
        active, "formula", FORMULA_VARIABLES, into="machine_time"
    ).drop(*FORMULA_VARIABLES.values())
    return apply_route_rules(
        deduplicate_keep_first(evaluated, SETTING_KEY, ["setting_id"]), routes=active
    )


def compute_unit_times(evaluated_settings: DataFrame) -> DataFrame:
    """Compute unit times for valid settings. Labour time is machine time divided by ``mmr`` (machines per operator)."""
    valid_settings = evaluated_settings.filter(
        col("route_problem").isNull() & col("machine_time").isNotNull()
    )
    return valid_settings.withColumns(
        {
            "std_unit_eqp_time": col("machine_time"),
            "std_unit_emp_time": safe_ratio("machine_time", "mmr"),
            "count_op_unit_qty": zero_non_finite("count_op_unit_qty"),
        }
    )


def get_standard_time_tables(
    spark: SparkSession, store: str
) -> tuple[AppendTable, AppendTable, DatedReport]:
    """Return the standard-time table, the rejected-formulas table and the dated report."""
    return (
        AppendTable(spark, f"{store}/standard_times", STANDARD_TIME_SCHEMA),
        AppendTable(spark, f"{store}/rejected_formulas", REJECTED_SCHEMA),
        DatedReport(spark, f"{store}/reports/standard_times", STANDARD_TIME_SCHEMA),
    )


def publish_standard_times(
    settings: DataFrame, store: str, run_ts: datetime, target: System | None = None
) -> DataFrame:
    """Append the current standard times to their table and ``target``, save the daily report, and return them."""
    standards, rejected, report = get_standard_time_tables(settings.sparkSession, store)
    run_name = format_run_name("standard_times", run_ts)
    evaluated = materialize(
        evaluate_settings(settings).filter(col("route_problem").isNull())
    )
    rejected.append(evaluated.filter(col("machine_time").isNull()), run_name)
    constants = {"create_date": timestamp_ntz_lit(run_ts)} | {
        name: lit(value) for name, value in FIXED_VALUES.items()
    }
    standards.append(compute_unit_times(evaluated).withColumns(constants), run_name)
    if target:
        target.append(STANDARD_TIME, standards.read(run_name), run_name)
    report.save(standards.read(run_name), run_ts.date())
    return standards.read(run_name)


def find_excluded_settings(settings: DataFrame) -> DataFrame:
    """Return the settings that produce no standard time, each with the first applicable exclusion reason."""
    active = filter_active_settings(settings)
    first_ids = active.groupBy(*SETTING_KEY).agg(
        F.min("setting_id").alias("kept_setting_id")
    )
    evaluated = evaluate_formulas(
        active, "formula", FORMULA_VARIABLES, into="machine_time"
    )
    route_checked = apply_route_rules(
        join_lookup(evaluated, first_ids, SETTING_KEY, nulls_match=True), routes=active
    )
    is_duplicate = col("setting_id") != col("kept_setting_id")
    formula_error = when(col("machine_time").isNull(), "BAD_FORMULA")
    with_reason = route_checked.select(
        "setting_id",
        coalesce(when(is_duplicate, "DUPLICATE"), "route_problem", formula_error).alias(
            "reason"
        ),
        when(is_duplicate, col("kept_setting_id")).alias("kept_setting_id"),
        when(~is_duplicate & col("route_problem").isNotNull(), col("rule_step")).alias(
            "rule_step"
        ),
    )
    inactive = settings.filter(~equals_or_false("keep_flag", ACTIVE_FLAG)).select(
        "setting_id", lit("NOT_KEPT").alias("reason")
    )
    return union_by_name(with_reason.dropna(subset="reason"), inactive)


def compute_earned_time(
    ops: DataFrame, work_orders: DataFrame, standards: DataFrame
) -> DataFrame:
    """Sum earned time per day and operation: good quantity times the mean standard time for the product and version."""
    join_keys = ["product_no", "product_version", "op_no"]
    rates = standards.groupBy(*join_keys).agg(
        avg("std_unit_eqp_time").alias("machine_rate"),
        avg("std_unit_emp_time").alias("labour_rate"),
    )
    production = ops.groupBy("order_no", "op_no", "posting_date").agg(
        count("*").alias("rows"), F.sum("good_qty").cast("double").alias("good_qty")
    )
    earned_time = (
        join_lookup(
            production.join(get_order_products(work_orders), "order_no", "left"),
            rates,
            join_keys,
        )
        .groupBy("posting_date", "op_no")
        .agg(
            F.sum("rows").alias("op_rows"),
            F.sum(when(col("machine_rate").isNull(), col("rows"))).alias(
                "rows_without_standard"
            ),
            F.sum(col("good_qty") * col("machine_rate")).alias("machine_time"),
            F.sum(col("good_qty") * col("labour_rate")).alias("labour_time"),
        )
    )
    with_posting_day = earned_time.select(
        parse_day("posting_date").alias("posting_day"), *earned_time.columns[1:]
    )
    return with_posting_day.dropna(subset="posting_day").fillna(0)
