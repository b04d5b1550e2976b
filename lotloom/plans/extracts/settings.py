"""Extracts of the settings used to calculate standard times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotloom.functions.numbers import safe_ratio, zero_non_finite
from lotloom.operators.joins import add_exists_flag
from lotloom.operators.picking import deduplicate_keep_first
from lotloom.plans.standards.times import (
    RULE_STEPS,
    SETTING_KEY,
    apply_route_rules,
    filter_active_settings,
)
from lotloom.sources.tables import read_table

_NUMERIC_COLUMNS = [
    "gross_die",
    "frame_die",
    "product_size",
    "mmr",
    "count_op_unit_qty",
]
_ACTIVE_SETTINGS_SUBQUERY = "(FROM time_settings WHERE keep_flag = '1')"


def setting_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each setting's numeric columns with null and non-finite values replaced by 0, as the MES expects."""
    settings = read_table(spark, data_dir, "time_settings")
    return settings.select(
        "setting_id", *(zero_non_finite(name).alias(name) for name in _NUMERIC_COLUMNS)
    )


SETTING_NUMBERS_SQL = f"""
SELECT setting_id, {", ".join(f"if(isfinite({name}), {name}, 0) AS {name}" for name in _NUMERIC_COLUMNS)} FROM time_settings"""


def operator_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of labour time to machine time for each setting."""
    settings = read_table(spark, data_dir, "time_settings")
    return settings.select(
        "setting_id", safe_ratio(lit(1.0), "mmr").alias("labour_share")
    )


OPERATOR_SHARES_SQL = "SELECT setting_id, if(isfinite(1 / mmr), 1 / mmr, 0) AS labour_share FROM time_settings"


def effective_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective setting and formula for each key: the active row with the lowest ``setting_id``."""
    active_df = _read_active_settings(spark, data_dir).select(
        *SETTING_KEY, "setting_id", "formula"
    )
    return deduplicate_keep_first(active_df, SETTING_KEY, ["setting_id"])


EFFECTIVE_SETTINGS_SQL = f"""
SELECT {", ".join(SETTING_KEY)}, setting_id, formula FROM {_ACTIVE_SETTINGS_SUBQUERY}
QUALIFY setting_id = min(setting_id) OVER (PARTITION BY {", ".join(SETTING_KEY)})"""


def steps_named_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the steps referenced by each active setting's rule."""
    step_flags = (
        col("attr").contains(step).alias(f"names_{step.lower()}") for step in RULE_STEPS
    )
    return _read_active_settings(spark, data_dir).select("setting_id", *step_flags)


STEPS_NAMED_BY_RULES_SQL = f"""
SELECT setting_id, attr LIKE '%S059%' AS names_s059, attr LIKE '%S081%' AS names_s081 FROM {_ACTIVE_SETTINGS_SUBQUERY}"""


def steps_on_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the ``RULE_STEPS`` are present on each active setting's route."""
    active_df = _read_active_settings(spark, data_dir)
    flagged = active_df.select("setting_id", "process_no")
    for step in RULE_STEPS:
        flagged = add_exists_flag(
            flagged,
            active_df.filter(col("op_group") == step),
            ["process_no"],
            f"has_{step.lower()}",
        )
    return flagged


STEPS_ON_ROUTES_SQL = f"""
SELECT setting_id, process_no,
    EXISTS (FROM {_ACTIVE_SETTINGS_SUBQUERY} r WHERE r.process_no = s.process_no AND r.op_group = 'S059') AS has_s059,
    EXISTS (FROM {_ACTIVE_SETTINGS_SUBQUERY} r WHERE r.process_no = s.process_no AND r.op_group = 'S081') AS has_s081
FROM {_ACTIVE_SETTINGS_SUBQUERY} s"""


def route_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step checked by each active setting's rule and the route violation, if any."""
    active_df = _read_active_settings(spark, data_dir)
    return apply_route_rules(active_df, routes=active_df).select(
        "setting_id", "rule_step", "route_problem"
    )


ROUTE_VERDICTS_SQL = f"""
WITH ruled AS (
    SELECT *, CASE WHEN attr LIKE '%S081%' THEN 'S081' WHEN attr LIKE '%S059%' THEN 'S059' END AS rule_step
    FROM {_ACTIVE_SETTINGS_SUBQUERY}),
flagged AS (
    SELECT *, EXISTS (FROM ruled r WHERE r.process_no = s.process_no AND r.op_group = s.rule_step) AS has_step
    FROM ruled s)
SELECT setting_id, rule_step,
    CASE WHEN rule_step IS NULL THEN NULL WHEN attr_value LIKE '%1%' THEN if(has_step, NULL, 'STEP_MISSING')
        WHEN attr_value LIKE '%0%' AND has_step THEN 'STEP_PRESENT' END AS route_problem
FROM flagged"""


def _read_active_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_active_settings(read_table(spark, data_dir, "time_settings"))
