"""Yield aggregates, outlier detection and a reject rate model."""

from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    date_sub,
    grouping_id,
    to_date,
    weekday,
)

from lotloom.functions.times import HOUR, timestamp_ntz_lit, seconds_between
from lotloom.operators.joins import join_lookup, lookup_with_default
from lotloom.operators.quantiles import exact_quantiles
from lotloom.plans.closing.selection import get_received_lots

MIN_LOTS_FOR_QUARTILES = 8

# Pseudo-count of average lots that shrinks each machine's bias toward zero, so a few outliers do not dominate it.
MACHINE_PRIOR_LOTS = 20


def build_yield_cube(wip_lots: DataFrame) -> DataFrame:
    """Build a yield cube over week, product and machine. ``rolled_up`` is a bitmask of the aggregated dimensions."""
    week_start = date_sub(to_date("received_ts"), weekday("received_ts"))
    lots = (
        get_received_lots(wip_lots)
        .filter(col("pnp_input") > 0)
        .dropna(subset=["received_ts", "pnp_output"])
    )
    dimensions = ["week_start", "product_no", "device_no"]
    cube = (
        lots.withColumn("week_start", week_start)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count_distinct("lot_no").alias("lot_count"),
            F.sum("pnp_input").alias("input_qty"),
            F.sum("pnp_output").alias("output_qty"),
        )
    )
    yield_pct = (100.0 * col("output_qty") / col("input_qty")).alias("yield_pct")
    return cube.select(
        "rolled_up", *dimensions, "lot_count", "input_qty", "output_qty", yield_pct
    )


def find_low_yield_lots(wip_lots: DataFrame) -> DataFrame:
    """Return lots whose yield is more than 1.5 interquartile ranges below their product's first quartile."""
    lots = get_received_lots(wip_lots).dropna(subset=["product_no", "pnp_yield"])
    quartiles = exact_quantiles(
        lots, ["product_no"], "pnp_yield", q1=Fraction(1, 4), q3=Fraction(3, 4)
    )
    lots_with_quartiles = join_lookup(
        lots,
        quartiles.filter(col("value_count") >= MIN_LOTS_FOR_QUARTILES),
        ["product_no"],
        "inner",
    )
    is_low_outlier = 2 * (col("q1") - col("pnp_yield")) > 3 * (col("q3") - col("q1"))
    return lots_with_quartiles.filter(is_low_outlier).select(
        "lot_no", "product_no", "device_no", "pnp_yield", "q1", "q3"
    )


@dataclass(frozen=True)
class RejectLine:
    """Linear regression model that predicts a run's reject percentage from its duration and defect rate."""

    intercept: float = 0.0
    per_hour: float = 0.0
    per_defect_point: float = 0.0

    @classmethod
    def fit(cls, runs: DataFrame) -> "RejectLine":
        """Fit by least squares, computing means and covariances in a single pass. Constant features get zero weight."""
        columns = ["hours", "defect_rate", "actual_pct"]
        means, covariances = runs.agg(
            array(*map(avg, columns)),
            array(*(array(*(covar_pop(a, b) for b in columns)) for a in columns[:2])),
        ).first()
        if None in means:
            return cls()
        covariances = np.array(covariances)
        weights = np.linalg.lstsq(covariances[:, :2], covariances[:, 2], rcond=None)[0]
        return cls(float(means[2] - weights @ means[:2]), *map(float, weights))

    def predict(self) -> Column:
        return (
            self.intercept
            + self.per_hour * col("hours")
            + self.per_defect_point * col("defect_rate")
        )


def compute_run_metrics(wip_lots: DataFrame) -> DataFrame:
    """Compute ``hours``, ``defect_rate`` and reject percentage (``actual_pct``) for received lots with valid run data."""
    is_valid_run = (col("pnp_input") > 0) & (col("start_ts") < col("received_ts"))
    runs = (
        get_received_lots(wip_lots)
        .filter(is_valid_run)
        .dropna(subset=["total_reject_qty", "bsc_rate"])
    )
    return runs.select(
        "lot_no",
        "device_no",
        "received_ts",
        (seconds_between("start_ts", "received_ts").cast("double") / HOUR).alias(
            "hours"
        ),
        col("bsc_rate").cast("double").alias("defect_rate"),
        (100.0 * col("total_reject_qty") / col("pnp_input")).alias("actual_pct"),
    )


def score_reject_rates(wip_lots: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Train on lots received before ``training_cutoff`` and return actual and predicted reject percentages for the rest.

    Each prediction is the plant-wide ``RejectLine`` estimate plus the machine's bias, its smoothed mean residual.
    """
    runs = compute_run_metrics(wip_lots)
    is_training = col("received_ts") < timestamp_ntz_lit(training_cutoff)
    baseline = RejectLine.fit(runs.filter(is_training)).predict()
    bias = F.sum(col("actual_pct") - baseline) / (count("*") + MACHINE_PRIOR_LOTS)
    machine_biases = (
        runs.filter(is_training).groupBy("device_no").agg(bias.alias("bias"))
    )
    scored = lookup_with_default(
        runs.filter(~is_training), machine_biases, ["device_no"], {"bias": 0.0}
    )
    return scored.select(
        "lot_no",
        "received_ts",
        "actual_pct",
        (baseline + col("bias")).alias("predicted_pct"),
    )
