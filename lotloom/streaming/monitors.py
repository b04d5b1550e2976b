"""Hourly metrics maintained with Spark's built-in streaming aggregation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor
from pyspark.sql.streaming import StreamingQuery

from lotloom.functions.times import HOUR, floor_timestamp, seconds_between
from lotloom.plans.sensors.series import (
    SERIES_KEY,
    compute_hourly_statistics,
    filter_valid_readings,
)
from lotloom.plans.stock.messages import evaluate_responses
from lotloom.sinks.tables import VersionedTable
from lotloom.streaming import runner
from lotloom.streaming.state import deduplicate_stream

MIN_CALLS_FOR_OUTAGE = 5

CALL_HEALTH_SCHEMA = """
    hour_start timestamp_ntz, direction string, calls bigint, failures bigint, outage boolean,
    max_delay_seconds bigint"""
SENSOR_HOUR_SCHEMA = """
    feed string, device_no string, hour_start timestamp_ntz, reading_count bigint, mean_reading double,
    min_reading double, max_reading double, last_reading double"""


@dataclass(frozen=True)
class CallHealthMonitor:
    """Tracks MES interface calls, failures and delay per hour and direction, deduplicated by transaction ID."""

    spark: SparkSession
    store: str

    @property
    def hours(self) -> VersionedTable:
        keys = ["hour_start", "direction"]
        return VersionedTable(
            self.spark, f"{self.store}/call_health", CALL_HEALTH_SCHEMA, keys=keys
        )

    def start(self, calls: DataFrame, every: str | None = None) -> StreamingQuery:
        evaluated_calls = evaluate_responses(calls).select(
            "transaction_id", "run_ts", "event_ts", "direction", "ok_strict"
        )
        hourly_stats = (
            deduplicate_stream(evaluated_calls, ["transaction_id"])
            .groupBy(floor_timestamp("run_ts", HOUR).alias("hour_start"), "direction")
            .agg(
                count("*").alias("calls"),
                count_if(~col("ok_strict")).alias("failures"),
                floor(F.max(seconds_between("event_ts", "run_ts"))).alias(
                    "max_delay_seconds"
                ),
            )
        )
        is_outage = (col("calls") >= MIN_CALLS_FOR_OUTAGE) & (
            2 * col("failures") > col("calls")
        )
        checkpoint = f"{self.store}/checkpoints/call_health"
        return runner.start_upserts(
            hourly_stats.withColumn("outage", is_outage), checkpoint, self.hours, every
        )


@dataclass(frozen=True)
class SensorHourMonitor:
    """Tracks statistics per sensor and clock hour. Late readings update the hour they belong to."""

    spark: SparkSession
    store: str

    @property
    def hours(self) -> VersionedTable:
        keys = ["hour_start", *SERIES_KEY]
        return VersionedTable(
            self.spark, f"{self.store}/sensor_hours", SENSOR_HOUR_SCHEMA, keys=keys
        )

    def start(self, readings: DataFrame, every: str | None = None) -> StreamingQuery:
        hourly_stats = compute_hourly_statistics(filter_valid_readings(readings))
        return runner.start_upserts(
            hourly_stats, f"{self.store}/checkpoints/sensor_hours", self.hours, every
        )
