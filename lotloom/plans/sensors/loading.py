"""Load sensor CSV files into a typed table, quarantining invalid records and dropping duplicates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, to_date, when
from pyspark.sql.streaming import StreamingQuery

from lotloom.functions.numbers import is_finite
from lotloom.functions.text import first_matching_label, from_folder_name
from lotloom.functions.times import parse_timestamp
from lotloom.sinks.tables import AppendTable
from lotloom.sources.files import CSV_OPTIONS
from lotloom.sources.tables import SCHEMAS
from lotloom.storage import materialize
from lotloom.streaming import runner

LOADED = "LOADED"
REPEAT = "REPEAT"

READING_SCHEMA = (
    "feed string, device_no string, reading double, read_ts timestamp_ntz, day date"
)
QUARANTINE_SCHEMA = f"{SCHEMAS['sensor_readings']}, unreadable_value string, verdict string, copies bigint"
VERDICT_COUNT_SCHEMA = "feed string, device_no string, verdict string, row_count bigint"


@dataclass(frozen=True)
class SensorLoader:
    """Writes typed readings, quarantined records and per-run verdict counts under ``store``."""

    spark: SparkSession
    store: str

    @property
    def readings(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.store}/sensor_readings",
            READING_SCHEMA,
            partition_by=["day"],
        )

    @property
    def quarantine(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.store}/sensor_quarantine", QUARANTINE_SCHEMA
        )

    @property
    def tallies(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.store}/sensor_load_tallies", VERDICT_COUNT_SCHEMA
        )

    def load(
        self, input_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Incrementally load new CSV files from the ``feed=...`` partition directories under ``input_dir``."""
        reader = self.spark.readStream.options(
            **CSV_OPTIONS, **runner.NO_FILE_AGE_LIMIT_OPTIONS
        )
        raw_df = reader.schema("no string, value string, time string, feed string").csv(
            input_dir
        )
        reading = col("value").try_cast("double")
        malformed_value = when(reading.isNull(), col("value"))
        records = raw_df.select(
            from_folder_name("feed"), "no", reading, "time", malformed_value
        )
        renamed_df = records.toDF(
            "feed", "device_no", "reading", "read_time", "unreadable_value"
        )
        return runner.start(
            renamed_df,
            f"{self.store}/checkpoints/sensor_load",
            self._load_batch,
            trigger_interval,
        )

    def summary(self) -> DataFrame:
        """Return record counts by feed, device and verdict across all runs."""
        return (
            self.tallies.read()
            .groupBy("feed", "device_no", "verdict")
            .agg(F.sum("row_count").alias("row_count"))
        )

    def _load_batch(self, records: DataFrame, run_id: str) -> None:
        reject_reason = first_matching_label(
            {
                "NO_DEVICE": col("device_no").isNull(),
                "BAD_TIME": col("read_ts").isNull(),
                "BAD_VALUE": ~is_finite("reading"),
            }
        )
        classified_df = materialize(
            records.groupBy(*records.columns)
            .agg(count("*").alias("copies"))
            .withColumn("read_ts", parse_timestamp("read_time"))
            .withColumns({"day": to_date("read_ts"), "verdict": reject_reason})
        )
        valid_df = classified_df.filter(col("verdict").isNull())
        self.quarantine.append(classified_df.dropna(subset="verdict"), run_id)
        self.readings.append(self._not_yet_loaded(valid_df), run_id)

        # Count all valid records as duplicates, then subtract those loaded by this run.
        loaded_counts = self.readings.read(run_id).groupBy("feed", "device_no").count()
        adjustments = loaded_counts.unpivot(
            ["feed", "device_no"],
            [col("count").alias(LOADED), (-col("count")).alias(REPEAT)],
            "verdict",
            "copies",
        )
        counts = (
            classified_df.fillna({"verdict": REPEAT})
            .select(*adjustments.columns)
            .unionByName(adjustments)
        )
        verdict_counts = counts.groupBy("feed", "device_no", "verdict").agg(
            F.sum("copies").alias("row_count")
        )
        self.tallies.append(verdict_counts.filter(col("row_count") > 0), run_id)

    def _not_yet_loaded(self, valid_df: DataFrame) -> DataFrame:
        # The number of distinct days is bounded, so broadcast them to enable dynamic partition pruning.
        existing_df = self.readings.read().join(
            broadcast(valid_df.select("day").distinct()), "day"
        )
        return valid_df.join(
            existing_df, ["read_ts", "feed", "device_no", "reading"], "left_anti"
        )
