"""Extracts of the sensor buffers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lotloom.plans.sensors.archive import day_key, is_archivable, logical_name
from lotloom.plans.sensors.sql import ARCHIVE_SENSORS
from lotloom.sinks.tables import AppendTable
from lotloom.sources.tables import SCHEMAS, read_table, table_path
from lotloom.storage import new_scratch_path
from lotloom.streaming import runner


def buffered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buffered readings by feed and day key, including malformed keys."""
    keys = day_key().substr(1, 6).alias("month_key"), day_key().alias("day_key")
    return (
        read_table(spark, data_dir, "sensor_readings")
        .groupBy("feed", *keys)
        .agg(count("*").alias("readings"))
    )


BUFFERED_DAYS_SQL = """
SELECT feed, left(replace(read_time, '-', ''), 6) AS month_key, left(replace(read_time, '-', ''), 8) AS day_key,
    count(*) AS readings
FROM sensor_readings GROUP BY ALL"""


def files_to_be_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logical names of the files that the next archive run will append to."""
    readings = read_table(spark, data_dir, "sensor_readings").filter(is_archivable())
    files = readings.select("feed", "device_no", day_key().alias("day_key")).distinct()
    return files.select("feed", logical_name().alias("logical_name"))


FILES_TO_BE_ARCHIVED_SQL = f"SELECT feed, logical_name FROM ({ARCHIVE_SENSORS})"


def raw_buffer_copy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the raw buffered rows exactly once into a Parquet table under ``output_dir`` and return the table."""
    output_dir = output_dir or new_scratch_path(spark, "raw_readings")
    table = AppendTable(spark, f"{output_dir}/raw_readings", SCHEMAS["sensor_readings"])
    stream_df = runner.read_stream(
        spark, table_path(data_dir, "sensor_readings"), "sensor_readings"
    )
    runner.start(
        stream_df, f"{output_dir}/checkpoints/raw_readings", table.append
    ).awaitTermination()
    return table.read()


RAW_BUFFER_COPY_SQL = "FROM sensor_readings"
