"""Entry points for running the sensor archive job and time series analyses on a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotloom.functions.times import HOUR, MINUTE
from lotloom.plans.sensors import models, series
from lotloom.plans.sensors.archive import SensorArchive, summarize_archive
from lotloom.sources.tables import read_table, read_tables, table_path
from lotloom.storage import new_scratch_path
from lotloom.streaming.runner import read_stream

# Earlier timestamps in the buffers are caused by clock resets.
WEEK_START = datetime(2024, 2, 24)
WEEK_END = datetime(2024, 3, 2)


def archive_sensors(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Drain the buffers into the archive at ``root`` (a scratch path by default) and return an archive summary."""
    archive = SensorArchive(spark, root or new_scratch_path(spark, "sensor_archive"))
    archive.drain(
        read_stream(spark, table_path(data_dir, "sensor_readings"), "sensor_readings")
    ).awaitTermination()
    return summarize_archive(archive.read())


def sensor_gaps(
    spark: SparkSession,
    data_dir: str,
    since: datetime = WEEK_START,
    longer_than: int = HOUR,
) -> DataFrame:
    """Find periods in which a sensor sent no valid readings."""
    return series.find_gaps(_read_valid_readings(spark, data_dir, since), longer_than)


def sensor_resample(
    spark: SparkSession,
    data_dir: str,
    since: datetime = WEEK_START,
    before: datetime = WEEK_END,
    slot_seconds: int = 15 * MINUTE,
) -> DataFrame:
    """Resample each series to fixed intervals of ``slot_seconds``."""
    return series.resample(
        _read_valid_readings(spark, data_dir, since, before), slot_seconds
    )


def sensor_excursions(
    spark: SparkSession,
    data_dir: str,
    baseline_hours: int = 24,
    min_readings: int = 20,
    sigmas: float = 3.0,
) -> DataFrame:
    """Find readings outside the control limits derived from each sensor's rolling baseline."""
    return series.find_excursions(
        _read_valid_readings(spark, data_dir), baseline_hours, min_readings, sigmas
    )


def sensor_flatlines(
    spark: SparkSession, data_dir: str, min_points: int = 5
) -> DataFrame:
    """Find periods in which a sensor reported a constant value."""
    return series.find_flatlines(_read_valid_readings(spark, data_dir), min_points)


def lot_sensor_exposure(
    spark: SparkSession, data_dir: str, since: datetime = WEEK_START
) -> DataFrame:
    """Summarize the sensor readings recorded while each lot was running on a machine."""
    return series.compute_lot_exposure(
        *read_tables(spark, data_dir, "wip_lots", "sensor_readings"), since
    )


def sensor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 1st, 50th and 99th percentiles of each series, for setting alarm limits."""
    return models.compute_quantiles(_read_valid_readings(spark, data_dir))


def sensor_drift_fit(
    spark: SparkSession, data_dir: str, since: datetime = WEEK_START
) -> DataFrame:
    """Fit a linear trend to each series to detect sensor drift."""
    return models.fit_drift_lines(
        _read_valid_readings(spark, data_dir, since), origin=since
    )


def sensor_profile_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 4
) -> DataFrame:
    """Cluster sensors by their standardised daily profiles."""
    return models.cluster_profiles(
        models.build_daily_profiles(_read_valid_readings(spark, data_dir)), n_clusters
    )


def _read_valid_readings(
    spark: SparkSession,
    data_dir: str,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    return series.filter_valid_readings(
        read_table(spark, data_dir, "sensor_readings"), since, before
    )
