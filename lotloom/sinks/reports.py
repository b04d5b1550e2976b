"""Reporting sinks: dated CSV reports, and alert rows for a mailer or dashboard to consume."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from lotloom import storage
from lotloom.sinks.tables import AppendTable
from lotloom.sources.files import CSV_OPTIONS
from lotloom.sources.tables import column_names, create_empty_df

ALERT_SCHEMA = "job string, detail string, row_count bigint"


class _EmptyReportError(Exception):
    """Raised to discard the staged output of an empty report."""


@dataclass(frozen=True)
class DatedReport:
    """A CSV report per run date. Saving a date again supersedes its previous version, so readers see only one."""

    spark: SparkSession
    root: str
    schema: str

    def has(self, run_date: date) -> bool:
        return bool(self._editions(run_date))

    def save(self, df: DataFrame, run_date: date, write_if_empty: bool = True) -> int:
        """Write ``df`` and return its row count, observed during the write to avoid computing it twice."""
        versions = self._editions(run_date)
        observation = Observation()
        previous_dirs = [self._folder(run_date, version) for version in versions]
        output_dir = self._folder(run_date, max(versions, default=0) + 1)
        publish_context = storage.publishing(
            self.spark, output_dir, previous_dirs, tentative=not write_if_empty
        )
        with suppress(_EmptyReportError), publish_context as staging_dir:
            observed_df = df.observe(observation, count("*").alias("n_rows"))
            observed_df.select(*column_names(self.schema)).write.options(
                **CSV_OPTIONS
            ).csv(staging_dir)
            if not (observation.get["n_rows"] or write_if_empty):
                raise _EmptyReportError
        return observation.get["n_rows"]

    def read(self, run_date: date) -> DataFrame:
        """Return the latest version for ``run_date``, or an empty DataFrame if there is none."""
        versions = self._editions(run_date)
        if not versions:
            return create_empty_df(self.spark, self.schema)
        # A non-empty nullValue makes Spark read quoted empty fields as empty strings instead of nulls.
        reader = self.spark.read.schema(self.schema).options(
            **CSV_OPTIONS, nullValue="\0"
        )
        return reader.csv(self._folder(run_date, max(versions)))

    def _editions(self, run_date: date) -> list[int]:
        names = storage.child_names(self.spark, f"{self.root}/run_date={run_date}")
        return [int(name.removeprefix("edition=")) for name in names]

    def _folder(self, run_date: date, version: int) -> str:
        return f"{self.root}/run_date={run_date}/edition={version}"


def get_alert_table(spark: SparkSession, store: str) -> AppendTable:
    return AppendTable(spark, f"{store}/alerts", ALERT_SCHEMA)


def build_alert_from_rows(df: DataFrame, job: str, detail: str) -> DataFrame:
    """Return one alert row with the row count of ``df``, or no rows if ``df`` is empty."""
    count_df = df.agg(count("*").alias("row_count")).filter(col("row_count") > 0)
    return count_df.select(
        lit(job).alias("job"), lit(detail).alias("detail"), "row_count"
    )


def build_alert_from_count(
    spark: SparkSession, row_count: int, job: str, detail: str
) -> DataFrame:
    """Like ``build_alert_from_rows``, but for a row count already observed during a write."""
    return _build_alert(spark, job, detail, row_count).filter(col("row_count") > 0)


@contextmanager
def alerting(spark: SparkSession, store: str, job: str) -> Iterator[None]:
    """Append an alert to the alert table in ``store`` if the block fails, then re-raise the error."""
    try:
        yield
    except Exception as error:
        alert_df = _build_alert(
            spark, job, f"{type(error).__name__}: {error}", row_count=None
        )
        get_alert_table(spark, store).append(alert_df, f"{job}-{uuid.uuid4()}")
        raise


def _build_alert(
    spark: SparkSession, job: str, detail: str, row_count: int | None
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        lit(job).alias("job"),
        lit(detail).alias("detail"),
        lit(row_count).cast("bigint").alias("row_count"),
    )
