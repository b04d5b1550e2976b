"""Drain sensor buffer tables, which have no primary key or row order, while sensors write to them concurrently."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from lotloom.functions.numbers import is_finite
from lotloom.operators.bags import union_by_name, union_all
from lotloom.plans.sensors.archive import SensorArchive
from lotloom.session import run_concurrently
from lotloom.sinks.tables import AppendTable, find_unfinished_runs
from lotloom.sources.tables import SCHEMAS, create_empty_df
from lotloom.systems import FolderSystem, System, ExternalTable

FEEDS = ("ads", "dscw", "liq")


def buffer_table(name: str) -> ExternalTable:
    return ExternalTable(
        name, "device_no string, reading double, read_time string", slice_by="read_time"
    )


def standard_buffers() -> dict[str, ExternalTable]:
    return {feed: buffer_table(f"{feed}_buffer") for feed in FEEDS}


@dataclass(frozen=True)
class BufferDrain:
    """Moves the rows of each feed's table in ``source`` into ``archive``.

    A run stages the rows it reads, archives them, and only then deletes them from the source. Duplicate readings are
    indistinguishable, so they are acknowledged by count: only as many copies of a row are deleted as were read, and
    later arrivals remain for the next run. Archiving and deletion are both idempotent per run, so after a crash the
    next run can safely retry the same steps.
    """

    source: System
    archive: SensorArchive
    buffers: Mapping[str, ExternalTable] = field(default_factory=standard_buffers)

    @property
    def taken(self) -> AppendTable:
        return AppendTable(
            self.archive.spark, f"{self.archive.root}/taken", SCHEMAS["sensor_readings"]
        )

    @property
    def acknowledged(self) -> AppendTable:
        """The table of row counts that each completed run deleted from each buffer."""
        return AppendTable(
            self.archive.spark,
            f"{self.archive.root}/acknowledged",
            "feed string, row_count bigint",
        )

    def buffered(self) -> DataFrame:
        """Read the current contents of all buffers, tagging each row with its ``feed``."""
        feed_dfs = (
            self.source.read(table).withColumn("feed", lit(feed))
            for feed, table in self.buffers.items()
        )
        return union_all(
            create_empty_df(self.archive.spark, self.taken.schema), *feed_dfs
        )

    def run(self) -> None:
        """Complete any interrupted run, then drain the currently buffered rows."""
        self._finish_runs()
        # The archive requires increasing run IDs, and the source requires IDs that are unique across archives.
        self.taken.append(
            self.buffered(),
            f"drain-{len(self.taken.runs()):010d}-{uuid.uuid4().hex[:12]}",
        )
        self._finish_runs()

    def stocktaking(self) -> DataFrame:
        """Return the current row count and sum of finite readings per ``place``, feed, device and archived day."""
        locations = {
            "ARCHIVE": self.archive.read(),
            "QUARANTINE": self.archive.quarantine.read(),
        }
        locations["BUFFER"] = self.buffered()
        all_readings = union_by_name(
            *(
                df.withColumn("place", lit(location))
                for location, df in locations.items()
            )
        )
        return all_readings.groupBy("place", "feed", "device_no", "day_key").agg(
            count("*").alias("row_count"),
            F.sum(when(is_finite("reading"), col("reading"))).alias("reading_sum"),
        )

    def superseded_files(self) -> list[str]:
        """Return glob patterns for the staged files of completed runs, which are archived and safe to expire."""
        return [
            f"{self.taken.root}/run={run_id}/*.parquet"
            for run_id in self.acknowledged.runs()
        ]

    def _finish_runs(self) -> None:
        for run_id in find_unfinished_runs(self.taken, self.acknowledged):
            readings = self.taken.read(run_id)
            self.archive.append(readings, run_id)
            self._remove(readings, run_id)
            self.acknowledged.append(
                readings.groupBy("feed").agg(count("*").alias("row_count")), run_id
            )

    def _remove(self, readings: DataFrame, run_id: str) -> None:
        """Delete ``readings`` from the source buffers.

        File-based tables are independent, so their deletes run concurrently. Databases get one transaction at a time.
        """
        delete_tasks = [
            partial(
                self.source.remove, table, readings.filter(col("feed") == feed), run_id
            )
            for feed, table in self.buffers.items()
        ]
        if delete_tasks and isinstance(self.source, FolderSystem):
            run_concurrently(self.archive.spark, *delete_tasks)
        else:
            for delete in delete_tasks:
                delete()
