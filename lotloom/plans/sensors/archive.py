"""The sensor archive: CSV files with header ``no,value,time``, kept apart by month, day, feed and device."""

import json
import operator
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    replace,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    udf,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from lotloom import storage
from lotloom.functions.numbers import is_finite
from lotloom.functions.text import (
    partition_dir_name,
    from_folder_name,
    map_codes,
    is_non_empty,
)
from lotloom.operators.bags import union_all
from lotloom.session import preferring, run_concurrently
from lotloom.sinks.files import assemble_files_or_raise, write_part_files
from lotloom.sinks.tables import AppendTable
from lotloom.sources.files import CSV_OPTIONS, batched_listing
from lotloom.sources.tables import SCHEMAS, create_empty_df
from lotloom.streaming import runner

FILE_SCHEMA = "no string, value double, time string"
FILE_HEADER = b"no,value,time\n"

# Path prefix for each feed on the plant's file share.
SHARE_PREFIXES = {"dscw": "DS-CLEAN/", "liq": "ADS10/"}

_DRAINED_DIR = "drained"
_COMPACTED_DIR = "compacted"
_INDEX_FILE = "_live_folders.json"
_PARTITION_COLUMNS = ["month", "day", "feed", "device"]
_FILE_KEYS = ["day_key", "feed", "device_no"]

# By default, the CSV parser allocates buffers for a million characters and twenty thousand columns per file.
_SMALL_FILE_OPTIONS = {"inputBufferSize": "32768", "maxColumns": "256"}
# List all day partitions in one job. Otherwise the driver would run a separate job per feed and day, sequentially.
_PARALLEL_LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": 1}


def day_key(time_column: str = "read_time") -> Column:
    """Return a reading's day partition key, taken from the raw string so parse failures cannot lose data."""
    return substring(replace(time_column, lit("-"), lit("")), 1, 8)


def is_archivable() -> Column:
    """Return whether a reading has a device and an eight-digit ``day_key``."""
    has_day = col("read_time").rlike(r"\A" + 8 * "-*+[0-9]")
    return is_non_empty("device_no") & coalesce(has_day, lit(False))


def logical_name() -> Column:
    """Build the plant's logical file name from ``feed``, ``device_no`` and ``day_key``."""
    path = concat_ws("/", "device_no", substring("day_key", 1, 6), "day_key")
    return concat(map_codes("feed", SHARE_PREFIXES, default=""), path, lit(".csv"))


def summarize_archive(readings: DataFrame) -> DataFrame:
    """Aggregate the output of ``SensorArchive.read`` to one row per feed, device and day."""
    return readings.groupBy("feed", "device_no", "day_key").agg(
        logical_name().alias("logical_name"),
        count("*").alias("row_count"),
        F.sum(when(is_finite("reading"), col("reading"))).alias("reading_sum"),
        F.min("read_time").alias("first_time"),
        F.max("read_time").alias("last_time"),
    )


class _DayPartition(NamedTuple):
    """Path components of one run's day partition, relative to the archive root."""

    area: str
    run: str
    month: str
    day: str


@dataclass(frozen=True)
class SensorArchive:
    """Stores each drained batch in a directory under ``drained``, and each compaction in one under ``compacted``.

    A compaction is named after the last batch it covers and contains the day partitions it rewrote. Once published,
    it supersedes all data for those days up to and including that batch. Superseded files are no longer read
    and are left for the site's retention policy to expire.

    Each published directory includes an index of its area's live partitions, so reads need not list earlier runs.
    """

    spark: SparkSession
    root: str

    @property
    def drained_folder(self) -> str:
        """The directory that loaders should stream from, as it contains every archived row exactly once."""
        return f"{self.root}/{_DRAINED_DIR}"

    @property
    def quarantine(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.root}/quarantine", SCHEMAS["sensor_readings"]
        )

    def drain(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Archive the rows of ``stream`` that no earlier drain has consumed."""
        return runner.start(
            stream, f"{self.root}/checkpoint", self.append, trigger_interval
        )

    def append(self, readings: DataFrame, run_id: str) -> None:
        """Archive one batch, skipping it if ``run_id`` is already archived. Run IDs must increase monotonically."""
        run_dir = f"run={run_id}"
        archived_runs = storage.child_names(self.spark, self.drained_folder)
        if run_dir in archived_runs:
            return
        if archived_runs and run_dir < archived_runs[-1]:
            raise ValueError(
                f"{run_dir} sorts before {archived_runs[-1]}, so a compaction could hide its rows"
            )
        with self._publishing(_DRAINED_DIR, run_dir) as staging:
            run_concurrently(
                self.spark,
                lambda: self.quarantine.append(
                    readings.filter(~is_archivable()), run_id
                ),
                lambda: _write_drained_files(
                    readings.filter(is_archivable()).withColumn("day_key", day_key()),
                    staging,
                ),
            )

    def read(self) -> DataFrame:
        """Read all archived rows as ``feed``, ``device_no``, ``day_key``, ``reading`` and ``read_time``."""
        return self._read(self._live_folders()).drop("file")

    def files(self) -> DataFrame:
        """Return each live file with its row count and the times of its first and last records."""
        # Multiline CSV is not splittable, so one task reads the whole file and these IDs follow its record order.
        records = self._read(self._live_folders()).withColumn(
            "position", monotonically_increasing_id()
        )
        return records.groupBy("device_no", "day_key", "feed", "file").agg(
            count("*").alias("row_count"),
            min_by("read_time", "position").alias("first_time"),
            max_by("read_time", "position").alias("last_time"),
        )

    def compact(self) -> None:
        """Rewrite each day that has newly drained data as one file per feed and device, sorted by time."""
        live_partitions = self._live_folders()
        uncompacted = [
            partition for partition in live_partitions if partition.area == _DRAINED_DIR
        ]
        if uncompacted:
            days = {partition.day for partition in uncompacted}
            readings = self._read(
                [partition for partition in live_partitions if partition.day in days]
            ).drop("file")
            with storage.scratch_scope(self.spark), self._publishing(
                _COMPACTED_DIR, uncompacted[-1].run
            ) as staging:
                _write_compacted_files(readings, staging)

    def live_folders(self) -> list[str]:
        """Return the paths of the live day partitions, which together contain each archived row exactly once."""
        return sorted(
            "/".join([self.root, *partition]) for partition in self._live_folders()
        )

    def superseded_folders(self) -> list[str]:
        """Return the paths of day partitions that have been superseded by a compaction but not yet deleted."""
        existing_paths = {
            "/".join([self.root, area, run_dir, *day])
            for area in (_COMPACTED_DIR, _DRAINED_DIR)
            for run_dir in storage.child_names(self.spark, f"{self.root}/{area}")
            for day in self._days_in(f"{self.root}/{area}/{run_dir}")
        }
        return sorted(existing_paths - set(self.live_folders()))

    def _live_folders(self) -> list[_DayPartition]:
        # Read the drained index first: it only omits partitions covered by compactions published before it.
        drained = self._indexed(_DRAINED_DIR)
        compacted = self._indexed(_COMPACTED_DIR)
        return _get_live_partitions(compacted + drained)

    def _indexed(self, area: str) -> list[_DayPartition]:
        run_dirs = storage.child_names(self.spark, f"{self.root}/{area}")
        index = (
            storage.read_text(
                self.spark, f"{self.root}/{area}/{run_dirs[-1]}/{_INDEX_FILE}"
            )
            if run_dirs
            else "[]"
        )
        return list(map(_DayPartition._make, json.loads(index)))

    def _days_in(self, folder: str) -> list[tuple[str, str]]:
        months = storage.child_names(self.spark, folder)
        return [
            (month, day)
            for month in months
            for day in storage.child_names(self.spark, f"{folder}/{month}")
        ]

    @contextmanager
    def _publishing(self, area: str, run_dir: str) -> Iterator[str]:
        with storage.publishing(self.spark, f"{self.root}/{area}/{run_dir}") as staging:
            yield staging
            new_partitions = [
                _DayPartition(area, run_dir, *day) for day in self._days_in(staging)
            ]
            index = [
                p
                for p in _get_live_partitions(self._live_folders() + new_partitions)
                if p.area == area
            ]
            storage.write_text(
                self.spark, f"{staging}/{_INDEX_FILE}", json.dumps(index)
            )

    def _read(self, partitions: list[_DayPartition]) -> DataFrame:
        schema = ", ".join(
            [
                FILE_SCHEMA,
                *(f"{column} string" for column in ["run", *_PARTITION_COLUMNS]),
            ]
        )
        area_dfs = [create_empty_df(self.spark, f"{schema}, file string")]
        for area in sorted({p.area for p in partitions}):
            options = {
                **CSV_OPTIONS,
                **_SMALL_FILE_OPTIONS,
                "basePath": f"{self.root}/{area}",
            }
            reader = self.spark.read.schema(schema).options(**options)
            with batched_listing(self.spark), preferring(
                self.spark, _PARALLEL_LISTING_CONF
            ):
                records = reader.csv(
                    ["/".join([self.root, *p]) for p in partitions if p.area == area]
                )
            area_dfs.append(records.withColumn("file", col("_metadata.file_name")))
        return union_all(*area_dfs).select(
            from_folder_name("feed").alias("feed"),
            col("no").alias("device_no"),
            col("day").alias("day_key"),
            col("value").alias("reading"),
            col("time").alias("read_time"),
            "file",
        )


def _get_live_partitions(partitions: list[_DayPartition]) -> list[_DayPartition]:
    """Return each day's latest compaction and any later drains. ``partitions`` must be in run order per area."""
    compactions = {p.day: p for p in partitions if p.area == _COMPACTED_DIR}
    later_drains = (
        p
        for p in partitions
        if p.area == _DRAINED_DIR
        and (p.day not in compactions or p.run > compactions[p.day].run)
    )
    return [*compactions.values(), *later_drains]


def _write_drained_files(readings: DataFrame, folder: str) -> None:
    """Write part files per day, feed and device. AQE coalesces low-volume devices and splits skewed ones."""
    rebalanced = (
        _with_file_hash(readings)
        .hint("rebalance", "file_hash")
        .sortWithinPartitions("file_hash")
    )
    build_path = partial(
        _build_file_path, storage.qualify_path(readings.sparkSession, folder)
    )
    write_part_files(
        rebalanced, _FILE_KEYS, _format_csv_record(), build_path, FILE_HEADER
    ).count()


def _write_compacted_files(readings: DataFrame, folder: str) -> None:
    """Write one time-ordered file per day, feed and device by sorting parts in parallel and concatenating them."""
    spark = readings.sparkSession
    sort_keys = ["file_hash", *_FILE_KEYS, "read_time"]
    scratch_dir = storage.qualify_path(
        spark, storage.new_scratch_path(spark, "sorted_readings")
    )
    partitioned = _with_file_hash(storage.materialize(readings)).repartitionByRange(
        *sort_keys, spark_partition_id()
    )
    sorted_df = partitioned.sortWithinPartitions(*sort_keys)
    root = storage.qualify_path(spark, folder)
    parts = write_part_files(
        sorted_df,
        _FILE_KEYS,
        _format_csv_record(),
        lambda name, *_: f"{scratch_dir}/{name}",
    )
    target = udf(
        lambda *keys: _build_file_path(root, "readings", *keys), useArrow=False
    )(*_FILE_KEYS)
    files = parts.groupBy(*_FILE_KEYS).agg(
        sort_array(collect_list(struct("task", "path"))).alias("parts")
    )
    assemble_files_or_raise(
        files.select(target.alias("target"), col("parts.path").alias("sources")),
        FILE_HEADER,
    )


def _with_file_hash(readings: DataFrame) -> DataFrame:
    """Add a hash of the file keys. Sorting on it groups a file's rows much faster than sorting on three strings."""
    return readings.select(
        xxhash64(*_FILE_KEYS).alias("file_hash"), *_FILE_KEYS, "reading", "read_time"
    )


def _build_file_path(
    folder: str, name: str, day: bytes, feed: bytes | None, device_no: bytes
) -> str:
    values = (
        day[:6].decode(),
        day.decode(),
        partition_dir_name(feed),
        partition_dir_name(device_no, shorten=True),
    )
    return "/".join(
        [folder, *map("=".join, zip(_PARTITION_COLUMNS, values)), f"{name}.csv"]
    )


def _format_csv_record() -> Column:
    """Format an archivable reading as a CSV record in the ``CSV_OPTIONS`` dialect."""
    value = coalesce(col("reading").cast("string"), lit(""))
    return concat_ws(
        ",",
        _format_csv_field(col("device_no")),
        value,
        _format_csv_field(col("read_time")),
    )


def _format_csv_field(text: Column) -> Column:
    needs_quotes = reduce(
        operator.or_, map(text.contains, ',"\n\r'), text.startswith("#")
    )
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(needs_quotes, quoted).otherwise(text)
