"""Parquet tables with atomic, idempotent writes, so a job can be interrupted at any point and resumed.

Every write creates a new folder, named after its run and committed with a single rename. Nothing is modified in
place, so readers never see a partial write, and a retried run finds its folder and skips the write.
Concurrent writers to the same table are not supported.
"""

import json
import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from lotloom import storage
from lotloom.operators.bags import union_by_name, union_all
from lotloom.operators.joins import anti_join, semi_join
from lotloom.operators.picking import deduplicate_keep_last, keep_max_with_ties
from lotloom.operators.pruning import build_key_filter, write_sorted_with_bloom_filter
from lotloom.sources.tables import column_types, create_empty_df

_RUN_TIME_PATTERN = "%Y%m%dT%H%M%S%f"

_FULL = "full"
_ADDITION = "addition"
_UPSERT = "amendment"
# Several deltas compacted into one, using the upsert schema. Appended rows have a null ``is_row``. In the folder name,
# this value is followed by the number of the first version included in the compaction.
_COMPACTED = "gathered"

_REWRITE_RATIO = 0.25
_SMALL_CHANGE_BYTES = 1 << 20
_METRICS_FILE = "_measures.json"


def format_run_name(job: str, run_ts: datetime) -> str:
    """Build a run name from the job and timestamp. Restarting with the same timestamp resumes the run."""
    return f"{job}-{run_ts.strftime(_RUN_TIME_PATTERN)}"


def parse_run_time(run_name: str) -> datetime:
    """Parse the timestamp from a name built by ``format_run_name``."""
    return datetime.strptime(run_name.rpartition("-")[2], _RUN_TIME_PATTERN)


def validate_run_name(run_name: str) -> str:
    if not re.fullmatch(r"[\w.-]+", run_name, re.ASCII):
        raise ValueError(f"run name {run_name!r} cannot be part of a folder name")
    return run_name


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns in ``schema``. A missing column raises an error instead of being null-filled."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in column_types(schema).items()
        )
    )


@dataclass(frozen=True)
class AppendTable:
    """A table to which each run appends at most once. Any Parquet reader can read ``root``."""

    spark: SparkSession
    root: str
    schema: str
    partition_by: Sequence[str] = ()

    def runs(self) -> list[str]:
        return [
            name.removeprefix("run=")
            for name in storage.child_names(self.spark, self.root)
        ]

    def has(self, run_name: str) -> bool:
        return storage.exists(self.spark, self._folder(run_name))

    def append(self, df: DataFrame, run_name: str, **measures: Column) -> None:
        """Append ``df``, conformed to the table schema, unless the run has already been committed.

        ``measures`` are aggregate metrics on ``df``. They are observed during the write and committed with the data.
        """
        if not self.has(run_name):
            self._publish(df, run_name, [], measures)

    def measures(self, run_name: str) -> dict[str, Any]:
        """Return the run's stored metrics without scanning its data. Decimals and timestamps come back as strings."""
        return json.loads(
            storage.read_text(self.spark, f"{self._folder(run_name)}/{_METRICS_FILE}")
        )

    def restate(self, df: DataFrame, run_name: str) -> None:
        """Overwrite the run's partition with ``df``."""
        self._publish(
            df,
            run_name,
            [self._folder(run_name)] if self.has(run_name) else [],
            measures={},
        )

    def read(self, run_name: str | None = None) -> DataFrame:
        """Read the rows of one run, or the whole table if no run is given."""
        if run_name is not None:
            return self.read_runs([run_name])
        return self._read([self.root] if storage.exists(self.spark, self.root) else [])

    def read_runs(self, run_names: Iterable[str]) -> DataFrame:
        return self._read([self._folder(run_name) for run_name in run_names])

    def _publish(
        self,
        df: DataFrame,
        run_name: str,
        replaced: list[str],
        measures: Mapping[str, Column],
    ) -> None:
        observation = Observation()
        if measures:
            df = df.observe(
                observation, *(metric.alias(name) for name, metric in measures.items())
            )
        with storage.publishing(
            self.spark, self._folder(run_name), replaced
        ) as staging:
            conform_to_schema(df, self.schema).write.partitionBy(
                *self.partition_by
            ).parquet(staging)
            if measures:
                storage.write_text(
                    self.spark,
                    f"{staging}/{_METRICS_FILE}",
                    json.dumps(observation.get, default=str),
                )

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(f"{self.schema}, run string").option(
            "basePath", self.root
        )
        return reader.parquet(*folders).drop("run")

    def _folder(self, run_name: str) -> str:
        return f"{self.root}/run={validate_run_name(run_name)}"


class _Version(NamedTuple):
    number: int
    kind: str
    run: str
    folder: str
    replaces_from: int


@dataclass(frozen=True)
class VersionedTable:
    """A mutable, merge-on-read table. Reads return ``initial`` until the first write.

    Each version is a full snapshot or a delta of appended or upserted rows, so a small change to a large table is a
    small write. To keep reads cheap, at most ``max_changes`` deltas are live: the latest are compacted into one,
    along with earlier ones that are not much larger. A new snapshot is written only once the deltas have grown to a
    quarter of the current one's size. Files are sorted by ``keys`` and have Bloom filters for data skipping in
    ``read_keys``. With ``by_range``, snapshots are also range-partitioned so that their files do not overlap and a
    key lookup reads one page.

    An upsert replaces all rows with the same ``keys``. With ``newest_by``, each key instead keeps the single row
    with the highest value in that column, regardless of which version wrote it.
    """

    spark: SparkSession
    root: str
    schema: str
    initial: DataFrame | None = None
    keys: Sequence[str] = ()
    newest_by: str | None = None
    max_changes: int = 16
    by_range: bool = False

    def runs(self) -> list[str]:
        return [version.run for version in self._versions()]

    def has(self, run_name: str) -> bool:
        return run_name in self.runs()

    def is_due_in_full(self) -> bool:
        """Return whether the next change will rewrite the whole table."""
        live = self._live_versions()
        if len(live) <= self.max_changes:
            return not live
        snapshot_size, *delta_sizes = (
            storage.get_total_bytes(self.spark, version.folder) for version in live
        )
        return sum(delta_sizes) >= _REWRITE_RATIO * snapshot_size

    def read(self) -> DataFrame:
        """Read the current rows. Later writes to the table do not affect the returned DataFrame."""
        return self._read(lit(True))

    def read_keys(self, keys_df: DataFrame, n_keys: int | None = None) -> DataFrame:
        """Read the current rows that match ``keys_df`` on all key columns, or on the first ``n_keys``.

        Row groups and pages with no matching keys are skipped.
        """
        return semi_join(
            self._read(build_key_filter(keys_df, self.keys[0])),
            keys_df,
            self.keys[:n_keys],
        )

    def written_by(self, runs: Collection[str]) -> DataFrame:
        """Read the rows written by ``runs``, plus any rows they have since been compacted with."""
        live = self._live_versions()
        numbers = [
            version.number for version in self._versions() if version.run in runs
        ]
        covering_versions = {
            next(version for version in live if version.number >= number)
            for number in numbers
        }
        base_df, upserts = self._parts(sorted(covering_versions))
        return union_all(
            base_df,
            *(upsert_df.filter("is_row").drop("is_row") for upsert_df in upserts),
        )

    def replace(self, df: DataFrame, run_name: str) -> None:
        """Overwrite the table with ``df``, unless the run has already been committed."""
        df = conform_to_schema(df, self.schema)
        if self.by_range:
            # Salt with a row hash so that a hot key can span several partitions.
            df = df.repartitionByRange(*self.keys, xxhash64(*df.columns))
        self._write(df, _FULL, run_name)

    def extend(self, df: DataFrame, run_name: str) -> None:
        """Append ``df``, unless the run has already been committed. Its keys must never have been in the table."""
        df = conform_to_schema(df, self.schema)
        if self.is_due_in_full():
            self.replace(self.read().unionByName(df), run_name)
        else:
            self._write_change(df, _ADDITION, run_name)

    def amend(
        self, df: DataFrame, run_name: str, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete existing rows for the keys in ``cleared``, unless the run is already committed."""
        if not self.keys:
            raise ValueError(f"{self.root} has no keys to amend by")
        if self.has(run_name):
            return
        upsert_df = df.withColumn("is_row", lit(True))
        if cleared is not None:
            upsert_df = union_by_name(
                upsert_df, cleared.select(*self.keys, lit(False).alias("is_row"))
            )
        upsert_df = conform_to_schema(upsert_df, self._amendment_schema)
        if self.initial is None and not self.runs():
            self.replace(df, run_name)
        elif self.is_due_in_full():
            self.replace(
                self._merge(self.read(), [storage.materialize(upsert_df)]), run_name
            )
        else:
            self._write_change(upsert_df, _UPSERT, run_name)

    def superseded_files(self) -> list[str]:
        """Return glob patterns for files that new readers no longer need, for the site's retention policy to expire.

        Their folders must be kept, because the folder names record which runs have been committed.
        """
        live = self._live_versions()
        return [
            f"{version.folder}/*.parquet"
            for version in self._versions()
            if version not in live
        ]

    @property
    def _amendment_schema(self) -> str:
        return f"{self.schema}, is_row boolean"

    def _read(self, key_filter: Column) -> DataFrame:
        live = self._live_versions()
        if not live and self.initial is not None:
            return conform_to_schema(self.initial, self.schema).filter(key_filter)
        base_df, upserts = self._parts(live)
        base_df, upserts = base_df.filter(key_filter), [
            upsert_df.filter(key_filter) for upsert_df in upserts
        ]
        return self._merge(base_df, upserts) if upserts else base_df

    def _parts(self, versions: Sequence[_Version]) -> tuple[DataFrame, list[DataFrame]]:
        """Return the base rows (snapshot and appends) of ``versions``, and their upserts in version order."""
        bases = [
            version.folder for version in versions if version.kind in (_FULL, _ADDITION)
        ]
        df = (
            self.spark.read.schema(self.schema).parquet(*bases)
            if bases
            else create_empty_df(self.spark, self.schema)
        )
        upserts = []
        for version in (version for version in versions if version.folder not in bases):
            delta_df = self.spark.read.schema(self._amendment_schema).parquet(
                version.folder
            )
            upserts.append(delta_df.filter(col("is_row").isNotNull()))
            if version.kind == _COMPACTED:
                df = df.union(delta_df.filter(col("is_row").isNull()).drop("is_row"))
        return df, upserts

    def _merge(self, df: DataFrame, upserts: Sequence[DataFrame]) -> DataFrame:
        delta_df = union_all(*upserts)
        if self.newest_by:
            return deduplicate_keep_last(
                df.union(delta_df.filter("is_row").select(*df.columns)),
                self.keys,
                [self.newest_by],
            )
        unchanged_df = anti_join(df, delta_df, self.keys, nulls_match=True)
        return unchanged_df.union(
            self._net(upserts).filter("is_row").select(*df.columns)
        )

    def _net(self, upserts: Sequence[DataFrame]) -> DataFrame:
        """Collapse ``upserts`` into a single equivalent upsert."""
        if self.newest_by:
            return deduplicate_keep_last(
                union_all(*upserts).filter("is_row"), self.keys, [self.newest_by]
            )
        delta_df = union_all(
            *(
                upsert_df.withColumn("_turn", lit(i))
                for i, upsert_df in enumerate(upserts)
            )
        )
        return (
            delta_df
            if len(upserts) == 1
            else keep_max_with_ties(delta_df, self.keys, "_turn")
        ).drop("_turn")

    def _write_change(self, df: DataFrame, kind: str, run_name: str) -> None:
        deltas = self._live_versions()[1:]
        if len(deltas) >= self.max_changes:
            deltas = self._worth_gathering(deltas)
            appended_df, upserts = self._parts(deltas)
            if kind == _ADDITION:
                appended_df = appended_df.union(df)
            else:
                upserts.append(storage.materialize(df))
            df = appended_df.withColumn("is_row", lit(None).cast("boolean"))
            kind = f"{_COMPACTED}{deltas[0].number}"
            if upserts:
                df = df.unionByName(self._net(upserts))
        self._write(df, kind, run_name)

    def _worth_gathering(self, deltas: list[_Version]) -> list[_Version]:
        """Select the latest deltas to compact, stopping at one that is much larger than their combined size.

        Each row is therefore compacted only a logarithmic number of times.
        """
        total_size = 0
        for n_selected, version in enumerate(reversed(deltas)):
            size = storage.get_total_bytes(self.spark, version.folder)
            if n_selected and size > max(2 * total_size, _SMALL_CHANGE_BYTES):
                return deltas[-n_selected:]
            total_size += size
        return deltas

    def _write(self, df: DataFrame, kind: str, run: str) -> None:
        versions = self._versions()
        if all(version.run != run for version in versions):
            number = versions[-1].number + 1 if versions else 1
            with storage.publishing(
                self.spark, f"{self.root}/{number:010d}-{kind}-{validate_run_name(run)}"
            ) as staging:
                if self.keys:
                    write_sorted_with_bloom_filter(df, self.keys, staging)
                else:
                    df.write.parquet(staging)

    def _versions(self) -> list[_Version]:
        versions = []
        for name in storage.child_names(self.spark, self.root):
            number, kind, first_compacted, run_name = re.fullmatch(
                r"(\d+)-([a-z]+)(\d*)-(.+)", name
            ).groups()
            replaces_from = (
                int(first_compacted or 0)
                if kind in (_FULL, _COMPACTED)
                else int(number)
            )
            versions.append(
                _Version(
                    int(number), kind, run_name, f"{self.root}/{name}", replaces_from
                )
            )
        return versions

    def _live_versions(self) -> list[_Version]:
        live = []
        for version in self._versions():
            deltas = [
                delta for delta in live[1:] if delta.number < version.replaces_from
            ]
            live = [version] if version.kind == _FULL else [*live[:1], *deltas, version]
        return live


def find_unfinished_runs(
    first_table: AppendTable, last_table: AppendTable | VersionedTable
) -> list[str]:
    """Return the runs of a job that have committed to its first table but not yet to its last."""
    return sorted(set(first_table.runs()) - set(last_table.runs()))
