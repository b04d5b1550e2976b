"""A persistent buffer table without keys, which one job appends to while another drains it."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotloom import storage
from lotloom.operators.bags import except_all
from lotloom.sinks.tables import AppendTable, validate_run_name, conform_to_schema

_REMAINDERS_DIR = "_remainders"
_COVERED_RUNS_FILE = "_covered_runs.json"


@dataclass(frozen=True)
class BufferTable:
    """A multiset of the rows in ``initial`` and ``arrivals``, minus those that have been removed.

    Each removal commits a snapshot of the remaining rows, along with the names of the arrival runs it covers. Readers
    then skip those runs, so a drained buffer stays cheap to read. Runs appended during a removal are not covered by
    its snapshot, so their rows are preserved.
    """

    spark: SparkSession
    root: str
    schema: str
    initial: DataFrame | None = None

    @property
    def arrivals(self) -> AppendTable:
        return AppendTable(self.spark, self.root, self.schema)

    def read(self) -> DataFrame:
        return self._rows(self._remainders(), self.arrivals.runs())

    def remove(self, df: DataFrame, run: str) -> None:
        """Remove the rows in ``df`` with EXCEPT ALL semantics. No-op if ``run`` has already committed a removal."""
        snapshots = self._remainders()
        arrival_runs = self.arrivals.runs()
        if all(name.partition("-")[2] != run for name in snapshots):
            remaining_df = except_all(
                self._rows(snapshots, arrival_runs), conform_to_schema(df, self.schema)
            )
            with storage.publishing(
                self.spark,
                self._folder(f"{len(snapshots):010d}-{validate_run_name(run)}"),
            ) as staging_dir:
                remaining_df.write.parquet(staging_dir)
                storage.write_text(
                    self.spark,
                    f"{staging_dir}/{_COVERED_RUNS_FILE}",
                    json.dumps(arrival_runs),
                )

    def superseded_files(self) -> list[str]:
        """Return glob patterns for files that readers no longer need, for the site's retention policy to expire."""
        if not (snapshots := self._remainders()):
            return []
        run_dirs = (f"{self.root}/run={run}" for run in self._covered(snapshots[-1]))
        return [
            f"{folder}/*.parquet"
            for folder in [*run_dirs, *map(self._folder, snapshots[:-1])]
        ]

    def _rows(self, snapshots: list[str], arrival_runs: list[str]) -> DataFrame:
        base_df = self.initial
        if snapshots:
            base_df = self.spark.read.schema(self.schema).parquet(
                self._folder(snapshots[-1])
            )
            arrival_runs = sorted(set(arrival_runs) - set(self._covered(snapshots[-1])))
        appended_df = self.arrivals.read_runs(arrival_runs)
        return appended_df if base_df is None else base_df.unionByName(appended_df)

    def _remainders(self) -> list[str]:
        return storage.child_names(self.spark, f"{self.root}/{_REMAINDERS_DIR}")

    def _covered(self, snapshot: str) -> list[str]:
        return json.loads(
            storage.read_text(
                self.spark, f"{self._folder(snapshot)}/{_COVERED_RUNS_FILE}"
            )
        )

    def _folder(self, snapshot: str) -> str:
        return f"{self.root}/{_REMAINDERS_DIR}/{snapshot}"
