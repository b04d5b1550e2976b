"""Table replicas maintained from a change data capture (CDC) stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotloom.operators.changes import UPSERT_OPS, KNOWN_OPS, has_op, get_latest_changes
from lotloom.plans.replicas.layouts import ReplicaLayout
from lotloom.sinks.tables import AppendTable, VersionedTable
from lotloom.sources.tables import SCHEMAS
from lotloom.streaming import runner


@dataclass(frozen=True)
class ReplicaStream:
    """Applies changes in log order, starting from the log rows in ``snapshot``.

    The store keeps the change with the highest ``seq`` per key, including deletes. This makes the replica
    independent of arrival order, and each batch only has to write the keys it contains.
    """

    spark: SparkSession
    store: str
    layout: ReplicaLayout
    snapshot: DataFrame | None = None

    @property
    def latest(self) -> VersionedTable:
        keys = self.layout.keys
        return VersionedTable(
            self.spark,
            f"{self.store}/{self.layout.name}_latest_changes",
            SCHEMAS[self.layout.log_table],
            initial=(
                None
                if self.snapshot is None
                else get_latest_changes(self.snapshot, keys)
            ),
            keys=keys,
            newest_by="seq",
        )

    @property
    def unknown_changes(self) -> AppendTable:
        root = f"{self.store}/{self.layout.name}_unknown_changes"
        return AppendTable(self.spark, root, SCHEMAS[self.layout.log_table])

    def start(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        return runner.start(
            changes, f"{self.store}/checkpoints/{self.layout.name}", self.apply, every
        )

    def apply(self, changes: DataFrame, run_id: str) -> None:
        self.unknown_changes.append(changes.filter(~has_op(*KNOWN_OPS)), run_id)
        self.latest.amend(get_latest_changes(changes, self.layout.keys), run_id)

    def read(self) -> DataFrame:
        """Return the current contents of the replica."""
        return self.layout.convert(self.latest.read().filter(has_op(*UPSERT_OPS)))
