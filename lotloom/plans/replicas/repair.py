"""Reconcile a drifted replica with its source table without using a change log."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, raise_error, struct, when

from lotloom.operators.bags import union_by_name
from lotloom.operators.digests import prune_matching_ranges
from lotloom.operators.pruning import semi_join_with_pruning
from lotloom.plans.replicas.layouts import LABELS
from lotloom.sinks.reports import alerting
from lotloom.sinks.tables import AppendTable
from lotloom.storage import materialize, scratch_scope
from lotloom.systems import FolderSystem, System, ExternalTable

MISSING = "MISSING"
SURPLUS = "SURPLUS"
DOUBLED = "DOUBLED"
STALE = "STALE"

LABEL_REPLICA = ExternalTable(f"{LABELS.name}_replica", LABELS.schema, LABELS.keys)


def find_drift(source: DataFrame, replica: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each mismatched key with its ``finding``, replica row count (``rows_before``) and source row.

    Both inputs must be materialized tables with the same columns and non-null keys. Duplicate source keys are an error.
    """
    value_columns = [name for name in replica.columns if name not in keys]
    replica, source = prune_matching_ranges(replica, source, keys, value_columns)
    unioned = union_by_name(
        source.select(*keys, struct(*value_columns).alias("_due")),
        replica.select(*keys, struct(*value_columns).alias("_held")),
    )
    n_source = count("_due")
    n_replica = count("_held")
    finding = (
        when(
            n_source > 1,
            raise_error(concat_ws(" ", lit("the source has several rows for"), *keys)),
        )
        .when(n_replica == 0, MISSING)
        .when(n_source == 0, SURPLUS)
        .when(n_replica > 1, DOUBLED)
        .when(F.max("_due") != F.max("_held"), STALE)
    )
    by_key = (
        unioned.groupBy(*keys)
        .agg(finding, n_replica, F.max("_due"))
        .toDF(*keys, "finding", "rows_before", "_due")
    )
    return by_key.filter(col("finding").isNotNull()).select(
        *keys, "finding", "rows_before", "_due.*"
    )


@dataclass(frozen=True)
class ReplicaRepair:
    """Repairs the ``replica`` table in ``target`` and records each run's findings under ``store``.

    Only mismatched keys are deleted and inserted, in a single atomic merge. A failed run writes an alert and leaves the
    replica unchanged, and the next run repeats the comparison. Must not run concurrently with a sync of the replica.
    """

    spark: SparkSession
    store: str
    target: System
    replica: ExternalTable = LABEL_REPLICA

    @property
    def findings(self) -> AppendTable:
        schema = f"{self.replica.schema}, finding string, rows_before bigint"
        return AppendTable(
            self.spark, f"{self.store}/{self.replica.name}_findings", schema
        )

    def run(self, source: DataFrame) -> DataFrame:
        """Reconcile the replica with the materialized ``source`` and return each finding with its repaired row."""
        run_id = f"repair-{uuid.uuid4().hex}"
        keys = list(self.replica.keys)
        with alerting(
            self.spark, self.store, f"repair_{self.replica.name}"
        ), scratch_scope(self.spark):
            replica_df = self.target.read(self.replica)
            # The comparison scans its inputs twice, so materialize a database table to avoid querying it again.
            replica_df = (
                replica_df
                if isinstance(self.target, FolderSystem)
                else materialize(replica_df)
            )
            self.findings.append(
                find_drift(source, replica_df, keys), run_id, n_keys=count("*")
            )
            drift_df = self.findings.read(run_id)
            if self.findings.measures(run_id)["n_keys"]:
                self.target.merge(
                    self.replica,
                    drift_df,
                    drift_df.filter(col("finding") != SURPLUS),
                    run_id,
                )
        repaired_df = semi_join_with_pruning(
            self.target.read(self.replica), drift_df, keys
        )
        return drift_df.select(*keys, "finding", "rows_before").join(
            repaired_df, keys, "left"
        )


def repair_labels(labels: DataFrame, target: System, store: str) -> DataFrame:
    """Repair the label replica in ``target`` from ``labels``. Labels with a null quantity count as not yet created."""
    return ReplicaRepair(labels.sparkSession, store, target).run(
        labels.dropna(subset="lot_qty")
    )
