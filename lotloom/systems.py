"""External systems that jobs read from and write to. Each is a relational database or a directory of tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotloom import storage
from lotloom.operators.joins import anti_join
from lotloom.sinks.buffers import BufferTable
from lotloom.sinks.database import delete_and_insert, delete_copies
from lotloom.sinks.tables import VersionedTable, conform_to_schema
from lotloom.sources.database import Database
from lotloom.sources.slices import SAMPLES_PER_SLICE, Slicing
from lotloom.sources.tables import SCHEMAS, column_names, column_types, table_path

# Overrides for tables whose first column is too low-cardinality or too skewed to partition evenly.
_PARTITION_COLUMNS = {
    "production_ops": "event_ts",
    "wip_lots": "received_ts",
    "sensor_readings": "read_time",
}


class ExternalTable(NamedTuple):
    """A table in an external system. Deletes match on non-null ``keys`` or, without keys, on individual rows."""

    name: str
    schema: str
    keys: Sequence[str] = ()
    slice_by: str | None = None
    """The partition column for parallel database reads, if not the first column."""


class System(Protocol):
    """An external system whose writes are atomic and idempotent per table and ``batch_id``."""

    def read(self, table: ExternalTable, slicing: Slicing | None = None) -> DataFrame:
        """Read all rows in parallel. Databases use one connection per partition; file sources ignore ``slicing``."""

    def slicing(
        self, table: ExternalTable, column: str, num_partitions: int
    ) -> Slicing:
        """Split ``column`` into at most ``num_partitions`` ranges with roughly equal row counts."""

    def append(self, table: ExternalTable, df: DataFrame, batch_id: str) -> None: ...

    def merge(
        self,
        table: ExternalTable,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        batch_id: str,
    ) -> None:
        """Delete the rows whose keys are in ``deletes_df``, then insert ``inserts_df``."""

    def remove(self, table: ExternalTable, df: DataFrame, batch_id: str) -> None:
        """Delete one matching row from a keyless table for each row in ``df``. Any further duplicates are kept."""


def get_input_table(name: str) -> ExternalTable:
    """Return the definition of a factory input table, with its declared schema."""
    return ExternalTable(name, SCHEMAS[name], slice_by=_PARTITION_COLUMNS.get(name))


def read_input(system: System, name: str) -> DataFrame:
    return system.read(get_input_table(name))


@dataclass(frozen=True)
class DatabaseSystem:
    """Existing database tables. Each is read in parallel as ``slices`` balanced partitions, plus one for nulls."""

    database: Database
    slices: int = 8

    def read(self, table: ExternalTable, slicing: Slicing | None = None) -> DataFrame:
        if slicing is None and (column := self._slice_column(table)):
            slicing = self.slicing(table, column, self.slices)
        return conform_to_schema(
            self.database.read(
                table.name, table.schema, slicing and slicing.conditions()
            ),
            table.schema,
        )

    def slicing(
        self, table: ExternalTable, column: str, num_partitions: int
    ) -> Slicing:
        data_type = column_types(table.schema)[column]
        return Slicing.from_sample(
            self.database.sample(
                table.name, column, data_type, num_partitions * SAMPLES_PER_SLICE
            ),
            num_partitions,
        )

    def append(self, table: ExternalTable, df: DataFrame, batch_id: str) -> None:
        delete_and_insert(
            self.database,
            table.name,
            None,
            conform_to_schema(df, table.schema),
            batch_id,
        )

    def merge(
        self,
        table: ExternalTable,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        batch_id: str,
    ) -> None:
        delete_and_insert(
            self.database,
            table.name,
            deletes_df.select(*table.keys),
            conform_to_schema(inserts_df, table.schema),
            batch_id,
        )

    def remove(self, table: ExternalTable, df: DataFrame, batch_id: str) -> None:
        delete_copies(
            self.database, table.name, conform_to_schema(df, table.schema), batch_id
        )

    def _slice_column(self, table: ExternalTable) -> str | None:
        sortable = self.database.sortable_columns(table.name)
        preferred = [table.slice_by, *table.keys, *column_names(table.schema)]
        return next((column for column in preferred if column in sortable), None)


@dataclass(frozen=True)
class FolderSystem:
    """File-based tables under ``root``. Each starts from ``NAME.parquet`` or empty; changes are written to ``NAME``."""

    spark: SparkSession
    root: str

    def read(self, table: ExternalTable, slicing: Slicing | None = None) -> DataFrame:
        return (self._versioned(table) if table.keys else self._buffer(table)).read()

    def slicing(
        self, table: ExternalTable, column: str, num_partitions: int
    ) -> Slicing:
        values_df = self.read(table).select(column).filter(col(column).isNotNull())
        fraction = (
            max(num_partitions, 1) * SAMPLES_PER_SLICE / max(values_df.count(), 1)
        )
        return Slicing.from_sample(
            values_df.sample(min(fraction, 1.0), seed=0), num_partitions
        )

    def append(self, table: ExternalTable, df: DataFrame, batch_id: str) -> None:
        if table.keys:
            self.merge(table, df.limit(0), df, batch_id)
        else:
            self._buffer(table).arrivals.append(df, batch_id)

    def merge(
        self,
        table: ExternalTable,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        batch_id: str,
    ) -> None:
        """Apply the changes, reading only existing rows that share a key with an insert and are not being deleted."""
        target = self._versioned(table)
        inserts_df = storage.materialize(conform_to_schema(inserts_df, table.schema))
        retained_df = target.read_keys(anti_join(inserts_df, deletes_df, table.keys))
        target.amend(retained_df.unionByName(inserts_df), batch_id, cleared=deletes_df)

    def remove(self, table: ExternalTable, df: DataFrame, batch_id: str) -> None:
        if table.keys:
            raise ValueError(
                f"{table.name} has keys, so its rows are removed by merging"
            )
        self._buffer(table).remove(df, batch_id)

    def _initial(self, table: ExternalTable) -> DataFrame | None:
        path = table_path(self.root, table.name)
        return (
            self.spark.read.schema(table.schema).parquet(path)
            if storage.exists(self.spark, path)
            else None
        )

    def _buffer(self, table: ExternalTable) -> BufferTable:
        return BufferTable(
            self.spark, f"{self.root}/{table.name}", table.schema, self._initial(table)
        )

    def _versioned(self, table: ExternalTable) -> VersionedTable:
        root = f"{self.root}/{table.name}"
        initial_df = self._initial(table)
        return VersionedTable(
            self.spark, root, table.schema, initial_df, table.keys, by_range=True
        )
