"""Full-table imports from an external system, read in parallel as evenly sized slices."""

import operator
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit

from lotloom.sinks.tables import VersionedTable
from lotloom.sources.tables import column_names
from lotloom.systems import System, ExternalTable


@dataclass(frozen=True)
class TableImport:
    """Maintains a copy of ``table`` under ``store``, range-partitioned into slices by any sortable ``column``.

    Each slice is read from its own database snapshot, so choose a column that does not change during the import.
    """

    spark: SparkSession
    store: str
    table: ExternalTable
    column: str

    @property
    def copy(self) -> VersionedTable:
        """The destination table, with all source columns plus ``slice_no``."""
        root = f"{self.store}/imported_{self.table.name}"
        schema = f"{self.table.schema}, slice_no int"
        return VersionedTable(self.spark, root, schema, keys=[self.column])

    def run(self, source: System, slices: int) -> None:
        """Fully refresh the copy from ``source``. The previous version stays readable until the import completes."""
        slicing = source.slicing(self.table, self.column, slices)
        df = source.read(self.table, slicing).withColumn("slice_no", slicing.number())
        self.copy.replace(df, f"import-{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        return self.copy.read().drop("slice_no")

    def summary(self) -> DataFrame:
        """Return each stored slice's min and max ``column`` values as strings, row count and null field count."""
        null_count = reduce(
            operator.add,
            (isnull(name).cast("int") for name in column_names(self.table.schema)),
        )
        by_slice = self.copy.read().groupBy(
            lit(self.table.name).alias("source_table"), "slice_no"
        )
        return by_slice.agg(
            F.min(self.column).cast("string").alias("first_value"),
            F.max(self.column).cast("string").alias("last_value"),
            count("*").alias("row_count"),
            F.sum(null_count).alias("null_fields"),
        )
