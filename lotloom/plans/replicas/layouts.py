"""Schemas, keys and column mappings for building each replica from its change log."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from lotloom.operators.changes import BASE, apply_cdc_batch, has_op
from lotloom.operators.cleaning import (
    names_a_date,
    names_a_time,
    normalize_nulls,
    parse_timestamp_columns,
)
from lotloom.sources.tables import column_names


@dataclass(frozen=True)
class ReplicaLayout:
    name: str
    log_table: str
    schema: str
    keys: tuple[str, ...]
    """Key columns that identify a row in the change log."""
    delete_keys: tuple[str, ...]
    """Key columns that a three-phase sync uses to delete rows."""
    free_text: tuple[str, ...]
    """Text columns in which the source may use placeholder strings for null."""
    is_timestamp: Callable[[str], bool]
    renamed: Mapping[str, str] = field(default_factory=dict)

    def convert(self, log_rows: DataFrame) -> DataFrame:
        """Convert change log rows to the replica schema."""
        df = log_rows.withColumnsRenamed(dict(self.renamed)).select(
            *column_names(self.schema)
        )
        return parse_timestamp_columns(
            normalize_nulls(df, self.free_text), self.is_timestamp
        )

    def split(self, export: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split an export into the initial replica snapshot and the log of subsequent changes."""
        return self.convert(export.filter(has_op(BASE))), export.filter(~has_op(BASE))

    def apply(self, replica: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the replica after applying ``changes`` as one three-phase CDC batch."""
        return apply_cdc_batch(
            replica, changes, self.keys, self.delete_keys, self.convert
        )


LABELS = ReplicaLayout(
    name="labels",
    log_table="label_log",
    schema="""
        lot_no string, lot_qty decimal(18,3), product_no string, datecode string, mfg_date timestamp_ntz,
        label_text string""",
    keys=("lot_no",),
    delete_keys=("lot_no",),
    free_text=("product_no", "datecode", "label_text"),
    is_timestamp=names_a_date,
    renamed={"qty": "lot_qty"},
)

HOLDS = ReplicaLayout(
    name="holds",
    log_table="hold_log",
    schema="""
        lot_no string, hold_no string, hold_code string, hold_eq_name string, hold_time timestamp_ntz,
        release_time timestamp_ntz, hold_desc string""",
    keys=("lot_no", "hold_no", "hold_code", "hold_eq_name"),
    delete_keys=("hold_no",),
    free_text=("hold_code", "hold_eq_name", "hold_desc"),
    is_timestamp=names_a_time,
)
