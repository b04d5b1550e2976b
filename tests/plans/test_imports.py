"""Tests that folder and database imports partition evenly on any column and copy each row exactly once."""

import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from lotloom.plans.interfaces.imports import TableImport
from lotloom.plans.interfaces.queries import (
    TABLES_WITHOUT_TIMESTAMPS,
    import_source_tables,
)
from lotloom.sources.tables import read_table
from lotloom.systems import FolderSystem, ExternalTable
from tests.building import Crash, bag, crashing_after, table
from tests.comparing import connect

# Skewed values for each data type, for which equal-width ranges would give unbalanced partitions.
SKEWED_EXPRESSIONS = {
    "bigint": "id * id * id",
    "decimal(18,3)": "-id * id / 1000",
    "double": "exp(id / 50)",
    "date": "date_add(DATE '1990-01-01', int(id * id / 100))",
    "timestamp_ntz": "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id * id / 7)",
}


def get_partition_sizes(df):
    return bag(df.select(spark_partition_id())).values()


@pytest.mark.parametrize("tables", ["large_dir", "rough_dir"])
def test_slices_are_balanced_ranges_covering_all_rows(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    summary = sorted(import_source_tables(spark, data_dir).collect())
    for table_name, partition_column in TABLES_WITHOUT_TIMESTAMPS.items():
        source_rows = connect(data_dir).table(table_name).to_arrow_table().to_pylist()
        row_stats = [
            (row[partition_column], list(row.values()).count(None))
            for row in source_rows
        ]
        value_counts = Counter(value for value, _ in row_stats if value is not None)
        slices = [
            slice_row for slice_row in summary if slice_row.source_table == table_name
        ]
        ranges = [slice_row for slice_row in slices if slice_row.slice_no]
        assert [slice_row.slice_no for slice_row in ranges] == list(
            range(1, len(ranges) + 1)
        ) and len(ranges) <= 16
        assert all(
            previous.last_value < current.first_value
            for previous, current in pairwise(ranges)
        )
        assert max(
            slice_row.row_count for slice_row in ranges
        ) <= 1.25 * value_counts.total() / 16 + max(value_counts.values())
        assert sum(slice_row.row_count for slice_row in slices) == len(row_stats)
        for slice_row in slices:
            lower, upper = slice_row.first_value, slice_row.last_value
            slice_values = (
                {value for value in value_counts if lower <= value <= upper}
                if slice_row.slice_no
                else {None}
            )
            null_counts = [
                n_nulls for value, n_nulls in row_stats if value in slice_values
            ]
            assert (slice_row.row_count, slice_row.null_fields) == (
                len(null_counts),
                sum(null_counts),
            )


def test_rerun_overwrites_copy_and_failure_preserves_previous_copy(
    spark, store, tmp_path
):
    source = FolderSystem(spark, str(tmp_path))
    source_table = ExternalTable("own", "code string, value double")
    source.append(
        source_table,
        table(
            spark,
            source_table.schema,
            [("007", math.nan), ("007", math.nan), (None, None)],
        ),
        "first",
    )
    table_import = TableImport(spark, store, source_table, "value")

    def read_imported_rows():
        return bag(
            table_import.copy.read().selectExpr("code", "string(value)", "slice_no")
        )

    table_import.run(source, slices=16)
    source.append(
        source_table, table(spark, source_table.schema, [("", -1.0)]), "later"
    )
    with pytest.raises(Crash), crashing_after(0):
        table_import.run(source, slices=16)
    assert read_imported_rows() == {("007", "NaN", 1): 2, (None, None, 0): 1}
    table_import.run(source, slices=16)
    assert read_imported_rows() == {
        ("", "-1.0", 1): 1,
        ("007", "NaN", 2): 2,
        (None, None, 0): 1,
    }
