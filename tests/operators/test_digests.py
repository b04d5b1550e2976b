"""Test that digest-based range pruning preserves all differences and drops most matching rows."""

import pytest

from lotloom.operators.digests import prune_matching_ranges
from lotloom.storage import materialize
from tests.building import bag, table

SCHEMA = "lot string, part int, a string, b string"


@pytest.mark.parametrize(
    "key", ["format_string('LOT-%08d', id)", "md5(string(id))", "id"]
)
def test_prunes_most_rows_when_changes_are_sparse(spark, key):
    old = spark.range(100_000).selectExpr(f"{key} AS lot", "id AS qty")
    new = spark.range(3, 100_002).selectExpr(
        f"{key} AS lot", "if(id % 1000 = 500, -1, id) AS qty"
    )
    before, after = map(
        bag, prune_matching_ranges(materialize(old), materialize(new), ["lot"], ["qty"])
    )
    assert (before - after, after - before) == (
        bag(old.exceptAll(new)),
        bag(new.exceptAll(old)),
    )
    assert before.total() + after.total() < 0.03 * 200_000


def test_detects_moved_nulls_swapped_values_and_duplicates(spark):
    matching_rows = [
        (f"{lot:04d}", part, "x", "y") for lot in range(500) for part in range(2)
    ]
    differences = [
        ([("0010", 7, "x", None)], [("0010", 7, None, "x")]),
        ([("0110", 7, "", None)], [("0110", 7, None, None)]),
        (
            [("0210", 7, "x", "y"), ("0210", 8, "y", "x")],
            [("0210", 7, "y", "x"), ("0210", 8, "x", "y")],
        ),
        ([("0310", 7, "x", "y")] * 3, [("0310", 7, "x", "y")]),
        ([(None, None, "x", "y")], []),
    ]
    old, new = (
        table(spark, SCHEMA, matching_rows + sum(side, []))
        for side in zip(*differences)
    )
    before, after = map(
        bag, prune_matching_ranges(old, new, ["lot", "part"], ["a", "b"])
    )
    assert (before - after, after - before) == (
        bag(old) - bag(new),
        bag(new) - bag(old),
    )
    assert before.total() < 100


def test_prunes_all_rows_for_equal_tables_and_none_when_one_is_empty(spark):
    df = spark.range(1_000).selectExpr("string(id) AS lot", "double('nan') AS qty")
    empty_df = df.limit(0)
    for old, new, expected_counts in [
        (df, df, [0, 0]),
        (df, empty_df, [1_000, 0]),
        (empty_df, df, [0, 1_000]),
    ]:
        assert [
            side.count() for side in prune_matching_ranges(old, new, ["lot"], ["qty"])
        ] == expected_counts
