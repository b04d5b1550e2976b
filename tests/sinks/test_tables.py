"""Tests for idempotent table writes and date-partitioned reports."""

import os
from collections import Counter
from datetime import date, datetime
from glob import glob
from itertools import chain

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lotloom.sinks.reports import DatedReport
from lotloom.sinks.tables import (
    AppendTable,
    VersionedTable,
    format_run_name,
    parse_run_time,
)
from tests.building import Crash, bag, crashing_after, table
from tests.rough_tables import EDGE_CASE_TEXTS

SCHEMA = "key string, value int"


def test_append_is_idempotent_per_run(spark, store):
    append_table = AppendTable(spark, store, SCHEMA)
    assert append_table.read().isEmpty()
    for run, value in [("first", 1), ("second", 2), ("first", 3)]:
        append_table.append(table(spark, SCHEMA, [("007", value)]), run)
    assert (
        bag(append_table.read())
        == bag(spark.read.parquet(store), "key", "value")
        == Counter([("007", 1), ("007", 2)])
    )
    assert bag(append_table.read("second")) == {("007", 2): 1}


def test_metrics_are_collected_on_write_and_preserved_on_rerun(spark, store):
    append_table = AppendTable(spark, store, SCHEMA)
    metrics = {"n": count("*"), "top": F.max("value")}
    for run, values in [("first", [3, 5]), ("empty", []), ("first", [9])]:
        append_table.append(
            table(spark, SCHEMA, [("k", value) for value in values]).distinct(),
            run,
            **metrics,
        )
    assert [append_table.measures(run) for run in ("first", "empty")] == [
        {"n": 2, "top": 5},
        {"n": 0, "top": None},
    ]


def test_append_rejects_missing_column_or_unsafe_run_name(spark, store):
    append_table = AppendTable(spark, store, SCHEMA)
    with pytest.raises(AnalysisException):
        append_table.append(table(spark, "key string", [("a",)]), "run")
    with pytest.raises(ValueError, match="folder name"):
        append_table.append(table(spark, SCHEMA, []), "../elsewhere")


def test_run_name_timestamp_round_trips():
    assert parse_run_time(
        format_run_name("close-all", datetime(2024, 2, 29, 1, 2, 3, 4))
    ) == datetime(2024, 2, 29, 1, 2, 3, 4)


def test_full_compaction_preserves_changes(spark, store):
    initial_df = table(spark, SCHEMA, [("a", 0), (None, 0), ("untouched", 0)])
    versioned = VersionedTable(
        spark, store, SCHEMA, initial_df, keys=["key"], max_changes=3
    )
    versioned.amend(table(spark, SCHEMA, [("a", 1)]), "r1")
    versioned.extend(table(spark, SCHEMA, [("b", 2)]), "r2")
    versioned.amend(table(spark, SCHEMA, [("b", 3), (None, 3)]), "r3")
    versioned.amend(table(spark, SCHEMA, [("b", 4)]), "r4")
    pre_compaction_df = versioned.read()
    versioned.amend(table(spark, SCHEMA, [("a", 5)]), "r5")
    versioned.amend(table(spark, SCHEMA, [("a", -1)]), "r3")

    assert dict(pre_compaction_df.collect()) == {
        "a": 1,
        "b": 4,
        None: 3,
        "untouched": 0,
    }
    assert len(versioned.superseded_files()) == 4
    for file in chain.from_iterable(map(glob, versioned.superseded_files())):
        os.remove(file)
    assert bag(versioned.read()) == Counter(
        [("a", 5), ("b", 4), (None, 3), ("untouched", 0)]
    )
    assert versioned.has("r1")


def test_upsert_can_replace_and_delete_key_groups(spark, store):
    versioned = VersionedTable(spark, store, SCHEMA, keys=["key"])
    upserts = [
        [("a", 1), ("b", 1), ("c", 1)],
        [("a", 2), ("b", 2), ("d", None)],
        [("a", 3), ("a", 3)],
    ]
    for run, rows in enumerate(upserts):
        versioned.amend(
            table(spark, SCHEMA, rows),
            str(run),
            cleared=table(spark, "key string", [("b",)]),
        )
    assert bag(versioned.read()) == {("a", 3): 2, ("c", 1): 1, ("d", None): 1}


@pytest.mark.parametrize("newest_by", [None, "n"])
def test_small_deltas_are_compacted_without_rewriting_large_table(
    spark, store, newest_by
):
    schema = "code string, n int"
    large_df = spark.range(20_000).selectExpr("md5(string(id)) AS code", "0 AS n")
    versioned = VersionedTable(
        spark, store, schema, keys=["code"], newest_by=newest_by, max_changes=2
    )
    versioned.replace(
        large_df.union(table(spark, schema, [("old", 0), ("cleared", 0)])), "load"
    )
    base_files = set(versioned.read().inputFiles())
    for n in (1, 2, 3):
        versioned.extend(table(spark, schema, [(f"new {n}", n)]), f"add-{n}")
        updates_df = table(spark, schema, [("old", n), ("new 1", 10 * n)])
        versioned.amend(
            updates_df,
            f"amend-{n}",
            table(spark, schema, [("cleared", 0)] * (n == 1 and not newest_by)),
        )
    assert bag(versioned.read().filter("n > 0")) == Counter(
        [("old", 3), ("new 1", 30), ("new 2", 2), ("new 3", 3)]
    )
    assert versioned.read().filter("n = 0").count() == 20_000 + bool(newest_by)
    files = set(versioned.read().inputFiles())
    assert (
        base_files < files
        and len(set(map(os.path.dirname, files - base_files))) == versioned.max_changes
    )


def test_compacting_small_deltas_does_not_rewrite_large_delta(spark, store):
    def make_rows(start, stop, n):
        return spark.range(start, stop, 1, 1).selectExpr(
            "md5(string(id)) AS code", f"{n} AS n"
        )

    versioned = VersionedTable(
        spark, store, "code string, n int", keys=["code"], max_changes=2
    )
    versioned.replace(make_rows(0, 300_000, 0), "load")
    versioned.amend(make_rows(0, 40_000, 1), "large")
    files = set(versioned.read().inputFiles())
    for n in (2, 3, 4):
        versioned.amend(make_rows(n, 5, n), f"small-{n}")
    assert files < set(versioned.read().inputFiles())
    assert dict(versioned.read().groupBy("n").count().collect()) == {
        0: 260_000,
        1: 39_997,
        2: 1,
        3: 1,
        4: 1,
    }
    assert bag(versioned.written_by(["small-2"]), "n") == Counter([(2,), (3,), (4,)])


def test_failed_write_leaves_previous_version_readable(spark, store):
    versioned = VersionedTable(spark, store, SCHEMA)
    versioned.replace(table(spark, SCHEMA, [("old", 1)]), "first")
    with pytest.raises(Crash), crashing_after(0):
        versioned.replace(table(spark, SCHEMA, [("new", 2)]), "second")
    assert bag(versioned.read()) == {("old", 1): 1}


def test_report_round_trips_and_rerun_overwrites_only_its_date(spark, store):
    report = DatedReport(spark, store, SCHEMA)
    monday = date(2024, 2, 26)
    tuesday = date(2024, 2, 27)
    edge_case_rows = [
        (text, n) for n, text in enumerate([*EDGE_CASE_TEXTS, "nul,\0", None])
    ]
    report.save(table(spark, SCHEMA, edge_case_rows), monday)
    report.save(table(spark, SCHEMA, [("draft", 1)]), tuesday)
    report.save(table(spark, SCHEMA, [("final", None)]), tuesday)
    assert bag(report.read(monday)) == Counter(edge_case_rows)
    assert bag(report.read(tuesday)) == {("final", None): 1}
