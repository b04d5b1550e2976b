"""Tests that replica repair updates only the lots that differ from the source."""

from collections import Counter
from decimal import Decimal
from glob import glob

import pytest
from pyspark.errors import SparkRuntimeException

from lotloom.plans.replicas.layouts import LABELS
from lotloom.plans.replicas.repair import LABEL_REPLICA, repair_labels
from lotloom.sinks.reports import get_alert_table
from lotloom.systems import FolderSystem
from tests.building import Crash, bag, crashing_after, table

MATCHING_ROWS = [(f"L{number:04d}", 1, None) for number in range(300)]
SOURCE_ROWS = [
    *MATCHING_ROWS,
    ("missing", 1, "a"),
    ("doubled", 2, "a"),
    ("stale", 3, None),
    ("unfinished", None, "a"),
]
REPLICA_ROWS = [
    *MATCHING_ROWS,
    *[("doubled", 2, "a"), ("surplus", 4, "a")] * 2,
    ("stale", 3, ""),
    ("unfinished", None, "a"),
]


def labels(spark, rows):
    records = [
        {"lot_no": lot, "lot_qty": qty and Decimal(qty), "label_text": text}
        for lot, qty, text in rows
    ]
    return table(spark, LABELS.schema, records)


@pytest.fixture
def target(spark, tmp_path):
    system = FolderSystem(spark, str(tmp_path / "reporting"))
    system.append(LABEL_REPLICA, labels(spark, REPLICA_ROWS), "synced")
    return system


def test_failed_repair_records_alert_and_leaves_replica_unchanged(spark, store, target):
    with pytest.raises(Crash), crashing_after(1):
        repair_labels(labels(spark, SOURCE_ROWS), target, store)
    with pytest.raises(SparkRuntimeException, match="several rows for stale"):
        repair_labels(labels(spark, [*SOURCE_ROWS, ("stale", 9, None)]), target, store)
    assert bag(target.read(LABEL_REPLICA)) == bag(labels(spark, REPLICA_ROWS))
    assert bag(get_alert_table(spark, store).read(), "job") == Counter(
        {("repair_labels_replica",): 2}
    )
