"""Tests that draining a keyless database or folder buffer deletes exactly the archived occurrences of each row."""

import os
import threading
from glob import glob

import pytest
from pyspark.sql.functions import spark_partition_id

from lotloom.operators.bags import except_all
from lotloom.plans.sensors.archive import SensorArchive
from lotloom.plans.sensors.buffers import BufferDrain, buffer_table
from lotloom.systems import FolderSystem
from tests.building import bag, table

BUFFER = buffer_table("ads_buffer")
READ_TIME = "2024-02-25 10:00:00"
READING = ("007", 1.5, READ_TIME)
# These rows differ from each other and from READING only in ways plain SQL comparison misses (trailing spaces, NULLs).
NEAR_DUPLICATE_READINGS = [
    ("007 ", 1.5, READ_TIME),
    ("007", None, READ_TIME),
    ("-", 1.5, READ_TIME),
    (None, 1.5, READ_TIME),
    ("", 1.5, READ_TIME),
]


@pytest.fixture(params=["in_database", "in_folder"])
def source(request):
    return request.getfixturevalue(request.param)


def test_except_all_spreads_remaining_duplicates_across_partitions(spark):
    duplicates_df = spark.range(600_001).selectExpr("double('nan') AS reading")
    partition_counts = (
        except_all(duplicates_df, duplicates_df.limit(1_000))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in partition_counts) == 599_001
        and len(partition_counts) > 1
    )


def test_buffers_are_purged_concurrently_only_after_archiving(spark, store, tmp_path):
    archive = SensorArchive(spark, store)
    barrier = threading.Barrier(2, timeout=60)

    class InstrumentedFolderSystem(FolderSystem):
        def remove(self, *args):
            barrier.wait()
            assert archive.live_folders()
            super().remove(*args)

    system = InstrumentedFolderSystem(spark, str(tmp_path / "sensors"))
    buffers = {"ads": BUFFER, "liq": buffer_table("liq_buffer")}
    for buffer in buffers.values():
        system.append(buffer, table(spark, BUFFER.schema, [READING] * 2), "first")
    drain = BufferDrain(system, archive, buffers)
    drain.run()
    assert bag(drain.stocktaking(), "place", "feed", "row_count") == {
        ("ARCHIVE", feed, 2): 1 for feed in buffers
    }
