"""Tests that small files written directly from tasks match the output of Spark's writer."""

from pathlib import Path
from unittest import mock

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from lotloom.functions.text import to_folder_name
from lotloom.plans.sensors.archive import SensorArchive
from lotloom.sinks.files import write_part_files
from lotloom.sources.files import CSV_OPTIONS
from tests.building import table
from tests.rough_tables import EDGE_CASE_TEXTS


def test_part_file_spans_batches_and_is_overwritten_on_task_retry(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    df = session.range(7, numPartitions=1).selectExpr(
        "if(id < 3, NULL, 'k') AS key", "string(id) AS line"
    )
    for _ in range(2):
        parts = write_part_files(
            df,
            ["key"],
            col("line"),
            lambda name, _: f"file:{tmp_path}/{name}",
            b"head\n",
        )
        assert [part.key for part in parts.collect()] == [None, b"k"]
    assert [file.read_text() for file in sorted(tmp_path.iterdir())] == [
        "head\n0\n1\n2\n",
        "head\n3\n4\n5\n6\n",
    ]


def test_archive_matches_spark_csv_writer_without_calling_it(spark, store, tmp_path):
    rows = [
        (text[:20], text, 0.1 + 0.2, f"2024-02-01{text}")
        for text in EDGE_CASE_TEXTS
        if text
    ]
    rows.append(("", "007", None, "20240201"))
    readings = table(spark, "sensor_readings", rows)
    archive = SensorArchive(spark, store)
    partition_columns = to_folder_name("feed"), to_folder_name(
        "device_no", shorten=True
    )
    records = readings.select(*partition_columns, *readings.columns[1:]).toDF(
        "feed", "device", "no", "value", "time"
    )
    records.write.options(**CSV_OPTIONS).partitionBy("feed", "device").csv(
        str(tmp_path / "expected")
    )
    with mock.patch.object(DataFrameWriter, "csv", side_effect=AssertionError):
        archive.append(readings, "only")
        archive.compact()

    def read_csv_bytes_by_partition(folder):
        return {
            file.parts[-3:-1]: file.read_bytes() for file in Path(folder).rglob("*.csv")
        }

    assert (
        read_csv_bytes_by_partition(archive.drained_folder)
        == read_csv_bytes_by_partition(*archive.live_folders())
        == read_csv_bytes_by_partition(tmp_path / "expected")
    )
