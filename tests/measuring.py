"""Helpers for measuring the bytes and rows read by a Spark job."""

from collections.abc import Callable, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def measure_bytes_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the number of bytes the entire local JVM reads from files while ``job`` runs."""
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    bytes_before = statistics.getLong("bytesRead")
    job()
    return statistics.getLong("bytesRead") - bytes_before


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of rows output by its Parquet scans."""
    df.collect()
    scans = (
        node
        for node in _iter_plan_nodes(df._jdf.queryExecution().executedPlan())
        if "parquet" in node.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def _iter_plan_nodes(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = map(node.children().apply, range(node.children().size()))
    for child in children:
        yield from _iter_plan_nodes(child)
