"""Spark session configuration and helpers for the jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# One order, lot or device can make up a third of a table, so split skewed join partitions even if that adds a shuffle.
SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Spark's default Arrow batch of 10,000 rows is too large for a Python task when the rows contain long strings.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Speculative execution of a dispatch task would send duplicate requests.
    "spark.speculation": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    **SKEW_JOIN_CONF,
    **SMALL_ARROW_BATCH_CONF,
    # A stream runs the same few dozen stages in every micro-batch; these avoid recompiling their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows down building the wider plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "lotloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the launcher's value; ``settings`` override ``SETTINGS``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply tuning ``settings``, skipping any that are already set on the session."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in defaults.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent jobs concurrently, so that none waits for another's straggler tasks.

    Waits for all jobs to finish before raising the first error.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()
