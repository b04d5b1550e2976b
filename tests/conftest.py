"""Shared fixtures for Spark sessions and test data directories."""

import os
import uuid

import pytest

from lotloom.operators.ordered import SLICE_ROWS_SETTING
from lotloom.session import build_session
from lotloom.sources.database import Database
from lotloom.storage import CHECKPOINT_DIR_KEY
from tests.rough_tables import write_edge_case_tables

# Compilation and startup overhead dominate the runtime of small jobs.
_FAST_STARTUP_CONF = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
}
# Vectored reads bypass the file system statistics that some tests use to measure how much a job reads.
_READ_METRICS_CONF = {"spark.hadoop.parquet.hadoop.vectored.io.enabled": "false"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    storage_conf = {CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("checkpoints"))}
    storage_conf["spark.sql.warehouse.dir"] = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session(
        "lotloom tests",
        "local[*]",
        _FAST_STARTUP_CONF | _READ_METRICS_CONF | storage_conf,
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session where a few dozen rows trigger skew handling, in a time zone with daylight saving time."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "6")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("rough")
    write_edge_case_tables(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def database(spark, tmp_path):
    """Return an empty in-memory Derby database. Derby ships with Spark and needs no server."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(spark, f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true")
