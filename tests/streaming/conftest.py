"""SparkSession fixture for the streaming tests."""

import pytest


@pytest.fixture(scope="package")
def spark(spark):
    """Use only two shuffle partitions, since each has a state store that must be opened on every restart."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session
