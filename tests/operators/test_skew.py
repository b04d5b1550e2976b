"""Test that salting distributes a hot key across partitions at any data size without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from lotloom.operators.joins import add_exists_flag, lookup_with_default
from lotloom.operators.skew import detect_hot_keys, salt_hot_keys
from lotloom.storage import materialize
from tests.building import bag


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session that forces 16-partition shuffle joins, as if both sides were too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def make_skewed_df(spark, hot="'0'", value="id"):
    return spark.range(30_000).selectExpr(
        f"if(id % 3 = 0, {hot}, string(id % 5000)) AS key", f"{value} AS value"
    )


def lookup(spark):
    return spark.range(0, 5_000, 2).selectExpr("string(id) AS key", "id + 1 AS found")


def max_partition_size(df):
    partition_stats = df.groupBy(spark_partition_id()).agg(F.count("*"), F.max("found"))
    return max(count for _, count, _ in partition_stats.collect())


def test_detects_only_hot_key_and_replicates_only_its_lookup_row(shuffling):
    assert list(detect_hot_keys(make_skewed_df(shuffling), ["key"], 0.05).values()) == [
        pytest.approx(1 / 3, abs=0.03)
    ]
    _, salted_lookup, _ = salt_hot_keys(
        make_skewed_df(shuffling), lookup(shuffling), ["key"]
    )
    assert {key for key, count in bag(salted_lookup, "key").items() if count > 1} == {
        ("0",)
    }
    assert salt_hot_keys(lookup(shuffling), lookup(shuffling), ["key"])[2] == ["key"]
    assert detect_hot_keys(lookup(shuffling).limit(0), ["key"], 0.05) == {}


@pytest.mark.parametrize("kind", ["distinct rows", "null key", "stored copies"])
def test_salting_distributes_hot_key_across_partitions(shuffling, kind):
    if kind == "stored copies":
        df = materialize(make_skewed_df(shuffling, value="1"))
    else:
        df = make_skewed_df(shuffling, hot="NULL" if kind == "null key" else "'0'")
    joins = {
        salted: [
            lookup_with_default(df, lookup(shuffling), ["key"], {"found": -1}, salted),
            add_exists_flag(df, lookup(shuffling), ["key"], "found", salted),
        ]
        for salted in (False, True)
    }
    for unsalted_df, salted_df in zip(joins[False], joins[True]):
        assert (
            bag(salted_df) == bag(unsalted_df)
            and salted_df.columns == unsalted_df.columns
        )
        assert (
            max_partition_size(salted_df) < 3_200
            and max_partition_size(unsalted_df) > 10_000
        )
