"""Test sliced window measures and the operators built on them against Python reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import groupby
from math import ceil

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, spark_partition_id

from lotloom.operators import ordered
from lotloom.operators.identifiers import (
    assign_batch_ids,
    assign_transaction_ids,
    content_hash_id,
)
from lotloom.operators.quantiles import exact_quantiles
from lotloom.operators.ranges import aggregate_ranges
from lotloom.operators.temporal import join_as_of, merge_intervals
from tests.building import bag, table

RUN_TS = datetime(2024, 3, 10, 1, 59, 59, 900000)


def random_skewed_key(rng):
    return rng.choice(["hot"] * 6 + [None] * 3 + [f"cold{rng.randrange(20)}"] * 3)


@pytest.mark.parametrize("slice_rows", [2, 30, 100_000])
def test_window_measures_are_independent_of_slice_size(spark, slice_rows):
    rng = random.Random(1)
    session = spark.newSession()
    session.conf.set(ordered.SLICE_ROWS_SETTING, slice_rows)
    rows = [
        (
            random_skewed_key(rng),
            position,
            rng.choice([None] * 4 + [rng.randint(-50, 50)]),
        )
        for position in range(600)
    ]
    result = ordered.apply_window_measures(
        table(session, "key string, place int, value int", rng.sample(rows, len(rows))),
        ["key"],
        ["place"],
        number=ordered.row_number(),
        so_far=ordered.running_sum("value"),
        total=ordered.group_sum("value"),
        record=ordered.preceding_max("value"),
        known=ordered.last_non_null("value"),
        before=ordered.previous_row("value"),
        after=ordered.next_row("value"),
    )

    expected = []
    for key in {key for key, _, _ in rows}:
        group = [row for row in rows if row[0] == key]
        values = [value for _, _, value in group]
        neighbours = [None, *((value,) for value in values), None]
        for index, row in enumerate(group):
            preceding, seen = (
                [v for v in values[:end] if v is not None] for end in (index, index + 1)
            )
            measures = (
                index + 1,
                sum(seen),
                sum(filter(None, values)),
                max(preceding, default=None),
                [None, *seen][-1],
            )
            expected.append((*row, *measures, neighbours[index], neighbours[index + 2]))
    assert bag(result) == Counter(expected)


@pytest.mark.parametrize("order", ["id", "0"], ids=["distinct rows", "copies"])
def test_skewed_group_is_distributed_across_partitions(spark, order):
    session = spark.newSession()
    session.conf.set(ordered.SLICE_ROWS_SETTING, 500)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(30_000).selectExpr("'hot' AS key", f"{order} AS place")
    numbered = ordered.apply_window_measures(
        df, ["key"], ["place"], number=ordered.row_number()
    )
    row_numbers, partition_ids = zip(
        *numbered.select("number", spark_partition_id()).collect()
    )
    assert sorted(row_numbers) == list(range(1, 30_001))
    assert max(Counter(partition_ids).values()) < 10_000


def test_as_of_join_selects_latest_event_with_highest_tiebreak(strained_spark):
    rng = random.Random(2)
    events = [
        (random_skewed_key(rng), rng.choice([None, *range(40)]), seq)
        for seq in range(200)
    ]
    probes = [
        (random_skewed_key(rng), rng.choice([None, *range(-5, 45)])) for _ in range(200)
    ]
    joined = join_as_of(
        table(strained_spark, "key string, asked int", probes),
        table(strained_spark, "key string, at int, seq int", events),
        ["key"],
        row_time="asked",
        event_time="at",
        tiebreak="seq",
        into="event",
    )

    def get_latest_event(key, as_of):
        matches = [
            (ts, seq)
            for k, ts, seq in events
            if None not in (key, ts, as_of) and k == key and ts <= as_of
        ]
        return max(matches, default=None)

    assert bag(joined) == Counter(
        (*probe, get_latest_event(*probe)) for probe in probes
    )


def test_merges_adjacent_and_nested_intervals(spark):
    intervals = [
        ("a", 0, 10),
        ("a", 1, 2),
        ("a", 1, 2),
        ("a", 10, 11),
        ("a", 12, 13),
        ("b", 5, 6),
    ]
    merged = merge_intervals(
        table(spark, "key string, start int, end int", intervals),
        ["key"],
        "start",
        "end",
    )
    assert bag(merged) == Counter([("a", 0, 11, 4), ("a", 12, 13, 1), ("b", 5, 6, 1)])


def test_exact_quantiles_use_nearest_rank(strained_spark):
    rng = random.Random(3)
    rows = [
        (random_skewed_key(rng), rng.choice([None, *range(150)])) for _ in range(700)
    ]
    result = exact_quantiles(
        table(strained_spark, "key string, value int", rows),
        ["key"],
        "value",
        p90=Fraction(9, 10),
    )
    groups = {
        key: sorted(v for k, v in rows if k == key and v is not None) for key, _ in rows
    }
    assert bag(result) == Counter(
        (k, len(v), v[ceil(Fraction(9, 10) * len(v)) - 1])
        for k, v in groups.items()
        if v
    )


def test_aggregate_ranges_matches_reference_for_any_range_length(spark):
    rng = random.Random(4)

    def random_position():
        return max(0, rng.randrange(5) * 256 ** rng.randrange(5) + rng.randint(-2, 2))

    points = [("a", random_position(), float(rng.randrange(100))) for _ in range(300)]
    ranges = {
        (rng.choice("aaab"), random_position(), random_position()) for _ in range(300)
    }
    result = aggregate_ranges(
        table(spark, "key string, low bigint, high bigint", ranges),
        table(spark, "key string, at bigint, value double", points),
        ["key"],
        col("low"),
        col("high"),
        position="at",
        value="value",
    )

    def summarize_range(key, low, high):
        values = [
            value
            for k, position, value in points
            if k == key and low <= position < high
        ]
        return (
            (len(values), sum(values), min(values), max(values))
            if values
            else (0, None, None, None)
        )

    assert bag(result) == Counter(
        (*bounds, *summarize_range(*bounds)) for bounds in ranges
    )


@pytest.mark.parametrize(
    ("assign", "column", "last_issued"),
    [
        (assign_batch_ids, "batch_id", "98765432109876543210"),
        (assign_transaction_ids, "transaction_id", "20240310015959950"),
    ],
)
def test_ids_are_unique_increasing_deterministic_and_above_last_issued(
    strained_spark, assign, column, last_issued
):
    rng = random.Random(5)
    df = table(
        strained_spark,
        "key string, day int",
        [(random_skewed_key(rng) or "", day) for day in range(400)],
    )
    issued = sorted(
        bag(
            assign(df, "key", ["day"], RUN_TS, last_issued), "key", "day", column
        ).elements()
    )
    ids = [new_id for _, _, new_id in issued]
    assert len(set(ids)) == 400
    assert all(
        new_id.isdigit() and len(new_id) == len(last_issued) and new_id > last_issued
        for new_id in ids
    )
    for _, group in groupby(issued, key=lambda row: row[0]):
        group_ids = [new_id for _, _, new_id in group]
        assert group_ids == sorted(group_ids)
    assert (
        sorted(
            bag(
                assign(df.repartition(3), "key", ["day"], RUN_TS, last_issued),
                "key",
                "day",
                column,
            )
        )
        == issued
    )


def test_transaction_ids_use_consecutive_milliseconds(strained_spark):
    df = strained_spark.range(300).selectExpr("string(id % 7) AS key", "id")
    timestamps = sorted(
        bag(assign_transaction_ids(df, "key", ["id"], RUN_TS), "send_ts")
    )
    assert timestamps == [
        (RUN_TS + timedelta(milliseconds=offset),) for offset in range(300)
    ]


def test_batch_id_overflow_raises(spark):
    with pytest.raises(SparkRuntimeException, match="no 20-digit batch id"):
        assign_batch_ids(spark.range(1), "id", [], RUN_TS, "9" * 20).collect()


def test_content_hash_id_distinguishes_nulls_empty_strings_and_column_positions(spark):
    df = table(
        spark,
        "a string, b string",
        [("x", None), (None, "x"), ("x", ""), ("x", "null"), ("", "x")],
    )
    assert df.select(content_hash_id("a", "b")).distinct().count() == 5
