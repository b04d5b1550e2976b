"""Tests that flatline detection uses bounded partition sizes and gives the same result for any partition count."""

import re
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby

import numpy as np
import pytest

from lotloom.plans.sensors import series
from tests.building import bag, table


@pytest.mark.parametrize("min_points", [1, 3])
def test_partition_count_scales_with_input_without_changing_flatlines(
    spark, capsys, min_points
):
    values = np.random.default_rng(0).integers(2, size=200)
    points = [
        (datetime(2024, 2, 1) + timedelta(hours=5 * n), float(value))
        for n, value in enumerate(values)
    ]
    duplicate_ts_points = [(points[7][0], -1.0)] * 170
    readings_df = table(
        spark,
        "sensor_readings",
        [("ads", "d", value, str(ts)) for ts, value in points + duplicate_ts_points],
    )
    flatlines_df = series.find_flatlines(
        series.filter_valid_readings(readings_df), min_points, readings_per_task=10
    )

    flatlines_df.explain()
    n_partitions = max(37, spark.sparkContext.defaultParallelism)
    assert (
        re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
        == [str(n_partitions)] * 2
    )
    runs = [list(run) for _, run in groupby(points, lambda point: point[1])]
    expected = Counter(
        (run[0][0], *run[-1], len(run)) for run in runs if len(run) >= min_points
    )
    assert (
        bag(flatlines_df, "run_start", "run_end", "reading", "point_count") == expected
    )
