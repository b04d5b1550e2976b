"""Tests for the sensor archive and time series statistics."""

import csv
import shutil
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import numpy as np
import pytest

from lotloom import storage
from lotloom.plans.sensors import models, queries, series
from lotloom.plans.sensors.archive import SensorArchive, summarize_archive
from lotloom.plans.sensors.loading import SensorLoader
from lotloom.plans.sensors.series import SERIES_KEY
from lotloom.plans.sensors.sql import VALID_READINGS_CTE
from lotloom.sources.tables import read_table
from lotloom.streaming.runner import read_stream
from tests.building import Crash, bag, crashing_after, run_with_injected_failures, table
from tests.comparing import connect
from tests.rough_tables import EDGE_CASE_TEXTS

COLUMNS = ["feed", "device_no", "reading", "read_time"]


def usable(data_dir):
    return (
        connect(data_dir)
        .sql(f"WITH {VALID_READINGS_CTE} SELECT *, hour(read_ts) AS hour FROM usable")
        .df()
    )


def test_drains_append_to_existing_days_exactly_once(spark, store, tmp_path):
    archive = SensorArchive(spark, store)
    buffer_path = str(tmp_path / "buffer")
    initial_rows = [
        ("ads", "007", 1.5, "2024-01-31 23:59:59"),
        ("dscw", "A/1", None, "2024-02-01 08:00:00"),
    ]
    late_rows = [
        ("ads", "007", 1.5, "2024-01-31 23:59:59"),
        ("liq", "007", 2.5, "2024-02-01T00:00"),
    ]
    invalid_rows = [
        ("ads", "", 1.0, "2024-02-01 00:00:00"),
        ("ads", "007", 1.0, "2024/02/01"),
        ("ads", None, None, None),
    ]
    for rows in (initial_rows + invalid_rows, late_rows, []):
        table(spark, "sensor_readings", rows).write.mode("append").parquet(buffer_path)
        run_with_injected_failures(
            lambda: archive.drain(
                read_stream(spark, buffer_path, "sensor_readings")
            ).awaitTermination()
        )

    assert bag(
        summarize_archive(archive.read()), "logical_name", "row_count", "reading_sum"
    ) == {
        ("007/202401/20240131.csv", 2, 3.0): 1,
        ("DS-CLEAN/A/1/202402/20240201.csv", 1, None): 1,
        ("ADS10/007/202402/20240201.csv", 1, 2.5): 1,
    }
    assert bag(archive.quarantine.read()) == Counter(invalid_rows)
    assert {
        file.read_text().splitlines()[0] for file in Path(store).rglob("*.csv")
    } == {"no,value,time"}


def test_archive_round_trips_edge_case_feeds_devices_and_values(spark, store):
    texts = [text for text in EDGE_CASE_TEXTS if text]
    rows = [(text[:20], text, 0.1 + 0.2, f"2024-02-01{text}") for text in texts]
    rows += [
        ("", "007", value, "20240201")
        for value in (float("inf"), float("-inf"), 1e-300, None)
    ]
    archive = SensorArchive(spark, store)
    archive.append(table(spark, "sensor_readings", rows), "only")
    archive.compact()
    assert bag(archive.read(), *COLUMNS) == Counter(rows)


def test_compaction_writes_one_sorted_file_per_day_and_skips_unchanged_days(
    spark, store
):
    large_day_rows = [
        ("ads", "hub", float(n), f"2024-02-01 10:{n * 7 % 60:02d}:00")
        for n in range(200)
    ]
    small_day_rows = [("ads", "hub", 1.0, "2024-02-02 00:00:00")]
    archive = SensorArchive(spark, store)
    archive.append(
        table(spark, "sensor_readings", large_day_rows[::2] + small_day_rows), "1"
    )
    archive.append(table(spark, "sensor_readings", large_day_rows[1::2]), "2")
    with pytest.raises(Crash), crashing_after(0):
        archive.compact()
    assert bag(archive.read(), *COLUMNS) == Counter(large_day_rows + small_day_rows)

    archive.compact()
    large_day_file, small_day_file = sorted(archive.read().inputFiles())
    header, *records = csv.reader(
        Path(large_day_file.removeprefix("file://")).read_text().splitlines()
    )
    assert header == ["no", "value", "time"] and [
        time for _, _, time in records
    ] == sorted(row[3] for row in large_day_rows)
    file_stats = bag(archive.files(), "row_count", "first_time", "last_time")
    assert (200, "2024-02-01 10:00:00", "2024-02-01 10:59:00") in file_stats
    archive.compact()
    assert sorted(archive.read().inputFiles()) == [large_day_file, small_day_file]

    with pytest.raises(ValueError, match="could hide"):
        archive.append(table(spark, "sensor_readings", small_day_rows), "0")
    archive.append(table(spark, "sensor_readings", small_day_rows), "3")
    assert bag(archive.read(), *COLUMNS) == Counter(large_day_rows + 2 * small_day_rows)
    archive.compact()
    files = archive.read().inputFiles()
    assert len(files) == 2 and large_day_file in files and small_day_file not in files
    for folder in archive.superseded_folders():
        shutil.rmtree(folder)
    assert bag(archive.read(), *COLUMNS) == Counter(large_day_rows + 2 * small_day_rows)


def test_loader_deduplicates_readings_across_files(spark, store):
    archive = SensorArchive(spark, f"{store}/archive")
    loader = SensorLoader(spark, store)
    duplicate_row = ("ads", "007", 1.5, "2024-02-01 10:00:00")
    unique_row = ("ads", "007", 2.5, "2024-02-02 10:00:00")
    invalid_rows = [
        ("ads", "007", None, "2024-02-01 10:00:00"),
        ("ads", "007", None, "2024-02-30 10:00:00"),
    ]
    for run_id, rows in enumerate(
        [[duplicate_row, duplicate_row, *invalid_rows], [duplicate_row, unique_row], []]
    ):
        archive.append(table(spark, "sensor_readings", rows), str(run_id))
        loader.load(archive.drained_folder).awaitTermination()
    assert bag(loader.readings.read(), "device_no", "reading") == Counter(
        [("007", 1.5), ("007", 2.5)]
    )
    assert bag(loader.quarantine.read(), "verdict") == {
        ("BAD_VALUE",): 1,
        ("BAD_TIME",): 1,
    }
    verdict_counts = dict(loader.summary().select("verdict", "row_count").collect())
    assert verdict_counts == {"LOADED": 2, "REPEAT": 2, "BAD_VALUE": 1, "BAD_TIME": 1}


def test_quarantine_preserves_raw_non_numeric_value(spark, store, tmp_path):
    (tmp_path / "files" / "feed=ads").mkdir(parents=True)
    (tmp_path / "files" / "feed=ads" / "day.csv").write_text(
        "no,value,time\n007,12.5V,2024-02-01 10:00:00\n"
    )
    loader = SensorLoader(spark, store)
    loader.load(str(tmp_path / "files")).awaitTermination()
    assert bag(loader.quarantine.read(), "unreadable_value", "verdict") == {
        ("12.5V", "BAD_VALUE"): 1
    }


def test_archive_read_does_not_list_each_run_directory(spark, store):
    archive = SensorArchive(spark, store)
    for run_id in range(3):
        archive.append(
            table(
                spark,
                "sensor_readings",
                [("ads", "007", 1.0, f"2024-02-0{run_id + 1}")],
            ),
            str(run_id),
        )
    with mock.patch.object(
        storage, "child_names", wraps=storage.child_names
    ) as listing_spy:
        assert archive.read().count() == 3
    assert listing_spy.call_count == 2 and len(archive.live_folders()) == 3


def test_exact_linear_fit_has_near_zero_rmse_for_large_readings(spark):
    rng = np.random.default_rng(0)
    start = datetime(2024, 2, 24)
    rows = [
        (
            "ads",
            str(device),
            float(rng.uniform(100, 9_000)),
            str(start + timedelta(seconds=int(offset))),
        )
        for device in range(40)
        for offset in rng.integers(500_000, size=2)
    ]
    rows += [
        ("liq", "bent", value, str(start + timedelta(days=day)))
        for day, value in enumerate([1.0, 5.0, 3.0])
    ]
    fits_df = models.fit_drift_lines(
        series.filter_valid_readings(table(spark, "sensor_readings", rows)), start
    )
    assert max(bag(fits_df.filter("feed = 'ads'"), "rmse")) < (1e-6,)
    assert fits_df.filter("feed = 'liq'").first()[2:] == pytest.approx(
        (3, 2.0, 1.0, 2**0.5)
    )


def test_flatline_spans_days_and_ends_on_value_change(spark):
    start = datetime(2024, 2, 1)
    values = [1, 1, 2, 1] + [1, 1, 1, 1] + [1, 3, 1, 1] + [1, 1]
    rows = [
        ("ads", "d", float(value), str(start + timedelta(hours=6 * n)))
        for n, value in enumerate(values)
    ]
    flatlines_df = series.find_flatlines(
        series.filter_valid_readings(table(spark, "sensor_readings", rows)),
        min_points=5,
    )
    assert bag(flatlines_df, "run_start", "run_end", "point_count") == {
        (datetime(2024, 2, 1, 18), datetime(2024, 2, 3), 6): 1
    }


@pytest.mark.parametrize("tables", ["large_dir", "rough_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    readings = {
        key: np.sort(group.reading)
        for key, group in usable(data_dir).groupby(SERIES_KEY)
    }
    actual = {
        row[:2]: row[2:]
        for row in queries.sensor_quantiles_approx(spark, data_dir).collect()
    }
    assert actual.keys() == readings.keys()
    for key, (count, *quantiles) in actual.items():
        assert count == len(readings[key])
        for probability, quantile in zip([0.01, 0.5, 0.99], quantiles):
            ranks = np.flatnonzero(readings[key] == quantile) + 1
            assert np.abs(ranks - probability * count).min() <= 0.001 * count + 1


def test_series_are_assigned_to_nearest_centroid_regardless_of_partitioning(
    spark, medium_dir
):
    profiles = {}
    for key, group in usable(medium_dir).groupby(SERIES_KEY):
        z_scores = (group.reading - group.reading.mean()) / group.reading.std(ddof=0)
        profiles[key] = (
            z_scores.groupby(group.hour)
            .mean()
            .reindex(range(24), fill_value=0)
            .to_numpy()
        )
    actual = sorted(queries.sensor_profile_clusters(spark, medium_dir).collect())
    points = np.array([profiles[row[:2]] for row in actual])
    cluster_ids = np.array([row.cluster_id for row in actual])
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert len(actual) == len(profiles) and set(cluster_ids) == {0, 1, 2, 3}
    assert list(distances.argmin(axis=1)) == list(cluster_ids)
    assert [row.centre_distance for row in actual] == pytest.approx(
        distances.min(axis=1)
    )
    repartitioned_df = series.filter_valid_readings(
        read_table(spark, medium_dir, "sensor_readings").repartition(5)
    )
    reclustered_rows = sorted(
        models.cluster_profiles(
            models.build_daily_profiles(repartitioned_df), 4
        ).collect()
    )
    assert [row.cluster_id for row in reclustered_rows] == list(cluster_ids)


@pytest.mark.parametrize("shapes", [0, 1, 3])
def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, shapes):
    rows = [("ads", "constant", 0.1, f"2024-02-01 0{hour}:00:00") for hour in range(3)]
    rows += [
        ("ads", str(device), 1.0, f"2024-02-01 0{device // 2}:00:00")
        for device in range(2 * shapes)
    ]
    rows += [
        ("ads", str(device), 3.0, "2024-02-01 12:00:00") for device in range(2 * shapes)
    ]
    profiles_df = models.build_daily_profiles(
        series.filter_valid_readings(table(spark, "sensor_readings", rows))
    )
    clustered_df = models.cluster_profiles(profiles_df, 4)
    assert bag(clustered_df, "cluster_id", "centre_distance") == {
        (cluster_id, 0): 2 for cluster_id in range(shapes)
    }
