"""Tests for the yield export, file delivery and the reject rate model."""

import csv
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from lotloom.operators.ordered import SLICE_ROWS_SETTING
from lotloom.plans.yields import analysis, export, queries
from lotloom.sinks.reports import get_alert_table
from tests.building import bag, table
from tests.comparing import connect
from tests.rough_tables import EDGE_CASE_TEXTS


def lots(spark, rows):
    return table(
        spark,
        "wip_lots",
        rows,
        lot_no="007",
        status="02",
        received_ts=datetime(2024, 2, 28, 23, 59),
    )


def test_daily_export_writes_single_file_with_header(spark, tmp_path):
    rows = [
        {"remark": text, "qty": Decimal(3), "pnp_input": 100}
        for text in EDGE_CASE_TEXTS
    ]
    rows.append({"remark": "too late", "received_ts": datetime(2024, 2, 29)})
    export.export_day(lots(spark, rows), str(tmp_path), date(2024, 2, 29))

    (file,) = tmp_path.iterdir()
    with file.open(encoding="utf-8", newline="") as text:
        header, *records = csv.reader(text, quoting=csv.QUOTE_NONNUMERIC)
    assert (file.name, header) == ("Yield20240229.csv", [*export.FIELDS, ""])
    assert sorted(records) == sorted(
        ["007", "", 3.0, "100", "", "", "", "", "", text, ""]
        for text in EDGE_CASE_TEXTS
    )


def test_rerun_overwrites_only_its_own_file_even_with_empty_input(spark, tmp_path):
    for name in ("Yield20240228.csv", "Yield20240229.csv"):
        (tmp_path / name).write_text("earlier")
    export.export_day(lots(spark, []), str(tmp_path), date(2024, 2, 29))
    contents = {file.name: file.read_text() for file in tmp_path.iterdir()}
    assert contents == {
        "Yield20240228.csv": "earlier",
        "Yield20240229.csv": f"{export.HEADER}\n",
    }


def test_large_file_is_read_in_parallel_even_if_remark_contains_record_delimiter(
    spark, tmp_path
):
    rng = random.Random(9)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4_000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(SLICE_ROWS_SETTING, 2)
    remarks = [
        "".join(rng.choices('",\n\r a', k=rng.randint(1, 8))) for _ in range(2_000)
    ]
    day_by_remark = {remark: 2 if ',"\n' in remark else 1 for remark in remarks}
    rows = [
        {"remark": remark, "received_ts": datetime(2024, 2, day_by_remark[remark])}
        for remark in remarks
    ]
    export.write_files(export.build_yield_records(lots(spark, rows)), str(tmp_path))

    records = (
        export.read_files(session, str(tmp_path))
        .select("run_date", "remark", spark_partition_id())
        .collect()
    )
    assert sorted(remark for _, remark, _ in records) == sorted(remarks)
    partition_counts = Counter(
        run_date
        for run_date, _ in {
            (run_date, partition_id) for run_date, _, partition_id in records
        }
    )
    assert (
        partition_counts[date(2024, 2, 2)] > 10
        and partition_counts[date(2024, 2, 3)] > 4
    )


def test_validation_detects_unexpected_records_and_invalid_headers(spark, tmp_path):
    extra_file = tmp_path / "Yield20240101.csv"
    record = ",".join(['""'] * 11)
    extra_file.write_text(f"{export.HEADER}\n{record}\n")
    with pytest.raises(export.ExportMismatchError, match="1 records were written"):
        export.export_and_validate(lots(spark, [{}]), str(tmp_path))
    extra_file.write_text(f"{export.HEADER.replace('bsc_qty', 'other')}\n{record}\n")
    with pytest.raises(Exception, match="header does not conform"):
        export.export_and_validate(lots(spark, [{}]), str(tmp_path))


def test_csv_files_are_delivered_once_and_failed_deliveries_stay_pending(
    spark, tmp_path, store
):
    outbox = tmp_path / "out box"
    destination = tmp_path / "customer"
    pending_files = ["a.csv", "sub dir/deeper/b 100%.CSV", "c.csv.gz", "blocked/f.csv"]
    for name in [*pending_files, "d.Csv", "e.txt", "folder.csv/g.txt"]:
        (outbox / name).parent.mkdir(parents=True, exist_ok=True)
        (outbox / name).write_bytes(name.encode() + b"\r\n\xff")
    destination.mkdir()
    (destination / "blocked").write_text("a file where a folder is needed")

    def deliver():
        delivered = export.deliver_files(spark, str(outbox), str(destination), store)
        return {row.relative_path for row in delivered.collect()}

    assert deliver() == set(pending_files[:3])
    assert [
        "blocked/f.csv" in alert.detail
        for alert in get_alert_table(spark, store).read().collect()
    ] == [True]
    (destination / "blocked").unlink()
    assert deliver() == {"blocked/f.csv"}
    assert deliver() == set()
    assert all(
        (destination / name).read_bytes() == (outbox / name).read_bytes()
        for name in pending_files
    )


def test_delivery_includes_files_skipped_by_spark_file_listing(spark, tmp_path, store):
    pending_files = {
        "_a.csv": "a",
        ".b.csv": "b",
        "_x/c.csv": "c",
        ".y/k=v/[d]*.csv": "d",
        "empty.csv": "",
    }
    pending_files["e.csv._COPYING_"] = "e"
    for name, content in pending_files.items():
        (tmp_path / "out" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "out" / name).write_text(content)
    delivered = export.deliver_files(
        spark, str(tmp_path / "out"), str(tmp_path / "customer"), store
    )
    assert {
        name: (tmp_path / "customer" / name).read_text()
        for (name,) in bag(delivered, "relative_path")
    } == pending_files


def get_runs_with_reference_residuals(data_dir):
    """Return the training (older) and test (newer) runs with residuals from a least-squares fit on the training set."""
    runs = connect(data_dir).sql(
        """SELECT 1e0 AS one, (epoch_us(received_ts) - epoch_us(start_ts)) / 1e6 AS seconds, bsc_rate::DOUBLE AS rate,
            100 * total_reject_qty / pnp_input AS actual, received_ts < DATE '2024-02-15' AS is_older, device_no
        FROM wip_lots WHERE status = '02' AND pnp_input > 0 AND seconds > 0 AND actual + rate IS NOT NULL"""
    )
    runs = runs.df()
    features = ["one", "seconds", "rate"]
    weights = np.linalg.lstsq(
        runs[runs.is_older][features], runs[runs.is_older].actual
    )[0]
    runs["error"] = runs.actual - runs[features] @ weights
    return runs[runs.is_older], runs[~runs.is_older]


@pytest.mark.parametrize("tables", ["medium_dir", "rough_dir"])
def test_predictions_match_least_squares_plus_machine_bias_fit_on_training_lots_only(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    train_runs, test_runs = get_runs_with_reference_residuals(data_dir)
    residuals_by_machine = train_runs.groupby("device_no").error
    bias = test_runs.device_no.map(
        residuals_by_machine.sum()
        / (residuals_by_machine.count() + analysis.MACHINE_PRIOR_LOTS)
    ).fillna(0)
    predictions = queries.lot_reject_model(spark, data_dir).toPandas()
    assert sorted(predictions.actual_pct - predictions.predicted_pct) == pytest.approx(
        sorted(test_runs.error - bias), abs=1e-8
    )


def test_model_outperforms_linear_baseline_on_held_out_lots(spark, large_dir):
    _, test_runs = get_runs_with_reference_residuals(large_dir)
    predictions = queries.lot_reject_model(spark, large_dir).toPandas()
    assert ((predictions.actual_pct - predictions.predicted_pct) ** 2).mean() < 0.97 * (
        test_runs.error**2
    ).mean()


@pytest.mark.parametrize(
    ("learning_days", "expected"), [(1, {(0.0,): 2}), (2, {(2.0,): 1})]
)
def test_model_handles_zero_or_one_training_lot(spark, learning_days, expected):
    run = {
        "start_ts": datetime(2024, 1, 1),
        "pnp_input": 50,
        "total_reject_qty": 1,
        "bsc_rate": Decimal(1),
    }
    runs = lots(spark, [run, run | {"received_ts": datetime(2024, 2, 1)}])
    assert (
        bag(
            analysis.score_reject_rates(runs, datetime(2024, 2, learning_days)),
            "predicted_pct",
        )
        == expected
    )
