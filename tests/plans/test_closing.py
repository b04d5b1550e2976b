"""Test order closing and quantity reconciliation."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from lotloom.plans.closing.audits import check_quantities, get_mismatch_report
from lotloom.plans.closing.job import ClosingJob
from lotloom.sinks.reports import get_alert_table
from lotloom.sources.parameters import LIVE_SCOPE
from tests.building import bag, run_with_injected_failures, table

RUN_DATE = date(2024, 2, 20)
YESTERDAY = datetime(2024, 2, 19, 12)


def lots(spark, rows):
    return table(
        spark, "wip_lots", rows, status="02", received_ts=YESTERDAY, qty=Decimal(5)
    )


def work_orders(spark, rows):
    return table(
        spark,
        "work_orders",
        rows,
        mo_state="99",
        order_qty=Decimal(5),
        plant="1031",
        planner="3AA",
    )


@pytest.fixture
def job(spark, store):
    received_lots = [
        {"lot_no": "MO-000000001-1"},
        {"lot_no": "MO-000000001-2", "received_ts": None},
        {"lot_no": "MO-000000002-1"},
        {"lot_no": "MO-000000003-1", "qty": None},
        {"lot_no": "MO-000000003-2"},
        {"lot_no": "MO-000000004-1"},
    ]
    orders = [
        {"mo_no": "MO-000000001", "order_no": "sound"},
        {"mo_no": "MO-000000002", "order_no": "bad header", "order_qty": None},
        {"mo_no": "MO-000000003", "order_no": "bad item"},
        {"mo_no": "MO-000000004", "order_no": "running", "mo_state": "10"},
        {"mo_no": "MO-000000005", "order_no": "no receipts"},
    ]
    return ClosingJob(
        spark, store, lots(spark, received_lots), work_orders(spark, orders), LIVE_SCOPE
    )


def test_stages_fail_independently_and_restarts_are_idempotent(job):
    assert run_with_injected_failures(lambda: job.close_daily(RUN_DATE)) == 4
    ids = dict(job.close_daily(RUN_DATE).select("order_no", "batch_id").collect())

    assert len(set(ids.values())) == 3 and all(
        len(batch_id) == 20 and batch_id.isdigit() for batch_id in ids.values()
    )
    assert bag(job.headers.read(), "batch_id") == {
        (ids["sound"],): 1,
        (ids["bad item"],): 1,
    }
    assert bag(job.items.read(), "batch_id") == {
        (ids["sound"],): 2,
        (ids["bad header"],): 1,
    }
    assert bag(
        job.log.read(), "order_no", "run_ts", "status", "direction", "message"
    ) == {
        ("bad header", datetime(2024, 2, 20), "FAIL", "DLV", "28A"): 1,
        ("bad item", datetime(2024, 2, 20), "FAIL", "DLV", "28B"): 1,
    }


def test_close_listed_ignores_order_state_and_assigns_new_batch_ids(spark, job):
    monthly = job.close_month_to_date(RUN_DATE)
    orders = table(
        spark,
        "order_no string",
        [("running",), ("no receipts",), ("sound",), ("unknown",)],
    )
    listed = job.close_listed(orders, datetime(2024, 2, 20))
    assert bag(listed, "order_no", "item_count") == Counter(
        [("running", 1), ("no receipts", 0), ("sound", 2)]
    )
    assert min(bag(listed, "batch_id")) > max(bag(monthly, "batch_id"))


def test_skip_closed_retries_only_failed_orders(job):
    job.close_daily(RUN_DATE)
    retried = replace(job, skip_closed=True).close_month_to_date(RUN_DATE)
    assert bag(retried, "order_no") == {("bad header",): 1, ("bad item",): 1}


def test_retried_order_keeps_batch_id_and_writes_only_missing_stage(job):
    ids = dict(job.close_daily(RUN_DATE).select("order_no", "batch_id").collect())
    fixed_job = replace(
        job,
        wip_lots=job.wip_lots.fillna(1),
        work_orders=job.work_orders.fillna(1),
        skip_closed=True,
    )
    run_with_injected_failures(lambda: fixed_job.close_month_to_date(RUN_DATE))
    retried = bag(fixed_job.close_month_to_date(RUN_DATE), "batch_id", "retried")
    assert retried == {(ids["bad header"], True): 1, (ids["bad item"], True): 1}
    assert fixed_job.close_month_to_date(date(2024, 2, 21)).isEmpty()
    assert bag(job.headers.read(), "order_no", "batch_id") == Counter(ids.items())
    assert bag(job.items.read(), "batch_id") == {
        (ids["sound"],): 2,
        (ids["bad header"],): 1,
        (ids["bad item"],): 2,
    }


def test_catch_up_is_empty_without_previous_run(job):
    assert job.catch_up(RUN_DATE).isEmpty()


def test_writes_report_and_single_alert_only_for_days_with_mismatches(spark, store):
    orders = work_orders(spark, [{"mo_no": "MO-000000001"}])
    next_day = date(2024, 2, 21)
    matching_lots = lots(spark, [{"lot_no": "MO-000000001-1"}])
    mismatched_lots = lots(
        spark, [{"lot_no": "MO-000000001-1", "qty": Decimal(4)}, {"lot_no": "stray"}]
    )
    report = get_mismatch_report(spark, store)

    assert check_quantities(matching_lots, orders, store, RUN_DATE).isEmpty()
    assert not Path(store).exists()
    for run_date in (RUN_DATE, RUN_DATE, next_day):
        check_quantities(mismatched_lots, orders, store, run_date)
    assert bag(get_alert_table(spark, store).read(), "row_count") == {(2,): 2}
    check_quantities(matching_lots, orders, store, next_day)
    assert bag(report.read(RUN_DATE), "mo_no", "received_qty") == Counter(
        [("MO-000000001", 4), ("stray", 5)]
    )
    assert report.read(next_day).isEmpty()


def test_scans_lots_once_for_report_alert_and_count(spark, store):
    rows_read = spark.sparkContext.accumulator(0)
    unmatched_lots = lots(spark, [{"lot_no": f"stray {n}"} for n in range(7)])
    instrumented_lots = unmatched_lots.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        unmatched_lots.schema,
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", store)
    check_quantities(instrumented_lots, work_orders(spark, []), store, RUN_DATE)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert rows_read.value == 7 and bag(
        get_alert_table(spark, store).read(), "row_count"
    ) == {(7,): 1}
    # Expect three Spark jobs: aggregate the lots, write the report and write the single alert row.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(store)) == 3


def test_direct_reads_of_alert_and_report_reflect_latest_rerun(spark, store):
    for count in (3, 1, 0):
        unmatched_lots = lots(spark, [{"lot_no": f"stray {n}"} for n in range(count)])
        check_quantities(unmatched_lots, work_orders(spark, []), store, RUN_DATE)
        assert [
            row.row_count for row in spark.read.parquet(f"{store}/alerts").collect()
        ] == [count][:count]
        assert (
            spark.read.csv(get_mismatch_report(spark, store).root, header=True).count()
            == count
        )
