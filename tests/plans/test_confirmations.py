"""Tests for confirmation settlement, posting and rejection risk scoring."""

from collections import Counter
from datetime import date, datetime
from functools import reduce

import pytest

from lotloom.plans.confirmations import queries
from lotloom.plans.confirmations.job import ConfirmationJob
from lotloom.plans.confirmations.ledger import ORDER_DAY_KEY, check_posting_eligibility
from lotloom.plans.confirmations.postings import (
    build_ledger_rows,
    assign_batch_ids_and_counters,
)
from lotloom.plans.confirmations.risk import score_rejection_risk
from lotloom.plans.extracts.postings import order_day_batch_ids
from lotloom.sources.parameters import CLIENT_PARAMETER, MissingParameterError
from lotloom.sources.tables import read_tables
from lotloom.storage import materialize
from tests.building import Crash, bag, crashing_after, run_with_injected_failures, table
from tests.comparing import connect
from tests.plans.samples import ledger, make_erp_results

RUN_TS = datetime(2024, 2, 5, 0, 10)
WAFER = {"material": "wafer", "material_lot": "W1"}


def make_production_ops(spark, rows):
    columns = ["order_no", "posting_date", "counter", "components"]
    return table(
        spark,
        "production_ops",
        [dict(zip(columns, row)) for row in rows],
        plant="1031",
        op_no="0010",
    )


def parameters(spark, client):
    return table(spark, "name string, value string", [(CLIENT_PARAMETER, client)])


def test_only_order_days_missing_from_erp_are_eligible_for_posting(spark):
    states = [f"{exec_type}/00{n}" for exec_type in "AC" for n in range(1, 5)]
    history = [
        {"order_no": state, "exec_type": state[0], "status": state[2:]}
        for state in states
    ]
    history += [
        {"order_no": "both", "exec_type": exec_type, "status": "003"}
        for exec_type in "AC"
    ]
    history += [{"order_no": "other client", "client": "600", "status": "003"}]
    days_df = table(
        spark,
        "order_no string, posting_date string",
        {(row["order_no"], "20240131") for row in history},
    )
    eligible_orders = {
        order
        for (order,) in bag(
            check_posting_eligibility(days_df, ledger(spark, history), "500").where(
                "admitted"
            ),
            "order_no",
        )
    }
    assert eligible_orders == {"A/002", "A/004", "C/003", "both", "other client"}


def test_settle_requires_all_lines_to_succeed_and_quarantines_malformed_results(
    spark, store
):
    statuses_by_order = {
        "fine": ["F", "F"],
        "error": ["F", "E"],
        "null": ["F", None],
        "silent": [],
    }
    erp_rows = [
        {"order_no": order, "status": status}
        for order, statuses in statuses_by_order.items()
        for status in statuses
    ]
    erp_rows.append({"order_no": "silent", "status": "F", "counter": "1.0"})
    job = ConfirmationJob(
        spark,
        store,
        ledger(
            spark, [{"order_no": order, "status": "001"} for order in statuses_by_order]
        ),
    )
    for run_ts in (RUN_TS, datetime(2024, 2, 6)):
        job.settle(make_erp_results(spark, erp_rows), "500", "1031", run_ts)
        settled = dict(job.ledger.read().select("order_no", "status").collect())
        assert settled == {
            "fine": "003",
            "error": "002",
            "null": "002",
            "silent": "001",
        }
    assert bag(job.staging.read(), "order_no") == {("silent",): 1}
    assert bag(job.unreadable_results.read(), "counter") == {("1.0",): 1}


def test_nightly_run_recovers_from_failure_after_each_write(spark, store):
    history = [
        {"order_no": "A", "counter": 5, "status": "001"},
        {"order_no": "A", "counter": 9, "status": "004"},
    ]
    erp_results_df = make_erp_results(
        spark, [{"order_no": "A", "counter": "0005", "status": "F"}]
    )
    ops_df = make_production_ops(
        spark,
        [
            ("A", "20240131", "1", None),
            ("A", "20240201", "1", [WAFER]),
            ("A", "20240201", "2", []),
            ("A", "20240202", "7", [WAFER]),
            ("A", "20240202", "n/a", None),
            ("A", "20240203", "3", [WAFER]),
            ("A", "20240203", "3", [WAFER]),
            ("A", "20240205", "1", None),
        ],
    )
    job = ConfirmationJob(spark, store, ledger(spark, history))
    assert (
        run_with_injected_failures(
            lambda: job.run_nightly(
                parameters(spark, "500"), "1031", erp_results_df, ops_df, RUN_TS
            )
        )
        == 9
    )
    job.run_nightly(
        parameters(spark, "500"), "1031", erp_results_df, ops_df, RUN_TS.replace(hour=6)
    )

    outputs = job.outputs
    ledger_df = job.ledger.read()
    assert bag(ledger_df, "posting_date", "counter", "status") == Counter(
        [
            ("20240131", 5, "003"),
            ("20240131", 9, "004"),
            ("20240201", 6, "001"),
            ("20240201", 7, "001"),
            ("20240202", 14, "004"),
            ("20240202", None, "004"),
            ("20240203", 10, "001"),
        ]
    )
    days, batch_ids = zip(*sorted(bag(ledger_df, "posting_date", "batch_id")))
    assert (
        len(days) == 4
        and list(batch_ids) == sorted(set(batch_ids))
        and {len(batch_id) for batch_id in batch_ids} == {20}
    )
    assert bag(outputs.headers.read(), "batch_id", "counter") == {
        (batch_ids[1], 6): 1,
        (batch_ids[1], 7): 1,
        (batch_ids[3], 10): 2,
    }
    assert bag(outputs.components.read(), "batch_id", "counter") == {
        (batch_ids[1], 6): 1,
        (batch_ids[3], 10): 2,
    }
    assert bag(outputs.control.read(), "counter", "exec_type") == {
        (6, "A"): 1,
        (7, "A"): 1,
        (10, "A"): 1,
    }
    assert bag(outputs.quarantine.read(), "source_counter") == {("7",): 1, ("n/a",): 1}
    assert bag(outputs.dead_letters.read()) == {("A", "20240202", 2, 1, 0, False, 1): 1}


def test_multi_day_run_assigns_same_counters_as_daily_runs(spark, rough_dir):
    days = ["20240201", "20240202", "20240203"]
    ops_df, history_df = read_tables(
        spark, rough_dir, "production_ops", "posting_ledger"
    )

    def append_postings(ledger_df, posting_dates):
        postings_df = assign_batch_ids_and_counters(
            ops_df.where(ops_df.posting_date.isin(posting_dates)),
            ledger_df,
            "500",
            RUN_TS,
        )
        return materialize(ledger_df.unionByName(build_ledger_rows(postings_df)))

    single_run_df = append_postings(history_df, days)
    daily_runs_df = reduce(append_postings, days, history_df)
    assert single_run_df.count() > history_df.count()
    assert bag(single_run_df.drop("batch_id")) == bag(daily_runs_df.drop("batch_id"))


def test_interrupted_repost_resumes_without_duplicates(spark, store):
    history = [
        {"order_no": order, "status": status}
        for order, status in [("A", "002"), ("B", "003"), ("C", "002")]
    ]
    ops_df = make_production_ops(
        spark,
        [(order, "20240131", "1", None) for order in "ABC"]
        + [("A", "20240201", "1", None)],
    )
    job = ConfirmationJob(spark, store, ledger(spark, history))
    orders_df = table(spark, "order_no string", [("A",), ("B",)])
    with pytest.raises(Crash), crashing_after(5):
        job.repost(ops_df, "500", orders_df, RUN_TS)
    job.repost(ops_df, "500", orders_df, datetime(2024, 2, 6))
    assert bag(job.outputs.headers.read(), *ORDER_DAY_KEY, "counter") == {
        ("A", "20240131", 2): 1
    }


def test_client_without_history_requires_initial_day(spark, store):
    job = ConfirmationJob(spark, store)
    ops_df = make_production_ops(spark, [("A", "20240201", "1", None)])
    assert job.outputs.headers.read(job.post(ops_df, "500", RUN_TS)).isEmpty()
    run_id = job.post(
        ops_df, "500", datetime(2024, 2, 6), initial_day=date(2024, 1, 31)
    )
    assert bag(job.outputs.headers.read(run_id), "counter") == {(1,): 1}


def test_empty_client_raises_before_any_write(spark, tmp_path):
    job = ConfirmationJob(spark, str(tmp_path))
    with pytest.raises(MissingParameterError):
        job.run_nightly(
            parameters(spark, ""),
            "1031",
            make_erp_results(spark, []),
            make_production_ops(spark, []),
            RUN_TS,
        )
    with pytest.raises(MissingParameterError):
        job.settle(make_erp_results(spark, []), "", "1031", RUN_TS)
    assert list(tmp_path.iterdir()) == []


def test_each_order_day_has_unique_batch_id(spark, rough_dir):
    rows = order_day_batch_ids(spark, rough_dir).collect()
    expected = (
        connect(rough_dir)
        .sql("SELECT DISTINCT order_no, posting_date FROM production_ops")
        .fetchall()
    )
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert len({row.batch_id for row in rows}) == len(rows)


def area_under_curve(scores, labels):
    n_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2)
        / n_positives
        / (~labels).sum()
    )


def test_risk_score_beats_missing_lot_baseline_on_holdout_auc(spark, large_dir):
    missing_lots = connect(large_dir).sql("""SELECT order_no, posting_date,
            count(*) FILTER (len(list_filter(components, lambda c: c.material_lot IS NULL)) > 0) > 0 AS lacks_lot
        FROM production_ops GROUP BY ALL""")
    scored_pdf = (
        queries.posting_rejection_risk(spark, large_dir)
        .toPandas()
        .merge(missing_lots.df())
    )
    labeled_pdf = scored_pdf.dropna(subset="rejected").astype({"rejected": bool})
    assert (
        scored_pdf.risk.between(0, 1).all()
        and scored_pdf.posting_date.min() == "20240120"
    )
    assert area_under_curve(labeled_pdf.risk, labeled_pdf.rejected) > area_under_curve(
        labeled_pdf.lacks_lot, labeled_pdf.rejected
    )


def test_labels_after_cutoff_are_reported_but_excluded_from_training(spark):
    ops_df = make_production_ops(
        spark,
        [("A", "20240131", "1", [{"material": "wafer"}]), ("B", "20240131", "1", None)],
    )
    history = [
        {"order_no": "A", "status": "002"},
        {"order_no": "A", "status": "003", "batch_id": "20240202000000000000"},
        {"order_no": "B", "status": "003"},
    ]
    scored_df = score_rejection_risk(
        ops_df, ledger(spark, history), "500", learn_before=date(2024, 1, 20)
    )
    assert bag(scored_df, "order_no", "rejected", "risk") == Counter(
        [("A", True, 0.5), ("B", False, 0.5)]
    )


def test_unseen_features_after_cutoff_do_not_change_other_risk_scores(spark):
    op_rows = [(order, "20240131", "1", None) for order in "ABC"] + [
        ("D", "20240202", "1", None)
    ]
    history_df = ledger(
        spark, [{"order_no": order, "status": "003"} for order in "ABC"]
    )
    unseen_feature_df = table(
        spark,
        "production_ops",
        [{"order_no": "E", "posting_date": "20240202", "rework_flag": "Y"}],
    )
    base_scores, extended_scores = (
        dict(
            score_rejection_risk(ops_df, history_df, "500", date(2024, 2, 1))
            .select("order_no", "risk")
            .collect()
        )
        for ops_df in (
            make_production_ops(spark, op_rows),
            make_production_ops(spark, op_rows).union(unseen_feature_df),
        )
    )
    assert base_scores == {"D": pytest.approx(0.5 / 4)} and extended_scores == {
        "D": base_scores["D"],
        "E": base_scores["D"],
    }
