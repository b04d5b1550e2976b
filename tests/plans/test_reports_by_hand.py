"""Tests for each report on small synthetic inputs, with expected results computed by hand rather than by SQL."""

from datetime import date, datetime
from decimal import Decimal
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotloom.plans.closing import queries as closing
from lotloom.plans.confirmations import queries as confirmations
from lotloom.plans.genealogy import queries as genealogy
from lotloom.plans.holds import queries as holds
from lotloom.plans.production import queries as production
from lotloom.plans.replicas import queries as replicas
from lotloom.plans.sensors import queries as sensors
from lotloom.plans.stock import queries as stock
from lotloom.plans.yields import queries as yields
from lotloom.sources.tables import SCHEMAS, table_path
from tests.comparing import running_ahead


class ReportCase(NamedTuple):
    """A report test case: non-empty input tables, columns to compare, and expected rows after the ``where`` filter."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    where: str = "true"


def rows(names, *values, **shared):
    return [shared | dict(zip(names.split(), row)) for row in values]


def feb(day, hour=0, minute=0):
    return datetime(2024, 2, day, hour, minute)


def readings(*points):
    formatted_points = ((str(ts), value) for ts, value in points)
    return {
        "sensor_readings": rows(
            "read_time reading", *formatted_points, feed="ads", device_no="d"
        )
    }


def uses(*lots):
    return [{"material": "wafer", "material_lot": lot} for lot in lots]


MO_A = "MO-00000000A"
MO_B = "MO-00000000B"
MO_C = "MO-00000000C"
OK = "<result>success</result>"
LOCKED = "<result>fail</result><sysmsg>lock {}</sysmsg>"

SENSOR_SERIES = readings(
    (feb(25, 8), 1),
    (feb(25, 8, 5), 3),
    (feb(25, 8, 45), 7),
    (feb(25, 9, 45), 7),
    (feb(25, 10, 46), 9),
)
# The baseline has ten readings of 9, ten of 11 and one of 10, giving a mean of 10 and a standard deviation of 1.
READINGS_WITH_OUTLIERS = readings(
    *((feb(25, 8), v) for v in [9, 11] * 10 + [10]),
    (feb(25, 9), 12.9),
    (feb(25, 9, 1), 6.5),
)
RUNS = rows(
    "lot_no start_ts",
    ("L1", feb(25, 8)),
    ("L2", feb(26)),
    received_ts=feb(25, 8, 45),
    device_no="d",
    status="02",
)

HOLD_TABLES = {
    "hold_log": rows(
        "seq op hold_no hold_time release_time",
        (1, "BASE", "H1", str(feb(1)), str(feb(3))),
        (2, "INSERT", "H2", str(feb(2, 12)), str(feb(3, 12))),
        (3, "INSERT", "H3", str(feb(29, 6)), "None"),
        (4, "INSERT", "H4", str(feb(10)), None),
        (5, "DELETE", "H4", str(feb(10)), None),
        (0, "DELETE", "H2", None, None),
        lot_no="L",
        hold_code="Q",
        modify_ts=feb(1),
    ),
    "wip_lots": rows(
        "received_ts", (feb(2, 13),), (feb(3, 12),), lot_no="L", status="02"
    ),
}

POSTING_DEFAULTS = {
    "client": "500",
    "order_no": "A",
    "exec_type": "A",
    "posting_date": "20240301",
}
LEDGER_TABLES = {
    "posting_ledger": rows(
        "batch_id counter status",
        ("1", 1, "003"),
        ("2", 1, "002"),
        ("2", 4, "001"),
        **POSTING_DEFAULTS,
    ),
    "erp_results": rows(
        "batch_id counter status",
        ("1", "01", "E"),
        ("2", "04", "F"),
        ("3", "07", "F"),
        **POSTING_DEFAULTS,
    ),
    "production_ops": rows(
        "order_no posting_date good_qty",
        *[("A", "20240301", 4)] * 2,
        ("B", "20240302", 5),
    ),
}

STOCK_TABLES = {
    "work_orders": rows("mo_no order_no", (MO_A, "A"), plant="1031", planner="3AA"),
    "stock_docs": rows(
        "doc_type batch_id event_ts",
        *[("RECEIPT", f"R{day}", feb(day)) for day in (2, 3, 4, 6)],
        ("RETURN_HEAD", "R3", None),
        ("RETURN_LINE", "R3", feb(4, 1)),
        **{
            "client": "500",
            "plant": "1031",
            "order_no": "A",
            "material": "M",
            "receipt_no": "1",
            "status": "F",
        },
    ),
    "pack_lines": rows(
        "batch_id box_no box_qty",
        *[
            ("R2", "B2", 5),
            ("R2", "B2", 5),
            ("R3", "B3", 7),
            ("R4", "B4", None),
            ("R9", "B4", 1),
        ],
        **{"order_no": "A", "material": "M", "receipt_no": "1"},
    ),
    "mes_calls": rows(
        "transaction_id run_ts box_no event_ts body",
        ("1", feb(5), "B3", feb(3), LOCKED.format(17)),
        ("2", feb(5), "B4", feb(4), LOCKED.format(4)),
        ("3", feb(6), "B4", feb(4), OK),
        **{"order_no": "A", "direction": "IN", "http_code": 200},
    ),
}

# Order B consumes a lot from A, and C consumes a lot from B. A's lot has an open hold.
PRODUCTION_TABLES = {
    "work_orders": rows(
        "mo_no order_no",
        (MO_A, "A"),
        (MO_B, "B"),
        (MO_C, "C"),
        mo_state="99",
        product_no="P",
    ),
    "production_ops": rows(
        "order_no op_no good_qty scrap_qty components",
        ("B", "10", 6, 2, uses(f"{MO_A}-1", "bought")),
        ("C", "20", 2, None, uses(f"{MO_B}-1", "bought", None)),
    ),
    "wip_lots": rows(
        "lot_no qty",
        (f"{MO_B}-1", 4),
        (f"{MO_B}-2", 3),
        status="02",
        received_ts=feb(29, 8),
    ),
    "hold_log": rows("seq op lot_no hold_no", (1, "INSERT", f"{MO_A}-1", "H")),
}

YIELD_TABLES = {
    "wip_lots": rows(
        "lot_no pnp_input pnp_output pnp_yield",
        *[
            ("L1", 100, 50, 83),
            ("L2", 300, 300, 90),
            *(("L3", 0, 0, rate) for rate in (91, 92, 93, 94, 95, 96)),
        ],
        **{"status": "02", "product_no": "P", "received_ts": feb(28)},
    )
}

LABEL_TABLES = {
    "label_log": rows(
        "seq op qty modify_ts",
        *[
            (1, "BASE", 5, feb(1)),
            (2, "UPDATE-DEL", 4, feb(3)),
            (3, "UPDATE-INS", 6, feb(3)),
            (4, "insert", 7, feb(5)),
        ],
        lot_no="L",
    ),
    "wip_lots": rows(
        "lot_no received_ts",
        ("L", feb(2)),
        ("L", feb(3)),
        ("K", feb(3)),
        status="02",
        qty=5,
    ),
}

CASES = {
    sensors.sensor_gaps: ReportCase(
        SENSOR_SERIES,
        "gap_start gap_end gap_seconds",
        [(feb(25, 9, 45), feb(25, 10, 46), 3660)],
    ),
    sensors.sensor_resample: ReportCase(
        SENSOR_SERIES,
        "slot_start reading_count slot_value slots_since_reading",
        [
            (feb(25, 8), 2, 2, 0),
            (feb(25, 8, 15), 0, 2, 1),
            (feb(25, 8, 30), 0, 2, 2),
            (feb(25, 8, 45), 1, 7, 0),
        ],
        where="hour(slot_start) = 8",
    ),
    sensors.sensor_excursions: ReportCase(
        READINGS_WITH_OUTLIERS, "reading baseline_mean baseline_sd", [(6.5, 10, 1)]
    ),
    sensors.lot_sensor_exposure: ReportCase(
        SENSOR_SERIES | {"wip_lots": RUNS},
        "lot_no reading_count mean_reading max_reading",
        [("L1", 2, 2, 3), ("L2", 0, None, None)],
    ),
    holds.open_holds_by_day: ReportCase(
        HOLD_TABLES,
        "report_day hold_count oldest_hold_ts",
        [
            (date(2024, 2, 1), 1, feb(1)),
            (date(2024, 2, 2), 1, feb(1)),
            (date(2024, 2, 3), 1, feb(2, 12)),
        ]
        + [(date(2024, 3, 1), 1, feb(29, 6)), (date(2024, 3, 2), 1, feb(29, 6))],
    ),
    holds.hold_durations: ReportCase(
        HOLD_TABLES,
        "hold_count open_count median_seconds max_seconds",
        [(3, 1, 86_400, 172_800)],
    ),
    holds.lot_hold_spans: ReportCase(
        HOLD_TABLES,
        "span_start span_end hold_count",
        [(feb(1), feb(3, 12), 2), (feb(29, 6), None, 1)],
    ),
    holds.receipts_during_hold: ReportCase(
        HOLD_TABLES, "received_ts hold_count first_hold_no", [(feb(2, 13), 2, "H1")]
    ),
    replicas.hold_replica_drift: ReportCase(
        HOLD_TABLES, "hold_no phased_count ordered_count", [("H2", 0, 1)]
    ),
    confirmations.ledger_counter_audit: ReportCase(
        LEDGER_TABLES,
        "finding first_counter last_counter batch_count",
        [("REUSED", 1, 1, 2), ("GAP", 2, 3, 0)],
    ),
    confirmations.ledger_result_audit: ReportCase(
        LEDGER_TABLES,
        "batch_id counter finding",
        [
            ("1", 1, "CONTRADICTED"),
            ("2", 1, "NO_RESULT"),
            ("2", 4, "UNSETTLED"),
            ("3", 7, "NO_LEDGER"),
        ],
    ),
    confirmations.daily_posting_balance: ReportCase(
        LEDGER_TABLES,
        "posting_day pending_qty unposted_qty",
        [(date(2024, 3, 1), 8, 0), (date(2024, 3, 2), 0, 5)],
    ),
    confirmations.catch_up_days: ReportCase(
        LEDGER_TABLES,
        "posting_day op_rows",
        [(date(2024, 3, 2), 1), (date(2024, 3, 3), 0)],
    ),
    stock.missed_receipts: ReportCase(
        STOCK_TABLES,
        "box_no attempts reason",
        [("B2", 0, "NEVER_SENT"), ("B3", 1, "FAILED")],
    ),
    stock.suppressed_returns: ReportCase(
        STOCK_TABLES, "event_ts first_in_out_ts read_again", [(feb(4, 1), feb(3), True)]
    ),
    stock.daily_receipt_totals: ReportCase(
        STOCK_TABLES,
        "box_count day_qty month_to_date_qty",
        [(1, 5, 5), (1, 7, 12), (1, 0, 12)],
    ),
    stock.receipt_pack_audit: ReportCase(
        STOCK_TABLES,
        "batch_id finding",
        [
            ("R6", "NO_BOX"),
            ("R9", "NO_RECEIPT"),
            ("R9", "SHARED_BOX"),
            ("R4", "SHARED_BOX"),
        ],
    ),
    stock.returns_to_receipts: ReportCase(
        STOCK_TABLES, "batch_id receipt_batch_id seconds_in_stock", [("R3", "R4", 3600)]
    ),
    stock.command_retry_history: ReportCase(
        STOCK_TABLES,
        "box_no attempts last_message recovered_ts",
        [("B3", 1, "lock 17", None), ("B4", 2, "lock 4", feb(6))],
    ),
    stock.top_failure_messages: ReportCase(
        STOCK_TABLES,
        "run_day place cause failures",
        [(date(2024, 2, 5), 1, "lock #", 2)],
    ),
    stock.stock_on_hand: ReportCase(
        STOCK_TABLES,
        "boxes_received boxes_in_stock stock_outs last_transaction_id",
        [(1, 1, 0, "3")],
    ),
    closing.closing_window_plan: ReportCase(
        PRODUCTION_TABLES,
        "kind end_day receipt_rows order_count",
        [("previous_day", date(2024, 2, 29), 0, 0)]
        + [(kind, date(2024, 3, 1), 2, 1) for kind in ("closing", "month_to_date")],
        where="run_date = DATE '2024-02-29'",
    ),
    closing.order_lifecycle: ReportCase(
        PRODUCTION_TABLES,
        "order_no scrap_qty received_qty",
        [("A", 0, 0), ("B", 2, 7), ("C", 0, 0)],
    ),
    production.scrap_by_product_and_operation: ReportCase(
        PRODUCTION_TABLES,
        "grain op_no scrap_share",
        [
            ("OPERATION", "10", 0.25),
            ("OPERATION", "20", 0),
            ("PRODUCT", None, 0.2),
            ("TOTAL", None, 0.2),
        ],
    ),
    production.material_where_used: ReportCase(
        PRODUCTION_TABLES, "made_by_order use_count", [("A", 1), ("B", 1), (None, 2)]
    ),
    production.frequent_components_approx: ReportCase(
        PRODUCTION_TABLES,
        "component_value use_estimate total_uses",
        [("wafer", 5, 5), ("bought", 2, 4)],
        "use_estimate > 1",
    ),
    genealogy.trace_held_material: ReportCase(
        PRODUCTION_TABLES, "order_no hops", [("B", 1), ("C", 2)]
    ),
    genealogy.order_families: ReportCase(
        PRODUCTION_TABLES, "family_id family_size", [("A", 3)] * 3
    ),
    genealogy.order_genealogy: ReportCase(
        PRODUCTION_TABLES,
        "order_no ancestor_order_no hops is_origin",
        [("B", "A", 1, True), ("C", "A", 2, True), ("C", "B", 1, False)],
    ),
    yields.yield_summary_report: ReportCase(
        YIELD_TABLES,
        "week_start yield_pct",
        [(date(2024, 2, 26), 87.5), (None, 87.5)] * 4,
    ),
    yields.low_yield_lots: ReportCase(YIELD_TABLES, "lot_no q1 q3", [("L1", 90, 94)]),
    replicas.label_history: ReportCase(
        LABEL_TABLES,
        "version_no qty valid_to is_current",
        [(1, 5, feb(3), False), (2, 6, None, True)],
    ),
    replicas.label_at_receipt: ReportCase(
        LABEL_TABLES,
        "label_seq verdict",
        [(1, "MATCH"), (3, "DIFFERENT"), (None, "NO_LABEL")],
    ),
    replicas.change_log_audit: ReportCase(
        LABEL_TABLES, "seq problem", [(2, "STALE_IMAGE"), (4, "UNKNOWN_OP")]
    ),
    replicas.lot_timeline: ReportCase(
        LABEL_TABLES,
        "step_no seq",
        [(1, None), (2, 2), (3, 3), (4, None), (5, 4)],
        where="lot_no = 'L'",
    ),
}


@pytest.fixture(scope="module")
def hand_checks(request, spark, tmp_path_factory):
    data_dirs = {query: str(tmp_path_factory.mktemp("tables")) for query in CASES}
    arrow_schemas = {
        name: to_arrow_schema(StructType.fromDDL(schema))
        for name, schema in SCHEMAS.items()
    }

    def normalize_row(row):
        return [
            (
                round(float(value), 9)
                if isinstance(value, int | float | Decimal)
                else value
            )
            for value in row
        ]

    def check_report(query):
        case = CASES[query]
        for name, schema in arrow_schemas.items():
            pq.write_table(
                pa.Table.from_pylist(case.tables.get(name, []), schema),
                table_path(data_dirs[query], name),
            )
        actual = (
            query(spark, data_dirs[query])
            .where(case.where)
            .select(*case.columns.split())
            .collect()
        )
        assert sorted(map(normalize_row, actual), key=str) == sorted(
            map(normalize_row, case.expected), key=str
        )

    with running_ahead(request, check_report) as futures:
        yield futures


@pytest.mark.parametrize("query", CASES)
def test_report_matches_hand_computed_rows(request, hand_checks, query):
    hand_checks[request.node.nodeid].result()
