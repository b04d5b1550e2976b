"""Generate a copy of the sample tables with edge cases that still conform to their schemas.

All injected data is synthetic: hot keys, heavily duplicated rows, nulls, boundary timestamps and strings
that need escaping in CSV, XML and SQL.
"""

from pathlib import Path

from lotloom.sources.tables import table_path
from tests.comparing import connect

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    'say "hi", twice',
    "it's'; DROP TABLE t; --",
    "two\nlines",
    "carriage\r\nreturn\r",
    "back\\slash\\",
    "]]> & <b>",
    "#7",
    "晶圓 😀 a/b*c%2F~+=",
    "None",
    "x" * 300,
]
EDGE_CASE_TIMESTAMPS = [
    "2024-02-25 00:00:00",
    "2024-03-10 02:30:00",
    "1969-12-31 23:59:59",
    "9999-12-31 23:59:59",
    "0000-01-01 00:00:00",
    "2024-02-30 10:00:00",
    "2024-02-25 24:00:00",
    "2024-02-25 10:00:00 ",
    "2024-02-25 10:00:00\n",
    "2024-2-25 10:00:00",
]
EDGE_CASE_COUNTERS = ["007", "+1", " 1", "1\n", "１", "9" * 9, "9" * 10, "9" * 19]

_HOT_ORDER = "'007999999990'"
_HOT_WORK_ORDER = "'MH00-0000000'"
_HOT_LOT = "'MH00-0000000-001'"


def _replace_one_in_n(period: int, column: str, value: str) -> str:
    return f"if(hash(n, '{column}') % {period} = 0, {value}, {column}) AS {column}"


def _inject_edge_cases(column: str, pool: str = "texts") -> str:
    return _replace_one_in_n(
        8,
        column,
        f"getvariable('{pool}')[(hash(n) % len(getvariable('{pool}')))::INT + 1]",
    )


def _inject_midnight_or_null(column: str) -> str:
    return _replace_one_in_n(
        10,
        column,
        f"if(n % 3 = 0, NULL, date_trunc('day', {column}) + to_microseconds(n % 3 - 1))",
    )


_SKEWED_RECEIPT_ORDER_EXPR = f"if(hash(batch_id) % 3 = 0 AND order_no IS NOT NULL, {_HOT_ORDER}, order_no) AS order_no"
_SKEWED_POSTING_ORDER_EXPR = (
    f"if(hash(order_no) % 3 = 0, {_HOT_ORDER}, order_no) AS order_no"
)

# Table name -> (column replacement expressions, whether rows may be duplicated).
_TABLE_PERTURBATIONS = {
    "work_orders": (
        [
            f"if(n = 1, {_HOT_WORK_ORDER}, mo_no) AS mo_no",
            f"CASE WHEN n <= 3 THEN {_HOT_ORDER} WHEN n > 5 THEN order_no END AS order_no",
            "if(n = 1, '99', mo_state) AS mo_state",
            "if(n = 1, '1031', plant) AS plant",
            "if(n = 1, '3AA', planner) AS planner",
            "if(n = 1, ['D', NULL], statuses) AS statuses",
            _replace_one_in_n(9, "order_qty", "NULL"),
            _replace_one_in_n(9, "product_no", "NULL"),
        ],
        False,
    ),
    "stock_docs": (
        [
            _SKEWED_RECEIPT_ORDER_EXPR,
            _inject_midnight_or_null("event_ts"),
            _replace_one_in_n(20, "material", "NULL"),
        ],
        True,
    ),
    "pack_lines": (
        [
            _SKEWED_RECEIPT_ORDER_EXPR,
            _inject_edge_cases("box_no"),
            _replace_one_in_n(20, "material", "NULL"),
        ],
        True,
    ),
    "mes_calls": (
        [
            _replace_one_in_n(3, "order_no", _HOT_ORDER),
            _inject_edge_cases("box_no"),
            _inject_midnight_or_null("event_ts"),
        ],
        True,
    ),
    "production_ops": (
        [
            _SKEWED_POSTING_ORDER_EXPR,
            _replace_one_in_n(60, "counter", "getvariable('counters')[n % 8 + 1]"),
            _replace_one_in_n(90, "op_no", "NULL"),
        ],
        True,
    ),
    "posting_ledger": (
        [
            _SKEWED_POSTING_ORDER_EXPR,
            _replace_one_in_n(4, "status", "['001', '002', '004', '009'][n % 4 + 1]"),
        ],
        False,
    ),
    "erp_results": (
        [
            _SKEWED_POSTING_ORDER_EXPR,
            _inject_edge_cases("counter", "counters"),
            _replace_one_in_n(15, "status", "NULL"),
        ],
        True,
    ),
    "wip_lots": (
        [
            _replace_one_in_n(
                3, "lot_no", f"if(n % 20 = 0, {_HOT_WORK_ORDER}[:11], {_HOT_LOT})"
            ),
            _replace_one_in_n(3, "device_no", "'HUB/01'"),
            _replace_one_in_n(12, "qty", "if(n % 2 = 0, -qty, NULL)"),
            _inject_midnight_or_null("received_ts"),
            _replace_one_in_n(2, "remark", "getvariable('texts')[n % 13 + 1]"),
            _replace_one_in_n(5, "pnp_output", "pnp_output + 1"),
        ],
        True,
    ),
    "label_log": (
        [
            _replace_one_in_n(3, "lot_no", _HOT_LOT),
            _inject_edge_cases("label_text"),
            _inject_edge_cases("mfg_date", "times"),
        ],
        False,
    ),
    "hold_log": (
        [
            _replace_one_in_n(3, "lot_no", _HOT_LOT),
            _replace_one_in_n(15, "hold_no", "hold_no || ' '"),
            _inject_edge_cases("hold_desc"),
            _inject_edge_cases("hold_time", "times"),
            _inject_edge_cases("release_time", "times"),
        ],
        False,
    ),
    "time_settings": (
        [
            _replace_one_in_n(3, "process_no", "'RT00-00000'"),
            _inject_edge_cases("area_no"),
            _inject_edge_cases("formula"),
        ],
        False,
    ),
    "sensor_readings": (
        [
            "CASE WHEN n <= 13 THEN getvariable('texts')[n] WHEN hash(device_no) % 4 > 0 THEN 'HUB/01' "
            "ELSE device_no END AS device_no",
            _replace_one_in_n(400, "read_time", "getvariable('times')[n % 10 + 1]"),
            _replace_one_in_n(2, "reading", "round(reading, -2)"),
        ],
        True,
    ),
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    connection = connect(source_dir)
    for name, pool in {
        "texts": EDGE_CASE_TEXTS,
        "times": EDGE_CASE_TIMESTAMPS,
        "counters": EDGE_CASE_COUNTERS,
    }.items():
        connection.execute(f"SET VARIABLE {name} = ?", [pool])
    for table, (replacements, allow_duplicates) in _TABLE_PERTURBATIONS.items():
        copy_count_expr = (
            "CASE WHEN n = 50 THEN 80 WHEN n % 25 = 0 THEN 2 ELSE 1 END"
            if allow_duplicates
            else "1"
        )
        connection.sql(
            f"""
            WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY hash(original)) AS n FROM {table} original),
            repeated AS (SELECT *, unnest(range({copy_count_expr})) AS copy FROM numbered)
            SELECT * EXCLUDE (n, copy) REPLACE ({", ".join(replacements)}) FROM repeated"""
        ).write_parquet(table_path(str(target_dir), table))
