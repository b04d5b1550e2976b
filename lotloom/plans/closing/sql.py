"""DuckDB reference SQL for the closing queries. Tests compare the Spark results against it."""

_RECEIVED_CTE = "received AS (SELECT *, left(lot_no, 12) AS mo_no FROM wip_lots WHERE status = '02')"

_SUMMARY_COLUMNS = """
order_no, count(lot_no) AS item_count, bool_and(order_qty IS NOT NULL) AS header_ok,
    count(lot_no) = count(qty) AS items_ok"""


def _closings_sql(begin: str, end: str, with_first_day: bool = False) -> str:
    in_period = f"received_ts >= {begin} AND received_ts < {end}"
    first_day_column = (
        f", (min(received_ts) FILTER ({in_period}))::DATE AS first_day"
        if with_first_day
        else ""
    )
    return f"""
WITH {_RECEIVED_CTE}
SELECT {_SUMMARY_COLUMNS}{first_day_column} FROM work_orders JOIN received USING (mo_no)
WHERE mo_state = '99' AND order_no IS NOT NULL AND mo_no IN (SELECT mo_no FROM received WHERE {in_period})
GROUP BY order_no"""


_LAST_CLOSING_DAY = """(
    SELECT max(closed_ts)::DATE FROM work_orders
    WHERE order_no IN (SELECT order_no FROM work_orders WHERE plant = '1031' AND planner = '3AA'))"""

DAILY_CLOSINGS_WITHOUT_IDS = _closings_sql("DATE '2024-02-28'", "DATE '2024-03-01'")

MONTH_CLOSINGS_WITHOUT_IDS = _closings_sql("DATE '2024-02-01'", "DATE '2024-03-02'")

REMAINING_CLOSINGS_WITHOUT_IDS = f"""
WITH daily AS ({DAILY_CLOSINGS_WITHOUT_IDS})
SELECT *, order_no IN (SELECT order_no FROM daily) AS retried FROM ({MONTH_CLOSINGS_WITHOUT_IDS})
ANTI JOIN (FROM daily WHERE header_ok AND items_ok) USING (order_no)
ANTI JOIN (FROM work_orders WHERE closed_ts IS NOT NULL) USING (order_no)"""

CATCH_UP_CLOSINGS_WITHOUT_IDS = _closings_sql(
    _LAST_CLOSING_DAY, "DATE '2024-02-29'", with_first_day=True
)

LISTED_CLOSINGS_WITHOUT_IDS = f"""
WITH {_RECEIVED_CTE}
SELECT {_SUMMARY_COLUMNS} FROM work_orders LEFT JOIN received USING (mo_no)
WHERE order_no IN (SELECT order_no FROM work_orders WHERE mo_state = '99' AND closed_ts IS NULL) GROUP BY order_no"""

CHECK_QUANTITIES = f"""
WITH {_RECEIVED_CTE}
SELECT mo_no, order_no, mo_state, received_qty, order_qty AS ordered_qty
FROM (SELECT mo_no, sum(qty)::DECIMAL(28,3) AS received_qty FROM received GROUP BY ALL)
FULL JOIN work_orders USING (mo_no)
WHERE received_qty IS DISTINCT FROM order_qty"""

WINDOWS_CTE = """
windows AS (
    SELECT d AS run_date, 'previous_day' AS kind, d - 1 AS begin_day, d AS end_day FROM run_dates
    UNION ALL SELECT d, 'closing', d - 1, if(d = last_day(d), d + 1, d) FROM run_dates
    UNION ALL SELECT d, 'month_to_date', date_trunc('month', d - 1)::DATE, d + 1 FROM run_dates)"""

CLOSING_WINDOW_PLAN = f"""
WITH {_RECEIVED_CTE},
run_dates AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-03-02', INTERVAL 1 DAY))::DATE AS d),
{WINDOWS_CTE}
SELECT run_date, kind, begin_day, end_day, count(lot_no) AS receipt_rows,
    count(DISTINCT order_no) FILTER (mo_state = '99') AS order_count
FROM windows LEFT JOIN (received LEFT JOIN work_orders USING (mo_no))
    ON received_ts >= begin_day AND received_ts < end_day
GROUP BY ALL"""

ORDER_LIFECYCLE = f"""
WITH {_RECEIVED_CTE},
orders AS (
    SELECT order_no, count(*) FILTER (mo_state = '99') > 0 AS completed, sum(order_qty) AS ordered,
        max(closed_ts) AS closed_ts
    FROM work_orders WHERE order_no IS NOT NULL GROUP BY ALL)
SELECT order_no, completed, coalesce(ordered, 0)::DECIMAL(28,3) AS ordered_qty,
    (SELECT min(event_ts) FROM production_ops p WHERE p.order_no = o.order_no) AS first_op_ts,
    (SELECT max(event_ts) FROM production_ops p WHERE p.order_no = o.order_no) AS last_op_ts,
    (SELECT coalesce(sum(p.scrap_qty), 0)::DECIMAL(28,3) FROM production_ops p
     WHERE p.order_no = o.order_no) AS scrap_qty,
    (SELECT count(*) FROM posting_ledger l
     WHERE l.order_no = o.order_no AND client = '500' AND status = '001') AS pending_postings,
    (SELECT coalesce(sum(qty), 0)::DECIMAL(28,3) FROM received JOIN work_orders w USING (mo_no)
     WHERE w.order_no = o.order_no) AS received_qty,
    (SELECT count(DISTINCT box_no) FROM pack_lines p WHERE p.order_no = o.order_no AND box_no <> '') AS box_count,
    closed_ts
FROM orders o"""
