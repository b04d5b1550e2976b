"""DuckDB reference SQL for the stock queries. Tests compare the Spark results against it."""


def received_boxes_sql(condition: str, extra_columns: str = "") -> str:
    """Build a query for the IN and IN_OUT rows of receipts (aliased as ``d``) that match ``condition``."""
    return f"""
    SELECT DISTINCT {extra_columns} d.order_no, p.box_no, p.customer_lot, d.event_ts,
        CASE WHEN d.batch_id IN (SELECT batch_id FROM stock_docs WHERE doc_type = 'RETURN_HEAD' AND plant = '1031')
            THEN 'IN_OUT' ELSE 'IN' END AS direction
    FROM stock_docs d JOIN pack_lines p USING (batch_id, order_no, material, receipt_no)
    WHERE d.doc_type = 'RECEIPT' AND d.status = 'F' AND d.client = '500' AND d.plant = '1031' AND p.box_no <> ''
        AND ({condition})
        AND d.order_no NOT IN (
            SELECT order_no
            FROM (SELECT order_no, unnest(statuses) AS line FROM work_orders WHERE plant = '1031')
            WHERE order_no IS NOT NULL GROUP BY order_no HAVING count(*) = count(*) FILTER (line = 'D'))"""


def _extract_element_sql(tag: str) -> str:
    pattern = f"'(?s)<{tag}>(.*?)</{tag}>'"
    return f"CASE WHEN regexp_matches(decoded, {pattern}) THEN regexp_extract(decoded, {pattern}, 1) END"


_IS_PLANNED = "d.order_no IN (SELECT order_no FROM work_orders WHERE plant = '1031' AND planner = '3AA')"


def feed_sql(receipt_cursor: str, return_cursor: str) -> str:
    """Build the CTEs ending in ``feed``, which holds the net movements after the two cursors."""
    return f"""
boxes AS ({received_boxes_sql(f"{_IS_PLANNED} AND d.event_ts > {receipt_cursor}")}),
outs AS (
    SELECT DISTINCT order_no, max(event_ts) AS event_ts FROM stock_docs d
    WHERE doc_type = 'RETURN_LINE' AND client = '500' AND plant = '1031' AND event_ts > {return_cursor}
        AND {_IS_PLANNED}
    GROUP BY batch_id, order_no),
feed AS (
    SELECT order_no, box_no, event_ts, direction FROM boxes
    UNION ALL
    SELECT order_no, NULL, event_ts, 'OUT' FROM outs o
    WHERE NOT EXISTS (
        FROM boxes b WHERE b.direction = 'IN_OUT' AND b.order_no = o.order_no AND b.event_ts < o.event_ts))"""


_FEED_CTES = feed_sql("TIMESTAMP '2024-02-01'", "TIMESTAMP '2024-02-01'")

COMMANDS_CTE = """
commands AS (
    SELECT order_no, box_no, event_ts, direction AS movement, 0 AS step, 'IN' AS direction
    FROM feed WHERE direction <> 'OUT'
    UNION ALL
    SELECT order_no, box_no, event_ts, direction, (direction = 'IN_OUT')::INT, 'OUT'
    FROM feed WHERE direction <> 'IN')"""

EVALUATED_CALLS_CTES = f"""
calls AS (
    SELECT *, {_extract_element_sql("result")} AS result, coalesce({_extract_element_sql("sysmsg")}, 'XML') AS message,
        coalesce(http_code = 200 AND result = 'success', false) AS ok
    FROM (SELECT DISTINCT *, replace(replace(body, '&lt;', '<'), '&gt;', '>') AS decoded FROM mes_calls)),
cursors AS (
    SELECT date_trunc('second', max(event_ts) FILTER (direction = 'IN')) AS receipts,
        coalesce(date_trunc('second', max(event_ts) FILTER (direction = 'OUT')), receipts) AS returned
    FROM calls WHERE ok)"""

STOCK_MOVEMENTS = f"WITH {_FEED_CTES} FROM feed"

STOCK_COMMANDS = f"WITH {_FEED_CTES}, {COMMANDS_CTE} FROM commands"

EXTRACT_OUTCOMES = f"""
WITH {EVALUATED_CALLS_CTES}
SELECT transaction_id, result, message, ok AS ok_strict, coalesce(http_code = 200, false) AS ok_replay FROM calls"""

STOCK_CURSORS = f"""
WITH {EVALUATED_CALLS_CTES}
SELECT 'IN' AS direction, receipts AS cursor_ts FROM cursors UNION ALL SELECT 'OUT', returned FROM cursors"""

REBUILD_OUTCOME_LOG = f"""
WITH {EVALUATED_CALLS_CTES}
SELECT transaction_id, run_ts, direction, order_no, box_no, event_ts, if(ok, 'SUCCESS', 'FAIL') AS status, message
FROM calls QUALIFY NOT ok OR event_ts = max(event_ts) FILTER (ok) OVER (PARTITION BY run_ts, direction)"""

MISSED_RECEIPTS = f"""
WITH {EVALUATED_CALLS_CTES},
behind AS ({received_boxes_sql(f"{_IS_PLANNED} AND d.event_ts <= (SELECT receipts FROM cursors)")})
SELECT order_no, box_no, event_ts, count(DISTINCT transaction_id) AS attempts,
    if(attempts = 0, 'NEVER_SENT', 'FAILED') AS reason
FROM behind LEFT JOIN (FROM calls WHERE direction = 'IN') USING (order_no, box_no, event_ts)
GROUP BY order_no, box_no, event_ts HAVING count(*) FILTER (ok) = 0"""

SUPPRESSED_RETURNS = f"""
WITH {_FEED_CTES}
SELECT o.order_no, o.event_ts, min(b.event_ts) AS first_in_out_ts, count(*) AS earlier_in_outs,
    o.event_ts > (SELECT date_trunc('second', max(event_ts)) FROM feed WHERE direction <> 'IN') AS read_again
FROM outs o JOIN boxes b ON b.direction = 'IN_OUT' AND b.order_no = o.order_no AND b.event_ts < o.event_ts
GROUP BY o.order_no, o.event_ts"""

DAILY_RECEIPT_TOTALS = """
WITH receipts AS (
    SELECT batch_id, order_no, material, receipt_no, min(event_ts)::DATE AS receipt_day FROM stock_docs
    WHERE doc_type = 'RECEIPT' AND status = 'F' AND client = '500' AND plant = '1031' GROUP BY ALL),
days AS (
    SELECT material, receipt_day, count(DISTINCT box_no) AS box_count,
        sum(coalesce(box_qty, 0))::DECIMAL(28,3) AS day_qty
    FROM receipts JOIN (SELECT DISTINCT * FROM pack_lines) USING (batch_id, order_no, material, receipt_no)
    WHERE box_no <> '' AND receipt_day IS NOT NULL GROUP BY ALL)
SELECT *, (sum(day_qty) OVER month)::DECIMAL(28,3) AS month_to_date_qty FROM days
WINDOW month AS (PARTITION BY material, date_trunc('month', receipt_day) ORDER BY receipt_day)"""

RECEIPT_PACK_AUDIT = """
WITH receipts AS (SELECT DISTINCT batch_id, order_no, material, receipt_no FROM stock_docs WHERE doc_type = 'RECEIPT'),
boxes AS (SELECT DISTINCT batch_id, order_no, material, receipt_no, box_no FROM pack_lines WHERE box_no <> '')
SELECT *, 'NO_BOX' AS finding, 0::BIGINT AS box_count
FROM (FROM receipts EXCEPT SELECT * EXCLUDE box_no FROM boxes)
UNION ALL
SELECT * EXCLUDE box_no, 'NO_RECEIPT', count(*) FROM boxes b
WHERE NOT EXISTS (
    FROM receipts r WHERE r.batch_id = b.batch_id AND r.order_no = b.order_no AND r.receipt_no = b.receipt_no
        AND r.material IS NOT DISTINCT FROM b.material)
GROUP BY ALL
UNION ALL
SELECT * EXCLUDE box_no, 'SHARED_BOX', count(*)
FROM (FROM boxes QUALIFY count(*) OVER (PARTITION BY box_no) > 1) GROUP BY ALL"""

RETURNS_TO_RECEIPTS = """
WITH docs AS (
    FROM stock_docs WHERE client = '500' AND plant = '1031' AND order_no IS NOT NULL AND event_ts IS NOT NULL),
returned AS (
    SELECT batch_id, order_no, max(event_ts) AS return_ts FROM docs WHERE doc_type = 'RETURN_LINE' GROUP BY ALL)
SELECT t.*, r.batch_id AS receipt_batch_id, r.event_ts AS receipt_ts,
    (epoch_us(return_ts) - epoch_us(r.event_ts)) // 1000000 AS seconds_in_stock
FROM returned t LEFT JOIN (FROM docs WHERE doc_type = 'RECEIPT' AND status = 'F') r
    ON r.order_no = t.order_no AND r.event_ts <= return_ts
QUALIFY row_number() OVER (PARTITION BY t.batch_id, t.order_no ORDER BY r.event_ts DESC, r.batch_id DESC) = 1"""

COMMAND_RETRY_HISTORY = f"""
WITH {EVALUATED_CALLS_CTES},
marked AS (
    SELECT *, min(transaction_id) FILTER (NOT ok) OVER (PARTITION BY order_no, direction, box_no, event_ts) AS first_id
    FROM calls)
SELECT order_no, direction, box_no, event_ts, count(*) AS attempts, count(*) FILTER (NOT ok) AS failures,
    arg_min(run_ts, transaction_id) FILTER (NOT ok) AS first_failed_ts,
    arg_max(message, transaction_id) FILTER (NOT ok) AS last_message,
    arg_min(run_ts, transaction_id) FILTER (ok AND transaction_id > first_id) AS recovered_ts
FROM marked WHERE first_id IS NOT NULL GROUP BY ALL"""

STOCK_ON_HAND = f"""
WITH {EVALUATED_CALLS_CTES},
accepted AS (
    SELECT *, count(*) FILTER (direction = 'OUT') OVER backwards AS later_outs
    FROM calls WHERE ok WINDOW backwards AS (PARTITION BY order_no ORDER BY transaction_id DESC))
SELECT order_no, count(DISTINCT box_no) FILTER (direction = 'IN') AS boxes_received,
    count(DISTINCT box_no) FILTER (direction = 'IN' AND later_outs = 0) AS boxes_in_stock,
    count(*) FILTER (direction = 'OUT') AS stock_outs, max(transaction_id) AS last_transaction_id
FROM accepted GROUP BY ALL"""

RECONCILE_STOCK = f"""
WITH {EVALUATED_CALLS_CTES},
stock_docs AS (FROM main.stock_docs WHERE coalesce(event_ts, '-infinity') < (SELECT max(run_ts) FROM mes_calls)),
boxes AS ({received_boxes_sql(_IS_PLANNED, "d.batch_id,")}),
take_backs AS (SELECT batch_id, order_no, event_ts FROM boxes WHERE direction = 'IN_OUT'),
emptyings AS (
    FROM take_backs UNION ALL
    SELECT batch_id, order_no, event_ts FROM stock_docs d ANTI JOIN take_backs USING (batch_id, order_no)
    WHERE doc_type = 'RETURN_LINE' AND client = '500' AND plant = '1031' AND {_IS_PLANNED}),
expected AS (
    SELECT order_no, box_no, max(event_ts) AS receipt_ts, bool_or(direction = 'IN' AND NOT EXISTS (
        FROM emptyings e WHERE e.order_no = b.order_no
            AND (e.event_ts >= b.event_ts OR b.event_ts IS NULL))) AS is_expected
    FROM boxes b GROUP BY order_no, box_no),
held AS (
    SELECT order_no, box_no, max(transaction_id) AS last_transaction_id, bool_or(NOT EXISTS (
        FROM calls o WHERE o.ok AND o.direction = 'OUT' AND o.order_no = c.order_no
            AND o.transaction_id > c.transaction_id)) AS is_held
    FROM calls c WHERE ok AND direction = 'IN' AND box_no IS NOT NULL GROUP BY order_no, box_no)
SELECT order_no, box_no,
    CASE WHEN is_held THEN 'SURPLUS' WHEN is_held IS NULL THEN 'NEVER_ACCEPTED' ELSE 'REMOVED' END AS finding,
    receipt_ts, last_transaction_id
FROM expected FULL JOIN held USING (order_no, box_no) WHERE coalesce(is_expected, false) <> coalesce(is_held, false)"""

TOP_FAILURE_MESSAGES = f"""
WITH {EVALUATED_CALLS_CTES},
causes AS (
    SELECT run_ts::DATE AS run_day, regexp_replace(message, '[0-9]+', '#', 'g') AS cause, count(*) AS failures,
        count(DISTINCT order_no) AS order_count
    FROM calls WHERE NOT ok GROUP BY ALL)
SELECT run_day, (row_number() OVER (PARTITION BY run_day ORDER BY failures DESC, cause))::INT AS place, cause,
    failures, order_count
FROM causes QUALIFY place <= 5"""

_BOOKED_RECEIPTS = """(
    SELECT batch_id, order_no, material, receipt_no, min(event_ts) AS booked_ts FROM stock_docs
    WHERE doc_type = 'RECEIPT' AND status = 'F' AND client = '500' AND plant = '1031' GROUP BY ALL)"""

BUCKETED_RECEIPT_BOXES = f"""
FROM {_BOOKED_RECEIPTS} JOIN (
    SELECT batch_id, order_no, material, receipt_no, box_no, sum(box_qty)::DECIMAL(28,3) AS box_qty,
        count(DISTINCT customer_lot) AS lot_count
    FROM pack_lines WHERE box_no <> '' GROUP BY ALL) USING (batch_id, order_no, material, receipt_no)"""

BUCKETED_RECEIPT_TOTALS = f"""
SELECT * REPLACE (coalesce(box_count, 0) AS box_count) FROM {_BOOKED_RECEIPTS} LEFT JOIN (
    SELECT batch_id, order_no, material, receipt_no, count(DISTINCT box_no) AS box_count,
        sum(box_qty)::DECIMAL(28,3) AS packed_qty
    FROM pack_lines WHERE box_no <> '' GROUP BY ALL) USING (batch_id, order_no, material, receipt_no)"""

TAKEN_BACK_PACK_LINES = """
FROM pack_lines WHERE batch_id IN (SELECT batch_id FROM stock_docs WHERE doc_type = 'RETURN_HEAD' AND plant = '1031')"""
