"""DuckDB reference SQL for the confirmation queries. The tests compare the Spark results against it."""

from lotloom.functions.sql import parse_date_sql, parse_unsigned_int_sql

_POSTING_DAY_EXPR = parse_date_sql("posting_date")
_KEY_COLUMNS = "batch_id, order_no, counter, posting_date, client, exec_type"


def results_sql(condition: str) -> str:
    """Build SQL that aggregates the valid lines matching ``condition`` into one ERP result per ledger key."""
    return f"""
    SELECT {_KEY_COLUMNS}, if(count(*) = count(*) FILTER (status = 'F'), 'F', 'E') AS erp_result, count(*) AS line_count
    FROM (SELECT * REPLACE ({parse_unsigned_int_sql("counter", 18)} AS counter) FROM erp_results)
    WHERE counter IS NOT NULL AND posting_date IS NOT NULL AND {condition} GROUP BY ALL"""


def latest_states_sql(ledger: str) -> str:
    return f"""
    SELECT order_no, posting_date, batch_id, exec_type, counter, status FROM {ledger} WHERE client = '500'
    QUALIFY row_number() OVER (
        PARTITION BY order_no, posting_date ORDER BY batch_id DESC, exec_type DESC, counter DESC) = 1"""


def _eligibility_sql(ledger: str) -> str:
    return f"""
    SELECT order_no, posting_date, batch_id AS last_batch_id, exec_type, status,
        coalesce(exec_type || '/' || status IN ('C/003', 'A/002', 'A/004'), true) AS admitted,
        (SELECT coalesce(max(l.counter), 0) FROM {ledger} l
         WHERE l.client = '500' AND l.status <> '004' AND l.order_no = d.order_no) AS counter_offset
    FROM (SELECT DISTINCT order_no, posting_date FROM production_ops WHERE posting_date IS NOT NULL) d
    LEFT JOIN ({latest_states_sql(ledger)}) USING (order_no, posting_date)"""


def postings_sql(ledger: str, is_due: str) -> str:
    """Build a chain of CTEs ending in ``postings``. The ``is_due`` predicate may use ``day`` and ``last_day``."""
    return f"""
due AS (
    SELECT *, {parse_unsigned_int_sql("counter", 9)} AS day_counter, {_POSTING_DAY_EXPR} AS day,
        (SELECT max({parse_date_sql("l.posting_date")}) FROM {ledger} l
         WHERE client = '500' AND original_posting_date IS NULL) AS last_day
    FROM production_ops JOIN ({_eligibility_sql(ledger)}) USING (order_no, posting_date) WHERE admitted),
days AS (
    SELECT order_no, posting_date, counter_offset, max(day_counter) AS top_counter,
        count(*) = count(day_counter) AND count(*) = count(op_no) AS is_sound
    FROM due WHERE {is_due} GROUP BY ALL),
numbered_days AS (
    SELECT order_no, posting_date, is_sound, top_counter, counter_offset + (
        SELECT coalesce(sum(e.top_counter), 0) FROM days e
        WHERE e.is_sound AND e.order_no = d.order_no AND e.posting_date < d.posting_date)::BIGINT AS first_offset
    FROM days d),
postings AS (
    SELECT * REPLACE (day_counter + first_offset AS counter), '500' AS client
    FROM due JOIN numbered_days USING (order_no, posting_date))"""


IS_UNPOSTED = "day > last_day AND day < DATE '2024-02-29'"

_IS_REPOST_CANDIDATE = "day <= last_day AND order_no IN (SELECT order_no FROM work_orders WHERE mo_state = '99')"

_SELECT_HEADERS = """
SELECT plant, order_no, op_no, counter, rework_flag, good_qty, scrap_qty, posting_date, client
FROM postings WHERE is_sound"""

POSTED_HEADERS_WITHOUT_IDS = (
    f"WITH {postings_sql('posting_ledger', IS_UNPOSTED)} {_SELECT_HEADERS}"
)

REPOSTED_HEADERS_WITHOUT_IDS = (
    f"WITH {postings_sql('posting_ledger', _IS_REPOST_CANDIDATE)} {_SELECT_HEADERS}"
)

CONFIRMATION_RUN_COUNTS = f"""
WITH {postings_sql("posting_ledger", IS_UNPOSTED)},
counts AS (
    SELECT count(*) FILTER (is_sound) AS headers, count(*) FILTER (NOT is_sound) AS quarantine,
        coalesce(sum(len(components)) FILTER (is_sound), 0)::BIGINT AS components,
        count(DISTINCT (order_no, posting_date, plant, op_no, counter, event_ts)) FILTER (is_sound) AS control,
        count(DISTINCT (order_no, posting_date)) FILTER (NOT is_sound) AS dead_letters
    FROM postings)
UNPIVOT counts ON COLUMNS(*) INTO NAME table_name VALUE row_count"""

RECONCILE_STATUS = f"""
SELECT {_KEY_COLUMNS},
    CASE WHEN client <> '500' OR status <> '001' OR erp_result IS NULL THEN status
        WHEN erp_result = 'F' THEN '003' ELSE '002' END AS status,
    original_posting_date
FROM posting_ledger LEFT JOIN ({results_sql("plant = '1031'")}) USING ({_KEY_COLUMNS})"""

RESEND_GATE = _eligibility_sql("posting_ledger")

CONFIRMATION_DEAD_LETTERS = f"""
SELECT order_no, posting_date, count(*) AS row_count,
    count(*) FILTER ({parse_unsigned_int_sql("counter", 9)} IS NULL) AS bad_counter_rows,
    count(*) FILTER (op_no IS NULL) AS missing_op_rows, {_POSTING_DAY_EXPR} IS NULL AS bad_date,
    coalesce(sum(len(components)), 0)::BIGINT AS withheld_components
FROM production_ops GROUP BY order_no, posting_date HAVING bad_counter_rows > 0 OR missing_op_rows > 0 OR bad_date"""

CATCH_UP_DAYS = f"""
WITH days AS (
    SELECT client, unnest(range(max({_POSTING_DAY_EXPR}) + 1, DATE '2024-03-04', INTERVAL 1 DAY))::DATE AS posting_day
    FROM posting_ledger WHERE original_posting_date IS NULL GROUP BY client)
SELECT client, posting_day, count(order_no) AS op_rows, count(DISTINCT order_no) AS order_count
FROM days LEFT JOIN production_ops ON posting_date = strftime(posting_day, '%Y%m%d') GROUP BY ALL"""

LEDGER_COUNTER_AUDIT = """
WITH used AS (
    SELECT client, order_no, counter, count(DISTINCT batch_id) AS batches,
        lag(counter, 1, 0) OVER (PARTITION BY client, order_no ORDER BY counter) AS previous
    FROM posting_ledger WHERE exec_type = 'A' AND status <> '004' AND counter >= 1 GROUP BY client, order_no, counter)
SELECT client, order_no, previous + 1 AS first_counter, counter - 1 AS last_counter, 'GAP' AS finding,
    0::BIGINT AS batch_count
FROM used WHERE counter - previous > 1
UNION ALL
SELECT client, order_no, counter, counter, 'REUSED', batches FROM used WHERE batches > 1"""

LEDGER_RESULT_AUDIT = f"""
SELECT {_KEY_COLUMNS}, status AS ledger_status, erp_result,
    CASE WHEN status IS NULL THEN 'NO_LEDGER'
        WHEN erp_result IS NULL THEN if(status IN ('001', '002', '003'), 'NO_RESULT', NULL)
        WHEN status = '001' THEN 'UNSETTLED'
        WHEN status || erp_result IN ('003E', '002F', '004E', '004F') THEN 'CONTRADICTED' END AS finding
FROM posting_ledger FULL JOIN ({results_sql("true")}) USING ({_KEY_COLUMNS}) WHERE finding IS NOT NULL"""

DAILY_POSTING_BALANCE = f"""
WITH produced AS (
    SELECT {_POSTING_DAY_EXPR} AS posting_day, coalesce(good_qty, 0) AS qty, exec_type || '/' || status AS state
    FROM production_ops LEFT JOIN ({latest_states_sql("posting_ledger")}) USING (order_no, posting_date))
SELECT posting_day,
    sum(if(state = 'A/003', qty, 0))::DECIMAL(28,3) AS accepted_qty,
    sum(if(state = 'A/001', qty, 0))::DECIMAL(28,3) AS pending_qty,
    sum(if(state = 'A/002', qty, 0))::DECIMAL(28,3) AS rejected_qty,
    sum(if(state = 'A/004', qty, 0))::DECIMAL(28,3) AS failed_qty,
    sum(if(state = 'C/003', qty, 0))::DECIMAL(28,3) AS cancelled_qty,
    sum(if(state NOT IN ('A/001', 'A/002', 'A/003', 'A/004', 'C/003'), qty, 0))::DECIMAL(28,3) AS other_qty,
    sum(if(state IS NULL, qty, 0))::DECIMAL(28,3) AS unposted_qty
FROM produced WHERE posting_day IS NOT NULL GROUP BY ALL"""
