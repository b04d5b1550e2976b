"""DuckDB reference SQL for the hold queries. Tests compare the Spark results against it."""

from lotloom.functions.sql import parse_timestamp_sql
from lotloom.plans.replicas.sql import HOLD_KEY, ordered_apply_sql

HOLD_PERIODS_CTE = f"""
holds AS (
    SELECT seq, {HOLD_KEY}, {parse_timestamp_sql("hold_time")} AS hold_ts, {parse_timestamp_sql("release_time")} AS released,
        coalesce(released, TIMESTAMP 'infinity') AS end_ts
    FROM ({ordered_apply_sql("hold_log", HOLD_KEY)}))"""

HOLD_DURATIONS = f"""
WITH {HOLD_PERIODS_CTE},
codes AS (
    SELECT hold_code, count(*) AS hold_count, count(released) AS n, count(DISTINCT lot_no) AS lot_count,
        list_sort(list(date_diff('second', hold_ts, released)) FILTER (released IS NOT NULL)) AS seconds
    FROM holds WHERE hold_ts <= end_ts GROUP BY ALL)
SELECT hold_code, hold_count, hold_count - n AS open_count, lot_count, seconds[(n + 1) // 2] AS median_seconds,
    seconds[(9 * n + 9) // 10] AS p90_seconds, seconds[n] AS max_seconds
FROM codes"""

OPEN_HOLDS_BY_DAY = f"""
WITH {HOLD_PERIODS_CTE},
days AS (SELECT unnest(generate_series(DATE '2024-01-02', DATE '2024-03-02', INTERVAL 1 DAY)) AS midnight)
SELECT midnight::DATE AS report_day, hold_code, count(*) AS hold_count, count(DISTINCT lot_no) AS lot_count,
    min(hold_ts) AS oldest_hold_ts
FROM days JOIN holds ON midnight >= hold_ts AND midnight < end_ts GROUP BY ALL"""

LOT_HOLD_SPANS = f"""
WITH {HOLD_PERIODS_CTE},
lasting AS (FROM holds WHERE hold_ts < end_ts),
starts AS (
    SELECT DISTINCT lot_no, hold_ts AS span_start FROM lasting h
    WHERE NOT EXISTS (FROM lasting e WHERE e.lot_no = h.lot_no AND e.hold_ts < h.hold_ts AND e.end_ts >= h.hold_ts))
SELECT h.lot_no, span_start, if(count(*) = count(released), max(released), NULL) AS span_end, count(*) AS hold_count
FROM lasting h ASOF JOIN starts s ON h.lot_no = s.lot_no AND hold_ts >= span_start GROUP BY h.lot_no, span_start"""

RECEIPTS_DURING_HOLD = f"""
WITH {HOLD_PERIODS_CTE}
SELECT lot_no, received_ts, count(DISTINCT hold_no) AS hold_count,
    first(hold_no ORDER BY hold_ts, hold_no) AS first_hold_no, min(hold_ts) AS first_hold_ts
FROM wip_lots JOIN holds USING (lot_no)
WHERE status = '02' AND received_ts >= hold_ts AND received_ts < end_ts GROUP BY ALL"""
