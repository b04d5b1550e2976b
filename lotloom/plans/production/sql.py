"""DuckDB reference SQL for the production queries. Tests compare the Spark results against it."""

SCRAP_BY_PRODUCT_AND_OPERATION = """
WITH products AS (SELECT order_no, first(product_no ORDER BY mo_no) AS product_no FROM work_orders GROUP BY ALL),
totals AS (
    SELECT CASE grouping(product_no, op_no) WHEN 0 THEN 'OPERATION' WHEN 1 THEN 'PRODUCT' ELSE 'TOTAL' END AS grain,
        product_no, op_no, count(*) AS op_rows, count(*) FILTER (rework_flag = 'Y') AS rework_rows,
        coalesce(sum(good_qty), 0)::DECIMAL(28,3) AS good_qty, coalesce(sum(scrap_qty), 0)::DECIMAL(28,3) AS scrap_qty
    FROM production_ops LEFT JOIN products USING (order_no) GROUP BY ROLLUP (product_no, op_no))
SELECT *, scrap_qty::DOUBLE / nullif(good_qty + scrap_qty, 0)::DOUBLE AS scrap_share FROM totals"""

COMPONENT_USAGE_CTE = "uses AS (SELECT order_no, event_ts, unnest(components, recursive := true) FROM production_ops)"

MATERIAL_WHERE_USED = f"""
WITH {COMPONENT_USAGE_CTE}
SELECT material, material_lot, count(*) AS use_count, count(DISTINCT u.order_no) AS order_count,
    min(event_ts) AS first_use_ts, max(event_ts) AS last_use_ts, w.order_no AS made_by_order
FROM uses u LEFT JOIN work_orders w ON mo_no = left(material_lot, 12) WHERE material_lot IS NOT NULL GROUP BY ALL"""

FREQUENT_COMPONENTS = f"""
WITH {COMPONENT_USAGE_CTE},
named AS (
    SELECT 'MATERIAL' AS kind, material AS component_value FROM uses
    UNION ALL SELECT 'LOT', material_lot FROM uses)
SELECT kind, component_value, count(*) AS use_estimate, (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS total_uses
FROM named WHERE component_value IS NOT NULL GROUP BY kind, component_value QUALIFY 500 * use_estimate >= total_uses"""

COMPONENT_ORIGINS = f"""
WITH {COMPONENT_USAGE_CTE}
SELECT *, material_lot IN (SELECT lot_no FROM wip_lots) AS is_own_lot,
    (SELECT count(DISTINCT hold_no) FROM hold_log WHERE lot_no = material_lot) AS hold_count
FROM uses WHERE material_lot IS NOT NULL"""

OPERATION_FLOW_TIMES = """
WITH products AS (SELECT order_no, first(product_no ORDER BY mo_no) AS product_no FROM work_orders GROUP BY ALL),
finishes AS (
    SELECT order_no, op_no, epoch_us(max(event_ts)) AS finish FROM production_ops
    WHERE op_no IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL),
moves AS (
    SELECT order_no, lag(op_no) OVER route AS from_op, op_no AS to_op,
        (finish - lag(finish) OVER route) // 1000000 AS seconds
    FROM finishes WINDOW route AS (PARTITION BY order_no ORDER BY finish, op_no) QUALIFY from_op IS NOT NULL),
timed AS (
    SELECT product_no, from_op, to_op, count(*) AS move_count, sum(seconds)::BIGINT AS total_seconds,
        list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
        list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds
    FROM moves LEFT JOIN products USING (order_no) GROUP BY product_no, from_op, to_op)
SELECT *, median_seconds = max(median_seconds) OVER (PARTITION BY product_no) AS is_slowest FROM timed"""
