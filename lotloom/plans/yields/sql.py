"""Reference DuckDB SQL for the yield queries. The tests compare the Spark results against it."""

_FIELDS = "lot_no product_no qty pnp_input pnp_output total_reject_qty pnp_yield bsc_qty bsc_rate remark".split()


def _csv_field_sql(name: str) -> str:
    expr = (
        f"{name}::VARCHAR"
        if name == "qty"
        else f"""'"' || replace({name}::VARCHAR, '"', '""') || '"'"""
    )
    return f"""coalesce({expr}, '""')"""


YIELD_RECORDS = f"""
SELECT strftime(received_ts::DATE + 1, 'Yield%Y%m%d.csv') AS file_name,
    concat_ws(',', {", ".join(map(_csv_field_sql, _FIELDS))}, '""') AS csv_record
FROM wip_lots WHERE received_ts IS NOT NULL"""

EXPORT_YIELD = f"""
SELECT 'Yield20240229.csv' AS file_name, true AS is_header, '"{'","'.join(_FIELDS)}",""' AS csv_record
UNION ALL
SELECT file_name, false, csv_record FROM ({YIELD_RECORDS}) WHERE file_name = 'Yield20240229.csv'"""

VALIDATE_YIELD_EXPORTS = """
SELECT received_ts::DATE + 1 AS run_date, nullif(lot_no, '') AS lot_no, pnp_input, pnp_output, total_reject_qty,
    pnp_yield, nullif(remark, '') AS remark,
    CASE WHEN pnp_input IS NULL OR pnp_output IS NULL OR total_reject_qty IS NULL OR pnp_yield IS NULL THEN 'MISSING'
        WHEN pnp_output::HUGEINT + total_reject_qty <> pnp_input THEN 'BALANCE'
        WHEN abs((pnp_yield * 100)::HUGEINT * pnp_input - 10000::HUGEINT * pnp_output) > pnp_input THEN 'RATE'
    END AS problem
FROM wip_lots WHERE received_ts IS NOT NULL AND problem IS NOT NULL"""

YIELD_SUMMARY_REPORT = """
SELECT grouping(week_start, product_no, device_no)::INT AS rolled_up, week_start, product_no, device_no,
    count(DISTINCT lot_no) AS lot_count, sum(pnp_input)::BIGINT AS input_qty, sum(pnp_output)::BIGINT AS output_qty,
    100 * output_qty::DOUBLE / input_qty AS yield_pct
FROM (SELECT *, date_trunc('week', received_ts)::DATE AS week_start FROM wip_lots)
WHERE status = '02' AND week_start IS NOT NULL AND pnp_output IS NOT NULL AND pnp_input > 0
GROUP BY CUBE (week_start, product_no, device_no) HAVING count(*) > 0"""

LOW_YIELD_LOTS = """
WITH lots AS (FROM wip_lots WHERE status = '02' AND pnp_yield IS NOT NULL),
products AS (SELECT product_no, count(*) AS n, list(pnp_yield ORDER BY pnp_yield) AS sorted FROM lots GROUP BY ALL)
SELECT lot_no, product_no, device_no, pnp_yield, q1, q3
FROM lots JOIN (
    SELECT product_no, sorted[(n + 3) // 4] AS q1, sorted[(3 * n + 3) // 4] AS q3 FROM products WHERE n >= 8
) USING (product_no)
WHERE pnp_yield < q1 - 1.5 * (q3 - q1)"""
