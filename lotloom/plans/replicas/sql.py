"""DuckDB reference SQL for each replica query, used by the tests to validate the Spark implementation."""

from lotloom.functions.sql import blank_to_null_sql, parse_timestamp_sql

_IS_AFTER_IMAGE = "op IN ('BASE', 'INSERT', 'UPDATE-INS')"
_IS_KNOWN_OP = "op IN ('BASE', 'INSERT', 'UPDATE-INS', 'UPDATE-DEL', 'DELETE')"

HOLD_KEY = "lot_no, hold_no, hold_code, hold_eq_name"

LABEL_COLUMNS = f"""
lot_no, qty AS lot_qty, {blank_to_null_sql("product_no")} AS product_no, {blank_to_null_sql("datecode")} AS datecode,
{parse_timestamp_sql("mfg_date")} AS mfg_date, {blank_to_null_sql("label_text")} AS label_text"""

HOLD_COLUMNS = f"""
lot_no, hold_no, {blank_to_null_sql("hold_code")} AS hold_code, {blank_to_null_sql("hold_eq_name")} AS hold_eq_name,
{parse_timestamp_sql("hold_time")} AS hold_time, {parse_timestamp_sql("release_time")} AS release_time,
{blank_to_null_sql("hold_desc")} AS hold_desc"""


def phased_apply_sql(log: str, keys: str, delete_key: str) -> str:
    """Build SQL selecting the log rows left in the replica after applying one three-phase batch."""
    return f"""
    FROM (
        FROM {log} WHERE op = 'BASE' AND {delete_key} NOT IN (SELECT {delete_key} FROM {log} WHERE op = 'UPDATE-DEL')
        UNION ALL
        (FROM {log} WHERE op IN ('INSERT', 'UPDATE-INS')
         QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY op, seq DESC) = 1))
    WHERE {delete_key} NOT IN (SELECT {delete_key} FROM {log} WHERE op = 'DELETE')"""


def ordered_apply_sql(log: str, keys: str) -> str:
    """Build SQL selecting the log rows that are current after replaying the log in sequence order."""
    return f"FROM {log} WHERE {_IS_KNOWN_OP} QUALIFY seq = max(seq) OVER (PARTITION BY {keys}) AND {_IS_AFTER_IMAGE}"


SYNC_LABELS = (
    f"SELECT {LABEL_COLUMNS} FROM ({phased_apply_sql('label_log', 'lot_no', 'lot_no')})"
)

SYNC_HOLD_LOTS = (
    f"SELECT {HOLD_COLUMNS} FROM ({phased_apply_sql('hold_log', HOLD_KEY, 'hold_no')})"
)

CURRENT_LABELS = (
    f"SELECT {LABEL_COLUMNS} FROM ({ordered_apply_sql('label_log', 'lot_no')})"
)

CURRENT_HOLDS = (
    f"SELECT {HOLD_COLUMNS} FROM ({ordered_apply_sql('hold_log', HOLD_KEY)})"
)

ACKNOWLEDGE_CHANGES = f"""
SELECT seq, op, modify_ts, lot_no FROM label_log
WHERE op <> 'BASE' AND NOT ({_IS_KNOWN_OP} AND modify_ts < TIMESTAMP '2024-02-15')"""

_LABEL_VALUE_COLUMNS = "qty, product_no, datecode, mfg_date, label_text"


def label_changes_sql(base_filter: str) -> str:
    """Build SQL for the changes from the label snapshot of log rows matching ``base_filter`` to the latest snapshot."""
    return f"""
WITH base AS (FROM label_log WHERE {base_filter}),
earlier AS (SELECT lot_no, {_LABEL_VALUE_COLUMNS} FROM ({ordered_apply_sql("base", "lot_no")}) WHERE qty IS NOT NULL),
later AS (SELECT lot_no, {_LABEL_VALUE_COLUMNS} FROM ({ordered_apply_sql("label_log", "lot_no")}) WHERE qty IS NOT NULL)
SELECT lot_no, if(lot_no IN (SELECT lot_no FROM later), 'UPDATE-DEL', 'DELETE') AS op, {_LABEL_VALUE_COLUMNS}
FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT lot_no, if(lot_no IN (SELECT lot_no FROM earlier), 'UPDATE-INS', 'INSERT'), {_LABEL_VALUE_COLUMNS}
FROM (FROM later EXCEPT FROM earlier)"""


DIFF_LABEL_SNAPSHOTS = label_changes_sql("op = 'BASE'")

LABEL_HISTORY = f"""
SELECT seq, lot_no, count(*) FILTER ({_IS_AFTER_IMAGE}) OVER lot AS version_no, qty, modify_ts AS valid_from,
    lead(modify_ts) OVER lot AS valid_to, lead(seq) OVER lot AS end_seq, end_seq IS NULL AS is_current
FROM label_log WHERE {_IS_KNOWN_OP} WINDOW lot AS (PARTITION BY lot_no ORDER BY seq) QUALIFY {_IS_AFTER_IMAGE}"""

LABEL_AT_RECEIPT = f"""
WITH receipts AS (
    SELECT row_number() OVER () AS receipt, lot_no, received_ts, qty AS received_qty FROM wip_lots
    WHERE status = '02' AND received_ts >= TIMESTAMP '2024-01-21')
SELECT r.lot_no, received_ts, received_qty, if({_IS_AFTER_IMAGE}, seq, NULL) AS label_seq,
    if({_IS_AFTER_IMAGE}, qty, NULL) AS label_qty,
    CASE WHEN label_seq IS NULL THEN 'NO_LABEL' WHEN qty IS NOT DISTINCT FROM received_qty THEN 'MATCH'
        ELSE 'DIFFERENT' END AS verdict
FROM receipts r LEFT JOIN (FROM label_log WHERE {_IS_KNOWN_OP}) l ON l.lot_no = r.lot_no AND modify_ts <= received_ts
QUALIFY row_number() OVER (PARTITION BY receipt ORDER BY modify_ts DESC, seq DESC) = 1"""

CHANGE_LOG_AUDIT = f"""
WITH known AS (
    SELECT *, coalesce(lag({_IS_AFTER_IMAGE}) OVER lot, false) AS was_there, lag(op, 1, '') OVER lot AS op_before,
        lead(op, 1, '') OVER lot AS op_after, lag(qty) OVER lot AS qty_before
    FROM label_log WHERE {_IS_KNOWN_OP} WINDOW lot AS (PARTITION BY lot_no ORDER BY seq))
SELECT seq, lot_no, op,
    CASE WHEN op IN ('BASE', 'INSERT') AND was_there THEN 'ALREADY_THERE'
        WHEN NOT {_IS_AFTER_IMAGE} AND NOT was_there THEN 'NOT_THERE'
        WHEN op = 'UPDATE-DEL' AND op_after <> 'UPDATE-INS' THEN 'HALF_UPDATE'
        WHEN op = 'UPDATE-INS' AND op_before <> 'UPDATE-DEL' THEN 'HALF_UPDATE'
        WHEN NOT {_IS_AFTER_IMAGE} AND qty IS DISTINCT FROM qty_before THEN 'STALE_IMAGE' END AS problem
FROM known WHERE problem IS NOT NULL
UNION ALL
SELECT seq, lot_no, op, 'UNKNOWN_OP' FROM label_log WHERE NOT {_IS_KNOWN_OP}"""

REPLAY_LABEL_BATCHES = """
WITH added AS (
    SELECT seq AS source_seq, lot_no, qty AS lot_qty, NULL::DATE AS added_day FROM label_log WHERE op = 'BASE'
    UNION ALL
    (SELECT seq, lot_no, qty, modify_ts::DATE FROM label_log WHERE op IN ('INSERT', 'UPDATE-INS')
     QUALIFY row_number() OVER (PARTITION BY lot_no, modify_ts::DATE ORDER BY op, seq DESC) = 1))
FROM added a WHERE NOT EXISTS (
    FROM label_log l WHERE l.lot_no = a.lot_no AND l.op IN ('UPDATE-DEL', 'DELETE')
        AND (added_day IS NULL OR modify_ts::DATE > added_day OR (modify_ts::DATE = added_day AND op = 'DELETE')))"""

HOLD_REPLICA_DRIFT = f"""
SELECT * EXCLUDE is_phased, count(*) FILTER (is_phased) AS phased_count,
    count(*) FILTER (NOT is_phased) AS ordered_count
FROM (SELECT *, true AS is_phased FROM ({SYNC_HOLD_LOTS}) UNION ALL SELECT *, false FROM ({CURRENT_HOLDS}))
GROUP BY ALL HAVING phased_count <> ordered_count"""

LOT_EVENTS = """
SELECT lot_no, 'RECEIPT' AS origin, received_ts AS event_ts, status AS event_code, NULL::BIGINT AS seq, qty,
    NULL::VARCHAR AS hold_no
FROM wip_lots
UNION ALL SELECT lot_no, 'LABEL', modify_ts, op, seq, qty, NULL FROM label_log WHERE op <> 'BASE'
UNION ALL SELECT lot_no, 'HOLD', modify_ts, op, seq, NULL, hold_no FROM hold_log WHERE op <> 'BASE'"""

LOT_TIMELINE = f"""
SELECT lot_no, row_number() OVER (PARTITION BY lot_no ORDER BY event_ts, origin, seq, event_code, qty) AS step_no,
    * EXCLUDE lot_no
FROM ({LOT_EVENTS})"""
