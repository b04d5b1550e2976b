"""Reference DuckDB SQL for the sensor queries. Tests compare the Spark results against these queries."""

from lotloom.functions.sql import parse_timestamp_sql

VALID_READINGS_CTE = f"""
usable AS (
    SELECT feed, device_no, reading, {parse_timestamp_sql("read_time")} AS read_ts FROM sensor_readings
    WHERE device_no <> '' AND isfinite(reading) AND read_ts IS NOT NULL)"""

ARCHIVED_READINGS = r"""
SELECT feed, device_no, left(replace(read_time, '-', ''), 8) AS day_key, reading, read_time FROM sensor_readings
WHERE device_no <> '' AND regexp_full_match(day_key, '\d{8}')"""

ARCHIVE_SENSORS = f"""
SELECT feed, device_no, day_key,
    CASE feed WHEN 'dscw' THEN 'DS-CLEAN/' WHEN 'liq' THEN 'ADS10/' ELSE '' END
        || device_no || '/' || left(day_key, 6) || '/' || day_key || '.csv' AS logical_name,
    count(*) AS row_count, sum(reading) FILTER (isfinite(reading)) AS reading_sum, min(read_time) AS first_time,
    max(read_time) AS last_time
FROM ({ARCHIVED_READINGS}) GROUP BY ALL"""

SENSOR_GAPS = f"""
WITH {VALID_READINGS_CTE}
SELECT feed, device_no, lag(read_ts) OVER (PARTITION BY feed, device_no ORDER BY read_ts) AS gap_start,
    read_ts AS gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM usable WHERE read_ts >= TIMESTAMP '2024-02-24' QUALIFY gap_seconds > 3600"""

SENSOR_RESAMPLE = f"""
WITH {VALID_READINGS_CTE},
filled AS (
    SELECT feed, device_no, time_bucket(INTERVAL 15 MINUTE, read_ts) AS slot, count(*) AS n, avg(reading) AS slot_value
    FROM usable WHERE read_ts >= TIMESTAMP '2024-02-24' AND read_ts < TIMESTAMP '2024-03-02' GROUP BY ALL),
grid AS (
    SELECT feed, device_no, unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTE)) AS slot_start
    FROM filled GROUP BY feed, device_no)
SELECT g.*, if(slot = slot_start, n, 0) AS reading_count, slot_value,
    date_diff('minute', slot, slot_start) // 15 AS slots_since_reading
FROM grid g ASOF JOIN filled f ON g.feed = f.feed AND g.device_no = f.device_no AND slot_start >= slot"""

SENSOR_EXCURSIONS = f"""
WITH {VALID_READINGS_CTE},
hourly AS (SELECT *, date_trunc('hour', read_ts) AS hour FROM usable),
baselines AS (
    SELECT feed, device_no, hour + to_hours(ahead) AS hour, avg(reading) AS baseline_mean,
        stddev_samp(reading) AS baseline_sd
    FROM (SELECT *, unnest(range(1, 25)) AS ahead FROM hourly)
    GROUP BY 1, 2, 3 HAVING count(*) >= 20 AND min(reading) < max(reading))
SELECT feed, device_no, read_ts, reading, baseline_mean, baseline_sd
FROM hourly JOIN baselines USING (feed, device_no, hour) WHERE abs(reading - baseline_mean) > 3 * baseline_sd"""

SENSOR_FLATLINES = f"""
WITH {VALID_READINGS_CTE},
points AS (SELECT feed, device_no, read_ts, max(reading) AS reading FROM usable GROUP BY ALL),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY feed, device_no ORDER BY read_ts)
        - row_number() OVER (PARTITION BY feed, device_no, reading ORDER BY read_ts) AS run
    FROM points)
SELECT feed, device_no, min(read_ts) AS run_start, max(read_ts) AS run_end, reading, count(*) AS point_count
FROM runs GROUP BY feed, device_no, reading, run HAVING point_count >= 5"""

LOT_SENSOR_EXPOSURE = f"""
WITH {VALID_READINGS_CTE},
runs AS (
    SELECT DISTINCT lot_no, device_no, start_ts, received_ts FROM wip_lots
    WHERE status = '02' AND received_ts >= TIMESTAMP '2024-02-24' AND device_no IS NOT NULL AND start_ts IS NOT NULL)
SELECT r.*, count(reading) AS reading_count, avg(reading) AS mean_reading, min(reading) AS min_reading,
    max(reading) AS max_reading
FROM runs r LEFT JOIN (FROM usable WHERE feed = 'ads') u
    ON u.device_no = r.device_no AND read_ts >= start_ts AND read_ts < received_ts
GROUP BY ALL"""

SENSOR_DRIFT_FIT = f"""
WITH {VALID_READINGS_CTE},
timed AS (SELECT *, date_diff('second', TIMESTAMP '2024-02-24', read_ts) / 86400 AS x FROM usable WHERE x >= 0),
lines AS (
    SELECT feed, device_no, regr_intercept(reading, x) AS start_level, regr_slope(reading, x) AS drift_per_day
    FROM timed GROUP BY ALL HAVING min(x) < max(x))
SELECT feed, device_no, count(*) AS reading_count, start_level, drift_per_day,
    sqrt(avg(pow(reading - start_level - drift_per_day * x, 2))) AS rmse
FROM timed JOIN lines USING (feed, device_no) GROUP BY ALL"""
