"""DuckDB reference SQL for the device sessions after all input has been processed."""

from playlog.operators.shared_sql import POLLS

STREAM_DEVICE_SESSIONS = f"""
WITH {POLLS},
gaps AS (
    SELECT *, polled_at_ms - lag(polled_at_ms) OVER (
        PARTITION BY listener_id, device_name ORDER BY polled_at_ms) AS gap
    FROM polls),
numbered AS (
    SELECT *, count(*) FILTER (gap > 600000) OVER (
        PARTITION BY listener_id, device_name ORDER BY polled_at_ms) AS session
    FROM gaps)
SELECT listener_id, device_name, min(polled_at_ms) AS start_ms, max(polled_at_ms) AS end_ms,
    count(*) AS polls,
    count(DISTINCT (song_id, timestamp))
        FILTER (song_id IS NOT NULL AND timestamp IS NOT NULL) AS plays
FROM numbered GROUP BY listener_id, device_name, session"""
