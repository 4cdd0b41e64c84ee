"""DuckDB reference query for start time correction."""

REPAIR_EVENT_TIMES = """
WITH judged AS (
    SELECT DISTINCT poll_id, listener_id, polled_at_ms, timestamp,
        CASE WHEN polled_at_ms - timestamp::HUGEINT BETWEEN -3600000 AND 5184000000
                THEN 'milliseconds'
            WHEN polled_at_ms - timestamp::HUGEINT * 1000 BETWEEN -3600000 AND 5184000000
                THEN 'seconds'
            WHEN polled_at_ms - timestamp // 1000 BETWEEN -3600000 AND 5184000000
                THEN 'microseconds'
            ELSE 'poll_time' END AS basis
    FROM playback_events)
SELECT poll_id, listener_id, polled_at_ms, timestamp,
    CASE basis WHEN 'milliseconds' THEN timestamp WHEN 'seconds' THEN timestamp * 1000
        WHEN 'microseconds' THEN timestamp // 1000 ELSE polled_at_ms END AS start_ms,
    basis
FROM judged"""
