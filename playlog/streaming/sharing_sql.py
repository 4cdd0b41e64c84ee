"""DuckDB reference SQL for the account-sharing alerts after all input has been processed."""

STREAM_CONCURRENT_DEVICES = """
SELECT listener_id, polled_at_ms // 60000 * 60000 AS minute_ms,
    count(DISTINCT device_name) AS devices, count(DISTINCT song_id) AS songs,
    count(DISTINCT poll_id) AS polls
FROM playback_events WHERE device_name IS NOT NULL AND song_id IS NOT NULL
GROUP BY ALL HAVING devices >= 2 AND songs >= 2"""
