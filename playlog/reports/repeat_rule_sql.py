"""DuckDB SQL equivalents of the repeat rule (deduplication) reports."""

from playlog.operators.shared_sql import POLLS, admitted_cte, utc_day

SUPPRESS_REPEATS_PER_LISTENER = f"""
WITH RECURSIVE {POLLS}, {admitted_cte("timed_polls", "listener_id, song_id, timestamp")},
counted AS (
    SELECT *, count(*) FILTER (poll_id IN (SELECT poll_id FROM admitted)) OVER (
        PARTITION BY key ORDER BY polled_at_ms, poll_id) AS admission
    FROM keyed)
SELECT first(poll_id ORDER BY polled_at_ms, poll_id) AS poll_id, listener_id, song_id, timestamp,
    min(polled_at_ms) AS polled_at_ms, admission, count(*) - 1 AS suppressed
FROM counted GROUP BY listener_id, song_id, timestamp, admission"""

EXPIRY_COMPARISON = f"""
WITH RECURSIVE {POLLS},
choices AS (SELECT unnest([60, 300, 600, 1800, 3600]) AS expiry_seconds),
tried AS (SELECT *, unnest([60, 300, 600, 1800, 3600]) AS expiry_seconds FROM timed_polls),
{admitted_cte("tried", "song_id, timestamp, expiry_seconds", "expiry_seconds * 1000")},
per_key AS (SELECT expiry_seconds, key, count(*) AS admissions FROM admitted GROUP BY ALL)
SELECT expiry_seconds, (SELECT count(*) FROM timed_polls) AS polls, count(key) AS play_keys,
    coalesce(sum(admissions), 0)::BIGINT AS admitted,
    count(*) FILTER (admissions > 1) AS readmitted_keys
FROM choices LEFT JOIN per_key USING (expiry_seconds) GROUP BY expiry_seconds"""

PLAYS_LOST_TO_SHARED_KEYS = f"""
WITH RECURSIVE {POLLS}, {admitted_cte("timed_polls")},
held AS (
    SELECT keyed.*, admitted.poll_id IS NOT NULL AS is_admitted,
        last_value(admitted.listener_id IGNORE NULLS) OVER (
            PARTITION BY keyed.key ORDER BY keyed.polled_at_ms, keyed.poll_id) AS holder
    FROM keyed LEFT JOIN admitted ON keyed.poll_id = admitted.poll_id)
SELECT listener_id, song_id, timestamp, count(*) AS polls, min(polled_at_ms) AS first_polled_at_ms,
    first(holder ORDER BY polled_at_ms, poll_id) AS blocked_by
FROM held GROUP BY ALL HAVING NOT bool_or(is_admitted)"""

LIVE_KEY_PEAKS = f"""
WITH RECURSIVE {POLLS}, {admitted_cte("timed_polls")},
minutes AS (
    SELECT minute_ms, count(*) AS keys
    FROM (SELECT polled_at_ms, (polled_at_ms // 60000 + unnest(range(12))) * 60000 AS minute_ms
        FROM admitted)
    WHERE minute_ms >= polled_at_ms AND minute_ms < polled_at_ms + 600000 GROUP BY ALL)
SELECT {utc_day("minute_ms")} AS date, max(keys) AS peak_keys,
    first(minute_ms ORDER BY keys DESC, minute_ms) AS peak_minute_ms
FROM minutes GROUP BY ALL"""

STUCK_PLAYERS = f"""
WITH {POLLS}
SELECT listener_id, song_id, timestamp, min(polled_at_ms) AS first_polled_at_ms,
    max(polled_at_ms) AS last_polled_at_ms, count(*) AS polls,
    count(DISTINCT device_name) AS devices,
    first(device_name ORDER BY polled_at_ms, poll_id) AS device_name
FROM timed_polls GROUP BY ALL HAVING last_polled_at_ms - first_polled_at_ms >= 1800000"""
