"""DuckDB reference queries for the audience reports."""

from playlog.operators.shared_sql import utc_day

COHORT_RETENTION = f"""
WITH activity AS (
    SELECT DISTINCT listener_id, date_trunc('week', {utc_day("polled_at_ms")})::DATE AS week
    FROM playback_events),
members AS (SELECT listener_id, min(week) AS cohort_week FROM activity GROUP BY ALL),
chances AS (
    SELECT *, unnest(range(((SELECT max(week) FROM activity) - cohort_week) // 7 + 1)) AS later
    FROM members)
SELECT cohort_week, later::INTEGER AS weeks_later, count(*) AS cohort_size, count(week) AS active,
    count(week) / count(*) AS retention
FROM chances LEFT JOIN activity
    ON activity.listener_id = chances.listener_id AND week = cohort_week + 7 * later::INTEGER
GROUP BY ALL"""

PEAK_CONCURRENT_LISTENERS = f"""
WITH presence AS (
    SELECT DISTINCT listener_id, polled_at_ms // 60000 * 60000 AS minute_ms FROM playback_events),
counted AS (SELECT *, count(*) OVER (PARTITION BY minute_ms) AS present FROM presence)
SELECT {utc_day("minute_ms")} AS poll_date, max(present) AS peak_listeners,
    first(minute_ms ORDER BY present DESC, minute_ms) AS peak_minute_ms,
    count(DISTINCT listener_id) AS listeners, count(*) / 1440 AS mean_listeners
FROM counted GROUP BY ALL"""
