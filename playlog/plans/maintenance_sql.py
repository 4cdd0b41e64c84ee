"""DuckDB reference queries for the maintenance jobs."""

from playlog.operators.shared_sql import PLAY_FIELDS, calendar_columns_sql

REMOVE_REPEATED_PLAYS = f"""
SELECT min(id) AS id, {PLAY_FIELDS}, count(*) AS copies FROM stored_plays GROUP BY ALL"""

REPAIR_CALENDAR_COLUMNS = f"""
WITH sound AS (
    SELECT id, {calendar_columns_sql("time")}
    FROM (SELECT id, timestamp, TRY_CAST(timestamp AS TIMESTAMP) AS time FROM stored_plays)
    WHERE strftime(time, '%Y-%m-%d %H:%M:%S') = timestamp AND year(time) BETWEEN 1 AND 9999)
SELECT id, timestamp, coalesce(s.year, p.year) AS year, coalesce(s.month, p.month) AS month,
    coalesce(s.day, p.day) AS day, coalesce(s.weekday, p.weekday) AS weekday,
    coalesce(s.hour, p.hour) AS hour, coalesce(s.minute, p.minute) AS minute,
    CASE WHEN s.year IS NULL THEN 'no_time'
        WHEN s.year = p.year AND s.month = p.month AND s.day = p.day AND s.weekday = p.weekday
            AND s.hour = p.hour AND s.minute = p.minute THEN 'ok'
        ELSE 'repaired' END AS status
FROM stored_plays AS p LEFT JOIN sound AS s USING (id)"""

EXPORT_PLAYS_BY_MONTH = """
SELECT year, month, count(*) AS plays, count(DISTINCT song_id) AS songs, min(id) AS min_id,
    max(id) AS max_id
FROM stored_plays GROUP BY ALL"""
