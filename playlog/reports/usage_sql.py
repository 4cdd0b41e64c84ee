"""DuckDB SQL equivalents of the usage reports."""

WEEKDAY_HOUR_HEATMAP = """
WITH week AS (
    SELECT (n // 24 + 1)::INTEGER AS weekday, (n % 24)::INTEGER AS hour FROM range(168) t(n))
SELECT weekday, hour, count(id) AS plays, count(DISTINCT song_id) AS songs,
    count(id) / greatest(sum(count(id)) OVER (), 1) AS share
FROM week LEFT JOIN stored_plays USING (weekday, hour) GROUP BY weekday, hour"""

DEVICE_CALENDAR_ROLLUP = """
SELECT ['day', 'month', 'year', 'all'][grouping(day) + grouping(month) + grouping(year) + 1]
        AS level,
    year, month, day, grouping(device_type) = 1 AS all_devices, device_type, count(*) AS plays,
    count(DISTINCT song_id) AS songs
FROM stored_plays WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
GROUP BY ROLLUP (year, month, day), ROLLUP (device_type) HAVING plays > 0"""

CONTEXT_SHARES = """
WITH parts AS (
    SELECT song_id, url, split_part(split_part(url, '?', 1), '#', 1) AS page,
        regexp_full_match(page, 'https://[^/]+/(playlist|album|artist)/[A-Za-z0-9]+') AS is_known
    FROM stored_plays)
SELECT CASE WHEN is_known THEN split_part(page, '/', 4) WHEN url IS NULL THEN 'none'
        ELSE 'other' END AS kind,
    CASE WHEN is_known THEN split_part(page, '/', 5) END AS context_id,
    count(*) AS plays, count(DISTINCT song_id) AS songs, count(*) / sum(count(*)) OVER () AS share
FROM parts GROUP BY 1, 2"""
