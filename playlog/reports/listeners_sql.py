"""DuckDB SQL equivalents of the listener reports."""

from playlog.operators.shared_sql import (
    RESPONSES,
    PLAYS,
    TIME_ZONES,
    json_integer_sql,
    utc_day,
)

# Defines the ``judged`` CTE: one row per play in the raw polls, with a ``skipped`` flag.
LABELLED_PLAYS = f"""{RESPONSES},
progress AS (
    SELECT listener_id, polled_at_ms, json_extract_string(doc, '$.item.id') AS song_id,
        {json_integer_sql("timestamp")} AS timestamp, {json_integer_sql("progress_ms")} AS progress_ms,
        {json_integer_sql("item.duration_ms")} AS duration_ms
    FROM answers WHERE playing_type = 'track' AND json_type(doc, '$.item.id') = 'VARCHAR'),
judged AS (
    SELECT listener_id, song_id, timestamp, min(polled_at_ms) AS first_ms,
        2 * max(progress_ms)::HUGEINT < max(duration_ms) AS skipped
    FROM progress WHERE timestamp IS NOT NULL AND progress_ms IS NOT NULL AND duration_ms > 0
    GROUP BY ALL)"""

LISTENING_MINUTES = f"""
WITH {RESPONSES},
minutes AS (
    SELECT *, polled_at_ms // 60000 AS minute,
        CASE WHEN json_type(doc, '$.is_playing') = 'BOOLEAN'
            THEN json_extract_string(doc, '$.is_playing') = 'true' END AS playing
    FROM answers)
SELECT listener_id, {utc_day("polled_at_ms")} AS poll_date,
    count(DISTINCT minute)::INTEGER AS polled_minutes,
    count(DISTINCT minute) FILTER (playing AND playing_type = 'track')::INTEGER AS track_minutes,
    count(DISTINCT minute) FILTER (playing AND playing_type = 'episode')::INTEGER
        AS episode_minutes,
    count(DISTINCT minute) FILTER (playing AND playing_type = 'ad')::INTEGER AS ad_minutes,
    count(DISTINCT minute) FILTER (NOT playing)::INTEGER AS paused_minutes
FROM minutes GROUP BY ALL"""

SONG_SKIP_RATES = f"""
WITH {LABELLED_PLAYS}
SELECT song_id, count(*) AS plays, count(*) FILTER (skipped) AS skips,
    count(DISTINCT listener_id) AS listeners, avg(skipped::INTEGER) AS skip_rate
FROM judged GROUP BY ALL"""

LISTENER_STREAKS = f"""
WITH {TIME_ZONES},
days AS (
    SELECT DISTINCT listener_id,
        timezone(coalesce(time_zone, 'UTC'), to_timestamp(timestamp // 1000))::DATE AS day
    FROM (
        SELECT * FROM playback_events
        WHERE song_id IS NOT NULL AND timestamp BETWEEN 0 AND 253370764799999)
    LEFT JOIN zones USING (listener_id)),
runs AS (
    SELECT listener_id, count(*) AS days, min(day) AS first_day, max(day) AS last_day
    FROM (
        SELECT *, day - row_number() OVER (PARTITION BY listener_id ORDER BY day)::INTEGER AS run
        FROM days)
    GROUP BY listener_id, run)
SELECT listener_id, sum(days)::INTEGER AS active_days, count(*)::INTEGER AS streaks,
    max(days)::INTEGER AS longest_days,
    first(first_day ORDER BY days DESC, first_day) AS longest_start,
    first(last_day ORDER BY days DESC, first_day) AS longest_end
FROM runs GROUP BY ALL"""

LISTENER_RECAP = f"""
WITH plays AS (
    SELECT listener_id, song_id, {utc_day("timestamp")} AS date, year(date)::INTEGER AS year,
        month(date)::INTEGER AS month, list_distinct(artists_id) AS artists
    FROM (
        SELECT * FROM playback_events
        WHERE song_id IS NOT NULL AND timestamp BETWEEN 0 AND 253402300799999
        QUALIFY row_number() OVER (
            PARTITION BY listener_id, song_id, timestamp ORDER BY polled_at_ms, poll_id) = 1)),
totals AS (
    SELECT listener_id, year, month, count(*) AS plays, count(DISTINCT song_id) AS songs,
        count(DISTINCT date)::INTEGER AS active_days
    FROM plays GROUP BY ALL),
best_songs AS (
    SELECT listener_id, year, month, list(song_id ORDER BY n DESC, song_id)[1:5] AS top_songs
    FROM (SELECT listener_id, year, month, song_id, count(*) AS n FROM plays GROUP BY ALL)
    GROUP BY ALL),
best_artists AS (
    SELECT listener_id, year, month, count(*) AS artists,
        first(artist ORDER BY n DESC, artist) AS top_artist_id
    FROM (
        SELECT listener_id, year, month, artist, count(*) AS n
        FROM (SELECT *, unnest(artists) AS artist FROM plays) GROUP BY ALL)
    GROUP BY ALL)
SELECT listener_id, year, month, plays, songs, coalesce(artists, 0) AS artists, active_days,
    top_songs, top_artist_id
FROM totals JOIN best_songs USING (listener_id, year, month)
    LEFT JOIN best_artists USING (listener_id, year, month)"""

WEEKLY_DISCOVERY = f"""
WITH {PLAYS},
weeks AS (
    SELECT listener_id, date_trunc('week', {utc_day("timestamp")})::DATE AS week_start,
        count(*) AS plays, count(DISTINCT song_id) AS songs, count(*) FILTER (nth = 1) AS new_songs
    FROM (
        SELECT *, row_number() OVER (PARTITION BY listener_id, song_id ORDER BY timestamp) AS nth
        FROM plays)
    GROUP BY ALL)
SELECT *, new_songs / songs AS discovery_rate,
    sum(new_songs) OVER (PARTITION BY listener_id ORDER BY week_start)::BIGINT AS known_songs
FROM weeks"""
