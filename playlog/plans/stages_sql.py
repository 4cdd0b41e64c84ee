"""DuckDB reference queries for the individual ingest and load stages."""

from playlog.operators.shared_sql import (
    DECODED,
    EVENT_FIELDS,
    PARSED,
    POLLS,
    TIME_ZONES,
    admitted_cte,
    calendar_columns_sql,
)

PLAY_KEY = """coalesce(song_id, 'None') || ':' || if(timestamp < 0, '-', '')
    || abs(timestamp::HUGEINT) // 1000 || '.'
    || coalesce(nullif(rtrim(lpad(abs(timestamp % 1000)::VARCHAR, 3, '0'), '0'), ''), '0')"""

KEYED_EVENTS = f"""
SELECT DISTINCT poll_id, if(timestamp IS NULL, NULL, {PLAY_KEY}) AS play_key, {EVENT_FIELDS}
FROM playback_events"""

PARSED_POLLS = f"""
WITH {PARSED} SELECT poll_id, listener_id, polled_at_ms, outcome, {EVENT_FIELDS} FROM parsed"""

MALFORMED_POLLS = f"""
WITH {PARSED}
SELECT DISTINCT poll_id, listener_id, polled_at_ms, payload, outcome AS reason FROM parsed
WHERE outcome NOT IN ('idle', 'not_track', 'valid')"""

CLASSIFY_POLLS = (
    f"WITH {PARSED} SELECT DISTINCT poll_id, listener_id, outcome FROM parsed"
)

FLATTEN_TRACK_POLLS = f"WITH {PARSED} SELECT * FROM valid"

ADMITTED_EVENTS = f"""
WITH RECURSIVE {POLLS}, {admitted_cte("timed_polls")} SELECT * EXCLUDE (key) FROM admitted"""

DECODE_MESSAGES_WITH_FAULTS = f"""
WITH {DECODED} SELECT msg_partition, msg_offset, {EVENT_FIELDS}, status FROM decoded"""

LOCAL_CALENDAR_COLUMNS = f"""
WITH {POLLS}, {TIME_ZONES},
local AS (
    SELECT poll_id, listener_id, coalesce(time_zone, 'UTC') AS zone,
        timezone(zone, to_timestamp(
            CASE WHEN timestamp BETWEEN 0 AND 253370764799999 THEN timestamp // 1000 END)) AS time
    FROM polls LEFT JOIN zones USING (listener_id))
SELECT poll_id, listener_id, zone, strftime(time, '%Y-%m-%d %H:%M:%S') AS local_time,
    {calendar_columns_sql("time")}
FROM local"""

WIDTH_VIOLATIONS = f"""
WITH {POLLS},
cells AS (
    UNPIVOT polls
    ON url, album_picture, device_name, device_type, album_name, song_name, song_id, playing_type
    INTO NAME column_name VALUE text)
SELECT poll_id, column_name,
    CASE WHEN column_name IN ('url', 'album_picture') THEN 200 WHEN column_name = 'song_id' THEN 25
        WHEN column_name = 'playing_type' THEN 5 ELSE 100 END AS max_length,
    length(text)::INTEGER AS actual_length,
    if(replace(substr(text, max_length + 1), ' ', '') = '', 'trim', 'reject') AS action
FROM cells WHERE actual_length > max_length"""
