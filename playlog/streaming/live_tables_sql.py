"""DuckDB SQL equivalents of the live tables after all input has been processed."""

from playlog.operators.shared_sql import RESPONSES, DECODED, timed_cte

STREAM_DAILY_SUMMARY_UPSERT = f"""
WITH {DECODED}, {timed_cte("decoded")}
SELECT song_id, year(time)::INTEGER AS year, month(time)::INTEGER AS month,
    day(time)::INTEGER AS day, count(*) AS times_played, min(timestamp) AS first_ms,
    max(timestamp) AS last_ms,
    first(song_name ORDER BY timestamp, msg_partition, msg_offset) AS song_name
FROM timed WHERE song_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL"""

STREAM_SLIDING_TOP_SONGS = f"""
WITH {DECODED},
counts AS (
    SELECT (timestamp // 900000 - back) * 900000 AS window_start_ms, song_id, count(*) AS plays
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM decoded)
    WHERE song_id IS NOT NULL AND timestamp BETWEEN 0 AND 253402300799999 GROUP BY ALL)
SELECT window_start_ms,
    row_number() OVER (PARTITION BY window_start_ms ORDER BY plays DESC, song_id)::INTEGER AS rank,
    song_id, plays
FROM counts QUALIFY rank <= 3"""

STREAM_TOPIC_HEALTH = f"""
WITH {DECODED}
SELECT msg_partition, sent_ms // 3600000 * 3600000 AS hour_ms, count(*) AS messages,
    sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes,
    count(*) FILTER (status = 'corrupt') AS corrupt,
    count(*) FILTER (status != 'corrupt' AND timestamp IS NULL) AS untimed,
    count(*) FILTER (sent_ms::HUGEINT - timestamp > 600000) AS late,
    min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
FROM decoded GROUP BY ALL"""

STREAM_NOW_PLAYING = f"""
WITH {RESPONSES},
last_poll AS (
    SELECT listener_id, poll_id, polled_at_ms,
        CASE WHEN is_idle THEN 'idle' WHEN playing_type = 'track' THEN 'track'
            ELSE 'other' END AS state
    FROM answers WHERE is_idle OR is_object
    QUALIFY row_number() OVER (
        PARTITION BY listener_id ORDER BY polled_at_ms DESC, poll_id DESC) = 1),
last_song AS (
    SELECT listener_id, json_extract_string(doc, '$.item.id') AS last_song_id,
        polled_at_ms AS last_song_polled_at_ms
    FROM answers WHERE playing_type = 'track' AND json_type(doc, '$.item.id') = 'VARCHAR'
    QUALIFY row_number() OVER (
        PARTITION BY listener_id ORDER BY polled_at_ms DESC, poll_id DESC) = 1)
SELECT * FROM last_poll LEFT JOIN last_song USING (listener_id)"""

STREAM_FIRST_LISTENS = """
SELECT listener_id, artist_id, poll_id, polled_at_ms, song_id,
    artist_id IS NOT DISTINCT FROM artists_id[1] AS as_lead
FROM (SELECT *, unnest(artists_id) AS artist_id FROM playback_events) WHERE artist_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY listener_id, artist_id ORDER BY polled_at_ms, poll_id) = 1"""
