"""DuckDB reference queries for the exact values that the sketch-based reports approximate."""

from playlog.operators.shared_sql import DECODED, utc_day

EXACT_ARTIST_LISTENERS = f"""
SELECT artist_id, year(date), month(date), count(DISTINCT listener_id)
FROM (
    SELECT listener_id, {utc_day("polled_at_ms")} AS date, unnest(artists_id) AS artist_id
    FROM playback_events)
WHERE artist_id IS NOT NULL GROUP BY ALL"""

EXACT_SONG_PLAYS = (
    "SELECT song_id, count(*) FROM stored_plays WHERE song_id IS NOT NULL GROUP BY 1"
)

ASCENDING_DELAYS = f"""
WITH {DECODED}
SELECT {utc_day("sent_ms")} AS sent_date, sent_ms - timestamp AS delay FROM decoded
WHERE timestamp BETWEEN 0 AND 253402300799999 ORDER BY delay"""
