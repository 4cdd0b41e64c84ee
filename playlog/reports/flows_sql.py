"""DuckDB SQL equivalents of the flow reports and of the transitions used as PageRank input."""

from playlog.operators.shared_sql import PLAYS

PLAY_STEPS = f"WITH {PLAYS} SELECT previous_song, song_id, follows FROM steps"

LISTENING_SESSIONS = f"""
WITH {PLAYS},
numbered AS (
    SELECT *, count(*) FILTER (NOT follows) OVER (
        PARTITION BY listener_id ORDER BY timestamp, song_id) AS session
    FROM steps)
SELECT listener_id, min(timestamp) AS start_ms, max(timestamp) AS end_ms, count(*) AS plays,
    count(DISTINCT song_id) AS songs, first(song_id ORDER BY timestamp, song_id) AS first_song_id,
    last(song_id ORDER BY timestamp, song_id) AS last_song_id
FROM numbered GROUP BY listener_id, session"""

SONG_TRANSITIONS = f"""
WITH {PLAYS}
SELECT previous_song AS from_song_id, song_id AS to_song_id, count(*) AS transitions,
    count(DISTINCT listener_id) AS listeners,
    count(*) / sum(count(*)) OVER (PARTITION BY previous_song) AS probability
FROM steps WHERE follows GROUP BY previous_song, song_id"""

REPEAT_RUNS = f"""
WITH {PLAYS},
numbered AS (
    SELECT *, count(*) FILTER (NOT follows OR song_id != previous_song) OVER (
        PARTITION BY listener_id ORDER BY timestamp, song_id) AS run
    FROM steps)
SELECT listener_id, song_id, min(timestamp) AS start_ms, max(timestamp) AS end_ms, count(*) AS plays
FROM numbered GROUP BY listener_id, song_id, run HAVING count(*) >= 3"""
