"""DuckDB reference queries for the collaboration reports that have a single correct result."""

from playlog.operators.shared_sql import CREDITED_ARTISTS

_EDGES = f"""{CREDITED_ARTISTS},
artists AS (SELECT artist_id, count(*) AS plays FROM credited GROUP BY ALL),
links AS (
    SELECT DISTINCT a.artist_id AS one, b.artist_id AS other
    FROM credited AS a JOIN credited AS b USING (id) WHERE a.artist_id != b.artist_id)"""

ARTIST_EDGES = f"WITH {_EDGES} SELECT one, other FROM links WHERE one < other"

ARTIST_COLLABORATIONS = f"""
WITH {CREDITED_ARTISTS}
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS plays,
    count(DISTINCT a.song_id) AS songs
FROM credited AS a JOIN credited AS b USING (id) WHERE a.artist_id < b.artist_id GROUP BY ALL"""

ARTIST_COMPONENTS = f"""
WITH RECURSIVE {_EDGES},
reach AS (
    SELECT artist_id, artist_id AS reached FROM artists
    UNION
    SELECT artist_id, other FROM reach JOIN links ON reached = one)
SELECT artist_id, min(reached) AS component_id, count(*) AS component_size,
    (SELECT count(*) FROM links WHERE one = artist_id) AS partners
FROM reach GROUP BY artist_id"""

ARTIST_HOPS = f"""
WITH RECURSIVE {_EDGES},
walks AS (
    (SELECT artist_id, 0 AS hops FROM artists ORDER BY plays DESC, artist_id LIMIT 1)
    UNION
    SELECT other, hops + 1 FROM walks JOIN links ON artist_id = one
    WHERE hops < (SELECT count(*) FROM artists)),
nearest AS (SELECT artist_id, min(hops) AS hops FROM walks GROUP BY ALL)
SELECT artist_id, hops,
    (SELECT min(other) FROM links JOIN nearest AS closer ON closer.artist_id = other
        WHERE one = artists.artist_id AND closer.hops = nearest.hops - 1) AS via_artist_id
FROM artists LEFT JOIN nearest USING (artist_id)"""
