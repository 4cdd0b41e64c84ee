"""Brute-force DuckDB reference queries for the affinity reports."""

SIMILAR_ARTISTS = """
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS size
    FROM (SELECT DISTINCT listener_id, unnest(list_distinct(artists_id)) AS artist
        FROM playback_events)),
pairs AS (
    SELECT a.artist AS artist_id, b.artist AS other, a.size AS own_size, b.size AS other_size,
        count(*) AS shared
    FROM audiences AS a JOIN audiences AS b USING (listener_id) WHERE a.artist != b.artist
    GROUP BY ALL HAVING shared >= 2)
SELECT artist_id,
    row_number() OVER (
        PARTITION BY artist_id ORDER BY shared * shared / other_size DESC, other)::INTEGER AS rank,
    other AS similar_artist_id, shared AS shared_listeners,
    shared / sqrt(own_size * other_size) AS similarity
FROM pairs QUALIFY rank <= 10"""

ALL_SIMILAR_LISTENERS = """
WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY listener_id) AS size
    FROM (SELECT DISTINCT listener_id, song_id FROM playback_events WHERE song_id IS NOT NULL)
    QUALIFY size >= 10)
SELECT a.listener_id, b.listener_id, count(*) AS shared_songs,
    count(*) / (any_value(a.size + b.size) - count(*)) AS similarity
FROM sets AS a JOIN sets AS b USING (song_id) WHERE a.listener_id < b.listener_id
GROUP BY 1, 2 HAVING similarity >= 0.3"""

ARTIST_SETS = """
WITH items AS (
    SELECT DISTINCT (listener_id, polled_at_ms // 86400000) AS basket, artists_id[1] AS artist
    FROM playback_events WHERE artists_id[1] IS NOT NULL),
total AS (SELECT count(DISTINCT basket) AS n FROM items),
supported AS (
    SELECT *, count(*) OVER (PARTITION BY artist) / (SELECT n FROM total) AS own FROM items),
found AS (
    SELECT a.artist AS artist_a, b.artist AS artist_b, NULL AS artist_c, a.own * b.own AS expected
    FROM supported AS a JOIN supported AS b USING (basket) WHERE a.artist < b.artist
    UNION ALL
    SELECT a.artist, b.artist, c.artist, a.own * b.own * c.own
    FROM supported AS a JOIN supported AS b USING (basket) JOIN supported AS c USING (basket)
    WHERE a.artist < b.artist AND b.artist < c.artist)
SELECT artist_a, artist_b, artist_c, count(*) AS baskets,
    count(*) / (SELECT n FROM total) AS support,
    count(*) / (SELECT n FROM total) / any_value(expected) AS lift
FROM found GROUP BY 1, 2, 3 HAVING count(*) >= 2 AND count(*) * 200 >= (SELECT n FROM total)"""
