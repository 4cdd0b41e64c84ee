"""DuckDB SQL equivalents of the song reports."""

SONG_TITLE_HISTORY = """
WITH marked AS (
    SELECT *, lag(id) OVER line IS NULL OR lag(song_name) OVER line IS DISTINCT FROM song_name
        OR lag(album_name) OVER line IS DISTINCT FROM album_name AS changed
    FROM stored_plays WHERE song_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW line AS (PARTITION BY song_id ORDER BY timestamp, id)),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY song_id ORDER BY timestamp, id)
        AS version
    FROM marked)
SELECT song_id, version::INTEGER AS version, song_name, album_name, min(timestamp) AS valid_from,
    lead(min(timestamp)) OVER (PARTITION BY song_id ORDER BY numbered.version) AS valid_to,
    count(*) AS plays
FROM numbered GROUP BY song_id, numbered.version, song_name, album_name"""

ARTIST_CREDITS = """
SELECT song_id, place::INTEGER AS position, artists_id[place] AS artist_id,
    artists_name[place] AS artist_name, count(*) AS plays
FROM (
    SELECT *, unnest(range(1, 1 + greatest(len(artists_id), len(artists_name), 0))) AS place
    FROM stored_plays WHERE song_id IS NOT NULL)
GROUP BY ALL"""

SONG_IDENTITY_GROUPS = r"""
WITH RECURSIVE
signed AS (
    SELECT DISTINCT song_id, artists_id[1] AS lead,
        trim(regexp_replace(lower(song_name), '[ \t\r\n]+', ' ', 'g'), ' ') AS title
    FROM stored_plays WHERE song_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.song_id AS one, b.song_id AS other
    FROM signed AS a JOIN signed AS b USING (lead, title) WHERE title != ''),
reach AS (
    SELECT song_id, song_id AS reached FROM signed
    UNION
    SELECT song_id, other FROM reach JOIN links ON reached = one),
counts AS (SELECT song_id AS reached, count(*) AS plays FROM stored_plays GROUP BY ALL)
SELECT song_id, min(reached) AS canonical_song_id, count(*) AS group_size,
    sum(plays)::BIGINT AS group_plays
FROM reach JOIN counts USING (reached) GROUP BY song_id"""
