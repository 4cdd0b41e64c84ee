"""DuckDB reference query for the song catalog."""

SONG_CATALOG_UPSERT = """
SELECT song_id, song_name, album_name, album_picture, artists_name, artists_id,
    count(*) OVER song AS plays, min(timestamp) OVER song AS first_played,
    max(timestamp) OVER song AS last_played
FROM stored_plays WHERE song_id IS NOT NULL
WINDOW song AS (PARTITION BY song_id)
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY timestamp DESC NULLS LAST, id DESC) = 1"""
