"""DuckDB reference queries for the daily aggregates."""

DAILY_PLAY_COUNTS = """
SELECT song_id, day, month, year, count(song_id) AS times_played FROM stored_plays GROUP BY ALL"""

DAILY_FIRST_PLAYS = """
SELECT * FROM stored_plays
QUALIFY row_number() OVER (
    PARTITION BY song_id, day, month, year ORDER BY timestamp NULLS LAST, id) = 1"""

DAILY_PLAY_SUMMARY = f"""
SELECT song_id, day, month, year, device_name, device_type, url, artists_name, artists_id,
    album_name, album_picture, song_name, timestamp, playing_type, weekday, hour, minute,
    times_played
FROM ({DAILY_FIRST_PLAYS}) JOIN ({DAILY_PLAY_COUNTS}) USING (song_id, day, month, year)"""
