"""DuckDB reference queries for the chart reports."""

from playlog.operators.shared_sql import CREDITED_ARTISTS

_DATED_PLAYS = """
dated AS (
    SELECT * FROM (SELECT *, try(make_date(year, month, day)) AS play_date FROM stored_plays)
    WHERE song_id IS NOT NULL AND play_date IS NOT NULL AND year BETWEEN 1 AND 9999)"""

DAILY_TOP_SONGS = f"""
WITH {_DATED_PLAYS},
counts AS (
    SELECT play_date, song_id, min(song_name) AS song_name, count(*) AS plays
    FROM dated GROUP BY ALL)
SELECT play_date,
    row_number() OVER (PARTITION BY play_date ORDER BY plays DESC, song_id)::INTEGER AS rank,
    song_id, song_name, plays, plays / sum(plays) OVER (PARTITION BY play_date) AS share
FROM counts QUALIFY rank <= 10"""

WEEKLY_CHART_MOVES = f"""
WITH {_DATED_PLAYS},
counts AS (
    SELECT date_trunc('week', play_date)::DATE AS week_start, song_id, count(*) AS plays
    FROM dated GROUP BY ALL),
chart AS (
    SELECT *,
        row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id)::INTEGER AS rank
    FROM counts QUALIFY rank <= 40)
SELECT now.week_start, now.rank, now.song_id, now.plays,
    min(past.rank) FILTER (past.week_start = now.week_start - 7) AS previous_rank,
    min(past.rank) AS best_rank, count(*)::INTEGER AS weeks_on_chart
FROM chart AS now JOIN chart AS past
    ON past.song_id = now.song_id AND past.week_start <= now.week_start
GROUP BY 1, 2, 3, 4"""

MONTHLY_TOP_ARTISTS = f"""
WITH {CREDITED_ARTISTS},
counts AS (
    SELECT year, month, artist_id, count(*) AS plays, sum(1 / credits) AS shared_plays,
        count(DISTINCT song_id) AS songs
    FROM credited WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY ALL)
SELECT year, month,
    row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, artist_id)::INTEGER AS rank,
    artist_id, plays, shared_plays, songs
FROM counts QUALIFY rank <= 20"""

ALBUM_TOTALS = """
SELECT album_name, artists_id[1] AS lead_artist_id, count(*) AS plays,
    count(DISTINCT song_id) AS songs,
    first(song_id ORDER BY song_plays DESC, song_id) AS top_song_id,
    max(song_plays) AS top_song_plays,
    first(album_picture ORDER BY id DESC) FILTER (album_picture IS NOT NULL) AS album_picture
FROM (
    SELECT *, count(*) OVER (PARTITION BY album_name, artists_id[1], song_id) AS song_plays
    FROM stored_plays WHERE album_name IS NOT NULL AND song_id IS NOT NULL)
GROUP BY 1, 2"""

TRENDING_SONGS = f"""
WITH {_DATED_PLAYS},
counts AS (
    SELECT days.song_id, days.play_date,
        count(*) FILTER (days.play_date - dated.play_date BETWEEN 0 AND 6) AS recent_plays,
        count(*) FILTER (days.play_date - dated.play_date BETWEEN 7 AND 13) AS earlier_plays
    FROM (SELECT DISTINCT song_id, play_date FROM dated) AS days JOIN dated USING (song_id)
    GROUP BY 1, 2)
SELECT *, recent_plays / (earlier_plays + 1) AS growth FROM counts
WHERE recent_plays >= 5 AND growth >= 2"""
