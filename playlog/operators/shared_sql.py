"""Shared fragments of the DuckDB reference queries, which define each job's expected output.

Modules whose names end in ``_sql`` specify the expected results independently of Spark and are
written for clarity rather than scale. Only tests run them. Each query fragment is a list of CTEs.
"""

from __future__ import annotations

EVENT_FIELDS = """device_name, device_type, url, artists_name, artists_id, album_name,
    album_picture, song_name, song_id, timestamp, playing_type"""
PLAY_FIELDS = f"{EVENT_FIELDS}, year, month, day, weekday, hour, minute"


def json_integer_sql(path: str) -> str:
    """Return SQL for the 64-bit integer at ``path`` in the JSON column ``doc``, or null."""
    return f"""CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(doc, '$.{path}') AS BIGINT) END"""


def json_string_array_sql(path: str) -> str:
    """Return SQL for the array at ``path`` in ``doc`` as a list of strings, or null."""
    return f"""CASE WHEN json_type(doc, '$.{path}') = 'ARRAY'
        THEN json_extract_string(doc, '$.{path}[*]') END"""


def utc_day(epoch_ms: str) -> str:
    """Return SQL that converts non-negative epoch milliseconds to a UTC date."""
    return f"(DATE '1970-01-01' + CAST({epoch_ms} // 86400000 AS INTEGER))"


def calendar_columns_sql(time_col: str) -> str:
    """Return SQL that derives the six calendar columns from a timestamp."""
    return f"""year({time_col})::INTEGER AS year, month({time_col})::INTEGER AS month,
        day({time_col})::INTEGER AS day, (dayofweek({time_col}) + 1)::INTEGER AS weekday,
        hour({time_col})::INTEGER AS hour, minute({time_col})::INTEGER AS minute"""


def admitted_cte(
    source: str, key: str = "song_id, timestamp", ttl_ms: str = "600000"
) -> str:
    """Build the ``admitted`` CTE, which recursively deduplicates ``source`` by key with a TTL."""
    return f"""
keyed AS MATERIALIZED (SELECT *, row({key}) AS key FROM {source}),
chain AS (
    SELECT key, min(polled_at_ms) AS at_ms FROM keyed GROUP BY key
    UNION ALL
    SELECT key, min(polled_at_ms) FROM chain JOIN keyed USING (key)
    WHERE polled_at_ms >= at_ms + {ttl_ms} GROUP BY key),
admitted AS (
    SELECT keyed.* FROM keyed JOIN chain ON keyed.key = chain.key AND polled_at_ms = at_ms
    QUALIFY row_number() OVER (PARTITION BY keyed.key, at_ms ORDER BY poll_id) = 1)"""


def timed_cte(source: str) -> str:
    """Build the ``timed`` CTE, which adds a UTC ``time`` that is null outside years 1 to 9999."""
    return f"""
timed AS (
    SELECT *, make_timestamp(1000000 * CASE
        WHEN timestamp // 1000 BETWEEN -62135596800 AND 253402300799 THEN timestamp // 1000 END
    ) AS time
    FROM {source})"""


# ``fitted``: ``timed`` rows truncated to the play schema. ``too_long`` lists the oversized columns.
TRUNCATED_EVENTS = f"""
fitted AS (
    SELECT * EXCLUDE (time) REPLACE (
            left(device_name, 100) AS device_name, left(device_type, 100) AS device_type,
            left(url, 200) AS url, left(album_name, 100) AS album_name,
            left(album_picture, 200) AS album_picture, left(song_name, 100) AS song_name,
            left(song_id, 25) AS song_id, left(playing_type, 5) AS playing_type,
            strftime(time, '%Y-%m-%d %H:%M:%S') AS timestamp),
        {calendar_columns_sql("time")},
        concat_ws(', ',
            if(length(rtrim(device_name, ' ')) > 100, 'device_name', NULL),
            if(length(rtrim(device_type, ' ')) > 100, 'device_type', NULL),
            if(length(rtrim(url, ' ')) > 200, 'url', NULL),
            if(length(rtrim(album_name, ' ')) > 100, 'album_name', NULL),
            if(length(rtrim(album_picture, ' ')) > 200, 'album_picture', NULL),
            if(length(rtrim(song_name, ' ')) > 100, 'song_name', NULL),
            if(length(rtrim(song_id, ' ')) > 25, 'song_id', NULL),
            if(length(rtrim(playing_type, ' ')) > 5, 'playing_type', NULL)) AS too_long
    FROM timed)"""

# ``answers``: every raw poll with its JSON ``doc`` and an ``is_idle`` flag (nothing was playing).
RESPONSES = """
answers AS MATERIALIZED (
    SELECT *, payload IS NULL OR coalesce(json(doc) IN ('null', '{}'), false) AS is_idle,
        coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
        json_extract_string(doc, '$.currently_playing_type') AS playing_type
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM playback_polls))"""

# ``parsed``: every raw poll with its outcome and event fields. ``valid``: deduplicated valid polls.
PARSED = f"""{RESPONSES},
parsed AS MATERIALIZED (
    SELECT poll_id, listener_id, polled_at_ms, payload,
        json_extract_string(doc, '$.device.name') AS device_name,
        json_extract_string(doc, '$.device.type') AS device_type,
        json_extract_string(doc, '$.context.external_urls.web') AS url,
        list_transform(artists, lambda a: json_extract_string(a, '$.name')) AS artists_name,
        list_transform(artists, lambda a: json_extract_string(a, '$.id')) AS artists_id,
        json_extract_string(doc, '$.item.album.name') AS album_name,
        json_extract_string(doc, '$.item.album.images[0].url') AS album_picture,
        json_extract_string(doc, '$.item.name') AS song_name,
        json_extract_string(doc, '$.item.id') AS song_id,
        {json_integer_sql("timestamp")} AS timestamp,
        playing_type,
        CASE WHEN is_idle THEN 'idle'
            WHEN NOT is_object THEN 'unreadable'
            WHEN playing_type IS DISTINCT FROM 'track' THEN 'not_track'
            WHEN NOT (json_exists(doc, '$.device.name') AND json_exists(doc, '$.device.type'))
                THEN 'bad_device'
            WHEN NOT json_exists(doc, '$.context.external_urls.web') THEN 'bad_context'
            WHEN NOT (json_exists(doc, '$.item.id') AND json_exists(doc, '$.item.name')
                AND json_exists(doc, '$.item.album.name')
                AND json_exists(doc, '$.item.album.images[0].url') AND artists IS NOT NULL
                AND len(artists) = len(list_filter(artists,
                    lambda a: json_exists(a, '$.id') AND json_exists(a, '$.name'))))
                THEN 'bad_item'
            WHEN timestamp IS NULL THEN 'bad_timestamp'
            ELSE 'valid' END AS outcome
    FROM (
        SELECT *, CASE WHEN json_type(doc, '$.item.artists') = 'ARRAY'
            THEN json_extract(doc, '$.item.artists[*]') END AS artists
        FROM answers)),
valid AS (SELECT DISTINCT * EXCLUDE (payload, outcome) FROM parsed WHERE outcome = 'valid')"""

# ``decoded``: every message with its event fields and status.
DECODED = f"""
documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_type(valid_text) = 'OBJECT' THEN valid_text END AS doc
    FROM (
        SELECT *, CASE WHEN json_valid(text) THEN text END AS valid_text
        FROM (SELECT *, try(decode(msg_value)) AS text FROM track_messages))),
decoded AS MATERIALIZED (
    SELECT msg_partition, msg_offset, msg_value, epoch_us(msg_timestamp) // 1000 AS sent_ms,
        json_extract_string(doc, '$.device_name') AS device_name,
        json_extract_string(doc, '$.device_type') AS device_type,
        json_extract_string(doc, '$.url') AS url,
        {json_string_array_sql("artists_name")} AS artists_name,
        {json_string_array_sql("artists_id")} AS artists_id,
        json_extract_string(doc, '$.album_name') AS album_name,
        json_extract_string(doc, '$.album_picture') AS album_picture,
        json_extract_string(doc, '$.song_name') AS song_name,
        json_extract_string(doc, '$.song_id') AS song_id,
        {json_integer_sql("timestamp")} AS timestamp,
        json_extract_string(doc, '$.playing_type') AS playing_type,
        CASE WHEN doc IS NULL THEN 'corrupt'
            WHEN NOT list_has_all(json_keys(doc), ['device_name', 'device_type', 'url',
                    'artists_name', 'artists_id', 'album_name', 'album_picture', 'song_name',
                    'song_id', 'timestamp', 'playing_type'])
                OR json_type(doc, '$.artists_name') NOT IN ('ARRAY', 'NULL')
                OR json_type(doc, '$.artists_id') NOT IN ('ARRAY', 'NULL')
                OR (timestamp IS NULL AND json_type(doc, '$.timestamp') != 'NULL')
                THEN 'incomplete'
            ELSE 'ok' END AS status
    FROM documents)"""

# ``loadable``: every message as a play, with an id derived from its partition and offset.
LOADABLE = f"""{DECODED}, {timed_cte("decoded")}, {TRUNCATED_EVENTS},
loadable AS (
    SELECT ((msg_partition + 1)::BIGINT << 48) + msg_offset AS id, * FROM fitted)"""

# ``polls``: deduplicated events. ``timed_polls``: the subset with a non-null timestamp.
POLLS = """
polls AS (SELECT DISTINCT * FROM playback_events),
timed_polls AS (SELECT * FROM polls WHERE timestamp IS NOT NULL)"""

# ``plays``: each listener's distinct plays. ``steps``: each play paired with the previous one.
PLAYS = """
plays AS (
    SELECT DISTINCT listener_id, song_id, timestamp FROM playback_events
    WHERE song_id IS NOT NULL AND timestamp BETWEEN 0 AND 253402300799999),
steps AS (
    SELECT *, lag(song_id) OVER line AS previous_song,
        lag(timestamp) OVER line AS previous_timestamp,
        coalesce(timestamp - previous_timestamp <= 1800000, false) AS follows
    FROM plays WINDOW line AS (PARTITION BY listener_id ORDER BY timestamp, song_id))"""

# ``zones``: listeners with a valid time zone.
TIME_ZONES = """
zones AS (
    SELECT listener_id, time_zone FROM listeners
    WHERE time_zone IN (SELECT name FROM pg_timezone_names()))"""

# ``credited``: one row per stored play and distinct artist.
CREDITED_ARTISTS = """
credited AS (
    SELECT id, year, month, song_id, len(list_distinct(artists_id)) AS credits,
        unnest(list_distinct(artists_id)) AS artist_id
    FROM stored_plays)"""
