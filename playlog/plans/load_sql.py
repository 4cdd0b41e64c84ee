"""DuckDB reference queries for the batch loads."""

from playlog.operators.shared_sql import LOADABLE, PLAY_FIELDS

OVERSIZED_MESSAGES = f"""
WITH {LOADABLE}
SELECT msg_partition, msg_offset, id, 'too long: ' || too_long AS reason
FROM loadable WHERE too_long != ''"""

CATCH_UP_STORED_PLAYS = f"""
WITH {LOADABLE}
SELECT id, {PLAY_FIELDS}, false AS inserted FROM stored_plays
UNION ALL
SELECT id, {PLAY_FIELDS}, true FROM loadable AS sent
WHERE too_long = '' AND song_id IS NOT NULL AND timestamp IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM stored_plays AS kept
    WHERE kept.song_id = sent.song_id AND kept.timestamp = sent.timestamp
        AND kept.device_name IS NOT DISTINCT FROM sent.device_name)
QUALIFY row_number() OVER (
    PARTITION BY song_id, timestamp, device_name ORDER BY msg_partition, msg_offset) = 1"""
