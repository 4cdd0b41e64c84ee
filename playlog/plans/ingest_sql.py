"""DuckDB reference queries for the batch ingest."""

from playlog.operators.shared_sql import EVENT_FIELDS, PARSED, admitted_cte
from playlog.plans.stages_sql import PLAY_KEY

INGEST_POLLS_TO_TOPIC = f"""
WITH RECURSIVE {PARSED}, {admitted_cte("valid")}
SELECT poll_id, {EVENT_FIELDS} FROM admitted"""

INGEST_RESUME_FROM_KEYS = f"""
WITH RECURSIVE {PARSED},
unblocked AS (
    SELECT valid.* FROM valid LEFT JOIN dedup_keys ON dedup_key = {PLAY_KEY}
    WHERE expires_at_ms IS NULL OR polled_at_ms >= expires_at_ms),
{admitted_cte("unblocked")}
SELECT poll_id, listener_id, polled_at_ms, song_id, timestamp,
    polled_at_ms + 600000 AS expires_at_ms
FROM admitted"""
