"""DuckDB SQL for the plays used to evaluate recommendations and song embeddings."""

from playlog.operators.shared_sql import PLAYS

_CUTOFF_MS = "epoch_ms(TIMESTAMP '2024-03-25')"

SONGS_BY_SPLIT = f"""
WITH {PLAYS}
SELECT DISTINCT listener_id, song_id, timestamp >= {_CUTOFF_MS} AS is_later FROM plays"""

HOLDOUT_NEIGHBOURS = f"""
WITH {PLAYS}
SELECT previous_song, song_id FROM steps
WHERE follows AND previous_song != song_id AND previous_timestamp >= {_CUTOFF_MS}"""
