"""DuckDB SQL for the skip model's holdout plays and their labels."""

from playlog.reports.listeners_sql import LABELLED_PLAYS

HOLDOUT_PLAYS = f"""
WITH {LABELLED_PLAYS}
SELECT listener_id, song_id, timestamp, skipped FROM judged
WHERE first_ms >= epoch_ms(TIMESTAMP '2024-04-18')"""
