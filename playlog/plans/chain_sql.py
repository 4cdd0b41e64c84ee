"""DuckDB reference query for the end-to-end pipeline."""

from playlog.operators.shared_sql import (
    TRUNCATED_EVENTS,
    PARSED,
    admitted_cte,
    timed_cte,
)

POLLS_TO_DAILY_COUNTS = f"""
WITH RECURSIVE {PARSED}, {admitted_cte("valid")}, {timed_cte("admitted")}, {TRUNCATED_EVENTS}
SELECT song_id, year, month, day, count(*) AS times_played FROM fitted
WHERE too_long = '' AND song_id IS NOT NULL AND year IS NOT NULL
GROUP BY ALL"""
