"""DuckDB reference queries for the delivery reports."""

from playlog.operators.shared_sql import DECODED, timed_cte, utc_day
from playlog.schemas import CALENDAR_COLUMNS, PLAY_COLUMNS

TOPIC_OFFSET_GAPS = """
SELECT msg_partition, earlier + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - earlier - 1 AS missing
FROM (
    SELECT *, lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS earlier
    FROM track_messages)
WHERE msg_offset - earlier > 1"""

RECONCILE_TOPIC_WITH_TABLE = f"""
WITH {DECODED}, {timed_cte("decoded")},
sent AS (
    SELECT song_id, strftime(time, '%Y-%m-%d %H:%M:%S') AS text, count(*) AS m FROM timed
    WHERE song_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL),
kept AS (
    SELECT song_id, timestamp AS text, count(*) AS s FROM stored_plays
    WHERE song_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
days AS (
    SELECT left(text, 10) AS play_day, sum(coalesce(m, 0))::BIGINT AS messages,
        sum(coalesce(s, 0))::BIGINT AS stored,
        sum(least(coalesce(m, 0), coalesce(s, 0)))::BIGINT AS matched
    FROM sent FULL JOIN kept USING (song_id, text) GROUP BY ALL)
SELECT *, messages - matched AS only_in_topic, stored - matched AS only_in_table FROM days"""

REPUBLISH_CAUSES = f"""
WITH {DECODED}, {timed_cte("decoded")}
SELECT {utc_day("sent_ms")} AS sent_date, count(*) AS messages,
    count(*) FILTER (pause IS NULL) AS originals, count(*) FILTER (pause >= 60000) AS readmissions,
    count(*) FILTER (pause < 60000) AS retries
FROM (
    SELECT sent_ms, sent_ms - lag(sent_ms) OVER (PARTITION BY msg_value ORDER BY sent_ms) AS pause
    FROM timed WHERE song_id IS NOT NULL AND time IS NOT NULL)
GROUP BY ALL"""


def _column_profile_sql(name: str) -> str:
    length_sql = "NULL::INTEGER" if name in CALENDAR_COLUMNS else f"length({name})"
    return f"""
SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS "nulls",
    count(DISTINCT {name}) AS distinct_values, count(*) FILTER ({length_sql} = 0) AS empties,
    max({length_sql})::INTEGER AS max_length
FROM stored_plays"""


STORED_COLUMN_PROFILE = " UNION ALL ".join(map(_column_profile_sql, PLAY_COLUMNS))
