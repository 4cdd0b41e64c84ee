"""DuckDB SQL equivalents of the source health reports."""

from playlog.operators.shared_sql import RESPONSES, PARSED, admitted_cte, utc_day

INGEST_FUNNEL_DAILY = f"""
WITH RECURSIVE {PARSED}, {admitted_cte("valid")}
SELECT {utc_day("polled_at_ms")} AS poll_date, count(*) AS landed,
    count(DISTINCT poll_id) AS polls,
    count(DISTINCT poll_id) FILTER (outcome NOT IN ('idle', 'unreadable')) AS answered,
    count(DISTINCT poll_id) FILTER (playing_type = 'track') AS tracks,
    count(DISTINCT poll_id) FILTER (outcome = 'valid') AS valid,
    count(DISTINCT poll_id) FILTER (poll_id IN (SELECT poll_id FROM admitted)) AS admitted
FROM parsed GROUP BY poll_date"""

PAYLOAD_KEY_CENSUS = f"""
WITH RECURSIVE {RESPONSES},
nodes AS (
    SELECT poll_id, polled_at_ms, NULL::VARCHAR AS path, doc::JSON AS value, 'OBJECT' AS kind
    FROM answers WHERE is_object
    UNION ALL
    SELECT poll_id, polled_at_ms,
        if(kind = 'ARRAY', nodes.path || '[]', concat_ws('.', nodes.path, child.key)),
        child.value, child.type
    FROM nodes, json_each(nodes.value) AS child WHERE kind IN ('OBJECT', 'ARRAY'))
SELECT path,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN 'number' ELSE lower(kind) END AS json_type,
    count(DISTINCT poll_id) AS polls, min(polled_at_ms) AS first_seen_ms,
    max(polled_at_ms) AS last_seen_ms
FROM nodes WHERE path IS NOT NULL GROUP BY ALL"""

MISSED_POLLS = """
SELECT listener_id, gap_start_ms, gap_end_ms,
    ((gap_end_ms - gap_start_ms + 30000) // 60000 - 1)::INTEGER AS missed
FROM (
    SELECT listener_id, polled_at_ms AS gap_end_ms,
        lag(polled_at_ms) OVER (PARTITION BY listener_id ORDER BY polled_at_ms) AS gap_start_ms
    FROM playback_polls)
WHERE gap_end_ms - gap_start_ms BETWEEN 90001 AND 1800000"""
