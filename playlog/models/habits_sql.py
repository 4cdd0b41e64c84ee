"""DuckDB SQL for the hourly play counts used to build listener profiles."""

from playlog.operators.shared_sql import PLAYS, TIME_ZONES

PLAYS_PER_LOCAL_HOUR = f"""
WITH {PLAYS}, {TIME_ZONES}
SELECT listener_id, hour(timezone(coalesce(time_zone, 'UTC'), to_timestamp(timestamp // 1000))),
    count(*)
FROM plays LEFT JOIN zones USING (listener_id) GROUP BY ALL"""
