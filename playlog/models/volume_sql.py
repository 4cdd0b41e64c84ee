"""DuckDB SQL for hourly play counts in the month containing the forecast week."""

MARCH_PLAYS_PER_HOUR = """
SELECT day, hour, count(*) FROM stored_plays WHERE year = 2024 AND month = 3 GROUP BY ALL"""
