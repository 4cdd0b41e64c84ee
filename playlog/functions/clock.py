"""Helpers for epoch milliseconds, local timestamps and calendar dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    convert_timezone,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    lit,
    minute,
    month,
    pmod,
    timestamp_add,
    try_make_timestamp_ntz,
    weekday,
    when,
    year,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# IANA aliases that Java does not recognize, mapped to their canonical zone ids.
ZONE_ALIASES = {"ROC": "Asia/Taipei"}

_STORED_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def midnight_ms(day: date) -> int:
    """Return midnight UTC on ``day`` as epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


YEAR_1_MS = midnight_ms(date.min)
YEAR_9999_MS = midnight_ms(date(9999, 1, 1))
YEAR_10000_MS = midnight_ms(date.max) + DAY_MS


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def truncating_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, truncating toward zero. Exact for every 64-bit value."""
    return call_function("div", _to_column(value), lit(divisor))


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    return _to_column(value) - pmod(value, lit(step))


def is_valid_epoch_ms(epoch_ms: Column | str) -> Column:
    """Check whether ``epoch_ms`` falls within the UTC years 1970 to 9999."""
    return _to_column(epoch_ms).between(0, YEAR_10000_MS - 1)


def utc_date(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(
        truncating_div(floor_to_multiple(epoch_ms, DAY_MS), DAY_MS).cast("int")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def to_local_timestamp(epoch_ms: Column | str, zone: Column | str = "UTC") -> Column:
    """Convert ``epoch_ms`` to local time in ``zone``, truncating toward zero to whole seconds.

    The result is a ``TIMESTAMP_NTZ``, so its string form and fields do not depend on the session
    time zone. It is null outside the years 1 to 9999. A string ``zone`` is a time zone name, not
    a column name.
    """
    seconds = truncating_div(epoch_ms, SECOND_MS)
    in_range = seconds.between(YEAR_1_MS // SECOND_MS, YEAR_10000_MS // SECOND_MS - 1)
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ts = when(in_range, timestamp_add("SECOND", seconds, epoch))
    if isinstance(zone, str) and zone == "UTC":
        return utc_ts
    resolved_zone = lit(zone)
    for alias, zone_id in ZONE_ALIASES.items():
        resolved_zone = when(lit(zone) == alias, zone_id).otherwise(resolved_zone)
    local_ts = convert_timezone(lit("UTC"), resolved_zone, utc_ts)
    return when(year(local_ts).between(1, 9999), local_ts)


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract the six calendar columns from a local timestamp. Weekdays are 1 (Sunday) to 7."""
    return {
        "year": year(timestamp),
        "month": month(timestamp),
        "day": dayofmonth(timestamp),
        "weekday": dayofweek(timestamp),
        "hour": hour(timestamp),
        "minute": minute(timestamp),
    }


def date_from_parts() -> Column:
    """Build a date from a play's ``year``, ``month`` and ``day`` columns; null if invalid."""
    zero = lit(0)
    midnight = try_make_timestamp_ntz("year", "month", "day", zero, zero, zero)
    return when(col("year").between(1, 9999), midnight.cast("date"))


def parse_stored_time(text: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` text as a local timestamp; null if invalid."""
    text = _to_column(text)
    timestamp = text.try_cast("timestamp_ntz")
    return when(text.rlike(_STORED_TIME_PATTERN) & (year(timestamp) >= 1), timestamp)
