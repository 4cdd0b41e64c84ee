"""Column expressions for the artists credited on an event or play."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, coalesce, get, lit, sort_array


def distinct_artist_ids() -> Column:
    """Return the distinct non-null artist ids sorted by code point, or an empty array if none."""
    ids = coalesce("artists_id", array().cast("array<string>"))
    return sort_array(array_except(ids, array(lit(None).cast("string"))))


def primary_artist_id() -> Column:
    """Return the first artist id, or null if the array is null or empty."""
    return get("artists_id", 0)
