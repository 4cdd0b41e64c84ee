"""Enrich polls with their arrival time in the landing store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    map_from_entries,
    shiftright,
    struct,
    try_element_at,
)

_BLOCK_BITS = 8


def with_landing_time(polls: DataFrame, landings: DataFrame) -> DataFrame:
    """Add ``landed_at_ms``: each poll's earliest landing time, falling back to its poll time.

    The landing log is packed into a small map per block of ids and joined with a shuffle hash join.
    This avoids sorting the wide poll rows and keeps adjacent polls together, which greatly improves
    compression.
    """
    id_block = shiftright("poll_id", _BLOCK_BITS).alias("id_block")
    first_landings = (
        landings.groupBy("poll_id")
        .agg(F.min("landed_at_ms").alias("first"))
        .filter("poll_id IS NOT NULL")
        .groupBy(id_block)
        .agg(map_from_entries(collect_list(struct("poll_id", "first"))).alias("firsts"))
    )
    landed_at_ms = coalesce(try_element_at("firsts", "poll_id"), "polled_at_ms")
    joined = polls.select("*", id_block).join(
        first_landings.hint("shuffle_hash"), "id_block", "left"
    )
    return joined.select(*polls.columns, landed_at_ms.alias("landed_at_ms"))
