"""Join helpers for skewed data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

BROADCAST_THRESHOLD_BYTES = 32 * 2**20
ROWS_PER_TASK = 1_000_000
MAX_HOT_KEYS = 10_000


def prepare_for_skew_join(aggregates: DataFrame) -> DataFrame:
    """Add a rebalance hint to per-key aggregates before joining them back to skewed rows.

    Adaptive query execution only splits a skewed partition if both sides of the join come directly
    from a shuffle. Aggregates are already partitioned by key and would not be shuffled again.
    """
    return aggregates.hint("rebalance")


def fits_broadcast(df: DataFrame, max_bytes: int) -> bool:
    """Return whether ``df`` is at most ``max_bytes`` when serialised as JSON."""
    size_bytes = F.sum(octet_length(to_json(struct(*df.columns))))
    return (df.agg(size_bytes).first()[0] or 0) <= max_bytes


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have one row per ``key``.

    The lookup table is broadcast if its measured size is small enough. Otherwise each hot key is
    salted by a hash of ``spread_by`` across as many tasks as it needs, and only the lookup rows for
    hot keys are replicated. At most ``MAX_HOT_KEYS`` keys are salted; any other key holds less than
    ``1 / MAX_HOT_KEYS`` of the rows or fits in one task, and is joined unsalted.
    """
    if fits_broadcast(lookup_df, broadcast_bytes):
        return df.join(broadcast(lookup_df), key, "left")
    hot_keys = broadcast(
        df.groupBy(key)
        .agg(ceil(count("*") / rows_per_task).cast("int").alias("salts"))
        .filter(col("salts") > 1)
        .orderBy(desc("salts"), key)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = coalesce("salts", lit(1))
    salted_df = df.join(hot_keys, key, "left").withColumn(
        "salt", pmod(F.hash(spread_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys, key, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts"), [key, "salt"], "left")
        .drop("salt")
    )
