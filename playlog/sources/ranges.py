"""Compute a batch's key ranges and build pushdown predicates for Parquet page skipping."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr

MAX_RANGES = 64

Range = tuple[int, int]

_BUCKETS_PER_PARTITION = 63


def compute_key_ranges(
    df: DataFrame, key: str, part_size: int, reach: int = 0
) -> list[Range]:
    """Return sorted, inclusive ranges covering all values within ``reach`` of any row's ``key``.

    Collects one row per partition of ``part_size`` key values, containing the minimum key, the
    maximum key and a bitmap of the non-empty buckets.
    """
    bucket_size = -(-part_size // _BUCKETS_PER_PARTITION)
    offset = f"pmod({key}, {part_size})"
    bitmap_agg = bit_or(expr(f"shiftleft(1L, int({offset} div {bucket_size}))"))
    partitions = df.dropna(subset=key).groupBy(expr(f"{key} - {offset}"))
    ranges: list[Range] = []
    for start, min_key, max_key, bitmap in sorted(
        partitions.agg(F.min(key), F.max(key), bitmap_agg).collect()
    ):
        for bucket_start in (
            start + i * bucket_size
            for i in range(_BUCKETS_PER_PARTITION)
            if bitmap >> i & 1
        ):
            low = max(bucket_start, min_key) - reach
            high = min(bucket_start + bucket_size - 1, max_key) + reach
            if ranges and low <= ranges[-1][1] + 1:
                low = ranges.pop()[0]
            ranges.append((low, high))
    return ranges


def get_partition_ids(ranges: Sequence[Range], part_size: int) -> set[int]:
    """Return the partition IDs in ``ranges``.

    Matches SQL's ``key div part_size``, which truncates toward zero.
    """

    def to_partition_id(key: int) -> int:
        return key // part_size if key >= 0 else -(-key // part_size)

    return {
        pid
        for low, high in ranges
        for pid in range(to_partition_id(low), to_partition_id(high) + 1)
    }


def build_range_predicate(
    key: str, ranges: Sequence[Range], most_ranges: int = MAX_RANGES
) -> str:
    """Build a SQL predicate that matches null keys and at least all keys in ``ranges``.

    Ranges are merged across the smallest gaps until at most ``most_ranges`` remain, which keeps
    the filter cheap.
    """
    widest_gaps = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    boundaries = (
        [0, *sorted(widest_gaps[: most_ranges - 1]), len(ranges)] if ranges else []
    )
    conditions = (
        f"{key} >= {ranges[a][0]} AND {key} <= {ranges[b - 1][1]}"
        for a, b in pairwise(boundaries)
    )
    return " OR ".join([*conditions, f"{key} IS NULL"])
