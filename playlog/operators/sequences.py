"""Lag and sessionization operators that avoid sorting all of a key's rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from playlog.functions.clock import floor_to_multiple
from playlog.operators.ranking import with_global_row_number

SLICE_ROWS = 100_000


def pair_with_previous(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    max_gap_ms: int,
    reach: int = 1,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return rows within ``max_gap_ms`` of a preceding row, with that row's values in ``previous``.

    ``reach`` is the maximum lag: each row is paired with up to that many preceding rows.

    ``order_by`` must be unique within a key and start with the time column. Rows are sorted by
    range and split into equal slices, identified by the ``slice`` column, regardless of key or time
    skew. The last rows of each slice are copied into the next so that lags work across boundaries.
    """
    own_slice = expr(f"number div {slice_rows}")
    target_slices = sequence(own_slice, expr(f"(number + {reach}) div {slice_rows}"))
    values = struct(*(name for name in df.columns if name not in key_columns))
    window = Window.partitionBy(*key_columns, "slice").orderBy("number")
    within_gap = col(order_by[0]) - col("previous")[order_by[0]] <= max_gap_ms
    lagged_values = array(
        *(lag(values, offset).over(window) for offset in range(1, reach + 1))
    )
    return (
        with_global_row_number(df, [*key_columns, *order_by])
        .withColumn("slice", explode(target_slices))
        .withColumn("previous", lagged_values)
        .withColumn("previous", explode("previous"))
        .filter((col("slice") == own_slice) & within_gap)
        .drop("number")
    )


def with_session(
    df: DataFrame, key_column: str, start_column: str, end_column: str, max_gap_ms: int
) -> DataFrame:
    """Sessionize rows with a start and end time, adding ``session_start`` and ``session_end``.

    A session ends after a gap of more than ``max_gap_ms``. Rows that start in the same time bucket
    of that length always share a session, so only one aggregate per bucket is sorted: a few dozen a
    day even for the hottest key. ``key_column`` must not be null; wrap nullable columns in a struct.
    """
    bucketed = df.withColumn("slot", floor_to_multiple(start_column, max_gap_ms))
    window = Window.partitionBy(key_column).orderBy("slot")
    max_previous_end = F.max("slot_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        col("slot_start") - max_previous_end > max_gap_ms, lit(True)
    )
    sessions = (
        bucketed.groupBy(key_column, "slot")
        .agg(
            F.min(start_column).alias("slot_start"), F.max(end_column).alias("slot_end")
        )
        .withColumn("opened", when(is_new_session, col("slot_start")))
        .withColumn("session_start", F.max("opened").over(window))
        .withColumn(
            "session_end",
            F.max("slot_end").over(Window.partitionBy(key_column, "session_start")),
        )
        .select(key_column, "slot", "session_start", "session_end")
    )
    return bucketed.join(sessions, [key_column, "slot"]).drop("slot")
