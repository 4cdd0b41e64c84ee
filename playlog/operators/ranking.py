"""First-row, top-N and row-numbering operators that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from playlog.workspace import stage


def row_index_in_partition() -> Column:
    """Return a row's zero-based index within its partition."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a one-based ``rank`` column.

    Spark applies the rank limit on both sides of the shuffle, so each upstream task sends at most
    ``limit`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def first_row_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Nulls in the grouping columns compare as equal."""
    return top_n_per_group(df, group_by, order_by, 1).drop("rank")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a consecutive, zero-based ``number`` column. ``order_by`` must have no ties.

    The sort is distributed; only the row count of each partition is collected to the driver.
    """
    position_columns = {
        "task": spark_partition_id(),
        "number": row_index_in_partition(),
    }
    sorted_df = stage(df.orderBy(*order_by).withColumns(position_columns), "numbered")
    partition_sizes = dict(sorted_df.groupBy("task").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = expr(f"array({', '.join(map(str, offsets))})")[col("task")]
    return sorted_df.withColumn("number", col("number") + offset).drop("task")
