"""Erase the listening history of closed accounts from the polls, events and landing log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from playlog.sources.pruning import PrunableFolder
from playlog.workspace import stage


def _delete_by_keys(
    table: PrunableFolder,
    table_name: str,
    keys: DataFrame,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Delete the rows matching ``keys`` and return row counts per listener before and after.

    ``lookup`` maps each key to its listener, for tables without a ``listener_id`` column.
    """

    def split_by_keys(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        splits = (
            df.join(keys, keys.columns, how) for how in ("left_semi", "left_anti")
        )
        return tuple(split.select(*df.columns) for split in splits)

    def count_by_listener(count_col: str) -> DataFrame:
        df = (
            table.read()
            if lookup is None
            else table.read().join(lookup, keys.columns, "left")
        )
        by_listener = df.groupBy(lit(table_name).alias("table_name"), "listener_id")
        return stage(by_listener.agg(count("*").alias(count_col)), "erasure-counts")

    counts_before = count_by_listener("rows_before")
    table.remove(split_by_keys)
    return counts_before.unionByName(
        count_by_listener("rows_after"), allowMissingColumns=True
    )


def erase(
    closed_ids: DataFrame,
    polls: PrunableFolder,
    events: PrunableFolder,
    landings: PrunableFolder,
) -> DataFrame:
    """Erase each ``listener_id`` in ``closed_ids``; return per-listener counts before and after.

    Landings have no listener column, so they are deleted first, while the polls can still map them
    to a listener. Landings with no matching poll are kept and counted under a null listener.
    Rerunning completes an interrupted run. Erased rows are never copied, but the replaced files
    remain in each table's ``leftovers`` until their owner purges them, because this library never
    deletes input files.
    """
    closed_ids = stage(closed_ids.select("listener_id").distinct(), "closed-accounts")
    poll_listeners = polls.read().select("poll_id", "listener_id").distinct()
    poll_ids_to_erase = poll_listeners.join(
        closed_ids, "listener_id", "left_semi"
    ).select("poll_id")
    counts = [
        _delete_by_keys(landings, "poll_landings", poll_ids_to_erase, poll_listeners),
        _delete_by_keys(events, "playback_events", closed_ids),
        _delete_by_keys(polls, "playback_polls", closed_ids),
    ]
    return (
        reduce(DataFrame.union, counts)
        .join(closed_ids.withColumn("erased", lit(True)), "listener_id", "left")
        .groupBy("table_name", "listener_id", col("erased").isNotNull().alias("erased"))
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("rows_before", "rows_after")
            )
        )
    )
