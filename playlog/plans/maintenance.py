"""In-place maintenance and export of the play table, by month partition."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    input_file_name,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from playlog.functions.clock import calendar_parts, parse_stored_time
from playlog.schemas import CALENDAR_COLUMNS, PLAY_COLUMNS, STORED_PLAY_SCHEMA
from playlog.sources import files
from playlog.sources.play_tables import FILE_ROWS, MONTH, Month, ParquetPlayTable
from playlog.sources.tables import read_plays
from playlog.workspace import new_staging_path, stage

REPAIRED = "repaired"

_COMPACTION_REPORT_SCHEMA = (
    "year int, month int, plays bigint, files_before int, files_after int"
)


def _distinct_months(plays: DataFrame) -> set[Month]:
    return set(map(tuple, plays.select(*MONTH).distinct().collect()))


def _is_month(month: Month) -> Column:
    return col("year").eqNullSafe(month[0]) & col("month").eqNullSafe(month[1])


def _filter_by_months(plays: DataFrame, months: Iterable[Month] | None) -> DataFrame:
    """Filter with a single ``isin``; a predicate per month would re-evaluate derived columns."""
    if months is None:
        return plays
    key = concat_ws(
        "/", *(coalesce(col(part).cast("string"), lit("")) for part in MONTH)
    )
    keys = [
        "/".join("" if part is None else str(part) for part in month)
        for month in months
    ]
    return plays.filter(key.isin(keys))


def _rewrite_months(
    table: ParquetPlayTable, plays: DataFrame, months: set[Month]
) -> None:
    if months:
        table.replace_months(
            _filter_by_months(plays, months).hint("rebalance", *MONTH), months
        )


def _create_working_copy(spark: SparkSession, data_dir: str) -> ParquetPlayTable:
    table = ParquetPlayTable(spark, new_staging_path(spark, "plays"))
    table.insert(read_plays(spark, data_dir))
    return table


def deduplicate_plays(plays: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in id, keeping the lowest id and a ``copies`` count."""
    return (
        plays.groupBy(*PLAY_COLUMNS)
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .select(*STORED_PLAY_SCHEMA.names, "copies")
    )


def remove_copies(table: ParquetPlayTable) -> DataFrame:
    """Rewrite the partitions with duplicates and return each remaining row with its ``copies``."""
    table.ensure()
    deduplicated = stage(deduplicate_plays(table.read()), "collapsed-plays")
    _rewrite_months(
        table, deduplicated, _distinct_months(deduplicated.filter("copies > 1"))
    )
    return deduplicated


def remove_repeated_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play table without the duplicates caused by restarts, retries and long pauses."""
    return remove_copies(_create_working_copy(spark, data_dir))


def recompute_calendar(plays: DataFrame) -> DataFrame:
    """Recompute the calendar columns from the timestamp string and add a ``status`` column.

    The status is ``ok``, ``repaired``, or ``no_time`` if the timestamp cannot be parsed, in which
    case the row is unchanged.
    """
    parts = calendar_parts("time")
    is_missing_time = col("time").isNull()
    matches = struct(*CALENDAR_COLUMNS) == struct(
        *(part.alias(n) for n, part in parts.items())
    )
    status = when(is_missing_time, "no_time").when(matches, "ok").otherwise(REPAIRED)
    corrected_cols = {name: coalesce(part, name) for name, part in parts.items()}
    parsed = plays.withColumn("time", parse_stored_time("timestamp"))
    return parsed.withColumns({**corrected_cols, "status": status}).drop("time")


def repair_calendar(table: ParquetPlayTable) -> DataFrame:
    """Correct the table's calendar columns and return every row's new values and ``status``.

    Only the source and target partitions of corrected rows are rewritten.
    """
    table.ensure()
    recomputed = recompute_calendar(
        table.read().withColumn("stored_month", struct(*MONTH))
    )
    report = recomputed.select(
        "id", "timestamp", *CALENDAR_COLUMNS, "status", "stored_month"
    )
    report = stage(report, "calendar-report")
    repaired = report.filter(col("status") == REPAIRED)
    months = _distinct_months(
        repaired.select("stored_month.*").union(repaired.select(*MONTH))
    )
    _rewrite_months(
        table, recompute_calendar(_filter_by_months(table.read(), months)), months
    )
    return report.drop("stored_month")


def repair_calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the play table and report each row's calendar values and status."""
    return repair_calendar(_create_working_copy(spark, data_dir))


def compact(table: ParquetPlayTable, max_file_rows: int = FILE_ROWS) -> DataFrame:
    """Merge small files and split large ones, then report play and file counts per month.

    A partition is rewritten only if a file exceeds ``max_file_rows`` rows, or if it has more files
    than it would need with each file half full. Rows are unchanged, so a replayed load is still
    detected.
    """
    table.ensure()
    rows_per_file = table.read().groupBy(*MONTH, input_file_name()).count()
    month_stats = (
        rows_per_file.groupBy(*MONTH).agg(F.sum("count"), F.max("count")).collect()
    )
    row_counts = {(year, month): total for year, month, total, _ in month_stats}
    files_before = {month: len(table.data_files(month)) for month in row_counts}
    max_files = {
        month: math.ceil(2 * total / max_file_rows)
        for month, total in row_counts.items()
    }
    to_compact = {
        (year, month): max_files[year, month]
        for year, month, _, largest_file_rows in month_stats
        if largest_file_rows > max_file_rows
        or files_before[year, month] > max_files[year, month]
    }
    if to_compact:
        target_file_count = array_max(
            array(
                *(when(_is_month(month), count) for month, count in to_compact.items())
            )
        )
        repartitioned = _filter_by_months(table.read(), to_compact).repartition(
            sum(to_compact.values()), *MONTH, pmod(xxhash64("id"), target_file_count)
        )
        table.replace_months(repartitioned, to_compact, max_file_rows)
    report = [
        (*month, row_counts[month], files_before[month], len(table.data_files(month)))
        for month in row_counts
    ]
    return table.spark.createDataFrame(report, _COMPACTION_REPORT_SCHEMA)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the plays written by :func:`export_months`."""
    return (
        spark.read.schema(STORED_PLAY_SCHEMA)
        .parquet(path)
        .select(*STORED_PLAY_SCHEMA.names)
    )


def export_months(
    plays: DataFrame, path: str, months: Sequence[Month] | None = None
) -> None:
    """Export plays partitioned by stored year and month, then read back to verify row counts.

    Only the partitions being written are overwritten. ``months`` limits the export to the given
    ``(year, month)`` pairs. Null and invalid values get partitions like any other. A previously
    exported partition stays readable until its replacement is verified, and is then kept as a
    backup.
    """
    source = _filter_by_months(plays, months).select(*STORED_PLAY_SCHEMA.names)
    target = ParquetPlayTable(plays.sparkSession, path)
    files.create_directory(target.spark, path)
    target.finish_rewrites()
    _rewrite_months(target, source, _distinct_months(source))

    written = _filter_by_months(read_export(plays.sparkSession, path), months)
    mismatch = (
        source.groupBy(*MONTH).count().subtract(written.groupBy(*MONTH).count()).first()
    )
    if mismatch:
        raise RuntimeError(
            f"{path} does not hold the rows that were exported: {mismatch}"
        )


def export_plays_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the play table by month and summarise each partition from the written files."""
    path = new_staging_path(spark, "export")
    export_months(read_plays(spark, data_dir), path)
    return (
        read_export(spark, path)
        .groupBy(*MONTH)
        .agg(
            F.count("*").alias("plays"),
            count_distinct("song_id").alias("songs"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
