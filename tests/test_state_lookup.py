"""Test that state table lookups skip most data outside the key ranges of a batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playlog.sources import files
from playlog.sources.ranges import (
    get_partition_ids,
    compute_key_ranges,
    build_range_predicate,
)
from playlog.sources.versioned import VersionedTable
from playlog.workspace import scratch, stage
from tests.rows import DAY, HOUR, MINUTE, START_MS, values

STORED_TIMESTAMPS = range(START_MS - DAY, START_MS + DAY, 432)


@pytest.fixture(scope="module")
def state(spark, tmp_path_factory):
    """Return a table loaded with two days of 200,000 unsorted rows each, plus a few near the epoch."""
    path = str(tmp_path_factory.mktemp("state"))
    table = VersionedTable(spark, path, "at_ms long", part="at_ms", part_size=DAY)
    df = spark.range(
        STORED_TIMESTAMPS.start, STORED_TIMESTAMPS.stop, STORED_TIMESTAMPS.step
    ).orderBy(F.hash("id"))
    table.add(df.toDF("at_ms"), "days")
    table.add(spark.range(-2 * DAY, 2 * DAY, HOUR).toDF("at_ms"), "epoch")
    return table


def collect_with_scan_count(df) -> tuple[set[int], int]:
    """Return the distinct values of a single-column DataFrame and the number of rows scanned."""
    distinct_values = {row[0] for row in df.collect()}
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return distinct_values, scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    "times, reach, most_rows",
    [
        ([STORED_TIMESTAMPS[250_000]], 0, 2_000),
        (
            [
                STORED_TIMESTAMPS[1_000],
                STORED_TIMESTAMPS[150_000],
                STORED_TIMESTAMPS[390_000],
            ],
            0,
            14_000,
        ),
        ([START_MS, START_MS + 9 * HOUR], 10 * MINUTE, 20_000),
        ([-DAY, 0, 2**63 - 1], HOUR, 96),
        ([], 0, 0),
    ],
)
def test_small_batch_scans_fraction_of_daily_partition(
    spark, state, times, reach, most_rows
):
    batch_df = spark.createDataFrame([(time,) for time in times], "at_ms long")
    actual, rows_scanned = collect_with_scan_count(state.read_like(batch_df, reach))
    stored = [*STORED_TIMESTAMPS, *range(-2 * DAY, 2 * DAY, HOUR)]
    assert actual >= {ts for ts in stored for time in times if abs(ts - time) <= reach}
    assert rows_scanned <= most_rows


def test_excess_ranges_are_merged_across_smallest_gaps(spark):
    keys_df = spark.createDataFrame(
        [(n,) for n in (-11, -10, 3, 5, 40, 41, 90, None)], "key long"
    )
    ranges = compute_key_ranges(keys_df, "key", 10)
    assert ranges == [(-11, -10), (3, 3), (5, 5), (40, 41), (90, 90)]
    assert get_partition_ids(ranges, 10) == {-1, 0, 4, 9}
    filtered_df = (
        spark.range(-20, 100)
        .toDF("key")
        .filter(build_range_predicate("key", ranges, most_ranges=4))
    )
    assert values(filtered_df, "key") == [-11, -10, 3, 4, 5, 40, 41, 90]


def test_scratch_tables_are_deleted_on_exit_and_staged_tables_persist(spark):
    with scratch(spark, "test") as materialize:
        scratch_df = materialize(spark.range(3))
        staged_df, (scratch_file, *_) = (
            stage(scratch_df, "test"),
            scratch_df.inputFiles(),
        )
    assert values(staged_df, "id") == [0, 1, 2] and not files.exists(
        spark, scratch_file
    )
