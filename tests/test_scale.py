"""Test the query plan properties that let jobs scale far beyond the size of the test data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playlog.operators.joins import prepare_for_skew_join
from playlog.operators.sequences import pair_with_previous
from playlog.plans.daily import daily_play_counts
from playlog.reports.charts import daily_top_songs
from playlog.reports.repeat_rule import stuck_players
from tests.comparing import get_physical_plan
from tests.rows import DAY, MINUTE, START_MS

NUM_POLLS = 60_000


@pytest.fixture
def stuck_key(spark):
    """Return polls for a single hot key: one listener and one play, spread over ten days."""
    return spark.range(NUM_POLLS).selectExpr(
        "id AS poll_id",
        "1L AS listener_id",
        f"{START_MS} + id * {10 * DAY // NUM_POLLS} AS polled_at_ms",
        "'hit' AS song_id",
        "0L AS timestamp",
    )


def test_hot_key_is_sorted_in_bounded_slices(stuck_key):
    pairs = pair_with_previous(
        stuck_key, ["listener_id"], ["polled_at_ms"], 30 * MINUTE, 1, NUM_POLLS // 40
    )
    slice_sizes = [size for _, size in pairs.groupBy("slice").count().collect()]
    assert (sum(slice_sizes), max(slice_sizes)) == (NUM_POLLS - 1, NUM_POLLS // 40)


def test_joining_hot_key_to_its_aggregate_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    skewed_df = spark.range(NUM_POLLS, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = skewed_df.join(
        prepare_for_skew_join(skewed_df.groupBy("key").count()), "key"
    )
    summary_df = joined_df.agg(F.max("count"), F.max("id"))
    assert summary_df.collect() == [(NUM_POLLS // 3, NUM_POLLS - 1)]
    assert "skew=true" in get_physical_plan(summary_df)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_data):
    counts_plan = get_physical_plan(daily_play_counts(spark, awkward_data))
    assert (
        "ReadSchema: struct<song_id:string,year:int,month:int,day:int>" in counts_plan
    )
    assert "PushedFilters: [IsNotNull(timestamp)]" in get_physical_plan(
        stuck_players(spark, awkward_data)
    )
