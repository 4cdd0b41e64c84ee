"""Test idempotent job reruns and the maintenance of growing tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from playlog.plans.star import PlayStarSchema
from playlog.schemas import MESSAGE_SCHEMA, POLL_SCHEMA, STORED_PLAY_SCHEMA
from playlog.sources.versioned import VersionedTable
from tests.rows import START_MS, make_dataframe, play, values


def test_old_partitions_are_not_rewritten_and_empty_batches_are_not_committed(
    spark, tmp_path
):
    def open_table():
        def sum_by_day(df):
            return df.groupBy("day").agg(F.sum("n").alias("n"))

        return VersionedTable(
            spark, str(tmp_path), "day long, n long", sum_by_day, 3, part="day"
        )

    table = open_table()
    for batch_id in range(50):
        batch_df = spark.range(1 if batch_id % 5 == 0 else 0).selectExpr(
            f"{batch_id // 20}L AS day", "1L AS n"
        )
        table.add(batch_df, f"batch-{batch_id}")
    assert len(list(tmp_path.glob("commits/0*.added.*"))) == 10
    assert len(list(tmp_path.glob("data/*/part=0"))) == 4 + 1
    assert sorted(open_table().read().collect()) == [(0, 4), (1, 4), (2, 2)]
    pruned_df = open_table().read_like(spark.range(1, 2).toDF("day"))
    assert pruned_df.collect() == [(1, 4)] and len(pruned_df.inputFiles()) == 1


def test_surrogate_keys_are_stable_and_retried_load_is_merged_once(
    spark, tmp_path, monkeypatch
):
    def merge(load_id, *plays):
        PlayStarSchema(spark, str(tmp_path)).merge(
            make_dataframe(spark, plays, STORED_PLAY_SCHEMA), load_id
        )
        return {
            row.id: row for row in PlayStarSchema(spark, str(tmp_path)).read().collect()
        }

    def fail_on_fact_table(table, df, load):
        if table.path.endswith("plays"):
            raise OSError("lost the file system")
        original_add(table, df, load)

    initial_plays = merge("first", play(1), {"id": 2})
    original_add = VersionedTable.add
    second_load = [
        play(3, artists_id=[], url=""),
        {"id": 4, "timestamp": "0001-01-01 00:00:00"},
    ]
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "add", fail_on_fact_table)
        with pytest.raises(OSError):
            merge("second", *second_load)
    merge("second", *second_load)
    plays = merge("second", *second_load)
    assert plays.items() >= initial_plays.items() and len(plays) == 4
    assert [plays[n].played_at_ms for n in (1, 2, 4)] == [
        START_MS,
        None,
        -62_135_596_800_000,
    ]
    assert plays[2][1:4] == plays[4][1:4] and plays[1].device_key == plays[3].device_key
    assert (
        len({row.track_key for row in plays.values()}) == 3
        and plays[3].artists_id == []
    )
