"""Tests for the side effects and rerun behaviour of the batch jobs."""

from __future__ import annotations

import json

import pytest

from playlog.cli import main
from playlog.plans.catalog import SongCatalog
from playlog.plans.daily import write_daily_summary
from playlog.plans.maintenance import export_months, read_export
from playlog.schemas import (
    MESSAGE_SCHEMA,
    POLL_SCHEMA,
    DEDUP_KEY_SCHEMA,
    STORED_PLAY_SCHEMA,
)
from tests.comparing import assert_same_rows
from tests.rows import (
    DAY,
    START_MS,
    make_payload,
    make_dataframe,
    append_parquet_file,
    play,
    poll,
    values,
)


@pytest.mark.parametrize(
    "mistake",
    [
        "--source=/no/such/polls",
        "--expiry-seconds=0",
        "--time-zone=Mars/Olympus",
        "--topic=kafka://broker",
        "--database-url=jdbc:postgresql://db.example/music",
    ],
)
def test_invalid_settings_fail_before_any_write(spark, tmp_path, monkeypatch, mistake):
    monkeypatch.delenv("PLAYLOG_DB_PASSWORD", raising=False)
    source = append_parquet_file(
        tmp_path / "polls", [poll(1, START_MS, make_payload())], POLL_SCHEMA
    )
    output_dir = tmp_path / "out"
    args = [
        f"--source={source}",
        f"--topic={output_dir}/t",
        f"--table={output_dir}/p",
        f"--state-dir={output_dir}",
    ]
    with pytest.raises(SystemExit):
        main(["chain", *args, mistake])
    assert not output_dir.exists()


def test_rerun_overwrites_daily_summary(spark, tmp_path):
    write_daily_summary(
        make_dataframe(spark, [play(1, song_id="old")], STORED_PLAY_SCHEMA),
        str(tmp_path),
    )
    summary_df = write_daily_summary(
        make_dataframe(spark, [play(1), play(2)], STORED_PLAY_SCHEMA), str(tmp_path)
    )
    assert summary_df.select("song_id", "times_played").collect() == [("song-1", 2)]


def test_reexporting_one_month_preserves_other_partitions(spark, tmp_path):
    def list_files_outside_march():
        return {
            path
            for path in tmp_path.rglob("*.parquet")
            if path.parent.name != "month=3"
        }

    rows = [
        play(1),
        play(2, START_MS + 40 * DAY),
        play(3, month=None),
        play(4, year=-5, month=99),
    ]
    export_months(make_dataframe(spark, rows, STORED_PLAY_SCHEMA), str(tmp_path))
    other_files = list_files_outside_march()
    updated_df = make_dataframe(spark, [*rows, play(5)], STORED_PLAY_SCHEMA)
    export_months(updated_df, str(tmp_path), months=[(2024, 3)])

    assert list_files_outside_march() == other_files and len(other_files) == 3
    assert_same_rows(read_export(spark, str(tmp_path)).collect(), updated_df.collect())


def test_reexport_does_not_delete_files(spark, tmp_path):
    export_months(make_dataframe(spark, [play(1)], STORED_PLAY_SCHEMA), str(tmp_path))
    original_files = {path.name for path in tmp_path.rglob("*.parquet")}
    export_months(make_dataframe(spark, [play(2)], STORED_PLAY_SCHEMA), str(tmp_path))

    assert values(read_export(spark, str(tmp_path)), "id") == [2]
    assert original_files < {path.name for path in tmp_path.rglob("*.parquet")}


def test_empty_export_is_readable(spark, tmp_path):
    export_months(make_dataframe(spark, [], STORED_PLAY_SCHEMA), f"{tmp_path}/export")
    assert read_export(spark, f"{tmp_path}/export").isEmpty()


def test_late_upsert_is_idempotent_and_keeps_latest_attributes(spark, tmp_path):
    new_df = make_dataframe(
        spark, [play(1, START_MS + DAY, song_name=None)], STORED_PLAY_SCHEMA
    )
    old_df = make_dataframe(
        spark, [play(2, song_name="Demo"), play(3, timestamp=None)], STORED_PLAY_SCHEMA
    )
    for plays_df, load_id in ((new_df, "new"), (old_df, "old"), (old_df, "old")):
        SongCatalog(spark, str(tmp_path)).upsert(plays_df, load_id)
    (song,) = SongCatalog(spark, str(tmp_path)).read().collect()
    assert (song.song_name, song.plays, song.first_played) == (
        None,
        3,
        "2024-03-04 00:00:00",
    )
