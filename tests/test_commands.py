"""Test that each CLI command runs its job with the given settings."""

from __future__ import annotations

import pytest

from playlog.cli import main
from playlog.schemas import (
    POLL_SCHEMA,
    POLLED_EVENT_SCHEMA,
    DEDUP_KEY_SCHEMA,
    STORED_PLAY_SCHEMA,
)
from playlog.streaming.live_tables import NOW_PLAYING, TOPIC_HEALTH
from tests.rows import (
    MINUTE,
    START_MS,
    make_payload,
    append_parquet_file,
    play,
    poll,
    values,
)


@pytest.fixture(scope="module")
def polls(tmp_path_factory) -> str:
    rows = [
        poll(minute, START_MS + minute * MINUTE, make_payload()) for minute in range(5)
    ]
    return append_parquet_file(tmp_path_factory.mktemp("polls"), rows, POLL_SCHEMA)


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory, polls) -> str:
    """Return the path of a topic containing the same play at minutes 0, 2 and 4."""
    ingest_dir = tmp_path_factory.mktemp("ingest")
    path_args = [
        f"--source={polls}",
        f"--topic={ingest_dir}/topic",
        f"--state-dir={ingest_dir}",
    ]
    main(["ingest", *path_args, "--expiry-seconds=120"])
    return f"{ingest_dir}/topic"


@pytest.mark.parametrize(
    ("command", "plays"), [(["load", "--drain"], 3), (["catch-up"], 1)]
)
def test_load_commands_write_plays_in_given_time_zone(
    spark, tmp_path, topic, command, plays
):
    path_args = [
        f"--topic={topic}",
        f"--table={tmp_path}/plays",
        f"--state-dir={tmp_path}",
    ]
    main([*command, *path_args, "--time-zone=Asia/Tokyo"])
    assert values(spark.read.parquet(f"{tmp_path}/plays"), "hour") == [9] * plays


def test_queries_can_be_listed_and_run(spark, tmp_path, capsys):
    main(["list"])
    assert "daily_top_songs: The ten most played songs" in capsys.readouterr().out
    append_parquet_file(
        tmp_path / "stored_plays.parquet", [play(1)], STORED_PLAY_SCHEMA
    )
    main(["query", "daily_play_counts", f"--data-dir={tmp_path}"])
    assert "song-1" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", f"--data-dir={tmp_path}"])
