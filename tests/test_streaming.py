"""Test streaming jobs with failures, replayed batches, duplicates and late data."""

from __future__ import annotations

import hashlib
import json
import queue
import uuid
from pathlib import Path

import pytest

from playlog.cli import main
from playlog.schemas import MESSAGE_SCHEMA, POLL_SCHEMA, POLLED_EVENT_SCHEMA
from playlog.streaming.live_tables import FIRST_LISTENS, SLIDING_CHART
from playlog.streaming.republished import stream_drop_republished
from playlog.streaming.republished_sql import MESSAGES_WITH_VALUES
from playlog.streaming.runner import INTERVAL_SETTING, start_foreach_batch
from playlog.streaming.sessions import DeviceSessions
from playlog.streaming.sharing import SharingAlerts
from tests.comparing import fetch_sql_rows
from tests.rows import (
    DAY,
    HOUR,
    MINUTE,
    START_MS,
    make_event,
    append_parquet_file,
    message,
    make_polled_event,
    values,
)


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


def test_chart_does_not_double_count_replayed_batch(spark, tmp_path):
    def drain():
        messages = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{tmp_path}/topic")
        SLIDING_CHART.start(
            messages, f"{tmp_path}/chart", drain=True
        ).awaitTermination()

    def publish(songs):
        append_parquet_file(
            tmp_path / "topic",
            [message(0, make_event(song_id=song)) for song in songs],
            MESSAGE_SCHEMA,
        )

    publish("aaabbccd")
    drain()
    delete_last_commit(tmp_path / "chart/checkpoint")
    publish("ddd")
    drain()
    chart = SLIDING_CHART.read(spark, f"{tmp_path}/chart").filter(
        f"window_start_ms = {START_MS}"
    )
    assert sorted(row[1:] for row in chart.collect()) == [
        (1, "d", 4),
        (2, "a", 3),
        (3, "b", 2),
    ]


def test_late_poll_updates_first_listen(spark, tmp_path):
    cli_args = [
        f"--source={tmp_path}/events",
        f"--target={tmp_path}/listens",
        "--drain",
    ]
    for row in (
        make_polled_event(1, START_MS),
        make_polled_event(2, START_MS - 90 * DAY, artists_id=["artist-1"]),
    ):
        append_parquet_file(tmp_path / "events", [row], POLLED_EVENT_SCHEMA)
        main(["follow", "first-listens", *cli_args])
    listens = FIRST_LISTENS.read(spark, f"{tmp_path}/listens")
    assert sorted(listens.select("artist_id", "poll_id", "as_lead").collect()) == [
        ("artist-1", 2, True),
        ("artist-2", 1, True),
    ]


def test_sessions_span_batches_and_are_evicted_from_state_when_closed(spark, tmp_path):
    def process_batch(*rows):
        source = append_parquet_file(tmp_path / "events", rows, POLLED_EVENT_SCHEMA)
        sessions = DeviceSessions(spark, f"{tmp_path}/sessions", lateness_ms=0)
        events = spark.readStream.schema(POLLED_EVENT_SCHEMA).parquet(source)
        sessions.start(events, drain=True).awaitTermination()
        return sessions

    def event_at(minute, **overrides):
        return make_polled_event(
            minute, START_MS + minute * MINUTE, device_name=None, **overrides
        )

    process_batch(event_at(0), event_at(1), event_at(11, song_id=None))
    delete_last_commit(tmp_path / "sessions/checkpoint")
    sessions = process_batch(
        event_at(11, song_id=None),
        event_at(21),
        event_at(22, timestamp=5),
        event_at(33),
    )
    assert sessions.closed_sessions().collect() == [
        (1, None, START_MS, START_MS + 22 * MINUTE, 5, 2)
    ]
    last_event_ms = START_MS + 33 * MINUTE
    assert sessions.open_sessions().collect() == [
        (1, None, last_event_ms, last_event_ms, 1, 1)
    ]


def test_minute_window_split_across_batches_emits_one_alert(spark, tmp_path):
    def device_event(device, polled_at_ms):
        return make_polled_event(
            polled_at_ms, polled_at_ms, device_name=device, song_id=device
        )

    alerts = SharingAlerts(spark, f"{tmp_path}/alerts")
    events = spark.readStream.schema(POLLED_EVENT_SCHEMA).parquet(
        append_parquet_file(tmp_path / "in", [], POLLED_EVENT_SCHEMA)
    )
    later_ms = START_MS + HOUR
    first_batch = [device_event("a", START_MS)]
    for rows in (
        first_batch,
        [
            *first_batch,
            device_event("b", START_MS + 1),
            device_event("a", later_ms),
            device_event("b", later_ms + 1),
        ],
    ):
        append_parquet_file(tmp_path / "in", rows, POLLED_EVENT_SCHEMA)
        alerts.start(events, drain=True).awaitTermination()
    assert sorted(alerts.read().collect()) == [
        (1, START_MS, 2, 2, 2),
        (1, later_ms, 2, 2, 2),
    ]


def test_poll_arriving_days_late_emits_alert_exactly_once(spark, tmp_path):
    def process_poll(poll_id, polled_at_ms, device):
        row = make_polled_event(
            poll_id, polled_at_ms, device_name=device, song_id=device
        )
        append_parquet_file(tmp_path / "in", [row], POLLED_EVENT_SCHEMA)
        main(["follow", "sharing-alerts", *cli_args])
        return SharingAlerts(spark, f"{tmp_path}/alerts").read().collect()

    cli_args = [f"--source={tmp_path}/in", f"--target={tmp_path}/alerts", "--drain"]
    assert (
        process_poll(1, START_MS, "a") == process_poll(2, START_MS + 9 * DAY, "a") == []
    )
    assert process_poll(3, START_MS + 1, "b") == [(1, START_MS, 2, 2, 2)]
    delete_last_commit(tmp_path / "alerts/checkpoint")
    assert process_poll(3, START_MS + 1, "b") == [(1, START_MS, 2, 2, 2)]


def test_stream_without_drain_keeps_running_at_trigger_interval(
    spark, tmp_path, configure
):
    configure({INTERVAL_SETTING: "3650 days"})
    batch_sizes = queue.Queue()
    source = append_parquet_file(
        tmp_path / "in", [message(0, b"first")], MESSAGE_SCHEMA
    )
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(source)
    query = start_foreach_batch(
        stream,
        lambda batch_df, _: batch_sizes.put(batch_df.count()),
        f"{tmp_path}/checkpoint",
        drain=False,
    )
    try:
        assert batch_sizes.get(timeout=120) == 1
        append_parquet_file(tmp_path / "in", [message(1, b"second")], MESSAGE_SCHEMA)
        assert not query.awaitTermination(3) and batch_sizes.empty()
    finally:
        query.stop()


def test_deduplicates_republished_messages_by_value(spark, awkward_data):
    messages = fetch_sql_rows(awkward_data, MESSAGES_WITH_VALUES)
    values_by_offset = {
        (partition, offset): value for partition, offset, value in messages
    }
    rows = stream_drop_republished(spark, awkward_data).collect()

    forwarded_values = [
        values_by_offset[row.msg_partition, row.msg_offset] for row in rows
    ]
    assert sorted(forwarded_values) == sorted(set(values_by_offset.values()))
    assert [(row.value_sha256, row.value_bytes) for row in rows] == [
        (hashlib.sha256(value).hexdigest(), len(value)) for value in forwarded_values
    ]
