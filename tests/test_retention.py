"""Test that archiving and erasure recover from failures injected at different steps."""

from __future__ import annotations

import random
from collections import defaultdict
from contextlib import contextmanager

import pytest

from playlog.cli import main
from playlog.plans.erasure import erase
from playlog.plans.retention import archive, player_history_table
from playlog.schemas import (
    LANDING_SCHEMA,
    LISTENER_SCHEMA,
    POLL_SCHEMA,
    POLLED_EVENT_SCHEMA,
    STORED_PLAY_SCHEMA,
)
from playlog.sources import files
from tests.comparing import assert_same_rows
from tests.rows import (
    HOUR,
    SECOND,
    START_MS,
    make_payload,
    append_parquet_file,
    poll,
    make_polled_event,
    values,
)

WRONG_TYPE_FIELDS = {"device.name": 7, "timestamp": "1", "is_playing": 0}
# Expected player state for each payload. Some payloads are deliberately malformed.
PLAYER_STATE_BY_PAYLOAD = {
    make_payload(): ("Kitchen", "track", "song-1", START_MS, True),
    make_payload({"progress_ms": 5}): ("Kitchen", "track", "song-1", START_MS, True),
    make_payload(WRONG_TYPE_FIELDS): (None, "track", "song-1", None, None),
    make_payload()[:-1]: (None,) * 5,
    None: (None,) * 5,
}


@contextmanager
def stopped_at(monkeypatch, function: str, call: int):
    """Raise OSError on the given call (1-based) to a ``files`` function and assert it propagates."""
    original = getattr(files, function)
    call_counter = iter(range(1, 1_000))

    def fail_on_nth_call(*args):
        if next(call_counter) == call:
            raise OSError("stopped")
        original(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, function, fail_on_nth_call)
        yield


def reference_spans(polls):
    spans_by_key = defaultdict(list)
    for row in sorted(polls, key=lambda row: row["polled_at_ms"]):
        spans = spans_by_key[
            row["listener_id"], *PLAYER_STATE_BY_PAYLOAD[row["payload"]]
        ]
        if not spans or row["polled_at_ms"] - spans[-1][-1][0] > 90 * SECOND:
            spans.append([])
        spans[-1].append((row["polled_at_ms"], row["poll_id"]))
    return [
        (min(poll_id for _, poll_id in span), *key, span[0][0], span[-1][0], len(span))
        for key, spans in spans_by_key.items()
        for span in spans
    ]


@pytest.mark.parametrize(
    "stop", [("create_marker", 1), ("create_marker", 2), ("rename", 2)]
)
def test_archived_spans_match_reference_after_failure_and_retry(
    spark, tmp_path, monkeypatch, stop
):
    rng = random.Random(6)
    poll_times = sorted(
        START_MS + rng.randrange(120) * 45 * SECOND + n % 2 for n in range(400)
    )
    polls = [
        poll(n, ts, rng.choice(list(PLAYER_STATE_BY_PAYLOAD)), rng.randrange(2))
        for n, ts in enumerate(poll_times)
    ]
    for batch in (polls[:50], polls[40:350], polls[340:]):
        raw_path = append_parquet_file(tmp_path / "raw polls", batch, POLL_SCHEMA)
    history_path = f"{tmp_path}/history"
    cutoff = START_MS + HOUR
    archive(spark, raw_path, history_path, START_MS + HOUR // 2)
    with stopped_at(monkeypatch, *stop):
        archive(spark, raw_path, history_path, cutoff)
    for _ in range(2):
        main(
            [
                "archive",
                f"--source={raw_path}",
                f"--target={history_path}",
                "--before=2024-03-04 01:00",
            ]
        )

    archived_polls = [row for row in polls if row["polled_at_ms"] < cutoff]
    assert_same_rows(
        player_history_table(spark, history_path).read().collect(),
        reference_spans(archived_polls),
    )
    retained_polls = polls[len(archived_polls) :] + polls[340:350]
    assert_same_rows(
        spark.read.parquet(raw_path).collect(), [row.values() for row in retained_polls]
    )
    assert (tmp_path / "raw polls/2.parquet").exists()


@pytest.fixture
def listening(tmp_path):
    """Write polls, events, landings and an erasure list naming listener 2; return their paths."""
    polls = [
        poll(n, START_MS, make_payload(), listener)
        for n, listener in [(1, 1), (1, 1), (2, 2), (3, 2)]
    ]
    landings = [{"poll_id": n, "landed_at_ms": START_MS} for n in (1, 2, 2, 3, 9)]
    events = [make_polled_event(n, START_MS, listener_id=3 - n) for n in (1, 2)]
    closed_accounts = [{"listener_id": n} for n in (2, 2, None)]
    return {
        "polls": append_parquet_file(tmp_path / "polls", polls, POLL_SCHEMA),
        "events": append_parquet_file(tmp_path / "events", events, POLLED_EVENT_SCHEMA),
        "landings": append_parquet_file(
            tmp_path / "landings", landings, LANDING_SCHEMA
        ),
        "listeners": append_parquet_file(
            tmp_path / "closed", closed_accounts, LISTENER_SCHEMA
        ),
    }


@pytest.mark.parametrize("renames", [2, 5])
def test_rerun_completes_interrupted_erasure(
    spark, monkeypatch, capsys, listening, renames
):
    command = ["erase", *(f"--{name}={path}" for name, path in listening.items())]
    with stopped_at(monkeypatch, "rename", renames):
        main(command)
    main(command)
    remaining_ids = [
        values(spark.read.parquet(path), "poll_id")
        for path in list(listening.values())[:3]
    ]
    assert remaining_ids == [[1, 1], [2], [1, 9]]
    assert f"{listening['polls']}/_rewrites" in capsys.readouterr().out
