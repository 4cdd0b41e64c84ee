"""Streaming ingest that publishes each new track play once per expiry period.

Deduplication keys are stored in a small table that is overwritten after each micro-batch. A state
store would route all polls for a key through a single task, and through Python. Using a table lets
each micro-batch run the same distributed deduplication logic as a backfill, so the two cannot
diverge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlog.operators.messages import encode_events
from playlog.operators.polls import (
    select_rejected_polls,
    parse_polls,
    valid_events,
    clear_unneeded_payloads,
)
from playlog.operators.repeats import PLAY_KEY, admit, keys_alive_at, keys_held_by
from playlog.plans.ingest import published_events, trial_settings
from playlog.settings import IngestSettings
from playlog.sources.quarantine import poll_quarantine
from playlog.sources.replay import by_poll_time, replay
from playlog.sources.tables import (
    create_file_stream_reader,
    read_landed_polls,
    read_polls,
)
from playlog.sources.topics import open_topic
from playlog.sources.versioned import VersionedTable
from playlog.streaming.lateness import LatePollTable
from playlog.streaming.runner import start_foreach_batch
from playlog.workspace import cached


def get_dedup_key_table(
    spark: SparkSession, settings: IngestSettings
) -> VersionedTable:
    """Return the table of deduplication keys retained by the streaming ingest."""
    schema = "song_id string, timestamp bigint, expires_at_ms bigint"
    return VersionedTable(spark, f"{settings.state_dir}/held_keys", schema)


def get_late_poll_table(spark: SparkSession, settings: IngestSettings) -> LatePollTable:
    """Return the table of polls that arrived after their keys may have been evicted."""
    return LatePollTable(
        spark, f"{settings.state_dir}/late_polls", settings.lateness_ms
    )


def start_ingest(
    spark: SparkSession,
    settings: IngestSettings,
    *,
    drain: bool,
    polls: DataFrame | None = None,
) -> StreamingQuery:
    """Start publishing polls from the source directory, or from the ``polls`` stream if given.

    In-order polls produce exactly the same result as a backfill. Late polls are deduplicated
    against the stored keys, which are retained past their expiry for the allowed lateness. Polls
    that arrive even later are published rather than dropped, and recorded in the table returned by
    :func:`get_late_poll_table`.
    """
    settings.check(spark)
    topic = open_topic(spark, settings.topic, settings.kafka_options)
    quarantine = poll_quarantine(spark, settings.state_dir)
    key_table = get_dedup_key_table(spark, settings)
    late_table = get_late_poll_table(spark, settings)
    if polls is None:
        polls = read_landed_polls(
            create_file_stream_reader(spark), settings.source, settings.source_format
        )

    def publish_batch(batch: DataFrame, load: str) -> None:
        stored_keys = None if key_table.is_new() else key_table.read()
        with (
            cached(batch),
            cached(
                admit(valid_events(batch), settings.expiry_ms, held_keys=stored_keys)
            ) as deduplicated,
        ):
            last_poll_ms = batch.agg(F.max("polled_at_ms")).first()[0] or 0
            late_table.record(valid_events(batch), last_poll_ms, load)
            quarantine.add(select_rejected_polls(batch), load)
            topic.publish(encode_events(deduplicated), load)
            updated_keys = keys_held_by(deduplicated, settings.expiry_ms)
            updated_keys = (
                updated_keys
                if stored_keys is None
                else updated_keys.unionByName(stored_keys)
            )
            # Commit the keys last so a retried batch starts from the same state.
            key_table.replace(
                keys_alive_at(
                    updated_keys, PLAY_KEY, last_poll_ms - settings.lateness_ms
                ),
                load,
            )

    parsed_polls = clear_unneeded_payloads(parse_polls(polls, settings.link_key))
    checkpoint = f"{settings.state_dir}/ingest_checkpoint"
    return start_foreach_batch(
        parsed_polls, publish_batch, checkpoint, drain=drain, is_written=key_table.has
    )


def ingest_polls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay landed polls through the ingest in poll order and return the published events."""
    settings = trial_settings(spark, data_dir)
    replay(
        read_polls(spark, data_dir),
        by_poll_time(),
        lambda polls: start_ingest(spark, settings, drain=True, polls=polls),
    )
    return published_events(open_topic(spark, settings.topic))
