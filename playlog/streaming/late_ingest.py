"""Streaming ingest that deduplicates polls regardless of how late they arrive.

The key and poll time of every published poll are retained. Each micro-batch reads the history for
the time ranges around its own polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from playlog.functions.clock import DAY_MS
from playlog.operators.landings import with_landing_time
from playlog.operators.late_repeats import deduplicate_by_arrival
from playlog.operators.messages import decode_messages, encode_events, get_int_header
from playlog.operators.polls import (
    select_rejected_polls,
    is_valid,
    parse_polls,
    clear_unneeded_payloads,
)
from playlog.plans.ingest import trial_settings
from playlog.schemas import EVENT_COLUMNS, POLL_COLUMNS
from playlog.settings import IngestSettings
from playlog.sources.quarantine import poll_quarantine
from playlog.sources.replay import replay
from playlog.sources.tables import (
    create_file_stream_reader,
    read_landed_polls,
    read_landings,
    read_polls,
)
from playlog.sources.topics import open_topic
from playlog.sources.versioned import VersionedTable
from playlog.streaming.runner import start_foreach_batch
from playlog.workspace import cached, stage

_PUBLISHED_SCHEMA = "song_id string, timestamp bigint, polled_at_ms bigint"
_LATE_POLL_SCHEMA = """poll_id bigint, listener_id bigint, polled_at_ms bigint, landed_at_ms bigint,
    published boolean"""


def late_landings(spark: SparkSession, settings: IngestSettings) -> VersionedTable:
    """Return the table of polls whose arrival delay exceeded the allowed lateness."""
    return VersionedTable(
        spark, f"{settings.state_dir}/late_landings", _LATE_POLL_SCHEMA
    )


def start_late_ingest(
    spark: SparkSession,
    settings: IngestSettings,
    *,
    drain: bool,
    polls: DataFrame | None = None,
) -> StreamingQuery:
    """Start publishing polls from the source directory, using file modification time as arrival time.

    If a ``polls`` stream is given instead, it must include a ``landed_at_ms`` column.
    """
    settings.check(spark)
    expiry_ms = settings.expiry_ms
    topic = open_topic(spark, settings.topic, settings.kafka_options)
    quarantine = poll_quarantine(spark, settings.state_dir)
    late_table = late_landings(spark, settings)
    published_table = VersionedTable(
        spark,
        f"{settings.state_dir}/sent_polls",
        _PUBLISHED_SCHEMA,
        part="polled_at_ms",
        part_size=DAY_MS,
    )
    if polls is None:
        mtime_expr = "unix_millis(_metadata.file_modification_time) AS landed_at_ms"
        polls = read_landed_polls(
            create_file_stream_reader(spark),
            settings.source,
            settings.source_format,
            mtime_expr,
        )

    def publish_batch(batch: DataFrame, load: str) -> None:
        with cached(batch):
            events = batch.filter(is_valid()).select(
                *POLL_COLUMNS, "landed_at_ms", *EVENT_COLUMNS
            )
            history = published_table.read_like(events, reach=expiry_ms)
            deduplicated = stage(
                deduplicate_by_arrival(events, history, expiry_ms), "admitted"
            )
            quarantine.add(select_rejected_polls(batch), load)
            topic.publish(encode_events(deduplicated, "landed_at_ms"), load)
            late_polls = batch.filter(
                f"landed_at_ms - polled_at_ms > {settings.lateness_ms}"
            )
            late_polls = late_polls.select(*POLL_COLUMNS, "landed_at_ms").distinct()
            published_flags = deduplicated.selectExpr("poll_id", "true AS published")
            late_table.add(
                late_polls.join(published_flags, "poll_id", "left").fillna(
                    {"published": False}
                ),
                load,
            )
            # Commit last so a retried batch is deduplicated against the same history.
            published_table.add(deduplicated, load)

    parsed_polls = clear_unneeded_payloads(parse_polls(polls, settings.link_key))
    checkpoint = f"{settings.state_dir}/late_ingest_checkpoint"
    return start_foreach_batch(
        parsed_polls,
        publish_batch,
        checkpoint,
        drain=drain,
        is_written=published_table.has,
    )


def ingest_late_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay polls through the ingest in arrival order and return the published events."""
    settings = trial_settings(spark, data_dir)
    replay(
        with_landing_time(read_polls(spark, data_dir), read_landings(spark, data_dir)),
        col("landed_at_ms"),
        lambda polls: start_late_ingest(spark, settings, drain=True, polls=polls),
    )
    header_cols = (
        get_int_header(name).alias(name) for name in ("poll_id", "landed_at_ms")
    )
    return decode_messages(open_topic(spark, settings.topic).read()).select(
        *header_cols, *EVENT_COLUMNS
    )
