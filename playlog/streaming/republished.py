"""Deduplicate republished messages and forward each distinct value to a clean topic once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from playlog.functions.clock import DAY_MS
from playlog.operators.messages import header, get_int_header
from playlog.operators.ranking import first_row_per_group
from playlog.schemas import POSITION_COLUMNS
from playlog.sources.replay import by_send_time, replay
from playlog.sources.tables import read_messages
from playlog.sources.topics import FolderTopic, Topic
from playlog.sources.versioned import VersionedTable
from playlog.streaming.runner import start_foreach_batch
from playlog.workspace import cached, new_staging_path

_EVENT_TIME_PATTERN = r'"timestamp" ?: ?(1[0-9]{12})[ ,}]'
_UNDATED_DAYS = 16
_DIGEST_SCHEMA = "digest binary, filed_ms bigint"


def _add_digest_columns(messages: DataFrame) -> DataFrame:
    """Add each value's SHA-256 ``digest`` and the ``filed_ms`` timestamp used to partition it.

    Duplicates share an event time, so a batch only needs to look up its own event times. Values
    without an event time are hashed by digest across a fixed range of days before the epoch.
    """
    event_ms = regexp_extract(
        col("msg_value").cast("string"), _EVENT_TIME_PATTERN, 1
    ).try_cast("long")
    fallback_day = -1 - pmod(F.hash("digest"), lit(_UNDATED_DAYS)).cast("long")
    fallback_ms = fallback_day * DAY_MS - pmod(xxhash64("digest"), lit(DAY_MS))
    return (
        messages.filter("msg_value IS NOT NULL")
        .select(
            *POSITION_COLUMNS,
            "msg_value",
            unhex(sha2("msg_value", 256)).alias("digest"),
        )
        .withColumn("filed_ms", coalesce(event_ms, fallback_ms))
    )


def start_dedup_stream(
    messages: DataFrame, clean_topic: Topic, checkpoint_dir: str, *, drain: bool
) -> StreamingQuery:
    """Publish the first occurrence of each value to ``clean_topic`` with its bytes unchanged.

    Duplicates can arrive arbitrarily far apart, so every digest is retained indefinitely in a table
    under the checkpoint directory. Headers record each message's source partition and offset.
    """
    spark = messages.sparkSession
    path = f"{checkpoint_dir}/digests"
    seen_digests = VersionedTable(
        spark, path, _DIGEST_SCHEMA, part="filed_ms", part_size=DAY_MS
    )

    def forward_batch(batch_df: DataFrame, load_id: str) -> None:
        deduped_df = first_row_per_group(batch_df, ["digest"], POSITION_COLUMNS)
        with cached(
            deduped_df.join(seen_digests.read_like(batch_df), "digest", "left_anti")
        ) as new_df:
            headers = array(*map(header, POSITION_COLUMNS)).alias("msg_headers")
            clean_topic.publish(new_df.select("msg_value", headers), load_id)
            # Commit the digests last so that a retried batch treats the same values as new.
            seen_digests.add(new_df, load_id)

    return start_foreach_batch(
        _add_digest_columns(messages),
        forward_batch,
        checkpoint_dir,
        drain=drain,
        is_written=seen_digests.has,
    )


def read_forwarded_messages(clean_topic: Topic) -> DataFrame:
    """Return the digest, size, source partition and offset of each message on the clean topic."""
    return clean_topic.read().select(
        sha2("msg_value", 256).alias("value_sha256"),
        octet_length("msg_value").alias("value_bytes"),
        get_int_header("msg_partition").cast("int").alias("msg_partition"),
        get_int_header("msg_offset").alias("msg_offset"),
    )


def stream_drop_republished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained messages through the dedup stream and return the forwarded messages."""
    staging_dir = new_staging_path(spark, "forward")
    clean_topic = FolderTopic(spark, f"{staging_dir}/clean_tracks")
    replay(
        read_messages(spark, data_dir),
        by_send_time(),
        lambda messages: start_dedup_stream(
            messages, clean_topic, f"{staging_dir}/checkpoint", drain=True
        ),
    )
    return read_forwarded_messages(clean_topic)
