"""Reports on what the repeat rule (TTL-based deduplication) admits, suppresses and loses.

Events without a timestamp are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    row_number,
    sequence,
    size,
    struct,
)

from playlog.functions.clock import (
    MINUTE_MS,
    SECOND_MS,
    floor_to_multiple,
    utc_date,
    truncating_div,
)
from playlog.operators.listening import PLAY_KEY_COLUMNS
from playlog.operators.repeats import (
    EXPIRY_MS,
    PLAY_KEY,
    admission_times,
    governing_admissions,
    judge_blocks,
    with_key,
)
from playlog.schemas import POLL_COLUMNS
from playlog.sources.tables import read_events
from playlog.workspace import stage

EXPIRY_CHOICES_SECONDS = (60, 300, 600, 1800, 3600)
STUCK_AFTER_MS = 30 * MINUTE_MS

_POLL_TIME_KEY = ["key", "polled_at_ms"]


def _keyed_polls(events: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return with_key(events.filter("timestamp IS NOT NULL"), key_cols).select(
        *POLL_COLUMNS, "key"
    )


def count_suppressed(events: DataFrame, expiry_ms: int = EXPIRY_MS) -> DataFrame:
    """Deduplicate per listener, numbering each admitted poll and counting its suppressed duplicates."""
    polls = _keyed_polls(events, PLAY_KEY_COLUMNS)
    poll_times = polls.groupBy(*_POLL_TIME_KEY).agg(
        F.min("poll_id").alias("poll_id"), count_distinct("poll_id").alias("polls")
    )
    admission_number = row_number().over(
        Window.partitionBy("key").orderBy("admitted_at_ms")
    )
    return (
        poll_times.join(governing_admissions(polls, expiry_ms), _POLL_TIME_KEY)
        .groupBy("key", "admitted_at_ms")
        .agg(
            min_by("poll_id", "polled_at_ms").alias("poll_id"),
            F.sum("polls").alias("polls"),
        )
        .select(
            "poll_id",
            "key.*",
            col("admitted_at_ms").alias("polled_at_ms"),
            admission_number.cast("bigint").alias("admission"),
            (col("polls") - 1).alias("suppressed"),
        )
    )


def suppress_repeats_per_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result of deduplicating each listener's polls with a ten-minute TTL."""
    return count_suppressed(read_events(spark, data_dir))


def compare_expiries(
    events: DataFrame, seconds: Sequence[int] = EXPIRY_CHOICES_SECONDS
) -> DataFrame:
    """For each TTL, count the messages that would be published and the plays published repeatedly."""
    polls = _keyed_polls(events, PLAY_KEY)
    totals = (
        judge_blocks(polls, [expiry_seconds * SECOND_MS for expiry_seconds in seconds])
        .groupBy("key", "expiry")
        .agg(F.sum(size("admitted")).alias("admitted"))
        .groupBy(truncating_div("expiry", SECOND_MS).alias("expiry_seconds"))
        .agg(
            count("*").alias("play_keys"),
            F.sum("admitted").alias("admitted"),
            count_if(col("admitted") > 1).alias("readmitted_keys"),
        )
    )
    poll_count = polls.agg(count_distinct("poll_id")).scalar().alias("polls")
    return (
        events.sparkSession.range(1)
        .select(explode(lit(list(seconds))).alias("expiry_seconds"))
        .join(totals, "expiry_seconds", "left")
        .fillna(0)
        .select(
            "expiry_seconds", poll_count, "play_keys", "admitted", "readmitted_keys"
        )
    )


def expiry_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what would be published with TTLs from one minute to one hour."""
    return compare_expiries(read_events(spark, data_dir))


def find_lost_plays(events: DataFrame, expiry_ms: int = EXPIRY_MS) -> DataFrame:
    """Find listeners' plays with no admitted poll, and the listener whose poll suppressed them."""
    polls = _keyed_polls(events, PLAY_KEY)
    poll_times = polls.groupBy(*_POLL_TIME_KEY).agg(
        min_by("listener_id", "poll_id").alias("holder")
    )
    poll_times = stage(
        poll_times.join(governing_admissions(polls, expiry_ms), _POLL_TIME_KEY),
        "instants",
    )
    admitted = poll_times.filter("polled_at_ms = admitted_at_ms")
    published = admitted.selectExpr("key", "holder AS listener_id")
    return (
        polls.groupBy(*published.columns)
        .agg(
            count_distinct("poll_id").alias("polls"),
            F.min("polled_at_ms").alias("polled_at_ms"),
        )
        .join(published, published.columns, "left_anti")
        .join(poll_times.drop("holder"), _POLL_TIME_KEY)
        .join(admitted.drop("polled_at_ms"), ["key", "admitted_at_ms"])
        .selectExpr(
            "listener_id",
            "key.*",
            "polls",
            "polled_at_ms AS first_polled_at_ms",
            "holder AS blocked_by",
        )
    )


def plays_lost_to_shared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays that are never published because the deduplication key omits the listener."""
    return find_lost_plays(read_events(spark, data_dir))


def count_live_keys(events: DataFrame, expiry_ms: int = EXPIRY_MS) -> DataFrame:
    """Return each UTC day's peak count of unexpired keys and the first minute it was reached.

    Keys are counted at the start of each minute.
    """
    first_minute = floor_to_multiple(
        col("polled_at_ms") + MINUTE_MS - 1, MINUTE_MS
    ).alias("first")
    last_minute = floor_to_multiple(
        col("polled_at_ms") + expiry_ms - 1, MINUTE_MS
    ).alias("last")
    keys_per_minute = (
        admission_times(_keyed_polls(events, PLAY_KEY), expiry_ms)
        .groupBy(first_minute, last_minute)
        .count()
        .filter("first <= last")
        .withColumn("minute_ms", explode(sequence("first", "last", lit(MINUTE_MS))))
        .groupBy("minute_ms")
        .agg(F.sum("count").alias("keys"))
    )
    return keys_per_minute.groupBy(utc_date("minute_ms").alias("date")).agg(
        F.max("keys").alias("peak_keys"),
        min_by("minute_ms", struct(-col("keys"), "minute_ms")).alias("peak_minute_ms"),
    )


def live_key_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily peak of unexpired deduplication keys, for sizing streaming ingest state."""
    return count_live_keys(read_events(spark, data_dir))


def find_stuck_plays(
    events: DataFrame, stuck_after_ms: int = STUCK_AFTER_MS
) -> DataFrame:
    """Find plays whose first and last polls are at least ``stuck_after_ms`` apart."""
    device_stats = (
        events.filter("timestamp IS NOT NULL")
        .groupBy(*PLAY_KEY_COLUMNS, "device_name")
        .agg(
            count_distinct("poll_id").alias("polls"),
            F.min(struct("polled_at_ms", "poll_id")).alias("first"),
            F.max("polled_at_ms").alias("last_ms"),
        )
    )
    return (
        device_stats.groupBy(*PLAY_KEY_COLUMNS)
        .agg(
            F.min("first.polled_at_ms").alias("first_polled_at_ms"),
            F.max("last_ms").alias("last_polled_at_ms"),
            F.sum("polls").alias("polls"),
            count("device_name").alias("devices"),
            min_by("device_name", "first").alias("device_name"),
        )
        .filter(col("last_polled_at_ms") - col("first_polled_at_ms") >= stuck_after_ms)
    )


def stuck_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays stuck for 30 minutes or more, which are readmitted whenever their key expires."""
    return find_stuck_plays(read_events(spark, data_dir))
