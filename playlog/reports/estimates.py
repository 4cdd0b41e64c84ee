"""Approximate metrics computed from mergeable sketches that each task builds independently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    month,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_millis,
    when,
    year,
)

from playlog.functions.artists import distinct_artist_ids
from playlog.functions.clock import is_valid_epoch_ms, utc_date
from playlog.operators.messages import decode_messages
from playlog.sources.tables import read_events, read_messages, read_plays, spread
from playlog.sources.versioned import VersionedTable
from playlog.workspace import new_staging_path

# A theta sketch retains 2^13 hashes: exact up to that many listeners, about 1.1% error above that.
SKETCH_BITS = 13
ROLLING_DAYS = (1, 7, 28)

# Count error is at most 3.5 / MAX_TRACKED_SONGS of all plays, well below HEAVY_HITTER_MARGIN.
MAX_TRACKED_SONGS = 20_000
HEAVY_HITTER_SHARE = 0.005
HEAVY_HITTER_MARGIN = 0.0005
MERGE_TASKS = 64

# Rank error is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 2_000
DELAY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def _listener_sketch() -> Column:
    return theta_sketch_agg("listener_id", SKETCH_BITS)


def estimate_artist_listeners(events: DataFrame) -> DataFrame:
    """Estimate distinct listeners per artist and UTC poll month."""
    poll_date = utc_date("polled_at_ms")
    return (
        events.withColumn("artist_id", explode(distinct_artist_ids()))
        .groupBy(
            "artist_id", year(poll_date).alias("year"), month(poll_date).alias("month")
        )
        .agg(theta_sketch_estimate(_listener_sketch()).alias("listeners"))
    )


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each artist's approximate monthly listener count."""
    return estimate_artist_listeners(read_events(spark, data_dir))


def _merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    merged = theta_union_agg("sketch", SKETCH_BITS)
    return sketches.groupBy("poll_date").agg(merged.alias("sketch"))


class DailyListenerSketches:
    """Stores one theta sketch of active listeners per UTC day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(
            spark, path, "poll_date date, sketch binary", _merge_daily_sketches
        )

    def add(self, events: DataFrame, batch_id: str) -> None:
        """Add a batch of events. Batches may overlap and may contain late-arriving polls."""
        events_by_date = events.groupBy(utc_date("polled_at_ms").alias("poll_date"))
        self._table.add(
            events_by_date.agg(_listener_sketch().alias("sketch")), batch_id
        )

    def rolling(self) -> DataFrame:
        """Estimate rolling 1, 7 and 28-day listener counts per date, using only stored sketches."""
        sketches = self._table.read()
        estimates = {
            f"listeners_{days}d": theta_sketch_estimate(
                theta_union_agg(when(col("age") < days, col("sketch")), SKETCH_BITS)
            )
            for days in ROLLING_DAYS
        }
        rolling_counts = (
            sketches.selectExpr(
                "*", f"explode(sequence(0, {max(ROLLING_DAYS) - 1})) AS age"
            )
            .groupBy(date_add("poll_date", col("age")).alias("poll_date"))
            .agg(*(estimate.alias(name) for name, estimate in estimates.items()))
        )
        date_spine = sketches.selectExpr(
            "explode(sequence(min(poll_date), max(poll_date))) poll_date"
        )
        return date_spine.join(rolling_counts, "poll_date", "left").fillna(0)


def approx_rolling_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, 7-day and 28-day active listeners, estimated from stored daily sketches."""
    daily_sketches = DailyListenerSketches(
        spark, new_staging_path(spark, "daily-listeners")
    )
    daily_sketches.add(read_events(spark, data_dir), "all")
    return daily_sketches.rolling()


def estimate_heavy_songs(plays: DataFrame) -> DataFrame:
    """Return songs with at least 0.5% of all plays. Songs just below that may also be included."""
    min_share = HEAVY_HITTER_SHARE - HEAVY_HITTER_MARGIN
    top_k_sql = f"approx_top_k_estimate(sketch, {int(1 / min_share) + 1})"
    return (
        plays.filter("song_id IS NOT NULL")
        .withColumn("merge_task", spark_partition_id() % MERGE_TASKS)
        .groupBy("merge_task")
        .agg(
            expr(f"approx_top_k_accumulate(song_id, {MAX_TRACKED_SONGS}) AS sketch"),
            count("*").alias("plays"),
        )
        # Group by a constant so that empty input yields no rows rather than an empty sketch.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_SONGS}) AS sketch"),
            F.sum("plays").alias("total_plays"),
        )
        .selectExpr(f"inline({top_k_sql}) AS (song_id, plays)", "total_plays")
        .filter(col("plays") >= min_share * col("total_plays"))
    )


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the heavy-hitter songs in the play table, with approximate play counts."""
    return estimate_heavy_songs(read_plays(spark, data_dir))


def estimate_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay from play start to message publish, per UTC send date."""
    sent_ms = unix_millis("msg_timestamp")
    probabilities = list(DELAY_QUANTILES.values())
    quantiles = percentile_approx(
        sent_ms - col("timestamp"), probabilities, QUANTILE_ACCURACY
    )
    return (
        decode_messages(messages)
        .filter(is_valid_epoch_ms("timestamp"))
        .groupBy(utc_date(sent_ms).alias("sent_date"))
        .agg(
            count("*").alias("messages"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate p50, p90 and p99 publish delay for each day."""
    return estimate_delay_quantiles(spread(read_messages(spark, data_dir)))
