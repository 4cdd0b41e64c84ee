"""Completeness and data quality reports on delivery from the topic to the play table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lag,
    least,
    lit,
    sha2,
    substring,
    unhex,
    unix_millis,
)
from pyspark.sql.types import StructField

from playlog.functions.clock import (
    MINUTE_MS,
    floor_to_multiple,
    utc_date,
    to_local_timestamp,
    truncating_div,
)
from playlog.operators.messages import decode_messages, has_valid_play_key
from playlog.schemas import STRING, STRING_ARRAY
from playlog.sources.tables import read_messages, read_plays, spread

OFFSETS_PER_BLOCK = 2**16
RETRY_WINDOW_MS = MINUTE_MS


def find_offset_gaps(
    messages: DataFrame, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return the missing offset ranges between consecutive messages of each topic partition.

    Offsets are sorted within blocks; gaps between blocks are found from their min and max offsets.
    """
    offsets = messages.select(
        "msg_partition",
        "msg_offset",
        truncating_div("msg_offset", block_size).alias("block"),
    )
    block_window = Window.partitionBy("msg_partition", "block").orderBy("msg_offset")
    intra_block_pairs = offsets.select(
        "msg_partition",
        lag("msg_offset").over(block_window).alias("before"),
        col("msg_offset").alias("after"),
    )
    partition_window = Window.partitionBy("msg_partition").orderBy("block")
    inter_block_pairs = (
        offsets.groupBy("msg_partition", "block")
        .agg(F.min("msg_offset").alias("after"), F.max("msg_offset").alias("last"))
        .select(
            "msg_partition", lag("last").over(partition_window).alias("before"), "after"
        )
    )
    return (
        intra_block_pairs.unionByName(inter_block_pairs)
        .filter("after - before > 1")
        .selectExpr(
            "msg_partition",
            "before + 1 AS first_missing",
            "after - 1 AS last_missing",
            "after - before - 1 AS missing",
        )
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset ranges missing from each partition of the retained topic."""
    return find_offset_gaps(read_messages(spark, data_dir))


def reconcile(messages: DataFrame, plays: DataFrame) -> DataFrame:
    """Reconcile daily play counts between the topic and the table, matching on song and UTC second."""
    topic_keys = (
        decode_messages(messages)
        .filter(has_valid_play_key())
        .select(
            "song_id", to_local_timestamp("timestamp").cast("string").alias("timestamp")
        )
    )
    table_keys = plays.select("song_id", "timestamp").dropna()
    return (
        topic_keys.withColumn("is_stored", lit(False))
        .unionByName(table_keys.withColumn("is_stored", lit(True)))
        .groupBy("song_id", "timestamp")
        .agg(
            expr("count_if(NOT is_stored) AS messages"),
            expr("count_if(is_stored) AS stored"),
        )
        .groupBy(substring("timestamp", 1, len("yyyy-MM-dd")).alias("play_day"))
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("stored").alias("stored"),
            F.sum(least("messages", "stored")).alias("matched"),
        )
        .selectExpr(
            "*",
            "messages - matched AS only_in_topic",
            "stored - matched AS only_in_table",
        )
    )


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of plays that are missing from or duplicated in the play table."""
    return reconcile(
        spread(read_messages(spark, data_dir)), read_plays(spark, data_dir)
    )


def classify_duplicates(
    messages: DataFrame, retry_window_ms: int = RETRY_WINDOW_MS
) -> DataFrame:
    """Count original, retried and readmitted play messages per UTC send date.

    The first message with a given value is the original. A duplicate sent within
    ``retry_window_ms`` of the previous copy is a producer retry; a later one was readmitted after
    its deduplication key expired. Duplicates are pre-aggregated into time buckets of that length,
    so a hot key contributes only a few rows to the window sort.
    """
    digest = unhex(sha2("msg_value", 256)).alias("digest")
    time_buckets = (
        decode_messages(messages)
        .filter(has_valid_play_key())
        .withColumn("at", unix_millis("msg_timestamp"))
        .groupBy(
            digest,
            utc_date("at").alias("sent_date"),
            floor_to_multiple("at", retry_window_ms),
        )
        .agg(
            count("*").alias("sent"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
    )
    gap_ms = col("first") - lag("last").over(
        Window.partitionBy("digest").orderBy("first")
    )
    return (
        time_buckets.withColumn("pause", gap_ms)
        .groupBy("sent_date")
        .agg(
            F.sum("sent").alias("messages"),
            count_if(col("pause").isNull()).alias("originals"),
            count_if(col("pause") >= retry_window_ms).alias("readmissions"),
        )
        .withColumn("retries", expr("messages - originals - readmissions"))
    )


def republish_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate messages by cause: producer retry or expired deduplication key."""
    return classify_duplicates(spread(read_messages(spark, data_dir)))


def _serialize_with_length(column: StructField) -> Column:
    """Return a struct of the column's name, its value as a string, and the value's length.

    Two serialized values are equal if and only if the original values are equal.
    """
    name = column.name
    if column.dataType == STRING:
        value_sql, length_sql = name, f"length({name})"
    elif column.dataType == STRING_ARRAY:
        value_sql = f"to_json({name})"
        length_sql = f"array_size({name})"
    else:
        value_sql = f"CAST({name} AS STRING)"
        length_sql = "CAST(NULL AS INT)"
    return expr(
        f"struct('{name}' AS column_name, {value_sql} AS value, {length_sql} AS length)"
    )


def profile_columns(plays: DataFrame) -> DataFrame:
    """Compute null, exact distinct and empty counts and max length for each column except ``id``."""
    columns = [column for column in plays.schema if column.name != "id"]
    profiles = (
        plays.select(inline(array(*map(_serialize_with_length, columns))))
        .groupBy("column_name", "value", "length")
        .count()
        .groupBy("column_name")
        .agg(
            expr("sum(count) AS total_rows"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS nulls"),
            expr("count(value) AS distinct_values"),
            expr("sum(count) FILTER (WHERE length = 0) AS empties"),
            expr("max(length) AS max_length"),
        )
    )
    column_names = explode(lit([column.name for column in columns])).alias(
        "column_name"
    )
    return (
        plays.sparkSession.range(1)
        .select(column_names)
        .join(profiles, "column_name", "left")
        .fillna(0, ["total_rows", "nulls", "distinct_values", "empties"])
    )


def stored_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the play table's columns to monitor data quality and column width headroom."""
    return profile_columns(read_plays(spark, data_dir))
