"""Health reports for the music service and poller: ingest funnel, schema drift and polling gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, md5, unhex

from playlog.functions.clock import (
    MINUTE_MS,
    SECOND_MS,
    floor_to_multiple,
    utc_date,
    truncating_div,
)
from playlog.functions.documents import (
    NUMBER_PATTERN,
    STRING_PATTERN,
    exceeds_max_depth,
)
from playlog.operators.deep_documents import extract_deep_paths
from playlog.operators.joins import prepare_for_skew_join
from playlog.operators.parsing import with_parsed_json
from playlog.operators.polls import has_response, is_track, is_valid, parse_polls
from playlog.operators.repeats import PLAY_KEY, admission_times, with_key
from playlog.operators.sequences import pair_with_previous
from playlog.sources.tables import read_polls, spread
from playlog.workspace import stage

MAX_REGULAR_GAP_MS = 90 * SECOND_MS
CLOSED_PLAYER_GAP_MS = 30 * MINUTE_MS

# Maps Spark variant type names to JSON types. All other variant types are treated as numbers.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def compute_ingest_funnel(polls: DataFrame) -> DataFrame:
    """Count landed rows and the distinct polls remaining after each ingest step, per UTC day."""
    distinct_polls = (
        parse_polls(polls)
        .groupBy("poll_id", "polled_at_ms", "outcome", *PLAY_KEY)
        .count()
    )
    distinct_polls = stage(distinct_polls, "poll-outcomes")
    poll_date = utc_date("polled_at_ms").alias("poll_date")
    step_counts = distinct_polls.groupBy(poll_date).agg(
        F.sum("count").alias("landed"),
        count("*").alias("polls"),
        count_if(has_response()).alias("answered"),
        count_if(is_track()).alias("tracks"),
        count_if(is_valid()).alias("valid"),
    )
    admissions = admission_times(with_key(distinct_polls.filter(is_valid())))
    admitted_counts = admissions.groupBy(poll_date).agg(count("*").alias("admitted"))
    return step_counts.join(admitted_counts, "poll_date", "left").fillna(
        {"admitted": 0}
    )


def ingest_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily poll counts after each ingest step. A sudden drop indicates a broken source."""
    return compute_ingest_funnel(spread(read_polls(spark, data_dir)))


def _json_skeleton_sql(payload_col: str) -> str:
    """Return SQL that empties every string value and zeroes every number in well-formed JSON."""
    key_or_value_pattern = rf'({STRING_PATTERN}\s*+:)|("){STRING_PATTERN[1:-1]}(")'
    empty_strings_sql = (
        f"regexp_replace({payload_col}, r'{key_or_value_pattern}', '$1$2$3')"
    )
    return f"regexp_replace({empty_strings_sql}, r'{NUMBER_PATTERN}', '$1 0')"


def _explode_children(parents: DataFrame) -> DataFrame:
    """Explode each object or array ``value`` into its children, with ``path`` and ``json_type``."""
    type_prefix_sql = "left(schema_of_variant(member.value), 3)"
    when_clauses = " ".join(
        f"WHEN '{name[:3]}' THEN '{json_type}'"
        for name, json_type in _JSON_TYPES.items()
    )
    children = parents.sparkSession.tvf.variant_explode(col("parent").outer()).alias(
        "member"
    )
    return (
        parents.selectExpr("shape", "path", "value AS parent")
        .lateralJoin(children)
        .selectExpr(
            "shape",
            "if(member.key IS NULL, path || '[]', concat_ws('.', path, member.key)) AS path",
            f"CASE {type_prefix_sql} {when_clauses} ELSE 'number' END AS json_type",
            "member.value",
        )
    )


def count_payload_paths(polls: DataFrame) -> DataFrame:
    """Count polls per JSON path and value type, with first-seen and last-seen times.

    Payloads are reduced to skeletons (strings emptied, numbers zeroed) and counted by skeleton
    hash. There are far fewer distinct skeletons than polls, so only those are traversed,
    breadth-first. Payloads nested too deeply for Spark's parser are kept as is and traversed in
    Python.
    """
    parsed = with_parsed_json(polls, "payload", "struct<any: variant>")
    poll_shapes = parsed.filter(
        f"document IS NOT NULL OR {exceeds_max_depth('payload')}"
    ).selectExpr(
        "poll_id",
        "polled_at_ms",
        "document IS NULL AS is_deep",
        f"if(document IS NULL, payload, {_json_skeleton_sql('payload')}) AS skeleton",
    )
    poll_shapes = stage(
        poll_shapes.withColumn("shape", unhex(md5("skeleton"))), "payload-shapes"
    )
    shape_stats = (
        poll_shapes.drop("skeleton")
        .distinct()
        .groupBy("shape")
        .agg(
            count("*").alias("polls"),
            F.min("polled_at_ms").alias("first_seen_ms"),
            F.max("polled_at_ms").alias("last_seen_ms"),
        )
    )
    deep_payloads = poll_shapes.filter("is_deep").selectExpr(
        "shape", "make_valid_utf8(skeleton) AS text"
    )
    skeletons = poll_shapes.filter("NOT is_deep").select("shape", "skeleton").distinct()
    frontier = skeletons.selectExpr(
        "shape", "string(NULL) AS path", "parse_json(skeleton) AS value"
    )
    staged_files = []
    while not staged_files or not frontier.isEmpty():
        children = stage(_explode_children(frontier), "payload-level")
        staged_files += children.inputFiles()
        frontier = children.filter("json_type IN ('object', 'array')")
    return (
        polls.sparkSession.read.schema("shape binary, path string, json_type string")
        .parquet(*staged_files)
        .union(extract_deep_paths(deep_payloads.distinct()))
        .distinct()
        .join(prepare_for_skew_join(shape_stats), "shape")
        .groupBy("path", "json_type")
        .agg(
            F.sum("polls").alias("polls"),
            F.min("first_seen_ms").alias("first_seen_ms"),
            F.max("last_seen_ms").alias("last_seen_ms"),
        )
    )


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON paths and types found in the raw polls, to detect schema drift."""
    return count_payload_paths(spread(read_polls(spark, data_dir)))


def find_polling_gaps(polls: DataFrame) -> DataFrame:
    """Find abnormally long gaps between a listener's polls, excluding those of a closed player.

    Polls are grouped into time buckets of ``MAX_REGULAR_GAP_MS``. No such gap fits within one
    bucket, so only each bucket's first and last poll times are compared.
    """
    buckets = (
        polls.groupBy(
            "listener_id",
            floor_to_multiple("polled_at_ms", MAX_REGULAR_GAP_MS).alias("slot"),
        )
        .agg(
            F.min("polled_at_ms").alias("first_ms"),
            F.max("polled_at_ms").alias("last_ms"),
        )
        .drop("slot")
    )
    lookback_ms = CLOSED_PLAYER_GAP_MS + MAX_REGULAR_GAP_MS
    gap = col("first_ms") - col("previous.last_ms")
    return (
        pair_with_previous(buckets, ["listener_id"], ["first_ms"], lookback_ms)
        .filter((gap > MAX_REGULAR_GAP_MS) & (gap <= CLOSED_PLAYER_GAP_MS))
        .select(
            "listener_id",
            col("previous.last_ms").alias("gap_start_ms"),
            col("first_ms").alias("gap_end_ms"),
            (truncating_div(gap + MINUTE_MS // 2, MINUTE_MS) - 1)
            .cast("int")
            .alias("missed"),
        )
    )


def missed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the once-a-minute polling, during which plays may have been missed."""
    return find_polling_gaps(read_polls(spark, data_dir))
