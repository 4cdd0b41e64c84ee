"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regexp_replace,
    sha2,
    substring,
    unhex,
)

from playlog.llm.documents import filter_kept_rows, read_table, row_key, sanitized_text
from playlog.llm.sieve import Sieve
from playlog.operators.joins import prepare_for_skew_join
from playlog.workspace import stage

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_EXTRA_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def leading_128_bits(sha256: Column) -> Column:
    """Return the first 16 bytes of a hex SHA-256 digest, used as the default content hash."""
    return unhex(substring(sha256, 1, 32))


def _hash_normalized_text(
    rows: DataFrame, hash_fn: Callable[[Column], Column]
) -> DataFrame:
    normalized_text = regexp_replace("text", _EXTRA_WHITESPACE_PATTERN, " ")
    return (
        rows.select("row_key", normalized_text.alias("text"))
        .withColumn("text_sha256", sha2("text", 256))
        .withColumn("content_hash", hash_fn(col("text_sha256")))
    )


def find_exact_duplicates(
    docs: DataFrame, hash_fn: Callable[[Column], Column] = leading_128_bits
) -> DataFrame:
    """Assign each row to a group of exact duplicates and mark the row to keep.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key``.

    Texts match if they are identical after collapsing each run of ASCII whitespace to one space;
    null is treated as empty. The smallest ``doc_id`` in a group is kept, with nulls sorted last.
    Rows with the same ``row_key`` each count toward the group size and share one ``kept`` value.

    Rows that share a hash are compared byte by byte, so a collision cannot merge different texts.
    A Bloom filter selects them map-side, so other texts are not shuffled. Groups are partially
    aggregated within each task, and the join back to the rows splits skewed groups.
    """
    rows = docs.select(row_key().alias("row_key"), sanitized_text().alias("text"))
    hashes = stage(_hash_normalized_text(rows, hash_fn).drop("text"), "content-hashes")
    duplicate_hashes = hashes.groupBy("content_hash").count().filter("count > 1")
    candidates = hashes.join(
        prepare_for_skew_join(duplicate_hashes).hint("shuffle_hash"),
        "content_hash",
        "left_semi",
    )
    bloom_filter = Sieve(stage(candidates.select("row_key"), "suspect-keys"), "row_key")

    _, unique_rows = bloom_filter.split(hashes)
    unique_rows = unique_rows.withColumns(
        {"first": col("row_key"), "group_size": lit(1).cast("long")}
    )
    candidate_texts = stage(
        _hash_normalized_text(bloom_filter.split(rows)[0], hash_fn), "suspects"
    )
    groups = candidate_texts.groupBy("content_hash", "text").agg(
        F.min("row_key").alias("first"), count("*").alias("group_size")
    )
    verified_rows = candidate_texts.join(
        prepare_for_skew_join(groups), ["content_hash", "text"]
    ).drop("text")
    return unique_rows.unionByName(verified_rows).select(
        "row_key.doc_id",
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("row_key") == col("first")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping one row per group with all columns unchanged."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group and whether the document is kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )
