"""Helpers for reading documents, building row keys and applying per-row filter decisions."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)

from playlog.llm.sieve import Sieve
from playlog.operators.ranking import first_row_per_group
from playlog.sources.tables import get_table_path
from playlog.workspace import stage


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table (documents, labels or embeddings) from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, table))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    A null id belongs to no fold.
    """
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def row_key() -> Column:
    """Build a key from the id and text hash that identifies a row even if ids are null or reused.

    Keys sort by ``doc_id``, nulls last. Only duplicate rows share a key.
    """
    return struct(
        col("doc_id").isNull().alias("nameless"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest each document in a ``row`` struct to avoid column name conflicts."""
    return docs.select(row_key().alias("row_key"), struct("*").alias("row"))


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the ``docs`` marked ``kept`` in ``decisions``, which has one row per row of ``docs``.

    Duplicate rows are kept once. Only rows that may be dropped or duplicated are shuffled.
    """
    flagged_keys = (
        decisions.groupBy("row_key")
        .agg(bool_or("kept").alias("kept"), count("*").alias("repeats"))
        .filter("NOT kept OR repeats > 1")
    )
    flagged_keys = stage(flagged_keys, "exceptions")
    candidate_rows, kept_rows = Sieve(flagged_keys, "row_key").split(
        wrap_with_row_key(docs)
    )
    joined = candidate_rows.join(flagged_keys.hint("shuffle_hash"), "row_key", "left")
    kept_rows = kept_rows.unionByName(
        joined.filter("kept IS NULL").select(*kept_rows.columns)
    )
    if not flagged_keys.filter("kept").isEmpty():
        deduplicated = first_row_per_group(
            joined.filter("kept"), ["row_key"], [to_json("row")]
        )
        kept_rows = kept_rows.unionByName(deduplicated.select(*kept_rows.columns))
    return kept_rows.select("row.*")
