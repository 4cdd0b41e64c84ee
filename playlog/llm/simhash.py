"""Near-duplicate detection using SimHash, Gray-order indexes and connected components."""

from __future__ import annotations

import math
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from playlog.llm.batches import sliced_udf
from playlog.llm.documents import filter_kept_rows, read_table, row_key, sanitized_text
from playlog.llm.gray_index import GrayIndex
from playlog.operators.graphs import connected_components
from playlog.operators.joins import prepare_for_skew_join
from playlog.workspace import stage

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42
INDEX_ROWS = 2**20


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text column.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates.
    Text is split on ASCII whitespace and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words hashes to zero.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        encoded_texts = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [_simhash(text, shingle_words) for text in encoded_texts], pa.int64()
        )

    return sliced_udf(lambda: hash_batch, "long")(text)


def build_fingerprint_edges(
    fingerprints: DataFrame, distance: int, index_rows: int = INDEX_ROWS
) -> DataFrame:
    """Build edges (``a``, ``b``) that connect distinct ``fingerprint`` values within ``distance``.

    Two such fingerprints match in at least one of ``distance + 1`` bit bands, so they land in the
    same shard for that band. A shard larger than ``index_rows`` is split into parts, and every pair
    of parts is indexed together. Each index returns a spanning forest, which yields the same
    connected components without enumerating all pairs of a dense cluster.
    """
    bands = list(pairwise(64 * band // (distance + 1) for band in range(distance + 2)))
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_shards = max(num_partitions, math.ceil(2 * fingerprints.count() / index_rows))
    band_values = [
        shiftrightunsigned(shiftleft("fingerprint", start), 64 - (stop - start))
        for start, stop in bands
    ]
    sharded = fingerprints.select(
        "fingerprint",
        posexplode(array(*band_values)).alias("band", "value"),
    ).select(
        "fingerprint", "band", pmod(xxhash64("value"), lit(num_shards)).alias("shard")
    )
    skewed_shards = (
        sharded.groupBy("band", "shard")
        .agg(ceil(count("*") / index_rows).alias("parts"))
        .filter("parts > 1")
    )
    num_parts = coalesce("parts", lit(1))
    cells = (
        sharded.join(stage(skewed_shards, "crowded-shards"), ["band", "shard"], "left")
        .withColumn("part", pmod(xxhash64("fingerprint", "band"), num_parts))
        .withColumn("other", explode(sequence(lit(0), num_parts - 1)))
        .select(
            "fingerprint",
            "band",
            "shard",
            sort_array(array("part", "other")).alias("cell"),
        )
    )

    def build_spanning_forest(cell: pa.Table) -> pa.Table:
        start, stop = bands[cell["band"][0].as_py()]
        values = cell["fingerprint"].to_numpy()
        bits = values.view(np.uint64)
        rotated_bits = bits << np.uint64(start) | bits >> np.uint64(-start % 64)
        roots = GrayIndex(rotated_bits).roots(
            distance, fixed=2**64 - 2 ** (64 - (stop - start))
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"a": values[non_roots], "b": values[roots[non_roots]]})

    return cells.groupBy("band", "shard", "cell").applyInArrow(
        build_spanning_forest, "a long, b long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_HAMMING_DISTANCE,
    index_rows: int = INDEX_ROWS,
) -> DataFrame:
    """Return the ``fingerprint``, ``component_id``, ``kept`` flag and ``row_key`` of every row.

    Fingerprints are connected if their Hamming distance is at most ``distance``. The component id
    is the smallest ``doc_id`` in the component (null only if there is no other), and that row is
    kept. Null and empty texts hash to zero and are matched like any other text. Fingerprints are
    deduplicated before the search, including those of duplicate rows.
    """
    fingerprint_col = fingerprint(sanitized_text(), shingle_words).alias("fingerprint")
    hashed_docs = stage(
        docs.select(row_key().alias("row_key"), fingerprint_col), "fingerprints"
    )
    fingerprints = stage(
        hashed_docs.groupBy("fingerprint").agg(F.min("row_key").alias("first")),
        "distinct",
    )
    roots = connected_components(
        build_fingerprint_edges(fingerprints, distance, index_rows)
    )
    members = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = stage(
        members.withColumn("root", coalesce("root", "fingerprint")), "components"
    )
    representatives = members.groupBy("root").agg(F.min("first").alias("first"))
    assignments = members.drop("first").join(
        prepare_for_skew_join(representatives), "root"
    )
    return hashed_docs.join(assignments, "fingerprint").select(
        "row_key.doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        (col("row_key") == col("first")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per component, leaving all columns unchanged."""
    return filter_kept_rows(docs, find_near_duplicates(docs, shingle_words, distance))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate component."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )
