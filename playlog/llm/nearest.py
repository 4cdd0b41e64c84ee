"""Exact top-k inner product search over sharded vectors, with one KD-tree per shard.

Median splits partition the vector space into regions. Each shard belongs to one region and builds
its tree once. A query first probes its most promising shard, then uses the kth score found there as
a floor and probes the remaining shards only in regions whose upper bound could still outrank it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    floor,
    format_string,
    lit,
    pmod,
    raise_error,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from playlog.llm.documents import read_table
from playlog.llm.kd_tree import (
    HIGHEST,
    LOWEST,
    BoundingBoxes,
    KDTree,
    TopKCandidates,
    outranks_kth,
    split_at_median,
)
from playlog.llm.vectors import as_lists, as_matrix, is_finite
from playlog.operators.ranking import top_n_per_group
from playlog.workspace import stage

SHARD_ROWS = 2**13
MAX_REGIONS = 2**10
SAMPLE_PER_REGION = 64

_QUERIES_PER_BATCH = 2**11
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class VectorIndex:
    """One serialized ``tree`` per ``region`` and ``part``, plus each region's bounding box."""

    trees: DataFrame
    parts: int
    regions: np.ndarray
    boxes: BoundingBoxes


def quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantise ``embedding`` to one ``vector`` per ``vec_id``, mapping x to floor(scale * x).

    Values remain doubles to avoid integer overflow. Rows are dropped if the id or vector is null,
    or if a scaled component is null or not finite. Duplicate ids keep the smallest vector.
    """

    def safe_floor(x: Column) -> Column:
        return when(F.abs(x) < 2.0**53, floor(x).cast("double")).otherwise(x)

    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    return (
        embeddings.filter(col("vec_id").isNotNull() & is_finite(scaled))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(transform(scaled, safe_floor)).alias("vector"))
    )


def _assign_region(
    vectors: DataFrame, num_vectors: int, dim: int, depth: int
) -> Column:
    """Assign each row to one of 2 ** ``depth`` regions, using the medians of a hash-based sample.

    Ties at a median are broken by a hash of the id, so duplicate vectors also span regions.
    """
    if not depth:
        return lit(0)
    tiebreaker = xxhash64("vec_id")
    sample_size = SAMPLE_PER_REGION * 2**depth
    bucket = pmod(xxhash64(lit(depth), "vec_id"), lit(num_vectors))
    sample_df = (
        vectors.filter(bucket < 2 * sample_size)
        .orderBy(bucket, "vec_id")
        .limit(sample_size)
    )
    sample = sample_df.select(tiebreaker.alias("tie"), "vector").toArrow()
    hashes = sample["tie"].to_numpy()
    points = as_matrix(sample["vector"], dim)
    nodes, splits = [np.arange(len(hashes))], []
    for node in range(2**depth - 1):
        split_dim, halves = split_at_median(hashes, points, nodes[node])
        splits.append(
            (split_dim, points[halves[0][-1], split_dim], hashes[halves[0][-1]])
        )
        nodes += halves
    split_dims, medians, median_hashes = map(np.array, zip(*splits))

    @arrow_udf("int")
    def find_region(id_hash: pa.Array, vector: pa.Array) -> pa.Array:
        matrix = as_matrix(vector, dim)
        node = np.zeros(len(id_hash), np.int32)
        for _ in range(depth):
            values = matrix[np.arange(len(node)), split_dims[node]]
            tie_goes_right = (values == medians[node]) & (
                id_hash.to_numpy() > median_hashes[node]
            )
            node = 2 * node + 1 + ((values > medians[node]) | tie_goes_right)
        return pa.array(node - len(medians))

    return find_region(tiebreaker, "vector")


def build_index(
    vectors: DataFrame, shard_rows: int = SHARD_ROWS, max_regions: int = MAX_REGIONS
) -> VectorIndex:
    """Index each integer-valued ``vector`` by its unique ``vec_id``, zero-padding short vectors.

    Region boundaries are fitted on ``SAMPLE_PER_REGION`` vectors per region; the sample affects
    load balance but not results. Each of at most ``max_regions`` regions is hash-partitioned into
    shards of about ``shard_rows`` rows. Only the sample and the regions' bounding boxes are
    collected to the driver.
    """
    num_vectors, dim = vectors.agg(count("*"), F.max(size("vector"))).first()
    num_shards, dim = max(1, math.ceil(num_vectors / shard_rows)), dim or 1
    depth = min(math.ceil(math.log2(num_shards)), int(math.log2(max_regions)))
    num_parts = math.ceil(num_shards / 2**depth)

    def merge_boxes(boxes: BoundingBoxes) -> dict:
        corners = boxes.low.min(axis=0, keepdims=True), boxes.high.max(
            axis=0, keepdims=True
        )
        values = [*map(as_lists, corners), [boxes.length.max()], [boxes.least_id.min()]]
        return dict(zip(BoundingBoxes._fields, values))

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = KDTree.build(shard["vec_id"].to_numpy(), as_matrix(shard["vector"], dim))
        shard_key = {name: shard[name][:1] for name in ("region", "part")}
        return pa.table(
            shard_key | merge_boxes(tree.boxes) | {"tree": [tree.to_bytes()]}
        )

    def merge_region(region: pa.Table) -> pa.Table:
        return pa.table(
            {"region": region["region"][:1]}
            | merge_boxes(_boxes_from_rows(region, dim))
        )

    box_schema = "low array<double>, high array<double>, length double, least_id long"
    sharded = vectors.select(
        "vec_id",
        "vector",
        _assign_region(vectors, num_vectors, dim, depth).alias("region"),
        pmod(F.hash("vec_id"), lit(num_parts)).alias("part"),
    )
    grouped = sharded.groupBy("region", "part")
    trees = stage(
        grouped.applyInArrow(
            build_tree, f"region int, part int, {box_schema}, tree binary"
        ),
        "trees",
    )
    region_boxes = (
        trees.drop("tree")
        .groupBy("region")
        .applyInArrow(merge_region, f"region int, {box_schema}")
    )
    region_boxes = region_boxes.toArrow().sort_by("region")
    trees = trees.select("region", "part", "tree")
    return VectorIndex(
        trees,
        num_parts,
        region_boxes["region"].to_numpy(),
        _boxes_from_rows(region_boxes, dim),
    )


def _boxes_from_rows(table: pa.Table, dim: int) -> BoundingBoxes:
    corners = (as_matrix(table[name], dim) for name in ("low", "high"))
    return BoundingBoxes(
        *corners, table["length"].to_numpy(), table["least_id"].to_numpy()
    )


def _candidate_regions(index: VectorIndex) -> Column:
    """List the regions whose bound outranks a query's floor, highest-scoring box center first."""
    regions = index.regions
    boxes = index.boxes
    dim = index.boxes.low.shape[1]

    def select_regions(
        query: pa.Array, floor_score: pa.Array, floor_id: pa.Array
    ) -> pa.Array:
        results = []
        for start in range(0, len(query), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            queries = as_matrix(query[batch], dim)[:, :dim]
            floors = (
                column[batch].to_numpy()[:, None] for column in (floor_score, floor_id)
            )
            row, region = np.nonzero(
                outranks_kth(boxes.bounds(queries), boxes.least_id, *floors)
            )
            with np.errstate(over="ignore", invalid="ignore"):
                center_scores = (queries @ (boxes.low + boxes.high).T)[row, region]
            offsets = np.searchsorted(row, np.arange(len(queries) + 1)).astype(np.int32)
            ranked_regions = regions[region[np.lexsort((-center_scores, row))]]
            results.append(pa.ListArray.from_arrays(offsets, ranked_regions))
        return pa.concat_arrays(results)

    # Marked non-deterministic only to stop Spark evaluating it twice when its result is filtered.
    regions_udf = arrow_udf(select_regions, "array<int>").asNondeterministic()
    return regions_udf("query", "floor_score", "floor_id")


def _search_shards(
    index: VectorIndex, probes: DataFrame, k: int, pair_counter: Accumulator | None
) -> DataFrame:
    """Return the top k matches that outrank the query's floor for each (query, shard) probe.

    Each shard's tree row sorts before its probes, so any number of probes can be streamed.
    """

    def search_batch(tree: KDTree, batch: pa.RecordBatch) -> pa.RecordBatch:
        dim = tree.vectors.shape[1]
        query_ids = batch["query_id"].to_numpy()
        floor_scores = batch["floor_score"].to_numpy()
        floor_ids = batch["floor_id"].to_numpy()
        top_k = TopKCandidates(floor_scores, floor_ids, k)
        tree.search(query_ids, as_matrix(batch["query"], dim)[:, :dim], top_k)
        if pair_counter is not None:
            pair_counter.add(top_k.scored)
        is_match = outranks_kth(
            top_k.scores, top_k.ids, floor_scores[:, None], floor_ids[:, None]
        )
        columns = [
            query_ids[np.nonzero(is_match)[0]],
            top_k.ids[is_match],
            top_k.scores[is_match],
        ]
        return pa.record_batch(columns, names=["query_id", "vec_id", "score"])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_shard, tree = None, None
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for start, end in pairwise(
                np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
            ):
                if tree_bytes := batch["tree"][start].as_py():
                    loaded_shard = shards[start]
                    tree = KDTree.from_bytes(tree_bytes)
                    start = start + 1
                if loaded_shard == shards[end - 1]:
                    for offset in range(start, end, _QUERIES_PER_BATCH):
                        yield search_batch(
                            tree, batch[offset : min(end, offset + _QUERIES_PER_BATCH)]
                        )

    rows = index.trees.unionByName(probes, allowMissingColumns=True)
    rows = rows.withColumn(
        "shard", col("region").cast("long") * index.parts + col("part")
    )
    # Cost scales with pairs scored, not bytes, so fix the partition count to avoid AQE coalescing.
    num_partitions = len(index.regions) * index.parts
    rows = rows.repartitionById(num_partitions, col("shard").cast("int"))
    return rows.sortWithinPartitions("shard", "query_id").mapInArrow(
        search_partition, _MATCH_SCHEMA
    )


def top_inner_products(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    pair_counter: Accumulator | None = None,
) -> DataFrame:
    """Return up to ``k`` highest-scoring matches per query, breaking ties by smaller id.

    ``queries`` must have a unique ``vec_id`` and an integer-valued ``vector``. Self-matches are
    excluded. Scores are exact, and an error is raised if a returned score overflows 64 bits.
    ``pair_counter`` accumulates the number of query-vector pairs scored after pruning.
    """
    order = [desc("score"), "vec_id"]
    matches = queries.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    if len(index.regions):
        initial_floor = {"floor_score": lit(LOWEST), "floor_id": lit(HIGHEST)}
        initial_part = pmod(F.hash("query_id"), lit(index.parts))
        initial_probes = (
            queries.select(
                col("vec_id").alias("query_id"), col("vector").alias("query")
            )
            .withColumns(initial_floor)
            .withColumns({"region": _candidate_regions(index)[0], "part": initial_part})
        )
        initial_probes = stage(initial_probes, "queries")
        initial_matches = stage(
            _search_shards(index, initial_probes, k, pair_counter), "matches"
        )
        kth_matches = top_n_per_group(initial_matches, ["query_id"], order, k).filter(
            col("rank") == k
        )
        remaining_probes = (
            initial_probes.join(kth_matches.hint("merge"), "query_id", "left")
            .selectExpr(
                "query_id",
                "query",
                "coalesce(score, floor_score) AS floor_score",
                "coalesce(vec_id, floor_id) AS floor_id",
                "struct(region, part) AS home",
            )
            .withColumn("region", _candidate_regions(index))
            .withColumn("region", explode("region"))
            .withColumn("part", explode(sequence(lit(0), lit(index.parts - 1))))
            .filter("struct(region, part) != home")
        )
        matches = initial_matches.unionByName(
            _search_shards(index, remaining_probes.drop("home"), k, pair_counter)
        )
    overflow_message = format_string(
        "the score of %d and %d exceeds 64 bits", "query_id", "vec_id"
    )
    score = when(col("score").isin(LOWEST, HIGHEST), raise_error(overflow_message))
    return top_n_per_group(matches, ["query_id"], order, k).select(
        "query_id", "rank", "vec_id", score.otherwise(col("score")).alias("score")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches for every twentieth embedding, quantised in steps of 1/64."""
    vectors = stage(quantise(read_table(spark, data_dir, "embeddings"), 64), "vectors")
    return top_inner_products(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), 20
    )
