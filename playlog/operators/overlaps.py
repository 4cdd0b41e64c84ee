"""Set similarity joins that avoid materializing every pair of sets with a common member."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from playlog.operators.joins import prepare_for_skew_join
from playlog.operators.ranking import with_global_row_number, top_n_per_group
from playlog.workspace import stage

COUNTS_PER_TASK = 4_000_000
MEMBERS_PER_SHARD = 50_000
SETS_PER_LANE = 10_000
MEMBERS_PER_SORT = 1_000_000
# Sets up to this size are compared within the signature join. This does not affect results.
MEMBERS_PER_SIGNATURE = 1_000

# The most frequent members are tracked in a bitmask if their set count exceeds the threshold.
MAX_HEAVY_MEMBERS = 10
HEAVY_MEMBER_SET_THRESHOLD = 2_000

_SIZE_BITS = 32
_SIZE_MASK = 2**_SIZE_BITS - 1


def _make_overlap_counter(
    num_tasks: int, members_per_shard: int, min_shared: int, limit: int
):
    """Build the Arrow UDF that computes one task's rows of the set co-occurrence matrix."""

    def count_overlaps(key: tuple, members: pa.Table) -> pa.Table:
        posting_lists = members["sets"].combine_chunks()
        lengths = posting_lists.value_lengths().to_numpy().astype(np.int64)
        member_idx = np.repeat(np.arange(len(lengths)), lengths)
        entries = posting_lists.flatten()
        codes, set_idx = np.unique(
            entries.field("code").to_numpy(), return_inverse=True
        )
        masks = np.zeros(len(codes), np.int64)
        masks[set_idx] = entries.field("mask").to_numpy()
        sizes = codes & _SIZE_MASK
        num_shards = sizes // members_per_shard + 1
        shard = members["spin"].to_numpy()[member_idx] % num_shards[set_idx]
        assigned = np.flatnonzero(
            ((codes >> _SIZE_BITS)[set_idx] + shard) % num_tasks == key[0].as_py()
        )

        # Pair each set assigned to this task with every set in the same posting list.
        pair_counts = lengths[member_idx[assigned]]
        offsets = (np.cumsum(lengths) - lengths)[member_idx[assigned]] - (
            np.cumsum(pair_counts) - pair_counts
        )
        other_idx = set_idx[
            np.repeat(offsets, pair_counts) + np.arange(pair_counts.sum())
        ]
        pair_keys = np.repeat(set_idx[assigned], pair_counts) * len(codes) + other_idx
        pair_keys, shared = np.unique(pair_keys, return_counts=True)
        left, right = np.divmod(pair_keys, len(codes))

        # Sharded sets have partial counts, so emit them all. Other counts are final and are pruned.
        heavy = np.bitwise_count(masks[left] & masks[right]).astype(np.int64)
        keep = (left != right) & (
            (num_shards[left] > 1) | (shared + heavy >= min_shared)
        )
        left = left[keep]
        right = right[keep]
        shared = shared[keep]
        heavy = heavy[keep]
        order = np.lexsort((right, -((shared + heavy) ** 2 / sizes[right]), left))
        rank = np.arange(len(order)) - np.searchsorted(left[order], left[order])
        selected = order[(rank < limit) | (num_shards[left[order]] > 1)]
        pairs = {"a": codes[left[selected]], "b": codes[right[selected]]}
        return pa.table(
            pairs | {"ordinary": shared[selected], "heavy": heavy[selected]}
        )

    return count_overlaps


def _encode_sets(memberships: DataFrame, min_size: int) -> DataFrame:
    """Return each set's heavy-member ``mask`` and a ``code`` packing its rank by id and size."""
    sizes = memberships.groupBy("set_id").agg(
        count("*").alias("size"), bit_or("bit").alias("mask")
    )
    return with_global_row_number(
        sizes.filter(col("size") >= min_size), ["set_id"]
    ).selectExpr("set_id", "mask", f"shiftleft(number, {_SIZE_BITS}) + size AS code")


def _with_heavy_bits(memberships: DataFrame, heavy_sets: int) -> tuple[DataFrame, int]:
    """Add a ``bit`` column, zero for non-heavy members, and also return the number of bits used."""
    counts = memberships.groupBy("member").count().filter(col("count") > heavy_sets)
    heavy_members = (
        counts.orderBy(desc("count"), "member").limit(MAX_HEAVY_MEMBERS).collect()
    )
    bit_exprs = (
        when(col("member") == row.member, 1 << i) for i, row in enumerate(heavy_members)
    )
    return memberships.withColumn("bit", coalesce(*bit_exprs, lit(0))), len(
        heavy_members
    )


def _heavy_overlaps(
    codes: DataFrame, num_bits: int, min_shared: int, limit: int
) -> DataFrame:
    """Return each set's top matches, counting heavy members only.

    Sets with the same mask have the same heavy overlap with any other set, so only the smallest
    can rank highest. That leaves ``limit + 1`` candidates for each of at most 1,024 masks, which
    are broadcast.
    """
    set_sizes = codes.selectExpr(
        "mask AS other_mask", "code AS b", f"code & {_SIZE_MASK} AS size"
    )
    candidates = (
        top_n_per_group(set_sizes, ["other_mask"], ["size", "b"], limit + 1)
        .withColumn("mask", explode(sequence(lit(0), lit(2**num_bits - 1))))
        .withColumn("heavy", expr("bigint(bit_count(mask & other_mask))"))
        .filter(col("heavy") >= min_shared)
    )
    top_matches = top_n_per_group(
        candidates, ["mask"], [expr("heavy * heavy / size").desc(), "b"], limit + 1
    )
    pairs = codes.join(broadcast(top_matches), "mask").filter("code != b")
    return pairs.selectExpr("code AS a", "b", "0L AS ordinary", "heavy")


def _replicate_to_tasks(
    posting_lists: DataFrame, num_tasks: int, members_per_shard: int
) -> DataFrame:
    """Replicate each member's posting list to every ``task`` that counts one of its sets."""
    shard_expr = f"spin % ((code & {_SIZE_MASK}) div {members_per_shard} + 1)"
    task_expr = f"(shiftright(code, {_SIZE_BITS}) + {shard_expr}) % {num_tasks}"
    task_ids_expr = f"transform(sets.code, code -> {task_expr})"
    # A long list fans out to many tasks, so salt it by ``lane`` to spread the shuffle write.
    num_lanes_expr = f"(size(sets) div {SETS_PER_LANE} + 1)"
    return (
        posting_lists.selectExpr(
            "*", f"explode(sequence(0, {num_lanes_expr} - 1)) AS lane"
        )
        .repartition(num_tasks, "spin", "lane")
        .selectExpr("*", f"explode(array_distinct({task_ids_expr})) AS task")
        .filter(f"task % {num_lanes_expr} = lane")
        .repartition(num_tasks, "task")
    )


def most_similar_sets(
    memberships: DataFrame,
    limit: int,
    min_shared: int,
    counts_per_task: int = COUNTS_PER_TASK,
    members_per_shard: int = MEMBERS_PER_SHARD,
    heavy_sets: int = HEAVY_MEMBER_SET_THRESHOLD,
) -> DataFrame:
    """Return the top ``limit`` other sets for each ``set_id`` by exact cosine similarity.

    ``memberships`` holds distinct ``set_id`` and ``member`` rows. Each set is assigned to one
    task, which receives its members' posting lists (the sets containing each member), counts
    overlaps in arrays and returns only the top matches. The number of tasks scales with the
    workload, and very large sets are sharded across several. Heavy hitters, such as an account
    that plays every artist, get no posting list and generate no pairs: each is stored as a bit in
    the mask of its sets.
    """
    memberships, num_bits = _with_heavy_bits(
        stage(memberships, "memberships"), heavy_sets
    )
    codes = _encode_sets(memberships, min_shared)
    posting_lists = (
        memberships.filter("bit = 0")
        .join(codes, "set_id")
        .groupBy("member")
        .agg(collect_list(struct("code", "mask")).alias("sets"))
        .filter("size(sets) > 1")
        .selectExpr("hash(member) & 2147483647 AS spin", "sets")
    )
    posting_lists = stage(posting_lists, "set-lists")
    total_pairs = posting_lists.selectExpr("sum(pow(size(sets), 2))").first()[0] or 0
    parallelism = posting_lists.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, math.ceil(total_pairs / counts_per_task))

    count_overlaps = _make_overlap_counter(
        num_tasks, members_per_shard, min_shared, limit
    )
    overlaps = (
        _replicate_to_tasks(posting_lists, num_tasks, members_per_shard)
        .groupBy("task")
        .applyInArrow(
            count_overlaps, "a bigint, b bigint, ordinary bigint, heavy bigint"
        )
        .unionByName(_heavy_overlaps(codes, num_bits, min_shared, limit))
        .groupBy("a", "b")
        .agg((F.sum("ordinary") + F.max("heavy")).alias("shared"))
        .filter(col("shared") >= min_shared)
    )
    size_a = f"(a & {_SIZE_MASK})"
    size_b = f"(b & {_SIZE_MASK})"
    # Rank by a quotient of two exact integers, so that equal similarities compare as equal.
    rank_score = expr(f"shared * shared / {size_b}")
    similarity_expr = f"shared / sqrt({size_a} * {size_b}) AS similarity"
    return (
        top_n_per_group(overlaps, ["a"], [rank_score.desc(), "b"], limit)
        .join(codes.selectExpr("code AS a", "set_id"), "a")
        .join(codes.selectExpr("code AS b", "set_id AS other_id"), "b")
        .selectExpr("set_id", "rank", "other_id", "shared", similarity_expr)
    )


def _rank_members_by_frequency(
    memberships: DataFrame, threshold: float, members_per_sort: int, carried: int
) -> DataFrame:
    """Order each set's members by ascending frequency.

    Adds ``sets``, the number of sets containing the member, and ``after``, the number of members
    that follow it. For sets of at most ``carried`` members, ``rest`` holds that suffix's hashes.

    A set with no other set close enough in size cannot match and is dropped. Large sets are sorted
    by range across many tasks. The distinct sizes are collected to the driver, which is safe
    because n rows have fewer than sqrt(2n) of them.
    """
    rows_by_size = dict(memberships.groupBy("size").count().collect())
    sizes = sorted(rows_by_size)
    unmatchable_sizes = [
        size
        for prev_size, size, next_size in zip(
            [0, *sizes], sizes, [*sizes[1:], math.inf]
        )
        if rows_by_size[size] == size
        and prev_size < threshold * size
        and size < threshold * next_size
    ]
    memberships = memberships.filter(~col("size").isin(unmatchable_sizes))
    frequencies = memberships.groupBy("member").agg(count("*").alias("sets"))
    with_frequency = memberships.join(prepare_for_skew_join(frequencies), "member")
    is_large = col("size") > members_per_sort
    window = Window.partitionBy("set_id").orderBy("sets", "member")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = row_number().over(window)
    stores_suffix = col("size") <= carried
    hashes = collect_list(when(stores_suffix, F.hash("member"))).over(full_window)
    suffix = when(stores_suffix, F.slice(hashes, position + 1, carried))
    small_sets = with_frequency.filter(~is_large).withColumns(
        {"after": col("size") - position, "rest": suffix}
    )
    if max(rows_by_size.keys() - unmatchable_sizes, default=0) <= members_per_sort:
        return small_sets
    numbered = with_global_row_number(
        with_frequency.filter(is_large), ["set_id", "sets", "member"]
    )
    last_numbers = numbered.groupBy("set_id").agg(F.max("number").alias("last"))
    large_sets = numbered.join(
        prepare_for_skew_join(last_numbers), "set_id"
    ).withColumn("after", expr("last - number"))
    return small_sets.unionByName(
        large_sets.withColumn("rest", lit(None)).select(*small_sets.columns)
    )


def signature_candidates(
    memberships: DataFrame,
    threshold: float,
    members_per_sort: int = MEMBERS_PER_SORT,
    carried: int = 0,
) -> DataFrame:
    """Return candidate set pairs that may reach the Jaccard ``threshold``, with no false negatives.

    ``memberships`` must include each set's ``size``. Uses prefix filtering (Xiao et al. 2008): with
    members ordered from rare to common, two similar sets share a member in their prefixes, or
    signatures, so the most common members are never used as join keys. Length and positional
    filters prune most of the remaining pairs.

    Spurious matches grow quadratically with the number of sets. Signatures of sets with at most
    ``carried`` members therefore include their hashed suffix, and the join emits a pair of such
    sets only if the suffixes overlap enough. Hash collisions can only cause false positives.
    """
    # Lower the threshold slightly so that rounding cannot shorten a signature.
    relaxed_threshold = threshold * (1 - 1e-9)
    threshold_sql = f"{relaxed_threshold}D"
    ranked = _rank_members_by_frequency(
        memberships, relaxed_threshold, members_per_sort, carried
    )
    signatures = ranked.filter(f"sets > 1 AND after + 1 >= {threshold_sql} * size")
    signatures = stage(signatures.drop("sets"), "signatures")
    index_prefixes = signatures.filter(
        f"after + 1 >= 2 * {threshold_sql} / (1 + {threshold_sql}) * size"
    )
    left, right = (
        df.selectExpr(
            "member",
            f"set_id AS {side}",
            *(f"{name} AS {name}_{side}" for name in ("size", "after", "rest")),
        )
        for df, side in ((index_prefixes, "a"), (signatures, "b"))
    )
    min_overlap = f"{threshold_sql} / (1 + {threshold_sql}) * (size_a + size_b)"
    suffix_filter = f"""1 + least(after_a, after_b) >= {min_overlap}
        AND 1 + after_a - size(array_except(rest_a, rest_b)) >= {min_overlap}"""
    return (
        left.join(right.hint("merge"), "member")
        .filter(
            f"(size_a < size_b OR size_a = size_b AND a < b) AND size_a >= {threshold_sql} * size_b"
        )
        .filter(f"rest_a IS NULL OR rest_b IS NULL OR {suffix_filter}")
        .groupBy("a", "b", "size_a", "size_b")
        .agg(expr("count(*) + min(least(after_a, after_b)) AS most_shared"))
        .filter(f"most_shared >= {min_overlap}")
        .drop("most_shared")
    )


def similar_set_pairs(
    memberships: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return the set pairs ``a < b`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``memberships`` holds distinct ``set_id`` and ``member`` rows. Prefix filtering on rare members
    generates candidates with no false negatives, and each is then verified exactly. Identical sets
    are deduplicated before the search and only expanded into pairs in the final result.
    """
    memberships = stage(memberships, "memberships")
    fingerprint = struct(*(bit_xor(xxhash64(lit(seed), "member")) for seed in (1, 2)))
    sets = (
        memberships.groupBy("set_id")
        .agg(count("*").alias("size"), fingerprint.alias("content"))
        .filter(col("size") >= min_size)
    )
    canonical_ids = sets.groupBy("size", "content").agg(
        F.min("set_id").alias("original")
    )
    sets = stage(
        sets.join(prepare_for_skew_join(canonical_ids), ["size", "content"]).drop(
            "content"
        ),
        "sets",
    )
    distinct_sets = sets.filter("set_id = original").select("set_id", "size")
    sized_memberships = memberships.join(distinct_sets, "set_id")

    verified_pairs = (
        signature_candidates(
            sized_memberships, threshold, carried=MEMBERS_PER_SIGNATURE
        )
        .join(memberships.selectExpr("set_id AS a", "member"), "a")
        .join(memberships.selectExpr("set_id AS b", "member"), ["b", "member"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .selectExpr(
            "a", "b", "shared", "shared / (size_a + size_b - shared) AS similarity"
        )
        .filter(col("similarity") >= threshold)
    )
    duplicate_pairs = sets.filter("set_id != original").selectExpr(
        "original AS a", "original AS b", "size AS shared", "1D AS similarity"
    )
    return (
        verified_pairs.unionByName(duplicate_pairs.distinct())
        .join(sets.selectExpr("original AS a", "set_id AS one"), "a")
        .join(sets.selectExpr("original AS b", "set_id AS other"), "b")
        .filter("a != b OR one < other")
        .selectExpr(
            "least(one, other) AS a",
            "greatest(one, other) AS b",
            "shared",
            "similarity",
        )
    )
