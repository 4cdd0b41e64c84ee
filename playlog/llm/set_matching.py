"""Group sets by Jaccard similarity using a length-partitioned set similarity join.

Similar sets have similar sizes, so a set is compared only within its own length partition and the
one below. With members ordered by ascending frequency, two similar sets must share a prefix member,
so only prefixes are indexed. Candidate pairs are pruned during the join by a positional filter (too
few members remain after the match) and a bitmap filter (Sandes, Teodoro and Melo 2020).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bit_and,
    bit_or,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    max_by,
    pmod,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)

from playlog.operators.graphs import connected_components
from playlog.operators.joins import prepare_for_skew_join
from playlog.workspace import stage_with_shuffle_cleanup

_POSTING_LIST_KEYS = ["member", "partition"]
_BITMAP_WORDS = 4
# Filter bounds use a slightly lower threshold so that rounding errors cannot drop a valid pair.
_ROUNDING_FACTOR = 1 - 1e-9


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two non-empty sets."""
    total_size = F.size(left) + F.size(right)
    intersection_size = F.size(array_intersect(left, right))
    return intersection_size / (total_size - intersection_size)


def _build_prefix_entries(sets: DataFrame, min_jaccard: float) -> DataFrame:
    """Build prefix index entries from the least frequent members of each set.

    ``left`` is the number of members remaining from the entry onward. Members that occur in only
    one set cannot match and count only towards ``size``. Every other member toggles one bit of the
    set's bitmap (``bits``). Two similar sets differ in at most the sum of their ``slack`` of those
    members. ``centrality`` is proportional to the set's cosine similarity with the mean set.
    """
    members = sets.select("set_id", F.size("members").alias("size"), explode("members"))
    frequencies = (
        members.groupBy("col").agg(count("*").alias("holders")).filter("holders > 1")
    )
    frequencies = stage_with_shuffle_cleanup(frequencies, "shared-members")
    set_window = Window.partitionBy("set_id")
    size = col("size")
    word = pmod(xxhash64("col"), lit(_BITMAP_WORDS))
    bit = expr("shiftleft(1L, hash(col))")
    bitmap_aggs = (
        bit_xor(when(word == n, bit).otherwise(0)) for n in range(_BITMAP_WORDS)
    )
    entries = members.join(frequencies.hint("shuffle_hash"), "col").select(
        col("col").alias("member"),
        floor(log(size) / -math.log(min_jaccard)).alias("partition"),
        "set_id",
        "size",
        row_number()
        .over(set_window.orderBy(desc("holders"), desc("col")))
        .alias("left"),
        (
            count("*").over(set_window) - 2 * min_jaccard / (1 + min_jaccard) * size
        ).alias("slack"),
        (F.sum("holders").over(set_window) / sqrt(size)).alias("centrality"),
        *(agg.over(set_window).alias(f"bits_{n}") for n, agg in enumerate(bitmap_aggs)),
    )
    return stage_with_shuffle_cleanup(
        entries.filter(col("left") >= min_jaccard * size), "set-index"
    )


def _build_join_sides(
    entries: DataFrame, min_jaccard: float
) -> tuple[DataFrame, DataFrame]:
    """Return the probe side (the larger set of a pair) and the index side (the smaller set)."""
    partition = col("partition")
    probes = entries.withColumn("partition", explode(array(partition, partition - 1)))
    postings = entries.filter(
        col("left") >= 2 * min_jaccard / (1 + min_jaccard) * col("size")
    )
    postings = postings.withColumns(
        {f"unsure_{n}": lit(0) for n in range(_BITMAP_WORDS)}
    )
    renames = {
        name: f"other_{name}"
        for name in postings.columns
        if name not in _POSTING_LIST_KEYS
    }
    return probes, postings.withColumnsRenamed(renames)


def _bound_aggregates() -> dict[str, Column]:
    """Return aggregates that merge entries into a bound that passes the filters if any entry does.

    Bits on which the entries disagree are marked in the ``unsure`` masks.
    """
    bounds = {
        "size": F.min("other_size"),
        "left": F.max("other_left"),
        "slack": F.max("other_slack"),
    }
    for n in range(_BITMAP_WORDS):
        in_any = bit_or(f"other_bits_{n}")
        in_all = bit_and(f"other_bits_{n}")
        bounds |= {f"bits_{n}": in_all, f"unsure_{n}": in_any.bitwiseXOR(in_all)}
    return {f"other_{name}": agg for name, agg in bounds.items()}


def _passes_bitmap_filter() -> Column:
    hamming_distance = sum(
        expr(f"bit_count((bits_{n} ^ other_bits_{n}) & ~other_unsure_{n})")
        for n in range(_BITMAP_WORDS)
    )
    return hamming_distance <= col("slack") + col("other_slack")


def _is_candidate_pair(min_jaccard: float) -> Column:
    """Check whether two sets can be similar, assuming they joined on their first shared member."""
    size = col("size")
    other_size = col("other_size")
    min_overlap = min_jaccard / (1 + min_jaccard) * (size + other_size)
    return (
        (other_size <= size)
        & (least("left", "other_left") >= min_overlap)
        & _passes_bitmap_filter()
    )


def _join_list_heads(entries: DataFrame, min_jaccard: float) -> DataFrame:
    """Join each probe to its posting list's heads: the sets with highest slack and centrality."""
    probes, postings = _build_join_sides(entries, min_jaccard)
    payload = struct(*postings.drop(*_POSTING_LIST_KEYS).columns)
    tiebreaker = xxhash64("member", "other_set_id")
    head_aggs = (
        max_by(payload, struct(f"other_{metric}", tiebreaker))
        for metric in ("slack", "centrality")
    )
    list_heads = postings.groupBy(*_POSTING_LIST_KEYS).agg(
        array_distinct(array(*head_aggs)).alias("heads")
    )
    candidates = probes.join(
        prepare_for_skew_join(list_heads).hint("merge"), _POSTING_LIST_KEYS
    )
    return candidates.select(*probes.columns, inline("heads")).filter(
        _passes_bitmap_filter()
    )


def _join_other_groups(entries: DataFrame, min_jaccard: float) -> DataFrame:
    """Join each probe to candidate sets in other groups, pruning groups by their bounds first."""
    probes, postings = _build_join_sides(entries, min_jaccard)
    group_keys = [*_POSTING_LIST_KEYS, "other_group"]
    bounds = _bound_aggregates()
    group_bounds = postings.groupBy(*group_keys).agg(
        *(agg.alias(name) for name, agg in bounds.items())
    )
    return (
        probes.join(
            prepare_for_skew_join(group_bounds).hint("merge"), _POSTING_LIST_KEYS
        )
        .filter(_is_candidate_pair(min_jaccard) & (col("group") != col("other_group")))
        .drop(*bounds)
        .join(postings.hint("merge"), group_keys)
        .filter(_is_candidate_pair(min_jaccard))
    )


def _verified(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return edges (``a``, ``b``) for the candidates whose exact similarity meets the threshold."""
    pairs = (
        candidates.filter("set_id != other_set_id")
        .selectExpr(
            "least(set_id, other_set_id) AS a", "greatest(set_id, other_set_id) AS b"
        )
        .distinct()
    )
    for side in "ab":
        members = sets.selectExpr(f"set_id AS {side}", f"members AS members_{side}")
        pairs = pairs.join(members.hint("merge"), side)
    edges = pairs.filter(jaccard("members_a", "members_b") >= threshold).select(
        "a", "b"
    )
    return stage_with_shuffle_cleanup(edges, "set-links")


def _with_groups(df: DataFrame, roots: DataFrame) -> DataFrame:
    df = df.join(
        roots.withColumnRenamed("node", "set_id").hint("merge"), "set_id", "left"
    )
    return df.withColumn("group", coalesce("root", "set_id")).drop("root")


def group_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each ``set_id`` with its ``group``, the smallest id in its connected component.

    ``sets`` must be materialized, with a unique ``set_id`` and an array of distinct ``members``.
    The first pass compares each set with the heads of the posting lists it probes, which connects
    large clusters of near duplicates with a few comparisons per set. The second pass compares only
    sets in different groups, as the others are already connected. No edge between groups is missed.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_jaccard = threshold * _ROUNDING_FACTOR
    entries = _build_prefix_entries(sets, min_jaccard)
    indexed_sets = sets.select("set_id", "members").join(
        entries.hint("merge"), "set_id", "left_semi"
    )
    indexed_sets = stage_with_shuffle_cleanup(indexed_sets, "indexed-sets")

    roots = connected_components(
        _verified(_join_list_heads(entries, min_jaccard), indexed_sets, threshold)
    )
    entries = stage_with_shuffle_cleanup(_with_groups(entries, roots), "set-index")
    cross_group_edges = _verified(
        _join_other_groups(entries, min_jaccard), indexed_sets, threshold
    )
    if not cross_group_edges.isEmpty():
        roots = connected_components(cross_group_edges.union(roots))
    return _with_groups(sets.select("set_id"), roots)
