"""Test exact and near-duplicate detection against pure-Python reference implementations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from playlog.llm import exact_dedup, simhash
from playlog.llm.gray_index import GrayIndex, gray_rank
from playlog.operators.graphs import connected_components
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
    add_conflicting_columns,
)

DUPLICATE_DOCS = [
    (50, "a b"),
    (41, "a\t\nb"),
    (42, "a b "),
    (43, "A b"),
    (None, "a  b"),
    (41, "other"),
]


def least_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def reference_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, least_id(ids), len(ids), doc_id == least_id(ids), digest)
        for text, ids in groups.items()
        for digest in [hashlib.sha256(text.encode()).hexdigest()]
        for doc_id in ids
    ]


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(values, max_distance):
    components = {value: {value} for value in values}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= max_distance and components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def generate_fingerprint_chains(count):
    """Generate fingerprints, most of them within Hamming distance 5 of an earlier one."""
    rng, values = random.Random(3), [0, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        is_related = rng.random() < 0.9
        values.append(
            rng.choice(values) ^ flip_mask if is_related else rng.getrandbits(64)
        )
    return sorted(set(values))


@pytest.mark.parametrize(
    "content_hash", [exact_dedup.leading_128_bits, lambda sha: F.left(sha, lit(0))]
)
def test_exact_duplicates_match_reference_despite_hash_collisions(spark, content_hash):
    rows = make_edge_case_rows() + DUPLICATE_DOCS
    result_df = exact_dedup.find_exact_duplicates(
        add_conflicting_columns(documents(spark, rows)), content_hash
    )
    assert_rows_equal(
        result_df.drop("row_key").collect(), reference_exact_duplicates(rows)
    )
    assert "Python" not in get_physical_plan(result_df)


def test_exact_dedup_preserves_columns_and_collapses_identical_rows(spark):
    docs = add_conflicting_columns(
        documents(
            spark, [*DUPLICATE_DOCS, (7, None), (8, ""), (9, "twice"), (9, "twice")]
        )
    )
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        (41, "a\t\nb"),
        (42, "a b "),
        (43, "A b"),
        (41, "other"),
        (7, None),
        (9, "twice"),
    ]
    assert_rows_equal(deduped_df.select("doc_id", "text").collect(), expected)
    assert deduped_df.filter("row != 'row' OR kept != 'kept'").isEmpty()


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ ranks >> np.uint64(1)).tolist() == ranks.tolist()


@pytest.mark.parametrize(
    "count, distance", [(1, 3), (2, 64), (5, 0), (900, 3), (900, 7)]
)
def test_gray_index_finds_exactly_the_pairs_within_hamming_distance(count, distance):
    values = generate_fingerprint_chains(900)[:count]
    batches = GrayIndex(np.array(values, np.uint64)).close_pairs(distance)
    actual = [
        tuple(sorted(pair)) for left, right in batches for pair in zip(left, right)
    ]
    pairs = combinations(range(len(values)), 2)
    assert sorted(actual) == [
        (a, b) for a, b in pairs if (values[a] ^ values[b]).bit_count() <= distance
    ]


def test_oversized_shards_preserve_connected_components(spark):
    values = generate_fingerprint_chains(400)
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    roots = dict(
        connected_components(
            simhash.build_fingerprint_edges(fingerprints_df, 3, index_rows=25)
        ).collect()
    )
    actual = defaultdict(set)
    for value in signed_values:
        actual[roots.get(value, value)].add(value % 2**64)
    expected = reference_connected_components(values, 3).values()
    assert set(map(frozenset, actual.values())) == set(map(frozenset, expected))


def test_near_duplicates_match_reference(spark):
    rng = random.Random(2)
    words = generate_text(rng, 900).split()
    edited_rows = []
    for doc_id in range(100, 125):
        words[rng.randrange(len(words))] = "CHANGED"
        edited_rows.append((doc_id, " ".join(words)))
    rows = make_edge_case_rows(5_000) + DUPLICATE_DOCS[:4] + edited_rows
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_connected_components(fingerprints, 3)
    component_ids = [
        least_id(
            i
            for (i, _), other_fp in zip(rows, fingerprints)
            if other_fp in components[fp]
        )
        for fp in fingerprints
    ]
    assert len(set(fingerprints[-25:])) > len(set(component_ids[-25:]))

    docs = add_conflicting_columns(documents(spark, rows))
    result_df = simhash.find_near_duplicates(docs).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_rows_equal(
        result_df.collect(),
        [
            (row[0], f"{fp:016x}", cid)
            for row, fp, cid in zip(rows, fingerprints, component_ids)
        ],
    )
    assert_rows_equal(
        simhash.drop_near_duplicates(docs).select("doc_id").collect(),
        {(cid,) for cid in component_ids},
    )
