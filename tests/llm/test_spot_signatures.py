"""Test spot signature extraction and matching against brute-force reference implementations."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import regex
import xxhash

from playlog.llm.set_matching import group_similar_sets
from playlog.llm.spot_signatures import (
    SignatureExtractor,
    compare_texts,
    find_similar_documents,
)
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
    add_conflicting_columns,
)


def reference_signatures(text, extractor=SignatureExtractor()):
    def is_anchor(word):
        word_hash = xxhash.xxh64_intdigest(word.encode(), 42)
        is_hash_anchor = extractor.stand_ins and word_hash % extractor.stand_ins == 0
        return word in extractor.common_words or is_hash_anchor

    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    signatures, next_words = set(), []
    for word in reversed(["", *words]):
        if word and not is_anchor(word):
            next_words = [word, *next_words][: extractor.chain * extractor.distance]
        elif chain := next_words[extractor.distance - 1 :: extractor.distance]:
            signatures.add((word, *chain))
    return signatures or {text or ""}


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right)


def reference_clusters(sets, threshold):
    clusters = {set_id: {set_id} for set_id in sets}
    for a, b in combinations(sets, 2):
        if jaccard_similarity(sets[a], sets[b]) >= threshold:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters


def test_signatures_skip_stopwords_and_tolerate_boilerplate(spark):
    extractor = SignatureExtractor(frozenset({"a", "the", "is"}), chain=2, stand_ins=0)
    article = "The cat is a small animal, the dog barks loudly"
    assert reference_signatures(article, extractor) == {
        ("", "cat", "small"),
        ("the", "cat", "small"),
        ("is", "small", "animal"),
        ("a", "small", "animal"),
        ("the", "dog", "barks"),
    }
    with_boilerplate = f"Home | News | Sport | Login {article} Contact | Imprint | Jobs"
    df = spark.createDataFrame(
        [(article, with_boilerplate)], "story string, framed string"
    )
    assert (
        compare_texts(df, "story", "framed", spotter=extractor).first().near_framed
        == 4 / 6
    )


@pytest.mark.parametrize(
    "spotter",
    [SignatureExtractor(), SignatureExtractor(chain=1, distance=2, stand_ins=0)],
)
def test_similarity_matches_reference(spark, spotter):
    texts = [text for _, text in make_edge_case_rows()] + ["of the", "The end of"]
    pairs = [
        (text, other)
        for text in texts
        for other in (text, (text or "")[:-20], texts[14])
    ]
    df = spark.createDataFrame(pairs, "text string, other string")
    result_df = compare_texts(
        add_conflicting_columns(df), "text", "other", spotter=spotter
    )
    assert "EvalPython" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    for row in result_df.collect():
        left = reference_signatures(row.text, spotter)
        right = reference_signatures(row.other, spotter)
        assert (len(row.fingerprint), row.near_other) == (
            len(left),
            jaccard_similarity(left, right),
        )
        assert (row.fingerprint == row.other_fingerprint) == (left == right)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_sets_are_matched_across_length_partitions(spark, threshold):
    rng, sets = random.Random(13), {0: frozenset(range(12))}
    for set_id in range(1, 400):
        members = set(rng.choice(list(sets.values())))
        members -= set(
            rng.sample(sorted(members), min(len(members) - 1, rng.randint(0, 6)))
        )
        sets[set_id] = frozenset(
            members | set(rng.sample(range(90), rng.randint(0, 6)))
        )
    sets |= {500: frozenset(range(100, 104)), 501: frozenset(range(100, 105))}
    sets_df = spark.createDataFrame(
        [(set_id, sorted(members)) for set_id, members in sets.items()],
        "set_id long, members array<long>",
    )
    expected = {
        set_id: min(cluster)
        for set_id, cluster in reference_clusters(sets, threshold).items()
    }
    assert 10 < len(set(expected.values())) < 390
    assert dict(group_similar_sets(sets_df, threshold).collect()) == expected


def test_document_clusters_match_brute_force(spark):
    rng = random.Random(14)
    words, rows = generate_text(rng, 300).split(), make_edge_case_rows(5_000)
    for doc_id in range(100, 130):
        words[rng.randrange(len(words))] = "changed"
        rows.append((doc_id, " ".join(words)))
    rows += [(None, rows[-1][1]), (131, rows[-1][1].upper())]
    clusters = reference_clusters(
        {row: reference_signatures(row[1]) for row in rows}, 0.8
    )
    expected = [
        (
            row[0],
            min((doc_id for doc_id, _ in cluster if doc_id is not None), default=None),
        )
        for row, cluster in clusters.items()
    ]
    result_df = find_similar_documents(
        add_conflicting_columns(documents(spark, rows)).selectExpr("*", "1 AS members")
    )
    assert_rows_equal(result_df.select("doc_id", "class_id").collect(), expected)
    assert (131, 100) in expected and (1, 0) in expected


def test_empty_input_returns_no_clusters(spark):
    assert find_similar_documents(documents(spark, [])).collect() == []
