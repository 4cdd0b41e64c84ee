"""Test the Katz backoff model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from playlog.llm import katz
from playlog.llm.spelling import SpellingModel, count_byte_ngrams
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    assign_fold,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    write_documents,
)

START, END = "start mark", ""
ALPHABET = sorted(
    set(range(256)) - set(b"\t\n\v\f\r") - set(range(ord("A"), ord("Z") + 1))
)


def tokens_of(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [START, *re.findall(r"[^\x20\x09-\x0D]+", lowered), END]


def iter_byte_contexts(word):
    """Yield (contexts of length 0, 1 and 2, byte) for each byte of a word and its trailing space."""
    padded = f"  {word} ".encode()
    for prev2, prev1, byte in zip(padded, padded[1:], padded[2:]):
        yield [(), (prev1,), (prev2 % 32, prev1)], byte


class ReferenceSpellingModel:
    def __init__(self, words):
        self.after = defaultdict(Counter)
        for word, count in words.items():
            for contexts, byte in iter_byte_contexts(word):
                for context in contexts:
                    self.after[context][byte] += count

    def log10(self, word):
        total = 0
        for contexts, byte in iter_byte_contexts(word):
            prob = 1 / len(ALPHABET)
            for counts in map(self.after.__getitem__, contexts):
                num_distinct = len(counts) or 1
                prob = (counts[byte] + num_distinct * prob) / (
                    counts.total() + num_distinct
                )
            total += math.log10(0.9999 * prob + 0.0001 / len(ALPHABET))
        return total


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for tokens in map(tokens_of, texts):
            for pos in range(1, len(tokens)):
                for start in range(max(0, pos - order + 1), pos + 1):
                    self.followers[tuple(tokens[start:pos])][tokens[pos]] += 1
        self.words = self.followers[()]
        count_of_counts = defaultdict(Counter)
        for context, counts in self.followers.items():
            count_of_counts[len(context)].update(counts.values())
        self.shares = [
            katz.good_turing_discounts(count_of_counts[length])
            for length in range(order)
        ]
        self.spelling = ReferenceSpellingModel(self.words)
        self.seen_after, self.backoff = cache(self.seen_after), cache(self.backoff)

    def seen_after(self, context):
        counts = self.followers[context]
        discounts = self.shares[len(context)]
        discounted = {
            word: count * discounts[min(count, len(discounts) - 1)]
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: mass / total for word, mass in discounted.items()}

    def lower(self, context, word):
        return self.log10(context[1:], word) if context else self.spelling.log10(word)

    def backoff(self, context):
        seen_probs = self.seen_after(context)
        return (1 - sum(seen_probs.values())) / (
            1 - sum(10 ** self.lower(context, w) for w in seen_probs)
        )

    def log10(self, context, word):
        seen_probs = self.seen_after(context)
        if word in seen_probs:
            return math.log10(seen_probs[word])
        return math.log10(self.backoff(context)) + self.lower(context, word)

    def total(self, context):
        """Return the total probability mass of all words given the context.

        Out-of-vocabulary (OOV) words share a backoff weight, so it is derived from one of them.
        """
        oov_mass = 1 - sum(10 ** self.spelling.log10(word) for word in self.words)
        weight = 10 ** (self.log10(context, "unseen") - self.spelling.log10("unseen"))
        return (
            sum(10 ** self.log10(context, word) for word in self.words)
            + weight * oov_mass
        )

    def scores(self, text):
        tokens = tokens_of(text)
        counts = [self.words[token] for token in tokens[1:]]
        smoothed_total = self.words.total() + (len(self.words) + 1) / 2
        contexts = [
            tuple(tokens[max(0, pos - self.order + 1) : pos])
            for pos in range(1, len(tokens))
        ]
        return (
            len(counts),
            sum(count > 0 for count in counts),
            sum(math.log10((count + 0.5) / smoothed_total) for count in counts),
            sum(self.log10(*pair) for pair in zip(contexts, tokens[1:])),
        )


def test_good_turing_discounts_match_formula():
    discounts = katz.good_turing_discounts(
        {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 40}
    )
    assert discounts[1:3] == pytest.approx([(0.6 - 0.24) / 0.76, (0.75 - 0.24) / 0.76])
    assert discounts[6] == 1
    assert katz.good_turing_discounts({})[1:3] == pytest.approx([0.5, 0.75])


def test_spelling_probabilities_sum_to_one():
    ngram_counts = count_byte_ngrams(
        pa.array(["a", "ab", "", "b"]), np.array([5, 3, 2, 7]) * 10**6
    )
    spelling = SpellingModel(
        ngram_counts["gram"].to_numpy(), ngram_counts["count"].to_numpy()
    )
    letters = [bytes([byte]) for byte in ALPHABET if byte != ord(" ")]
    short_words = [b"", *letters, *map(b"".join, product(letters, repeat=2))]
    # Longer words get little probability mass beyond the uniform smoothing term.
    assert 1 - 3e-4 < np.exp(spelling.log_chances(pa.array(short_words))).sum() < 1


@pytest.mark.parametrize("order, fan_out", [(1, 512), (2, 2), (3, 512)])
def test_scores_match_normalized_reference_model(spark, order, fan_out):
    rng = random.Random(9)
    rows = make_edge_case_rows(3_000) + [
        (n, generate_text(rng, 60)) for n in range(100, 160)
    ]
    rows += [(n, "always The same pair") for n in range(201, 213)] + [
        (300, "always another")
    ]
    rows += [(304, "y" * 5_000)]
    is_held_out = {doc_id: doc_id is not None and doc_id % 4 == 0 for doc_id, _ in rows}
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if not is_held_out[doc_id]], order
    )
    for context in [
        (),
        ("the",),
        ("always",),
        (START,),
        ("always", "the"),
        ("unseen", "the"),
    ]:
        assert reference.total(
            context[max(0, len(context) - order + 1) :]
        ) == pytest.approx(1)

    docs = add_conflicting_columns(documents(spark, rows))
    blocks = katz.tokenise(docs, col("doc_id") % 4 == 0, block_bytes=8_000)
    model = katz.fit_katz(blocks, order, shard_grams=2_000, fan_out=fan_out)
    assert (model.smoothing.tokens, model.smoothing.vocabulary) == (
        reference.words.total(),
        len(reference.words),
    )
    expected = [
        (doc_id, is_held_out[doc_id], *reference.scores(text)) for doc_id, text in rows
    ]
    assert_same_rows(katz.score_blocks(blocks, model).collect(), expected)

    new_rows = [
        ("page/1", generate_text(rng, 90)),
        ("page/2", "always the qwxz"),
        (None, None),
    ]
    new_blocks = katz.tokenise(
        spark.createDataFrame(new_rows, "doc_id string, text string"), lit(True)
    )
    expected = [(doc_id, True, *reference.scores(text)) for doc_id, text in new_rows]
    assert_same_rows(katz.score_blocks(new_blocks, model).collect(), expected)


def test_random_strings_score_below_all_held_out_prose(spark, tmp_path):
    rng = random.Random(15)
    rows = [(n, generate_text(rng, 80, rng.choice(["en", "de"]))) for n in range(200)]
    for doc_id in (n for n in range(1_000, 1_100) if assign_fold(n, 5) == 1):
        random_words = (
            "".join(rng.choices(string.ascii_lowercase, k=4)) for _ in range(80)
        )
        rows.append((doc_id, " ".join(random_words)))
    results = katz.katz_scores(
        spark, write_documents(documents(spark, rows), tmp_path)
    ).collect()
    train_tokens = sum(81 for doc_id, _ in rows if assign_fold(doc_id, 5) != 1)
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 1) for row in results)
    assert {(row.n_tokens, row.train_tokens) for row in results} == {(81, train_tokens)}
    prose_scores = [row.score for row in results if row.held_out and row.doc_id < 1_000]
    assert max(row.score for row in results if row.doc_id >= 1_000) < min(prose_scores)


def test_empty_training_set_gives_uniform_byte_probabilities(spark):
    blocks = katz.tokenise(documents(spark, [(1, "a b"), (2, None)], 1), lit(True))
    scored = katz.score_blocks(blocks, katz.fit_katz(blocks))
    byte_log_prob = -math.log10(len(ALPHABET))
    assert_same_rows(
        scored.collect(),
        [(1, True, 3, 0, 0.0, 5 * byte_log_prob), (2, True, 1, 0, 0.0, byte_log_prob)],
    )
