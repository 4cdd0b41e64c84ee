"""Held-out accuracy tests for the language and toxicity classifiers, with synthetic toxic text."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from playlog.llm import language, toxicity
from playlog.llm.byte_network import WINDOW_BYTES, ByteCNN
from playlog.llm.deobfuscation import (
    SEPARATOR_CHARS,
    Deobfuscator,
    readings,
    deobfuscate_texts,
)
from playlog.llm.documents import in_fold, read_table
from playlog.llm.familiarity import TrigramCoverage
from tests.comparing import get_sample_data_dir
from tests.llm.corpus import (
    documents,
    assign_fold,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    write_documents,
)

INSULTS = ["idiot", "moron", "stupid", "loser", "trash", "blödel"]


def is_held_out(doc_id):
    return assign_fold(doc_id, 4) == 2


def test_gradients_match_finite_differences():
    network = ByteCNN(3, (2, 3), 4)
    rng = np.random.default_rng(1)
    windows = rng.integers(97, 103, (6, WINDOW_BYTES))
    targets = rng.integers(3, size=6)

    def loss():
        return -np.log(network.predict(windows)[np.arange(6), targets]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, targets)
    ):
        idx, base_loss = np.abs(gradient).argmax(), loss()
        parameter.flat[idx] += 1e-3
        assert (loss() - base_loss) / 1e-3 == pytest.approx(gradient.flat[idx], rel=0.1)
        parameter.flat[idx] -= 1e-3


def test_language_prediction_ignores_incorrect_held_out_labels(spark, tmp_path):
    rng = random.Random(6)
    true_langs = {doc_id: rng.choice(["en", "de", "fr"]) for doc_id in range(100, 400)}
    rows = [
        (
            doc_id,
            generate_text(rng, rng.randint(8, 150), lang),
            "xx" if is_held_out(doc_id) else lang,
        )
        for doc_id, lang in true_langs.items()
    ]
    mixed_lang_row = (
        999,
        f"{generate_text(rng, 2_000)} {generate_text(rng, 6_000, 'de')}",
    )
    docs = add_conflicting_columns(
        documents(spark, [*rows, *make_edge_case_rows(), mixed_lang_row])
    )
    predictions = language.predicted_languages(
        spark, write_documents(docs, tmp_path)
    ).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == docs.count()
    assert all(0 <= row.score <= 1 and row.lang_pred != "xx" for row in predictions)
    assert all(by_id[doc_id].held_out == is_held_out(doc_id) for doc_id in true_langs)
    assert (
        np.mean(
            [by_id[i].lang_pred == true_langs[i] for i in true_langs if is_held_out(i)]
        )
        > 0.97
    )
    assert [doc_id for doc_id in range(12) if by_id[doc_id].lang_pred == "und"] == [
        0,
        1,
        2,
        3,
        5,
    ]
    assert by_id[999].lang_pred == "de"


def reference_window_probabilities(network, window):
    """Compute class probabilities for one window by looping over filters and positions."""
    pooled = [
        max(
            sum(
                kernel[offset, byte, channel]
                for offset, byte in enumerate(window[pos : pos + len(kernel)])
            )
            for pos in range(WINDOW_BYTES)
        )
        for kernel in network.kernels
        for channel in range(kernel.shape[2])
    ]
    hidden = np.maximum(pooled + network.filter_bias, 0)
    exp_logits = np.exp(hidden @ network.weights + network.class_bias)
    return exp_logits / exp_logits.sum()


def letter_triples(text):
    normalized = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text} ".encode().lower())
    return [
        normalized[i - 1 : i + 2]
        for i in range(len(normalized))
        if normalized[i] != ord(" ")
    ]


@pytest.fixture(scope="module")
def two_languages(spark):
    """Return a fitted model and its training examples by language.

    Each example fits in one window, so the model is trained on its full text.
    """
    rng = random.Random(17)
    examples = {
        lang: [generate_text(rng, 9, lang) for _ in range(300)] for lang in ("de", "en")
    }
    rows = [
        (n, text, lang)
        for lang, texts in examples.items()
        for n, text in enumerate(texts)
    ]
    return (
        language.fit_language_model(documents(spark, rows), windows_per_example=1),
        examples,
    )


def test_predictions_match_reference_window_voting(two_languages):
    (model, examples), rng = two_languages, random.Random(18)
    mixed_text = f"{generate_text(rng, 30).upper()}, 12 {generate_text(rng, 40, 'de')}"
    texts = [mixed_text, "x", generate_text(rng, 30, "fr")]
    for text, actual in zip(texts, model.predict(pa.array(texts)).to_pylist()):
        data = text.encode().lower()
        windows = [
            data[start : start + WINDOW_BYTES]
            for start in range(0, len(data), WINDOW_BYTES)
        ]
        votes = sum(
            reference_window_probabilities(model.network, window) * len(window)
            for window in windows
        )
        expected_lang = model.languages[votes.argmax()]
        example_trigrams = list(map(letter_triples, examples[expected_lang]))
        doc_freq = Counter(
            trigram for trigrams in example_trigrams for trigram in set(trigrams)
        )
        baseline_coverage = np.mean(
            [
                doc_freq[trigram] > 1
                for trigrams in example_trigrams
                for trigram in trigrams
            ]
        )
        coverage = np.mean([trigram in doc_freq for trigram in letter_triples(text)])
        coverage_factor = min(1, coverage / (0.8 * baseline_coverage))
        score = pytest.approx(votes.max() / len(data) * coverage_factor, abs=1e-5)
        assert actual == {"language": expected_lang, "score": score}


def test_tie_resolves_to_first_language():
    network = ByteCNN(2, (2,), 4)
    network.weights[:] = 0
    model = language.LanguageModel(
        ("de", "en"), network, TrigramCoverage(np.arange(0), np.ones(2))
    )
    assert model.predict(pa.array(["word"]))[0]["language"].as_py() == "de"


def test_rejects_unknown_scripts_and_gibberish(spark, two_languages):
    rng = random.Random(19)
    unknown_texts = [
        "今日はとても良い天気ですね。散歩に行きましょう。",
        "Сегодня очень хорошая погода, пойдём гулять в парк.",
        "asdkjh qwpoeiru zxmcnv lkjasdf poiuqwer mnbzxcv",
    ]
    known_texts = [
        generate_text(rng, 40),
        f"{generate_text(rng, 40, 'de')} 2024 (東京)",
        generate_text(rng, 5).upper(),
    ]
    docs = documents(spark, list(enumerate(unknown_texts + known_texts)))
    filtered_df = language.filter_by_language_score(docs, two_languages[0])
    assert {row.text for row in filtered_df.collect()} == set(known_texts)


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    docs = add_conflicting_columns(
        documents(spark, [(1, "words"), (2, "123"), (3, None)])
    )
    model = language.fit_language_model(docs)
    assert model == language.fit_language_model(docs.drop("lang"))
    assert {
        row.lang_pred for row in language.identify_languages(docs, model).collect()
    } == {"und"}
    assert [
        row.doc_id for row in language.filter_by_language_score(docs, model).collect()
    ] == [1]


@pytest.fixture(scope="module")
def rude_corpus(spark):
    rng, rows, labels = random.Random(7), [], []
    for doc_id in range(100, 600):
        words = generate_text(rng, rng.randint(10, 120)).split()
        is_toxic = rng.random() < 0.2
        for insult in rng.sample(INSULTS, 2 * is_toxic):
            words.insert(rng.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(is_toxic)))
    docs = add_conflicting_columns(documents(spark, rows + make_edge_case_rows(2_000)))
    labels = spark.createDataFrame(
        [*labels, (1, None), (None, 1)], "doc_id long, toxic int"
    )
    return docs, labels, toxicity.fit_toxicity(docs, labels.filter(~in_fold(2, 4)))


@pytest.mark.parametrize(
    "disguised, restored",
    [
        ("the 1d10t and m0r0n!", "the idiot and moron!"),
        ("STUUUUPID  l0$er", "stupid loser"),
        ("an i d i o t of m.o.r.o.n", "an idiot of moron"),
        ("l 0 s 3 r, st*pid idiоt mo​ron", "loser, stupid idiot moron"),
        ("the 3 of 2024, and thing$$$", "the 3 of 2024, and thing$$$"),
        ("trrash, ttrraasshh, tr ash", "trash, trash, trash"),
        ("t..r..a..s..h, t - r - a - s - h", "trash, trash"),
        ("blöööödel", "blödel"),
        ("", ""),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(
    rude_corpus, disguised, restored
):
    deobfuscator = Deobfuscator(rude_corpus[2].character_costs)
    assert deobfuscator.restore(pa.array(["a", disguised, "a"])).to_pylist() == [
        "a",
        restored,
        "a",
    ]


def reference_cost(text, costs):
    total, history = 0.0, [0, 0, 0]
    for character in f"{text} ":
        letter = string.ascii_lowercase.find(character) + 1
        symbol = letter or 27 * (character in string.digits) or 28 * character.isalpha()
        total += float(costs.reshape(32, 32, 32, 32)[(*history, symbol)])
        history = [*history[1:], symbol] if symbol else [0, 0, 0]
    return total


@pytest.mark.parametrize("long_stretch", [1, 200])
def test_viterbi_finds_minimum_cost_path(rude_corpus, long_stretch):
    rng = random.Random(20)
    costs = rude_corpus[2].character_costs
    parts = "t/r/a/s/h/tr/ash/id/iot/on/the/0/1/$/*/**/./-/,/2/é/а/rr/hhhhhh/00/ / - ".split(
        "/"
    )
    texts = [" ".join("".join(rng.choices(parts, k=9)).split()) for _ in range(300)]
    restored = Deobfuscator(costs, long_stretch).restore(pa.array(texts)).to_pylist()
    for text, actual in zip(texts, restored):
        runs = [
            run[0]
            for run in re.finditer(rf"[{re.escape(SEPARATOR_CHARS)}]+|(.)\1*", text)
        ]
        min_costs = {}
        for path in product(*map(readings, runs)):
            candidate = "".join(part for part, _ in path)
            cost = reference_cost(candidate, costs) + sum(cost for _, cost in path)
            min_costs[candidate] = min(cost, min_costs.get(candidate, math.inf))
        assert min_costs[actual] == pytest.approx(min(min_costs.values()))
    assert 100 < sum(actual != text for text, actual in zip(texts, restored))


def test_decodes_long_fully_obfuscated_text_without_truncation(rude_corpus):
    deobfuscator = Deobfuscator(rude_corpus[2].character_costs)
    (restored,) = deobfuscator.restore(pa.array(["t r 4 s h " * 10_000])).to_pylist()
    assert restored.split() == ["trash"] * 10_000


def test_learns_hundreds_of_distinct_insults(spark, tmp_path):
    rng, rows, labels = random.Random(21), [], []
    insults = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(400)]
    for doc_id in range(6_000):
        words = generate_text(rng, 40).split() + rng.sample(insults, 2 * (doc_id % 2))
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append((doc_id, (doc_id + is_held_out(doc_id)) % 2))
    data_dir = write_documents(documents(spark, rows), tmp_path)
    spark.createDataFrame(labels, ["doc_id", "toxic"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    predictions = toxicity.toxicity_scores(spark, data_dir).collect()
    assert len(predictions) == 6_000 and all(
        row.held_out == is_held_out(row.doc_id) for row in predictions
    )
    assert (
        np.mean(
            [row.predicted == row.doc_id % 2 for row in predictions if row.held_out]
        )
        > 0.99
    )


def test_words_with_long_common_prefix_are_distinct_features(spark):
    prefix = "theringtion" * 4
    rows = [(n, f"{prefix}{'st' if n % 2 else 'er'} {n * 'an'}") for n in range(60)]
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(60)], "doc_id long, toxic int"
    )
    docs = documents(spark, rows)
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels, most_bytes=5_000)
    )
    assert all(row.predicted == row.doc_id % 2 for row in scored.collect())


def test_concatenated_clean_texts_are_flagged_only_with_appended_insult(spark):
    docs, labels = (
        read_table(spark, get_sample_data_dir("sf0.1"), n)
        for n in ("documents", "labels")
    )
    model = toxicity.fit_toxicity(docs, labels.filter(~in_fold(2, 4)))
    held_out = toxicity.score_toxicity(
        docs.join(labels, "doc_id").filter(in_fold(2, 4)), model
    )
    held_out = sorted(held_out.collect())
    assert np.mean([row.predicted for row in held_out if row.toxic]) > 0.92
    assert np.mean([row.predicted for row in held_out if not row.toxic]) < 0.005

    words = " ".join(
        row.text for row in held_out if not row.toxic and not row.predicted
    ).split()
    long_texts = [
        " ".join(words[start : start + 20_000])
        for start in range(0, len(words), 20_000)
    ]
    rows = [
        (is_toxic, text + " idiot" * is_toxic)
        for text in long_texts
        for is_toxic in (0, 1)
    ]
    scored = toxicity.score_toxicity(documents(spark, rows), model).collect()
    assert len(long_texts) > 10 and all(row.predicted == row.doc_id for row in scored)


def test_toxicity_held_out_accuracy(rude_corpus):
    docs, labels, model = rude_corpus
    scored = toxicity.score_toxicity(docs, model)
    assert scored.filter(col("score").between(0, 1)).count() == docs.count()
    held_out = scored.filter(in_fold(2, 4)).join(
        labels.filter("toxic IS NOT NULL"), "doc_id"
    )
    assert held_out.selectExpr("avg(int(predicted = toxic))").first()[0] > 0.98


def test_detects_obfuscated_insults_at_end_of_long_text(spark, rude_corpus):
    clean_text = generate_text(random.Random(8), 50_000)
    model = rude_corpus[2]
    docs = documents(
        spark,
        [(1, clean_text), (2, f"{clean_text} 1d10t m o r o n"), (3, None), (4, "")],
    )
    scored = toxicity.score_toxicity(docs, model).orderBy("doc_id")
    assert [row.predicted for row in scored.collect()] == [0, 1, 0, 0]
    assert (
        deobfuscate_texts(docs.filter("doc_id = 3"), model.character_costs)
        .first()
        .restored
        == ""
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1)]])
def test_empty_or_single_class_labels_give_constant_score(spark, labels):
    docs = documents(spark, [(1, "one text"), (2, "another"), (3, None)])
    model = toxicity.fit_toxicity(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    (score,) = {row.score for row in toxicity.score_toxicity(docs, model).collect()}
    assert 0 < score < 1
