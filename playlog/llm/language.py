"""Language identification with a byte-level CNN, trained on the corpus's own labels.

A softmax always predicts a known language, and is overconfident even on an unseen script. Its
probability is therefore weighted by the text's trigram coverage for the predicted language.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from playlog.llm.batches import lengths_to_offsets, sliced_udf, to_utf8_buffer
from playlog.llm.byte_network import WINDOW_BYTES, ByteCNN, extract_windows
from playlog.llm.documents import in_fold, read_table, sanitized_text
from playlog.llm.familiarity import TrigramCoverage
from playlog.operators.ranking import top_n_per_group

UNDETERMINED = "und"
MIN_SCORE = 0.5

# Oversample, because hash-based downsampling yields only an approximate number of examples.
_OVERSAMPLING_FACTOR = 2


@dataclass(frozen=True)
class LanguageModel:
    """The class labels, CNN and trigram coverage model. All are empty if there were no labels."""

    languages: tuple[str, ...] = ()
    network: ByteCNN | None = None
    familiarity: TrigramCoverage | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language from all its bytes, scored as probability times coverage."""
        data, offsets = to_utf8_buffer(texts)
        window_counts = np.maximum(1, -(-np.diff(offsets) // WINDOW_BYTES))
        first_window = lengths_to_offsets(window_counts)[:-1]
        text_idx = np.repeat(np.arange(len(texts)), window_counts)
        starts = (
            offsets[text_idx]
            + (np.arange(len(text_idx)) - first_window[text_idx]) * WINDOW_BYTES
        )
        sizes = np.minimum(offsets[text_idx + 1] - starts, WINDOW_BYTES)
        probabilities = self.network.predict(extract_windows(data, starts, sizes))
        votes = np.add.reduceat(
            probabilities * np.maximum(sizes, 1)[:, None], first_window
        )
        classes = votes.argmax(axis=1)
        scores = (
            votes.max(axis=1)
            / votes.sum(axis=1)
            * self.familiarity.of(data, offsets, classes)
        )
        columns = [pa.array(self.languages).take(classes), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["language", "score"])


def _has_letter() -> Column:
    return sanitized_text().rlike(r"\p{L}")


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 1_000,
    max_examples: int = 50_000,
    windows_per_example: int = 4,
    kernel_sizes: Sequence[int] = (2, 3, 5),
    num_filters: int = 16,
    steps_per_language: int = 200,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on labelled rows that contain a letter.

    Rows are sampled by hash, up to ``examples_per_language`` per language and ``max_examples`` in
    total. Each language is downsampled according to its row count before any shuffle, so common
    languages do not cause skew. The driver collects ``windows_per_example`` 128-byte windows at
    pseudorandom offsets in each sampled document. Input without ``lang`` is treated as unlabelled.
    """
    if "lang" not in docs.columns:
        return LanguageModel()
    docs = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), xxhash64("doc_id", "text").alias("lot"), "text"
    )
    lang_counts = (
        docs.groupBy("lang").count().orderBy(desc("count"), "lang").limit(max_examples)
    )
    labelled = (
        docs.join(broadcast(lang_counts), "lang")
        .filter(
            (pmod("lot", "count") < _OVERSAMPLING_FACTOR * examples_per_language)
            & _has_letter()
        )
        .withColumn("text", sanitized_text().cast("binary"))
    )
    num_positions = greatest(length("text") - WINDOW_BYTES + 1, lit(1))
    windows = [
        substring("text", pmod(F.hash("lot", lit(i)), num_positions) + 1, WINDOW_BYTES)
        for i in range(windows_per_example)
    ]
    candidates = labelled.select("lang", "lot", array(*windows).alias("windows"))
    sample = top_n_per_group(candidates, ["lang"], ["lot"], examples_per_language)
    examples = sample.orderBy("rank", "lang").limit(max_examples).collect()
    if not examples:
        return LanguageModel()
    languages, targets = np.unique(
        [example.lang for example in examples], return_inverse=True
    )
    data, offsets = to_utf8_buffer(
        pa.array([window for row in examples for window in row.windows])
    )
    network = ByteCNN(len(languages), kernel_sizes, num_filters)
    network.fit(
        extract_windows(data, offsets[:-1], np.diff(offsets)),
        np.repeat(targets, windows_per_example),
        steps_per_language * len(languages),
    )
    coverage = TrigramCoverage.fit(data, offsets[::windows_per_example], targets)
    return LanguageModel(tuple(languages.tolist()), network, coverage)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, using all windows of ``text`` as sole input.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    untrained. Unseen scripts and gibberish get the closest language with a low score. Ties go to
    the language that sorts first. No shuffle is required.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    predict_udf = sliced_udf(
        lambda: model.predict, "struct<language:string,score:double>"
    )
    prediction = col("lang_pred")
    has_letter = _has_letter()
    return docs.withColumn("lang_pred", predict_udf(sanitized_text())).withColumns(
        {
            "lang_pred": when(has_letter, prediction.language).otherwise(UNDETERMINED),
            "score": when(has_letter, prediction.score).otherwise(0.0),
        }
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` with a language score of at least ``min_score``, unchanged.

    Texts without letters are always dropped. An untrained model keeps all other rows.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    scored = identify_languages(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(_has_letter() & (col("score") >= min_score)).select("row.*")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    return identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    ).select("doc_id", is_held_out.alias("held_out"), "lang_pred", "score")
