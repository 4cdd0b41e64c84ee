"""Toxicity scoring: deobfuscate the text, then score the features in each of its windows."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from playlog.llm.batches import sliced_udf
from playlog.llm.cue_regression import WindowedTexts, fit_feature_weights, sigmoid
from playlog.llm.deobfuscation import (
    Deobfuscator,
    fit_character_model,
    deobfuscate_texts,
)
from playlog.llm.documents import in_fold, read_table, sanitized_text
from playlog.workspace import stage

THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, plus the classifier's feature weights and bias."""

    character_costs: np.ndarray
    weights: dict[str, float]
    bias: float

    def score(self, deobfuscated: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.bias + WindowedTexts(deobfuscated).weigh(self.weights))
        )


def _examples(
    docs: DataFrame, labels: DataFrame, character_costs: np.ndarray, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max((col("toxic").cast("int") > 0).cast("int")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = (
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    deobfuscated = deobfuscate_texts(texts, character_costs)
    return deobfuscated.select(xxhash64("text").alias("example"), "toxic", "restored")


def _collect_within_budget(examples: DataFrame, most_bytes: int) -> pa.Table:
    """Collect examples in hash order, skipping any that exceed the remaining byte budget."""
    skipped_ids = []
    for example_id, size in sorted(
        examples.select("example", octet_length("restored")).collect()
    ):
        if size > most_bytes:
            skipped_ids.append(example_id)
        else:
            most_bytes -= size
    return (
        examples.filter(~col("example").isin(skipped_ids)).toArrow().sort_by("example")
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    most_bytes: int = 2**25,
    regularization: float = 1.2,
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the feature weights on the labeled ones.

    The weights are trained on a hash-based sample of complete texts, limited to ``max_examples``
    texts and ``most_bytes`` in total. The number of features is unbounded; higher
    ``regularization`` requires more evidence for each. Duplicate texts count once, and are toxic if
    any copy is. Null labels and ids are ignored. If either class is missing from the sample, all
    texts get the same score.
    """
    costs = fit_character_model(docs)
    examples = stage(_examples(docs, labels, costs, max_examples), "toxicity-examples")
    sample = _collect_within_budget(examples, most_bytes)
    is_toxic = sample["toxic"].to_numpy()
    num_toxic = is_toxic.sum()
    num_clean = len(is_toxic) - is_toxic.sum()
    if not num_toxic or not num_clean:
        return ToxicityModel(costs, {}, math.log((num_toxic + 0.1) / (num_clean + 1.9)))
    return ToxicityModel(
        costs,
        *fit_feature_weights(
            sample["restored"].combine_chunks(), is_toxic, regularization
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``.

    The score depends only on the document's full text and never exceeds that of its most toxic
    window, regardless of length. Null and empty texts have no features and get the lowest score.
    No shuffle is required.
    """

    def make_scorer():
        deobfuscator = Deobfuscator(model.character_costs)
        return lambda texts: model.score(deobfuscator.restore(texts))

    scored = docs.withColumn(
        "score", sliced_udf(make_scorer, "double")(sanitized_text())
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the labels of the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
