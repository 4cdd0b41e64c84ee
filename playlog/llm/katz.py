"""Fit a word-level Katz backoff language model and score documents by log probability.

The probability of a seen n-gram is its Good-Turing discounted count divided by its context's count.
An unseen n-gram gets the probability of the next lower order times the context's backoff weight,
which normalises the probabilities of all continuations to sum to exactly one. Unigrams back off in
the same way, to a byte-level spelling model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from playlog.llm.batches import iter_rows
from playlog.llm.blocks import BLOCK_BYTES, split_into_blocks
from playlog.llm.compression import unpack_batch
from playlog.llm.documents import in_fold, read_table, sanitized_text
from playlog.llm.exchange import FAN_OUT, MESSAGE_DDL
from playlog.llm.gram_tables import (
    LookupResponses,
    NgramBlock,
    Fields,
    NgramTable,
    TableLayout,
    aggregate_requests,
    map_blocks,
    look_up,
    marked_words,
    map_blocks_with_values,
)
from playlog.llm.spelling import SpellingModel, count_byte_ngrams
from playlog.workspace import stage

ORDER = 2
DISCOUNT_CUTOFF = 6
NGRAMS_PER_SHARD = 2**20

_COUNTS_SCHEMA = pa.schema({"count": pa.int64(), "order": pa.int8()})
_MASSES_SCHEMA = pa.schema(
    {"seen": pa.int64(), "freed": pa.float64(), "lower": pa.float64()}
)
_WEIGHTS_SCHEMA = pa.schema({"total": pa.int64(), "log_backoff": pa.float64()})


def good_turing_discounts(count_of_counts: dict[int, int]) -> np.ndarray:
    """Return discount ratios indexed by count, given the number of n-grams with each count.

    Counts of ``DISCOUNT_CUTOFF`` or more are not discounted. Where the counts are too sparse or
    irregular to give a ratio between 0 and 1, an absolute discount of 0.5 is used instead.
    """
    discounts = np.ones(DISCOUNT_CUTOFF + 1)
    n_grams = np.array(
        [count_of_counts.get(count, 0) for count in range(DISCOUNT_CUTOFF + 1)], float
    )
    low_counts = np.arange(1, DISCOUNT_CUTOFF)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_term = DISCOUNT_CUTOFF * n_grams[DISCOUNT_CUTOFF] / n_grams[1]
        katz_ratios = (
            (low_counts + 1)
            * n_grams[low_counts + 1]
            / (low_counts * n_grams[low_counts])
            - cutoff_term
        ) / (1 - cutoff_term)
    discounts[low_counts] = np.where(
        (katz_ratios > 0) & (katz_ratios < 1), katz_ratios, 1 - 0.5 / low_counts
    )
    return discounts


@dataclass(frozen=True)
class SmoothingParams:
    """The model parameters shipped to every task. Their size is bounded regardless of the corpus."""

    kept_shares: dict[int, np.ndarray]
    tokens: int
    vocabulary: int
    freed: float
    spelling: SpellingModel

    def kept(self, n: int, counts: np.ndarray) -> np.ndarray:
        return self.kept_shares[n][np.minimum(counts, DISCOUNT_CUTOFF).astype(np.intp)]

    def log_seen(
        self, n: int, counts: np.ndarray, context_totals: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of seen n-grams, given their counts and context totals."""
        context_totals = context_totals if n > 1 else self.tokens + (self.freed == 0)
        return np.log(self.kept(n, counts) * counts / context_totals)

    def log_chances(
        self, block: NgramBlock, values: Fields, n: int, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each token at ``positions``, given the previous n - 1."""
        if n == 0:
            return self.spelling.log_chances(block.words.take(block.tokens[positions]))
        counts = values["count"][block.places[n][positions]]
        contexts = block.places[n - 1][positions - 1]
        is_seen = counts > 0
        log_probs = values["log_backoff"][contexts]
        log_probs[is_seen] = self.log_seen(
            n, counts[is_seen], values["total"][contexts[is_seen]]
        )
        log_probs[~is_seen] += self.log_chances(
            block, values, n - 1, positions[~is_seen]
        )
        return log_probs


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model.

    ``tables`` hold each n-gram's ``count`` and each context's ``total`` and ``log_backoff``.
    ``answers`` holds the lookup responses produced for the training ``corpus`` during fitting, so
    scoring that corpus needs no further lookups.
    """

    order: int
    smoothing: SmoothingParams
    tables: Sequence[NgramTable]
    corpus: DataFrame
    answers: Sequence[LookupResponses]


def _count_ngrams(
    blocks: DataFrame, order: int, layout: TableLayout
) -> tuple[NgramTable, LookupResponses]:
    def count_block(block: NgramBlock) -> pa.RecordBatch:
        training_indices = [
            block.places[n][block.learned(n)] for n in range(1, order + 1)
        ]
        counts = np.bincount(
            np.concatenate(training_indices), minlength=len(block.keys)
        )
        return layout.request(
            block, block.orders > 0, {"count": counts, "order": block.orders}
        )

    def finalize(sums: Fields) -> tuple[np.ndarray, Fields]:
        return sums["count"] > 0, {
            "count": sums["count"],
            "order": sums["order"] / sums["blocks"],
        }

    return aggregate_requests(
        map_blocks(blocks, order, count_block, MESSAGE_DDL),
        layout,
        layout.back(blocks),
        finalize,
    )


def _fit_spelling_model(blocks: DataFrame) -> SpellingModel:
    def count_block(block: NgramBlock) -> pa.RecordBatch:
        word_counts = np.bincount(
            block.tokens[block.learned(1)], minlength=len(block.words)
        )
        return count_byte_ngrams(block.words, word_counts)

    counts_df = (
        map_blocks(blocks, 1, count_block, "gram long, count long")
        .groupBy("gram")
        .sum("count")
    )
    return SpellingModel(*(column.to_numpy() for column in counts_df.toArrow().columns))


def _fit_smoothing(
    count_table: NgramTable, order: int, spelling: SpellingModel
) -> SmoothingParams:
    storage_route = count_table.layout.stored
    n_buckets = DISCOUNT_CUTOFF + 2

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            shard = unpack_batch(row["parcel"], storage_route.schema)
            counts = shard["count"].to_numpy()
            orders = shard["order"].to_numpy().astype(np.int64)
            bin_indices = orders * n_buckets + np.minimum(counts, n_buckets - 1)
            n_grams = np.bincount(bin_indices)
            n_tokens = np.bincount(bin_indices, counts).astype(np.int64)
            n, bucket = np.divmod(np.arange(len(n_grams)), n_buckets)
            yield pa.record_batch(
                {"n": n, "seen": bucket, "grams": n_grams, "tokens": n_tokens}
            )

    histogram = count_table.shards.mapInArrow(
        build_histograms, "n long, seen long, grams long, tokens long"
    )
    histogram = histogram.groupBy("n", "seen").sum("grams", "tokens").collect()
    discounts = {
        ngram_order: good_turing_discounts(
            {bucket: n_grams for n, bucket, n_grams, _ in histogram if n == ngram_order}
        )
        for ngram_order in range(1, order + 1)
    }
    unigram_stats = sorted(
        (bucket, n_grams, n_tokens)
        for n, bucket, n_grams, n_tokens in histogram
        if n == 1
    )
    return SmoothingParams(
        discounts,
        tokens=sum(n_tokens for _, _, n_tokens in unigram_stats),
        vocabulary=sum(n_grams for _, n_grams, _ in unigram_stats),
        freed=sum(
            (1 - discounts[1][min(bucket, DISCOUNT_CUTOFF)]) * n_tokens
            for bucket, _, n_tokens in unigram_stats
        ),
        spelling=spelling,
    )


def _compute_context_weights(sums: Fields) -> tuple[np.ndarray, Fields]:
    """Compute each context's total count and log backoff weight.

    A context with no discounted mass gets one pseudo-count, reserved for unseen continuations.
    """
    pseudo_count = sums["freed"] == 0
    total = sums["seen"] + pseudo_count
    log_backoff = np.log((sums["freed"] + pseudo_count) / total) - np.log1p(
        -sums["lower"]
    )
    return sums["seen"] > 0, {"total": total, "log_backoff": log_backoff}


def _build_backoff_table(
    blocks: DataFrame,
    responses: Sequence[LookupResponses],
    smoothing: SmoothingParams,
    order: int,
    target_orders: range,
    layout: TableLayout,
) -> tuple[NgramTable, LookupResponses]:
    """Compute backoff weights for ``target_orders``, given the counts and lower-order weights."""

    def compute_masses(block: NgramBlock, rows: pa.Table, values: Fields) -> pa.Table:
        sums = {name: np.zeros(len(block.keys)) for name in _MASSES_SCHEMA.names}
        for n in target_orders:
            positions = np.flatnonzero(block.learned(n))
            counts = values["count"][block.places[n][positions]]
            if n == 1:
                lower_log_probs = smoothing.spelling.log_chances(block.words)[
                    block.tokens[positions]
                ]
            else:
                lower_log_probs = smoothing.log_chances(block, values, n - 1, positions)
            # An n-gram with count c is visited c times across all blocks, so each visit adds 1/c of its mass.
            contributions = (
                None,
                1 - smoothing.kept(n, counts),
                np.exp(lower_log_probs) / counts,
            )
            for name, contribution in zip(_MASSES_SCHEMA.names, contributions):
                sums[name] += np.bincount(
                    block.places[n - 1][positions - 1], contribution, len(block.keys)
                )
        return pa.table(
            layout.request(block, np.isin(block.orders + 1, target_orders), sums)
        )

    requests = map_blocks_with_values(
        blocks, responses, order, compute_masses, MESSAGE_DDL
    )
    return aggregate_requests(
        requests, layout, layout.back(blocks), _compute_context_weights
    )


def tokenise(
    docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenise documents into materialized blocks for training and scoring.

    Text is split on ASCII whitespace, ASCII-lowercased and followed by an end token. A null or
    empty text has only the end token. Duplicate rows are counted separately. Ids may be of any type.
    """
    texts_df = docs.select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        sanitized_text().alias("text"),
    )
    return stage(split_into_blocks(texts_df, marked_words, block_bytes), "token-blocks")


def fit_katz(
    blocks: DataFrame,
    order: int = ORDER,
    shard_grams: int = NGRAMS_PER_SHARD,
    fan_out: int = FAN_OUT,
) -> KatzModel:
    """Fit a Katz model on all n-grams up to ``order`` in the documents that are not held out.

    Nothing is pruned. Each table gets one shard per ``shard_grams`` n-grams that the blocks may
    send it. Only the spelling model and the count-of-counts histogram are collected to the driver.
    Without training text, the model is uniform over bytes.
    """
    n_words, n_tokens = (
        size or 0 for size in blocks.agg(F.sum("n_words"), F.sum("n_tokens")).first()
    )

    def make_layout(
        n_grams: int, request_schema: pa.Schema, value_schema: pa.Schema
    ) -> TableLayout:
        return TableLayout(
            max(1, math.ceil(n_grams / shard_grams)),
            request_schema,
            value_schema,
            fan_out,
        )

    count_table, count_responses = _count_ngrams(
        blocks,
        order,
        make_layout(n_words + (order - 1) * n_tokens, _COUNTS_SCHEMA, _COUNTS_SCHEMA),
    )
    smoothing = _fit_smoothing(count_table, order, _fit_spelling_model(blocks))
    tables = [count_table]
    responses = [count_responses]
    # The probability of a seen unigram needs no context, so unigrams and bigrams share a pass.
    for n in range(min(order, 2), order + 1):
        target_orders = range(n if n > 2 else 1, n + 1)
        context_layout = make_layout(
            n_tokens if n > 2 else n_words, _MASSES_SCHEMA, _WEIGHTS_SCHEMA
        )
        backoff_table, backoff_responses = _build_backoff_table(
            blocks, responses, smoothing, order, target_orders, context_layout
        )
        tables = [*tables, backoff_table]
        responses = [*responses, backoff_responses]
    return KatzModel(order, smoothing, tables, blocks, responses)


def score_blocks(blocks: DataFrame, model: KatzModel) -> DataFrame:
    """Return each document's log10 probability as ``score``, with ``n_tokens`` and ``n_known``.

    ``blocks`` may be the model's training corpus or any other blocks. ``base_score`` is a baseline
    from a unigram model with add-0.5 smoothing that treats all out-of-vocabulary words as one token.
    """
    smoothing, order = model.smoothing, model.order
    smoothed_tokens = smoothing.tokens + 0.5 * (smoothing.vocabulary + 1)

    def score_block(block: NgramBlock, rows: pa.Table, values: Fields) -> pa.Table:
        positions = np.flatnonzero(block.depth)
        doc_starts = block.starts - np.arange(len(rows))
        counts = values["count"][block.places[1][positions]]
        token_metrics = {
            "n_tokens": np.ones(len(positions), np.int64),
            "n_known": (counts > 0).astype(np.int64),
            "base_score": np.log10((counts + 0.5) / smoothed_tokens),
            "score": smoothing.log_chances(block, values, order, positions)
            / math.log(10),
        }
        for name, metric in token_metrics.items():
            rows = rows.append_column(
                name, pa.array(np.add.reduceat(metric, doc_starts))
            )
        return rows

    responses = model.answers
    if blocks is not model.corpus:
        responses = [look_up(table, blocks, order) for table in model.tables]
    id_type = (
        blocks.schema["rows"].dataType.elementType["doc_id"].dataType.simpleString()
    )
    metrics_ddl = (
        "held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return map_blocks_with_values(
        blocks, responses, order, score_block, f"doc_id {id_type}, {metrics_ddl}"
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on the corpus with one of five folds held out."""
    blocks = tokenise(read_table(spark, data_dir, "documents"), held_out=in_fold(1, 5))
    model = fit_katz(blocks)
    train_tokens = lit(model.smoothing.tokens).cast("long").alias("train_tokens")
    return score_blocks(blocks, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
