"""Sparse logistic regression over sliding windows of text, with log-mean-exp pooling.

Features are whole words and word prefixes, so all inflections of an insult are matched. A window's
score is the sum of its feature weights, which are non-negative. Window scores are pooled with
log-mean-exp. The result is close to the maximum, so padding barely dilutes it, and never exceeds
the maximum, so concatenating benign texts does not accumulate into a false positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlog.llm.batches import (
    expand_run_lengths,
    lengths_to_offsets,
    slice_ranges_by_size,
    iter_slices,
    split_words,
    from_utf8_buffer,
    to_utf8_buffer,
)

# Each window spans two strides, so consecutive windows overlap by one stride.
STRIDE_WORDS = 32
SHARPNESS = 4.0

_PREFIX_LENGTHS = (4, 5, 6, 7, 8)
_LETTER_TABLE = np.array(
    [b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8
)
_INITIAL_FEATURE_COUNT = 256
_DESCENT_STEPS = 80
_WORDS_PER_BATCH = 2**18
# Weight of the auxiliary loss for predicting a text's label from each stride alone.
_STRIDE_LOSS_WEIGHT = 0.3
# Hold out every Nth example; weaker regularization must cut validation error by at least this much.
_JUDGED_EVERY, _CLEAR_GAIN = 5, 2.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _extract_features(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return word indices and features for distinct words. Whole-word features end in a space."""
    whole_words = pc.replace_substring_regex(
        words.cast(pa.string()), r"^\PL*(.*\pL)\PL*$", r"\1 "
    )
    lengths = pc.utf8_length(whole_words).to_numpy()
    word_ids = [np.arange(len(words), dtype=np.int32)]
    features = [whole_words]
    for prefix_length in _PREFIX_LENGTHS:
        word_ids.append(word_ids[0][lengths > prefix_length])
        features.append(
            pc.utf8_slice_codeunits(whole_words.take(word_ids[-1]), 0, prefix_length)
        )
    return np.concatenate(word_ids), pa.concat_arrays(features)


class WindowedTexts:
    """Dictionary-encoded texts split into sliding windows.

    For each word occurrence, ``places`` holds its index in the distinct ``words`` and ``steps``
    holds its stride index.
    """

    def __init__(self, texts: pa.Array):
        word_arrays, word_counts = [], []
        for text_slice in iter_slices(texts):
            data, offsets = to_utf8_buffer(text_slice)
            words, text_ids = split_words(
                from_utf8_buffer(_LETTER_TABLE[data], offsets)
            )
            word_arrays.append(words)
            word_counts.append(np.bincount(text_ids, minlength=len(text_slice)))
        words = pa.chunked_array(word_arrays).combine_chunks()
        self.sizes = np.concatenate(word_counts)
        self.words = words.dictionary
        self.places = words.indices.to_numpy()

        stride_counts = np.maximum(-(-self.sizes // STRIDE_WORDS), 2)
        stride_text_ids, stride_positions = expand_run_lengths(stride_counts)
        stride_sizes = np.clip(
            self.sizes[stride_text_ids] - stride_positions * STRIDE_WORDS,
            0,
            STRIDE_WORDS,
        )
        self.steps = np.repeat(
            np.arange(len(stride_sizes), dtype=np.int32), stride_sizes
        )
        self.step_count = len(stride_sizes)
        self.step_texts = stride_text_ids
        self._openings = np.flatnonzero(
            stride_positions < stride_counts[stride_text_ids] - 1
        )
        self._texts = stride_text_ids[self._openings]
        self._windows = stride_counts - 1
        self._firsts = lengths_to_offsets(self._windows)[:-1]

    def pool(self, stride_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's pooled score and each window's softmax weight within its text."""
        window_scores = (
            stride_scores[self._openings] + stride_scores[self._openings + 1]
        )
        max_scores = np.maximum.reduceat(window_scores, self._firsts)
        exp_scores = np.exp(SHARPNESS * (window_scores - max_scores[self._texts]))
        totals = np.add.reduceat(exp_scores, self._firsts)
        return (
            max_scores + np.log(totals / self._windows) / SHARPNESS,
            exp_scores / totals[self._texts],
        )

    def unpool(self, text_grad: np.ndarray, softmax_weights: np.ndarray) -> np.ndarray:
        """Backpropagate the gradient from pooled text scores to stride scores."""
        stride_grad = np.zeros(self.step_count)
        stride_grad[self._openings] = text_grad[self._texts] * softmax_weights
        return stride_grad + np.roll(stride_grad, 1)

    def weigh(self, weights: dict[str, float]) -> np.ndarray:
        """Return each text's pooled score for the given feature ``weights``."""
        word_ids, features = _extract_features(self.words)
        weight_indices = pc.index_in(
            features, value_set=pa.array(list(weights), pa.string())
        )
        feature_weights = np.array([*weights.values(), 0.0])[
            weight_indices.fill_null(len(weights)).to_numpy()
        ]
        word_scores = np.bincount(word_ids, feature_weights, len(self.words))
        return self.pool(
            np.bincount(self.steps, word_scores[self.places], self.step_count)
        )[0]


class _TrainingSet:
    """Labelled texts and their feature vocabulary."""

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        self.texts = WindowedTexts(texts)
        self.labels = labels.astype(np.int64)
        word_ids, features = _extract_features(self.texts.words)
        features = features.dictionary_encode()
        word_order = np.argsort(word_ids, kind="stable")
        self.names = features.dictionary
        self._owners = word_ids[word_order]
        self._cues = features.indices.to_numpy()[word_order]

    def occurrences(
        self, feature_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the stride and feature id of each occurrence of a selected feature, in batches."""
        is_selected = feature_mask[self._cues]
        texts = self.texts
        feature_counts = np.bincount(
            self._owners[is_selected], minlength=len(texts.words)
        )
        feature_ids = self._cues[is_selected]
        feature_offsets = lengths_to_offsets(feature_counts)
        text_offsets = lengths_to_offsets(texts.sizes)
        for text_range in slice_ranges_by_size(texts.sizes, _WORDS_PER_BATCH):
            span = slice(text_offsets[text_range.start], text_offsets[text_range.stop])
            word_ids = texts.places[span]
            word_positions, feature_positions = expand_run_lengths(
                feature_counts[word_ids]
            )
            yield texts.steps[span][word_positions], feature_ids[
                feature_offsets[word_ids][word_positions] + feature_positions
            ]

    def evidence(self, train_mask: np.ndarray) -> np.ndarray:
        """Return each feature's log-likelihood ratio, in nats, against independence of the label.

        Only examples in ``train_mask`` are counted. Features that are not overrepresented in
        positive examples score zero.
        """
        num_features = len(self.names)
        positive_rate = self.labels.mean()
        doc_freqs = np.zeros((2, num_features))
        for stride_ids, feature_ids in self.occurrences(np.ones(num_features, bool)):
            pairs = np.sort(
                self.texts.step_texts[stride_ids] * num_features + feature_ids
            )
            pair_texts, pair_features = np.divmod(
                pairs[np.diff(pairs, prepend=-1) > 0], num_features
            )
            np.add.at(
                doc_freqs.ravel(),
                self.labels[pair_texts] * num_features + pair_features,
                train_mask[pair_texts].astype(float),
            )
        expected = np.outer(
            [1 - positive_rate, positive_rate], np.maximum(doc_freqs.sum(axis=0), 1)
        )
        log_ratios = sum(
            n * np.log(np.maximum(n, 1) / mean) for n, mean in zip(doc_freqs, expected)
        )
        return np.where(doc_freqs[1] > expected[1], log_ratios, 0)

    def by_cue(self, stride_grad: np.ndarray) -> np.ndarray:
        """Backpropagate the gradient from stride scores to the weights of all features."""
        texts = self.texts
        word_grad = np.bincount(
            texts.places, stride_grad[texts.steps], len(texts.words)
        )
        return np.bincount(self._cues, word_grad[self._owners], len(self.names))


class _LogisticRegression:
    """Logistic regression with one weight per feature, trained on the examples in ``train_mask``.

    The log loss has a text-level and a stride-level term, each with its own bias, so an insult
    gets a weight even if it only ever co-occurs with others.
    """

    def __init__(self, examples: _TrainingSet, train_mask: np.ndarray):
        self._examples = examples
        self._counted = train_mask
        self._evidence = examples.evidence(train_mask)
        self._free = np.zeros(len(examples.names), bool)
        self.weights = np.zeros(len(examples.names))
        self.biases = np.zeros(2)
        self.logits = np.zeros(len(train_mask))

    def fit(self, reg_strength: float) -> None:
        """Fit from a warm start, with a per-feature L1 penalty of ``(reg_strength / evidence)**2``.

        Features that would lower the loss join the active set, which can double in size each
        round, until no such feature remains.
        """
        with np.errstate(divide="ignore", over="ignore"):
            penalties = (reg_strength / self._evidence) ** 2
        while True:
            grad = (
                self._examples.by_cue(self._descend(penalties[self._free])) + penalties
            )
            candidates = np.flatnonzero(~self._free & (grad < 0))
            if not len(candidates):
                return
            best = np.argsort(penalties[candidates])[
                : max(_INITIAL_FEATURE_COUNT, self._free.sum())
            ]
            self._free[candidates[best]] = True

    def mistakes(self) -> float:
        """Return the sum of squared errors on the held-out examples."""
        return np.square(sigmoid(self.logits) - self._examples.labels)[
            ~self._counted
        ].sum()

    def _descend(self, penalties: np.ndarray) -> np.ndarray:
        """Optimize the biases and active weights, and return the final per-stride gradient.

        Uses resilient propagation (Rprop): a parameter's step size grows while its gradient keeps
        the same sign. A prior of two pseudo-examples with a 5% positive rate keeps each bias
        finite for any labels.
        """
        texts = self._examples.texts
        labels = self._examples.labels
        stride_ids, feature_ids = map(
            np.concatenate, zip(*self._examples.occurrences(self._free))
        )
        feature_ids = (np.cumsum(self._free) - 1)[feature_ids]
        stride_labels = labels[texts.step_texts]
        stride_loss_weights = _STRIDE_LOSS_WEIGHT * self._counted[texts.step_texts]
        params = np.append(self.weights[self._free], self.biases)
        weights, biases = params[:-2], params[-2:]
        step_sizes = np.full(len(params), 0.05)
        prev_signs = np.zeros(len(params))
        for _ in range(_DESCENT_STEPS):
            stride_scores = np.bincount(
                stride_ids, weights[feature_ids], texts.step_count
            )
            pooled, softmax_weights = texts.pool(stride_scores)
            self.logits = biases[0] + pooled
            text_errors = self._counted * (sigmoid(self.logits) - labels)
            stride_errors = stride_loss_weights * (
                sigmoid(biases[1] + stride_scores) - stride_labels
            )
            stride_grad = texts.unpool(text_errors, softmax_weights) + stride_errors
            weight_grad = (
                np.bincount(feature_ids, stride_grad[stride_ids], len(weights))
                + penalties
            )
            weight_grad[(weights == 0) & (weight_grad > 0)] = 0
            bias_grad = (
                [text_errors.sum(), stride_errors.sum()] + 2 * sigmoid(biases) - 0.1
            )
            signs = np.sign(np.append(weight_grad, bias_grad))
            same_sign = signs * prev_signs > 0
            sign_flipped = signs * prev_signs < 0
            step_sizes = np.minimum(
                step_sizes * np.select([same_sign, sign_flipped], [1.2, 0.5], 1), 0.5
            )
            prev_signs = np.where(sign_flipped, 0, signs)
            params -= step_sizes * prev_signs
            np.maximum(weights, 0, out=weights)
        self.weights[self._free], self.biases = weights, biases
        return stride_grad


def _tune_regularization(examples: _TrainingSet, reg_strength: float) -> float:
    """Halve ``reg_strength`` while validation error clearly drops, as with rare features."""
    model = _LogisticRegression(
        examples, np.arange(len(examples.labels)) % _JUDGED_EVERY > 0
    )
    model.fit(reg_strength)
    while True:
        prev_error = model.mistakes()
        model.fit(reg_strength / 2)
        if model.mistakes() > prev_error - _CLEAR_GAIN:
            return reg_strength
        reg_strength /= 2


def fit_feature_weights(
    texts: pa.Array, labels: np.ndarray, reg_strength: float
) -> tuple[dict[str, float], float]:
    """Fit the model and return its non-zero weights and bias. Both classes must be present.

    All features are candidates. More positive texts produce more spurious correlations, so the
    initial regularization is ``reg_strength`` scaled by the log of the number of positives.
    """
    examples = _TrainingSet(texts, labels)
    reg_strength = _tune_regularization(
        examples, reg_strength * np.log(labels.sum() + 2)
    )
    model = _LogisticRegression(examples, np.ones(len(labels), bool))
    model.fit(reg_strength)
    nonzero_ids = np.flatnonzero(model.weights)
    feature_names = examples.names.take(nonzero_ids).to_pylist()
    return dict(zip(feature_names, model.weights[nonzero_ids].tolist())), float(
        model.biases[0]
    )
