"""A byte-level n-gram spelling model that assigns probabilities to out-of-vocabulary words.

Each byte of a word, and the end-of-word marker, is conditioned on the previous byte and five bits
of the byte before that. Lower-order models are interpolated with Witten-Bell smoothing. The
probabilities of all spellings, including the empty one, sum to one.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from playlog.llm.batches import to_utf8_buffer

_COUNTS_SHAPE = (32, 256, 256)
# Words never contain a space, so it serves as both the start and the end-of-word marker.
_WORD_BOUNDARY = 0x20
_EXCLUDED_BYTES = list(b"\t\n\v\f\r" + string.ascii_uppercase.encode())
# Interpolation weight of the uniform distribution, applied regardless of the observed counts.
_UNIFORM_WEIGHT = 1e-4


def _encode_byte_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram id of each byte and end-of-word marker, and the offsets of the words."""
    data, offsets = to_utf8_buffer(words)
    symbols = np.insert(data, offsets[1:], _WORD_BOUNDARY).astype(np.int32)
    prev1 = np.roll(symbols, 1)
    prev2 = (
        np.where(prev1 == _WORD_BOUNDARY, _WORD_BOUNDARY, np.roll(symbols, 2))
        % _COUNTS_SHAPE[0]
    )
    return prev2 << 16 | prev1 << 8 | symbols, offsets + np.arange(len(offsets))


def count_byte_ngrams(words: pa.Array, frequencies: np.ndarray) -> pa.RecordBatch:
    """Return the ``count`` of each ``gram`` in ``words``, weighted by word ``frequencies``."""
    ngrams, offsets = _encode_byte_ngrams(words)
    counts = np.bincount(ngrams, np.repeat(frequencies, np.diff(offsets))).astype(
        np.int64
    )
    return pa.record_batch(
        {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


@dataclass(frozen=True)
class SpellingModel:
    """A spelling model built from n-gram ids (about two million at most) and their counts."""

    grams: np.ndarray
    counts: np.ndarray

    @cached_property
    def _log_chances(self) -> np.ndarray:
        counts = np.zeros(_COUNTS_SHAPE)
        uniform = np.ones(_COUNTS_SHAPE[-1])
        counts.flat[self.grams], uniform[_EXCLUDED_BYTES] = self.counts, 0
        probs = uniform = uniform / uniform.sum()
        for observed in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
            num_types = np.maximum(
                np.count_nonzero(observed, axis=-1, keepdims=True), 1
            )
            probs = (observed + num_types * probs) / (
                observed.sum(axis=-1, keepdims=True) + num_types
            )
        with np.errstate(divide="ignore"):
            return np.log(
                (1 - _UNIFORM_WEIGHT) * probs + _UNIFORM_WEIGHT * uniform
            ).ravel()

    def log_chances(self, words: pa.Array) -> np.ndarray:
        """Return the natural log probability of each word's spelling."""
        ngrams, offsets = _encode_byte_ngrams(words)
        return np.add.reduceat(self._log_chances[ngrams], offsets[:-1])
