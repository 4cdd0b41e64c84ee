"""Score how closely a text matches a language's training examples by byte trigram coverage."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A text gets the full score if its coverage is at least this fraction of its class's baseline.
_TOLERANCE = 0.8
# Lower bound on the baseline coverage, however few training examples a class has.
_MIN_BASELINE_COVERAGE = 0.1
_NUM_TRIGRAMS = 2**24
_LETTER_TABLE = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalpha() else 0
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)


def _encode_trigrams(
    data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a trigram id for each letter byte, and each text's offset into those ids.

    An id encodes the byte, its two neighbours and the class of its text. All non-ASCII bytes count
    as letters, and all ASCII non-letters map to the same separator.
    """
    letters = np.insert(_LETTER_TABLE.take(data), offsets, 0)
    trigrams = np.repeat(
        (classes * 0x9E3779 % _NUM_TRIGRAMS).astype(np.int32), np.diff(offsets) + 1
    )[:-1]
    for shift, neighbours in ((16, letters[:-2]), (8, letters[1:-1]), (0, letters[2:])):
        trigrams ^= neighbours.astype(np.int32) << shift
    separators = np.flatnonzero(letters == 0)
    starts = offsets + np.arange(len(offsets))
    return trigrams[letters[1:-1] > 0], starts - np.searchsorted(separators, starts)


@dataclass(frozen=True)
class TrigramCoverage:
    """The trigrams seen in training (``known``) and each class's baseline coverage (``usual``).

    The baseline is the fraction of a class's trigram occurrences that also appear in another example.
    """

    known: np.ndarray
    usual: np.ndarray

    @classmethod
    def fit(
        cls, data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
    ) -> TrigramCoverage:
        """Fit on the examples delimited by ``offsets`` in the UTF-8 buffer ``data``."""
        trigrams, trigram_offsets = _encode_trigrams(data, offsets, classes)
        example_ids = np.repeat(
            np.arange(len(classes), dtype=np.int32), np.diff(trigram_offsets)
        )
        example_by_trigram = np.zeros(_NUM_TRIGRAMS, np.int32)
        is_shared = np.zeros(_NUM_TRIGRAMS, bool)
        example_by_trigram[trigrams] = example_ids
        is_shared[trigrams[example_by_trigram[trigrams] != example_ids]] = True
        shared_counts = np.bincount(
            classes, np.bincount(example_ids, is_shared[trigrams], len(classes))
        )
        baseline = shared_counts / np.maximum(
            np.bincount(classes, np.diff(trigram_offsets)), 1
        )
        return cls(np.unique(trigrams), np.maximum(baseline, _MIN_BASELINE_COVERAGE))

    def of(
        self, data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Score each text from 0 to 1 by its trigram coverage relative to its class's baseline."""
        is_known = np.zeros(_NUM_TRIGRAMS, bool)
        is_known[self.known] = True
        trigrams, trigram_offsets = _encode_trigrams(data, offsets, classes)
        unknown_counts = np.diff(
            np.searchsorted(np.flatnonzero(~is_known.take(trigrams)), trigram_offsets)
        )
        coverage = 1 - unknown_counts / np.maximum(np.diff(trigram_offsets), 1)
        return np.minimum(coverage / (_TOLERANCE * self.usual[classes]), 1)
