"""Restore words obfuscated by leetspeak, inserted separators or repeated letters.

Uses a noisy channel model. Each text becomes a lattice in which every separator, repeated letter
and letter substitute has several candidate readings, each with a cost. The Viterbi algorithm finds
the most likely path under those costs and a character n-gram model of the corpus.

Every word is decoded. Three unambiguous characters merge all paths into one state, so the lattice
splits into short independent segments, which are decoded together in vectorized batches.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.batches import (
    expand_run_lengths,
    lengths_to_offsets,
    sliced_udf,
    iter_slices,
    from_utf8_buffer,
)
from playlog.llm.documents import sanitized_text

# Maps leetspeak digits and symbols to the letters they can replace.
LEET = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = {
    "а": "a",
    "с": "c",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "ѕ": "s",
    "х": "x",
    "у": "y",
    "α": "a",
    "ι": "i",
    "ο": "o",
}
# Characters inserted between letters: space, punctuation, soft hyphen and zero-width characters.
SEPARATOR_CHARS = " ._*~/-\u00ad\u200b\u200c\u200d"

# Channel model: the negative log-probability of each obfuscation, in nats.
_SUBSTITUTION_COST = 2.0
_SYMBOL_GAP_COST = 0.5
_SPACE_GAP_COST = 5.5
_ELONGATION_COST = 3.0
_DOUBLING_COST = 6.0

# Model alphabet: a-z, one symbol for digits and one for other letters. Anything else is a word end.
_BITS, _ORDER = 5, 4
_WORD_END, _DIGIT, _OTHER_LETTER = 0, 27, 28
_HISTORY_MASK = 2 ** (_BITS * (_ORDER - 1)) - 1
_BOUNDARY_PADDING = "\0" * (_ORDER - 1)
# Pseudo-count for numbers of each length, as a fraction of all words, so that numbers do not look
# obfuscated in any corpus.
_NUMBER_SHARE = 1e-3

_STAND_IN, _GAP = 1, 2
_SEGMENTS_PER_BATCH = 2**13


def build_symbol_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to model symbol."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    symbols = np.strings.isalpha(characters) * np.uint8(_OTHER_LETTER)
    symbols[list(string.ascii_lowercase.encode())] = range(1, 27)
    symbols[list(string.digits.encode())] = _DIGIT
    return symbols


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased, single-spaced, padded texts, and their offsets."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(texts)))
    normalized = pc.binary_join(words, pa.scalar(" ", texts.type)).to_pylist()
    codes = np.frombuffer(
        _BOUNDARY_PADDING.join(["", *normalized, ""]).encode("utf-32-le"), "<u4"
    )
    return codes, len(_BOUNDARY_PADDING) + lengths_to_offsets(
        [len(text) + len(_BOUNDARY_PADDING) for text in normalized]
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 ** (_BITS * _ORDER), np.int64)
    table = build_symbol_table()
    for batch in batches:
        for texts in iter_slices(batch["text"]):
            joined = _BOUNDARY_PADDING.join(["", *pc.utf8_lower(texts).to_pylist(), ""])
            symbols = table.take(np.frombuffer(joined.encode("utf-32-le"), "<u4"))
            ngrams = symbols.astype(np.int32)
            in_word = np.ones(len(symbols), bool)
            for lag in range(1, _ORDER):
                lagged = np.roll(symbols, lag)
                in_word &= lagged != _WORD_END
                ngrams |= (lagged * in_word).astype(np.int32) << _BITS * lag
            counts += np.bincount(ngrams, minlength=len(counts))
    counts[_WORD_END] = 0
    yield pa.record_batch({"gram": np.flatnonzero(counts), "count": counts[counts > 0]})


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on all texts and return its cost table.

    Each entry is the negative log-probability, in nats, of a symbol given the previous three in its
    word, with Witten-Bell interpolation. The table has 32 ** 4 entries regardless of corpus size.
    """
    texts = docs.select(sanitized_text().alias("text"))
    partial_counts = texts.mapInArrow(_count_ngrams, "gram long, count long")
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((2**_BITS,) * _ORDER)
    counts.flat[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    pseudo_count = _NUMBER_SHARE * counts[(_WORD_END,) * (_ORDER - 1)].sum()
    for num_digits in range(1, _ORDER + 1):
        number_symbols = (
            [_WORD_END] * (_ORDER - 1) + [_DIGIT] * num_digits + [_WORD_END]
        )
        for start in range(num_digits + 1):
            counts[tuple(number_symbols[start : start + _ORDER])] += pseudo_count
    probs = np.full(2**_BITS, 2.0**-_BITS)
    for backoff_level in reversed(range(_ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(backoff_level)))
        num_successors = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (ngram_counts + num_successors * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_successors
        )
    costs = -np.log(probs).astype(np.float32).ravel()
    costs[_WORD_END] = 0
    return costs


def readings(run: str) -> list[tuple[str, float]]:
    """Return ``(reading, cost)`` candidates for a run of separators or of one character.

    The first candidate is the unchanged run.
    """
    character, candidates = run[0], [(run, 0.0)]
    if not run.strip(character):
        letters = LEET.get(character) or HOMOGLYPHS.get(character, "")
        candidates += [(letter * len(run), _SUBSTITUTION_COST) for letter in letters]
    if character in SEPARATOR_CHARS:
        candidates.append(("", _SPACE_GAP_COST if " " in run else _SYMBOL_GAP_COST))
    repeat_cost = _ELONGATION_COST if len(run) > 2 else _DOUBLING_COST
    return candidates + [
        (reading[:length], cost + repeat_cost)
        for reading, cost in candidates
        for length in range(1, min(len(run), 3))
        if reading.isalpha()
    ]


class _Lattice:
    """The ambiguous character runs in a batch of texts, in order, with their candidate readings.

    The model treats each candidate as a single symbol repeated ``lengths`` times.
    """

    def __init__(
        self, codes: np.ndarray, table: np.ndarray, char_type_table: np.ndarray
    ):
        self.symbols = table.take(codes)
        char_types = char_type_table.take(codes)
        is_separator = char_types == _GAP
        continues_run = (codes[1:] == codes[:-1]) | (
            is_separator[1:] & is_separator[:-1]
        )
        is_letter = (self.symbols != _WORD_END) & (self.symbols != _DIGIT)
        is_ambiguous = (char_types[1:-1] > 0) | (
            is_letter[1:-1] & (continues_run[:-1] | continues_run[1:])
        )
        self.starts = np.flatnonzero(is_ambiguous & ~continues_run[:-1]) + 1
        self.ends = np.flatnonzero(is_ambiguous & ~continues_run[1:]) + 2

        byte_offsets = (
            np.append(np.column_stack([self.starts, self.ends]), len(codes))
            * codes.itemsize
        )
        spans = from_utf8_buffer(codes, byte_offsets).view(pa.large_binary())
        runs = spans.take(np.arange(0, len(spans), 2)).dictionary_encode()
        candidates_by_run = [
            readings(run.decode("utf-32-le")) for run in runs.dictionary.to_pylist()
        ]
        candidate_counts = np.array(list(map(len, candidates_by_run)), np.int64)
        run_ids = runs.indices.to_numpy()
        self.first_readings = lengths_to_offsets(candidate_counts)[run_ids]
        self.choices = candidate_counts[run_ids]
        all_candidates = [
            candidate for candidates in candidates_by_run for candidate in candidates
        ]
        self.letters = np.array(
            [ord(text[:1] or " ") for text, _ in all_candidates], np.uint32
        )
        self.lengths = np.array([len(text) for text, _ in all_candidates], np.int64)
        self.channel_costs = np.array([cost for _, cost in all_candidates])

        # Number of unambiguous characters after each run whose cost still depends on its reading.
        self.tails = np.minimum(
            np.append(self.starts[1:], len(codes)) - self.ends, _ORDER - 1
        )
        self.closes = (self.tails == _ORDER - 1) | (
            (self.tails > 0) & (self.symbols[self.ends + self.tails - 1] == _WORD_END)
        )

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first run and the run count of each independent segment, shortest first."""
        offsets = np.append(0, np.flatnonzero(self.closes) + 1)
        lengths = np.diff(offsets)
        order = np.argsort(np.minimum(lengths, 255).astype(np.uint8), kind="stable")
        return offsets[order], lengths[order]


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost per key, in key order. Ties go to the lowest index."""
    order = np.argsort(keys, kind="stable")
    is_group_start = np.diff(keys[order], prepend=-1) != 0
    costs = costs[order]
    groups = np.cumsum(is_group_start) - 1
    best = np.flatnonzero(
        costs == np.minimum.reduceat(costs, np.flatnonzero(is_group_start))[groups]
    )
    return order[best[np.diff(groups[best], prepend=-1) != 0]]


class Deobfuscator:
    """Viterbi decoder that restores texts using the ``costs`` of a character model.

    A segment with more than ``max_vectorized_runs`` runs, such as a table of numbers, would keep
    the vectorized loop running for only a few paths. It is decoded in a scalar loop instead, with
    the same result.
    """

    def __init__(self, costs: np.ndarray, max_vectorized_runs: int = 200):
        self._costs = costs
        self._table = build_symbol_table()
        self._long_stretch = max_vectorized_runs
        self._kinds = np.zeros_like(self._table)
        self._kinds[list(map(ord, LEET | HOMOGLYPHS))] = _STAND_IN
        self._kinds[list(map(ord, SEPARATOR_CHARS))] = _GAP

    def _read(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the new states and transition costs."""
        ngrams = states << _BITS | symbols
        return (ngrams & _HISTORY_MASK) * (symbols != _WORD_END), self._costs.take(
            ngrams
        )

    def _viterbi(
        self, lattice: _Lattice, runs: np.ndarray, best_candidates: np.ndarray
    ) -> None:
        """Decode the segments that start at ``runs``, updating ``best_candidates`` in place.

        The arrays hold one entry per path. Each iteration extends all paths by one run.
        """
        states = np.zeros(len(runs), np.int64)
        costs = np.zeros(len(runs))
        backpointers = []
        for lag in range(_ORDER - 1, 0, -1):
            states, _ = self._read(states, lattice.symbols[lattice.starts[runs] - lag])
        while len(runs):
            parents, candidate_offsets = expand_run_lengths(lattice.choices[runs])
            runs, states = runs[parents], states[parents]
            candidates = lattice.first_readings[runs] + candidate_offsets
            costs = costs[parents] + lattice.channel_costs[candidates]
            lengths = lattice.lengths[candidates]
            symbols = self._table[lattice.letters[candidates]]
            for step in range(min(lengths.max(), _ORDER)):
                active = np.flatnonzero(lengths > step)
                states[active], step_costs = self._read(states[active], symbols[active])
                # By the last step the history holds only this symbol, so all repeats cost the same.
                costs[active] += (
                    step_costs * (lengths[active] - step)
                    if step == _ORDER - 1
                    else step_costs
                )
            tail_lengths = lattice.tails[runs]
            ends = lattice.ends[runs]
            for step in range(tail_lengths.max()):
                active = (
                    slice(None)
                    if tail_lengths.min() > step
                    else np.flatnonzero(tail_lengths > step)
                )
                states[active], step_costs = self._read(
                    states[active], lattice.symbols[ends[active] + step]
                )
                costs[active] += step_costs

            best = _argmin_by_key(runs * (_HISTORY_MASK + 1) + states, costs)
            is_done = lattice.closes[runs[best]]
            backpointers.append((runs[best], candidates[best], parents[best], is_done))
            unfinished = best[~is_done]
            runs = runs[unfinished] + 1
            states = states[unfinished]
            costs = costs[unfinished]

        best_parents = runs
        for runs, candidates, parents, is_done in reversed(backpointers):
            best_paths = np.concatenate(
                [np.flatnonzero(is_done), np.flatnonzero(~is_done)[best_parents]]
            )
            best_candidates[runs[best_paths]], best_parents = (
                candidates[best_paths],
                parents[best_paths],
            )

    def _viterbi_alone(
        self, lattice: _Lattice, runs: range, best_candidates: np.ndarray
    ) -> None:
        """Decode one segment in a scalar loop, updating ``best_candidates`` in place."""
        cost_table = memoryview(self._costs)
        symbols = lattice.symbols
        state = 0
        for symbol in symbols[: lattice.starts[runs.start]][1 - _ORDER :].tolist():
            state = symbol and (state << _BITS | symbol) & _HISTORY_MASK
        paths = {state: (0.0, None)}
        for run in runs:
            next_paths = {}
            first_candidate = lattice.first_readings[run]
            end = lattice.ends[run]
            tail_symbols = symbols[end : end + lattice.tails[run]].tolist()
            for candidate in range(
                first_candidate, first_candidate + lattice.choices[run]
            ):
                candidate_symbols = [
                    self._table.item(lattice.letters[candidate])
                ] * lattice.lengths[candidate]
                channel_cost = lattice.channel_costs.item(candidate)
                for state, (cost, backpointer) in paths.items():
                    cost += channel_cost
                    for symbol in candidate_symbols + tail_symbols:
                        ngram = state << _BITS | symbol
                        state = symbol and ngram & _HISTORY_MASK
                        cost = cost + cost_table[ngram]
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = cost, (candidate, backpointer)
            paths = next_paths
        ((_, backpointer),) = paths.values()
        for run in reversed(runs):
            best_candidates[run], backpointer = backpointer

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely decoding of each text, lowercased and single-spaced."""
        codes, text_offsets = _to_code_points(texts)
        lattice = _Lattice(codes, self._table, self._kinds)
        best_candidates, (first_runs, run_counts) = (
            lattice.first_readings.copy(),
            lattice.stretches(),
        )
        is_long = run_counts > self._long_stretch
        for first_run, run_count in zip(first_runs[is_long], run_counts[is_long]):
            self._viterbi_alone(
                lattice, range(first_run, first_run + run_count), best_candidates
            )
        for batch in np.array_split(
            first_runs[~is_long], len(first_runs) // _SEGMENTS_PER_BATCH + 1
        ):
            self._viterbi(lattice, batch, best_candidates)

        changed = np.flatnonzero(best_candidates != lattice.first_readings)
        run_indices, char_offsets = expand_run_lengths(
            lattice.ends[changed] - lattice.starts[changed]
        )
        positions = lattice.starts[changed][run_indices] + char_offsets
        candidates = best_candidates[changed][run_indices]
        codes = codes.copy()
        dropped = positions[char_offsets >= lattice.lengths[candidates]]
        codes[positions] = lattice.letters[candidates]
        joined = np.delete(codes, dropped).tobytes().decode("utf-32-le")
        spans = pairwise(
            (text_offsets - np.searchsorted(dropped, text_offsets)).tolist()
        )
        return pa.array(
            [joined[start : end - len(_BOUNDARY_PADDING)] for start, end in spans],
            pa.string(),
        )


def deobfuscate_texts(docs: DataFrame, character_costs: np.ndarray) -> DataFrame:
    """Add a ``restored`` column with the deobfuscated, lowercased text. Null text becomes empty."""
    restore_udf = sliced_udf(lambda: Deobfuscator(character_costs).restore, "string")
    return docs.withColumn("restored", restore_udf(sanitized_text()))
