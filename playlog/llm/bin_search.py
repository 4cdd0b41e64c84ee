"""Bin packing for one group of chunks: best-fit decreasing, then local search on underfull bins."""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

Bin = list[int]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items longest first, each into the fullest bin it fits. Returns bins of item indices."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_spaces: list[int] = []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        position = bisect_left(free_spaces, lengths[item])
        if position == len(free_spaces):
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        else:
            free_space = free_spaces[position]
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[position]
        target_bin.append(item)
        free_space -= lengths[item]
        if not bins_by_free_space[free_space]:
            insort(free_spaces, free_space)
        bins_by_free_space[free_space].append(target_bin)
    return bins


def _subsets_by_total(items: Bin, lengths: Sequence[int]) -> dict[int, tuple[int, ...]]:
    """Map each total length achievable with one or two ``items`` to a subset with that total."""
    by_length: dict[int, list[int]] = defaultdict(list)
    for item in items:
        by_length[lengths[item]].append(item)
    subsets = {
        a + b: (by_length[a][0], by_length[b][0]) for a, b in combinations(by_length, 2)
    }
    subsets |= {
        2 * length: tuple(group[:2])
        for length, group in by_length.items()
        if len(group) > 1
    }
    return subsets | {length: (group[0],) for length, group in by_length.items()}


class _LocalSearchPass:
    """A local search pass that fills each underfull bin, fullest first, from emptier bins."""

    def __init__(self, bins: list[Bin], lengths: Sequence[int], capacity: int):
        self._bins = bins
        self._lengths = lengths
        self._capacity = capacity
        self._waiting: list[tuple[int, int]] = []
        self._offered: dict[int, dict[int, tuple[int, ...]]] = {}
        self._donors: dict[int, set[int]] = defaultdict(set)
        self._totals_on_offer = 0
        for bin_idx in range(len(bins)):
            self._offer(bin_idx)

    def _fill(self, bin_idx: int) -> int:
        return sum(self._lengths[item] for item in self._bins[bin_idx])

    def _offer(self, bin_idx: int) -> None:
        if 0 < (load := self._fill(bin_idx)) < self._capacity:
            heapq.heappush(self._waiting, (-load, bin_idx))
            self._offered[bin_idx] = _subsets_by_total(
                self._bins[bin_idx], self._lengths
            )
            for total in self._offered[bin_idx]:
                self._donors[total].add(bin_idx)
                self._totals_on_offer |= 1 << total

    def _withdraw(self, bin_idx: int) -> dict[int, tuple[int, ...]]:
        subsets = self._offered.pop(bin_idx)
        for total in subsets:
            self._donors[total].discard(bin_idx)
            if not self._donors[total]:
                self._totals_on_offer &= ~(1 << total)
        return subsets

    def _exchange(self, receiver: int) -> bool:
        """Swap up to two items for up to two donor items, maximizing the load gain that fits."""
        gain_mask = (2 << self._capacity - self._fill(receiver)) - 1
        subsets = {0: ()} | _subsets_by_total(self._bins[receiver], self._lengths)
        gains = {
            total: (self._totals_on_offer >> total & gain_mask).bit_length() - 1
            for total in subsets
        }
        outgoing_total = max(gains, key=gains.__getitem__)
        if gains[outgoing_total] <= 0:
            return False
        incoming_total = outgoing_total + gains[outgoing_total]
        donor = self._donors[incoming_total].pop()
        outgoing = subsets[outgoing_total]
        incoming = self._withdraw(donor)[incoming_total]
        for bin_idx, removed, added in (
            (receiver, outgoing, incoming),
            (donor, incoming, outgoing),
        ):
            self._bins[bin_idx] = [
                i for i in self._bins[bin_idx] if i not in removed
            ] + [*added]
        self._offer(donor)
        return True

    def run(self) -> bool:
        """Run the pass and return whether any bin changed."""
        changed = False
        while self._waiting:
            neg_load, receiver = heapq.heappop(self._waiting)
            if receiver in self._offered and self._fill(receiver) == -neg_load:
                self._withdraw(receiver)
                while self._exchange(receiver):
                    changed = True
        return changed


def improve_packing(
    bins: list[Bin], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Move and swap items until no exchange helps or the bin count reaches its lower bound.

    Load only moves from an emptier bin to a fuller one. This increases the sum of squared loads,
    which guarantees termination, and drains the emptiest bins so that they can be removed.
    """
    bins, min_bins = list(bins), -(-sum(lengths) // capacity)
    while len(bins) > min_bins and _LocalSearchPass(bins, lengths, capacity).run():
        bins = [items for items in bins if items]
    return bins
