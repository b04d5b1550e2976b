"""Bin packing within a single task: best-fit decreasing, followed by local search that swaps items between bins."""

from bisect import bisect_left, insort
from collections import defaultdict
from heapq import heappop, heappush
from itertools import combinations

import numpy as np

Bin = list[int]


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, in the fullest bin that has room for it."""
    bins = []
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(free_sizes, length)
        if idx == len(free_sizes):
            free_size, target_bin = capacity, []
            bins.append(target_bin)
        else:
            free_size = free_sizes[idx]
            target_bin = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[idx]
        target_bin.append(length)
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(target_bin)
    return bins


def fewest_bins(lengths: list[int], capacity: int) -> int:
    """Return the Martello-Toth lower bound on the number of bins.

    Items longer than half the capacity each need their own bin, and only smaller items fit in the remaining space.
    """
    counts = np.bincount(lengths, minlength=capacity + 2)
    suffix_counts, suffix_sums = (
        np.cumsum(values[::-1])[::-1]
        for values in (counts, counts * np.arange(len(counts)))
    )
    lower = np.arange(capacity // 2 + 1)
    upper = capacity - lower + 1
    bounds = (
        suffix_counts[upper]
        + (suffix_sums[lower] - suffix_sums[upper] + capacity - 1) // capacity
    )
    return int(max(bounds.max(), suffix_counts[capacity // 2 + 1]))


def improve_by_swaps(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items between underfull bins while doing so increases the sum of squared fill levels.

    A swap moves one item, exchanges one for one, or exchanges two for one. Each swap adds to the fuller bin, which
    concentrates free space in a few bins until they are empty. The search stops early if it reaches the lower bound.
    """
    lower_bound = (
        fewest_bins([length for lengths in bins for length in lengths], capacity)
        if bins
        else 0
    )
    if len(bins) <= lower_bound:
        return bins
    swap_index = _SwapIndex(bins, capacity)
    improved = True
    while improved and swap_index.in_use > lower_bound:
        improved = False
        for target in swap_index.underfull():
            while swap_index.in_use > lower_bound and swap_index.fill_up(target):
                improved = True
    return [lengths for lengths in swap_index.bins if lengths]


class _SwapIndex:
    """Bin state and an index of the swap candidates in underfull bins.

    ``offers`` holds a min-heap of candidates, ordered by bin fill, for each item count (one or two) and total length.
    A candidate becomes stale when its bin changes. ``emptiest`` is a lower bound on the bin fill of each heap's best
    valid candidate.
    """

    def __init__(self, bins: list[Bin], capacity: int) -> None:
        self.bins = [list(lengths) for lengths in bins]
        self.capacity = capacity
        self.in_use = len(bins)
        self.fills = [sum(lengths) for lengths in bins]
        self.versions = [0] * len(bins)
        self.offers = defaultdict(list)
        self.emptiest = np.full((2, capacity + 1), capacity)
        for number in self.underfull():
            self._post_offers(number)

    def underfull(self) -> list[int]:
        bin_numbers = (
            number for number, fill in enumerate(self.fills) if 0 < fill < self.capacity
        )
        return sorted(bin_numbers, key=self.fills.__getitem__, reverse=True)

    def fill_up(self, target: int) -> bool:
        """Apply a swap that adds to bin ``target`` and increases the sum of squared fills. Return whether one exists."""
        fill = self.fills[target]
        if not 0 < fill < self.capacity:
            return False
        deltas = np.arange(1, self.capacity - fill + 1)
        for outgoing in [(), *self._bundles(target)]:
            min_total = sum(outgoing) + 1
            source_fills = self.emptiest[
                : 2 if len(outgoing) == 1 else 1, min_total : min_total + len(deltas)
            ]
            while (gains := deltas * (fill + deltas - source_fills)).flat[
                best := int(gains.argmax())
            ] > 0:
                row, offset = divmod(best, len(deltas))
                expected_fill = source_fills[row, offset]
                source_fill, source, incoming = self._best_offer(
                    row, min_total + offset, target
                )
                if source_fill == expected_fill:
                    self._replace(target, outgoing, incoming)
                    self._replace(source, incoming, outgoing)
                    return True
                source_fills = source_fills.copy()
                source_fills[row, offset] = source_fill
        return False

    def _bundles(self, number: int) -> list[tuple[int, ...]]:
        lengths = sorted(self.bins[number])
        lengths = [
            length
            for idx, length in enumerate(lengths)
            if idx < 2 or lengths[idx - 2] != length
        ]
        return list(
            dict.fromkeys([*combinations(lengths, 1), *combinations(lengths, 2)])
        )

    def _post_offers(self, number: int) -> None:
        fill = self.fills[number]
        for items in self._bundles(number):
            key = len(items) - 1, sum(items)
            heappush(self.offers[key], (fill, number, items, self.versions[number]))
            if fill < self.emptiest[key]:
                self.emptiest[key] = fill

    def _best_offer(
        self, row: int, total: int, target: int
    ) -> tuple[int, int | None, tuple[int, ...]]:
        """Return the fill, number and items of the emptiest other bin with ``row + 1`` items summing to ``total``."""
        heap = self.offers[row, total]
        skipped = []
        best = (self.capacity, None, ())
        while heap:
            _, number, _, version = heap[0]
            if version != self.versions[number]:
                heappop(heap)
            elif number == target:
                skipped.append(heappop(heap))
            else:
                best = heap[0][:3]
                break
        for candidate in skipped:
            heappush(heap, candidate)
        self.emptiest[row, total] = heap[0][0] if heap else self.capacity
        return best

    def _replace(
        self, number: int, leaving: tuple[int, ...], entering: tuple[int, ...]
    ) -> None:
        lengths = self.bins[number]
        for length in leaving:
            lengths.remove(length)
        lengths += entering
        self.fills[number] = sum(lengths)
        self.versions[number] += 1
        self.in_use -= not lengths
        if self.fills[number] < self.capacity:
            self._post_offers(number)
