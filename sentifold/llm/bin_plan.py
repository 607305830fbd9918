"""Bin packing planned from a histogram of item lengths rather than from individual items.

A bin holds at most two items longer than a third of its capacity, so these are paired first: the longest item with
the longest one that still fits. The remaining items are placed using best-fit decreasing.
Bins with identical contents are processed together, so plan size depends on the capacity, not the data volume.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """A run of equal-length items, starting at ``first_rank`` among them, placed ``per_bin`` per consecutive bin."""

    length: int
    first_rank: int
    n_items: int
    first_bin: int
    per_bin: int
    first_offset: int


class _Bins:
    """Packing state that tracks allocated bins as ranges of bin ids, grouped by free space."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts, self.capacity = counts, capacity
        self.unplaced = Counter(counts)
        self.by_room: dict[int, list[range]] = defaultdict(list)
        self.n_bins = 0
        self.runs: list[PlacementRun] = []

    def open(self, n_bins: int) -> range:
        self.n_bins += n_bins
        return range(self.n_bins - n_bins, self.n_bins)

    def put(self, length: int, bins: range, free_space: int, per_bin: int = 1) -> int:
        """Place ``per_bin`` items in each of ``bins``, which all have ``free_space``, and return the space left."""
        rank = self.counts[length] - self.unplaced[length]
        n_items = per_bin * len(bins)
        self.runs.append(
            PlacementRun(
                length, rank, n_items, bins.start, per_bin, self.capacity - free_space
            )
        )
        self.unplaced[length] -= n_items
        return free_space - per_bin * length

    def match_large(self, length: int) -> None:
        """Open bins for the longest unplaced items, pairing each with the longest large item that fits."""
        for other_length in range(
            min(length, self.capacity - length), self.capacity // 3, -1
        ):
            n_pairs = min(self.unplaced[length], self.unplaced[other_length]) // (
                2 if other_length == length else 1
            )
            if n_pairs:
                bins = self.open(n_pairs)
                self.by_room[
                    self.put(other_length, bins, self.put(length, bins, self.capacity))
                ].append(bins)
        if self.unplaced[length]:
            bins = self.open(self.unplaced[length])
            self.by_room[self.put(length, bins, self.capacity)].append(bins)

    def fit_small(self, length: int) -> None:
        """Place all items of ``length`` using best fit. The chosen bin remains the best fit until no more items fit."""
        free_space = length
        while n_remaining := self.unplaced[length]:
            free_space = next(
                (gap for gap in range(free_space, self.capacity) if self.by_room[gap]),
                self.capacity,
            )
            per_bin = min(free_space // length, n_remaining)
            bins = (
                self.open(n_remaining // per_bin)
                if free_space == self.capacity
                else self.by_room[free_space].pop()
            )
            used_bins = bins[: n_remaining // per_bin]
            unused_bins = bins[n_remaining // per_bin :]
            self.by_room[self.put(length, used_bins, free_space, per_bin)].append(
                used_bins
            )
            if unused_bins:
                self.by_room[free_space].append(unused_bins)


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Assign all items to bins numbered from 0. ``counts`` maps each length to its number of items."""
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    bins = _Bins(counts, capacity)
    for length in sorted(counts, reverse=True):
        if 3 * length > capacity:
            bins.match_large(length)
        else:
            bins.fit_small(length)
    return bins.runs
