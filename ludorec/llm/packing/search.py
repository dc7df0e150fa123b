"""Bin packing within a single task: best-fit decreasing, then swaps between underfull bins."""

import heapq
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np

Bin = list[int]
ItemGroup = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough residual capacity."""
    bins: list[Bin] = []
    residuals: list[int] = []
    bins_by_residual: dict[int, list[Bin]] = defaultdict(list)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        idx = bisect_left(residuals, sizes[item])
        if idx == len(residuals):
            residual, target_bin = capacity, []
            bins.append(target_bin)
        else:
            residual = residuals[idx]
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[idx]
        target_bin.append(item)
        if new_residual := residual - sizes[item]:
            if not bins_by_residual[new_residual]:
                insort(residuals, new_residual)
            bins_by_residual[new_residual].append(target_bin)
    return bins


def improve_packing(
    bins: list[Bin], sizes: Sequence[int], capacity: int, max_sweeps: int
) -> list[Bin]:
    """Consolidate emptier bins into fuller ones with swaps that increase the sum of squared fills.

    A swap trades up to two items for one or two with a larger total size. Each sweep tries every
    underfull bin, fullest first. If no swap helps, smaller items are swapped in from full bins. The
    search stops when that also fails or the bin count reaches its lower bound.
    """
    swap_index = _SwapIndex(bins, sizes, capacity)
    min_bins = max(
        -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)
    )
    for _ in range(max_sweeps):
        if sum(map(bool, swap_index.bins)) == min_bins or not (
            swap_index.sweep() or swap_index.loosen()
        ):
            break
    return [items for items in swap_index.bins if items]


class _SwapIndex:
    """Swap candidates from underfull bins, indexed by total size in min-heaps keyed on bin fill."""

    def __init__(self, bins: list[Bin], sizes: Sequence[int], capacity: int):
        self.bins = list(bins)
        self.sizes = sizes
        self.capacity = capacity
        self.fills = [sum(sizes[item] for item in items) for items in bins]
        # Lazy invalidation: a candidate is valid only while its version matches its bin's.
        self.versions = [0] * len(bins)
        self.offers: dict[int, list[tuple[int, int, int, ItemGroup]]] = defaultdict(
            list
        )
        # Per size, a lower bound on the fill of any bin with a candidate of that size.
        self.lowest_fill = np.full(capacity + 1, capacity)
        for bin_id in self._underfull():
            self._offer(bin_id)

    def sweep(self) -> bool:
        """Swap items for each underfull bin until it stops improving; return whether fills changed."""
        prev_fills = list(self.fills)
        for bin_id in sorted(self._underfull(), key=lambda bin_id: -self.fills[bin_id]):
            self.versions[bin_id] += 1
            while 0 < self.fills[bin_id] < self.capacity and self._exchange(bin_id):
                pass
            self._offer(bin_id)
        return self.fills != prev_fills

    def loosen(self) -> bool:
        """Swap single items in underfull bins for pairs of equal total size from full bins.

        Fills are unchanged, but the smaller items enable new swaps out of a local optimum. Returns
        whether any swap was made.
        """
        pairs: dict[int, list[tuple[int, ItemGroup]]] = defaultdict(list)
        for bin_id in (
            bin_id for bin_id, fill in enumerate(self.fills) if fill == self.capacity
        ):
            for size, items in self._handfuls(bin_id).items():
                if len(items) == 2:
                    pairs[size].append((bin_id, items))
        prev_bins = list(self.bins)
        for bin_id in sorted(self._underfull(), key=self.fills.__getitem__):
            for item in prev_bins[bin_id]:
                while pairs[self.sizes[item]]:
                    full_bin_id, items = pairs[self.sizes[item]].pop()
                    if self.bins[full_bin_id] is prev_bins[full_bin_id]:
                        self._replace(full_bin_id, items, (item,), 0)
                        self._replace(bin_id, (item,), items, 0)
                        self._offer(bin_id)
                        break
        return self.bins != prev_bins

    def _exchange(self, bin_id: int) -> bool:
        """Apply the bin's best swap if it raises the sum of squared fills; return whether it did."""
        fill = self.fills[bin_id]
        groups = {0: (), **self._handfuls(bin_id)}
        group_sizes = np.array(list(groups))[:, None]
        deltas = np.arange(1, self.capacity - fill + 1)
        while True:
            gains = deltas * (fill + deltas - self.lowest_fill[group_sizes + deltas])
            row, column = divmod(int(gains.argmax()), len(deltas))
            if gains[row, column] <= 0:
                return False
            outgoing_size = int(group_sizes[row, 0])
            delta = column + 1
            if candidate := self._confirmed(outgoing_size + delta):
                break
        _, donor_id, _, incoming = candidate
        self._replace(bin_id, groups[outgoing_size], incoming, delta)
        self._replace(donor_id, incoming, groups[outgoing_size], -delta)
        self._offer(donor_id)
        return True

    def _confirmed(self, size: int) -> tuple[int, int, int, ItemGroup] | None:
        """Return the best valid candidate of ``size``, or None if ``lowest_fill`` needed updating."""
        heap = self.offers[size]
        cached_fill = self.lowest_fill[size]
        while heap and heap[0][2] != self.versions[heap[0][1]]:
            heapq.heappop(heap)
        self.lowest_fill[size] = heap[0][0] if heap else self.capacity
        return heap[0] if self.lowest_fill[size] == cached_fill else None

    def _replace(self, bin_id: int, old: ItemGroup, new: ItemGroup, delta: int) -> None:
        self.bins[bin_id] = [
            *(item for item in self.bins[bin_id] if item not in old),
            *new,
        ]
        self.fills[bin_id] += delta
        self.versions[bin_id] += 1

    def _offer(self, bin_id: int) -> None:
        fill = self.fills[bin_id]
        if fill < self.capacity:
            for size, items in self._handfuls(bin_id).items():
                heapq.heappush(
                    self.offers[size], (fill, bin_id, self.versions[bin_id], items)
                )
                self.lowest_fill[size] = min(self.lowest_fill[size], fill)

    def _handfuls(self, bin_id: int) -> dict[int, ItemGroup]:
        """Map each achievable total size to a group of one or two items from the bin."""
        items_by_size: dict[int, Bin] = defaultdict(list)
        for item in self.bins[bin_id]:
            items_by_size[self.sizes[item]].append(item)
        items = [item for group in items_by_size.values() for item in group[:2]]
        pairs = {
            self.sizes[a] + self.sizes[b]: (a, b) for a, b in combinations(items, 2)
        }
        return pairs | {size: (group[0],) for size, group in items_by_size.items()}

    def _underfull(self) -> list[int]:
        return [
            bin_id for bin_id, fill in enumerate(self.fills) if 0 < fill < self.capacity
        ]
