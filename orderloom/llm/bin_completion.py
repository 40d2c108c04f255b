"""Bin packing for a bounded set of items using bin completion (Korf, 2002 and 2003).

The branch-and-bound search fills one bin at a time. It takes the largest remaining item, branches
over the undominated completions of its bin, and prunes a branch once the accumulated waste plus a
lower bound on the remaining waste shows that it cannot beat the incumbent. Best-fit decreasing
provides the initial incumbent, and further ones by completing partial packings at dead ends.

Items of equal size are interchangeable, so the search tracks a count per size.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        pos = bisect_left(open_bins, (size, 0))
        residual, bin_index = (
            open_bins.pop(pos) if pos < len(open_bins) else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(size)
        if residual > size:
            insort(open_bins, (residual - size, bin_index))
    return list(map(tuple, bins))


def complete_bins(sizes: list[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items with sizes from 1 to ``capacity``, minimizing the number of bins.

    The result is never worse than best-fit decreasing, and is optimal unless the search reaches
    ``max_steps``. The limit is in steps rather than seconds to keep the result deterministic.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


class _BinCompletionSearch:
    """Depth-first branch-and-bound search over the unpacked items."""

    def __init__(self, sizes: list[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.total = sum(sizes)
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)
        self.volumes = np.bincount(np.array(sizes, int), sizes, capacity + 1).astype(
            np.int64
        )

    def run(self) -> list[Bin]:
        best = best_fit_decreasing(self.counts.elements(), self.capacity)
        lower_bound = (self.total + self._waste_to_come()) // self.capacity
        path: list[Bin] = []
        branches: list[Iterator[Bin]] = []
        path_waste = max_depth = 0

        def waste_budget() -> int:
            """Return the additional waste allowed when using one bin fewer than the incumbent."""
            return (len(best) - 1) * self.capacity - self.total - path_waste

        while len(best) > lower_bound and self.steps_left > 0:
            if len(branches) == len(path):
                is_promising = self.sizes and self._waste_to_come() <= waste_budget()
                branches.append(
                    self._completions(waste_budget()) if is_promising else iter(())
                )
            completion = next(branches[-1], None)
            if completion and self.capacity - sum(completion) <= waste_budget():
                path.append(completion)
                path_waste += self.capacity - sum(completion)
                self._change(completion, -1)
                continue
            if len(path) > max_depth or not self.sizes:
                max_depth = len(path)
                self.steps_left -= self.counts.total()
                candidate = path + best_fit_decreasing(
                    self.counts.elements(), self.capacity
                )
                if len(candidate) < len(best):
                    best, max_depth = candidate, 0
            if not path:
                break
            branches.pop()
            path_waste -= self.capacity - sum(path[-1])
            self._change(path.pop(), +1)
        return best

    def _change(self, completion: Bin, delta: int) -> None:
        for size in completion:
            if not self.counts[size]:
                insort(self.sizes, size)
            self.counts[size] += delta
            self.volumes[size] += delta * size
            if not self.counts[size]:
                self.sizes.pop(bisect_left(self.sizes, size))

    def _waste_to_come(self) -> int:
        """Return a lower bound on the waste for the remaining items (Martello and Toth, 1990).

        Items larger than half the capacity cannot share a bin. For any size, if their residual
        gaps up to that size total more than all items up to that size, the excess is wasted.
        """
        large_sizes = np.arange(self.capacity, self.capacity // 2, -1)
        gaps = self.volumes[large_sizes] // large_sizes * (self.capacity - large_sizes)
        unfilled = int(
            np.cumsum(gaps - self.volumes[: len(large_sizes)]).max(initial=0)
        )
        return unfilled + -(int(self.volumes.sum()) + unfilled) % self.capacity

    def _completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins containing the largest item, fullest first."""
        largest = self.sizes[-1]
        residual = self.capacity - largest
        for waste in range(min(max_waste, residual) + 1):
            for completion in self._fillings(largest, residual - waste):
                if not self._is_dominated(completion, waste):
                    yield completion

    def _fillings(self, largest: int, remaining: int) -> Iterator[Bin]:
        """Yield bins of ``largest`` plus items summing to ``remaining``, larger items first."""
        chosen, limit = [largest], min(largest, remaining)
        while self.steps_left > 0:
            self.steps_left -= 1
            if not remaining:
                yield tuple(chosen)
            pos = bisect_right(self.sizes, min(limit, remaining))
            if pos:
                limit = self.sizes[pos - 1]
                if chosen.count(limit) < self.counts[limit]:
                    chosen.append(limit)
                    remaining -= limit
                else:
                    limit -= 1
            elif len(chosen) > 1:
                remaining += chosen[-1]
                limit = chosen.pop() - 1
            else:
                return

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether an unpacked item could be added to the bin or swapped into it.

        A swap replaces one, two or all of the items other than the largest. It frees at least as
        much capacity elsewhere, so a dominated bin can safely be skipped.
        """
        used = Counter(completion)
        other_counts = Counter(completion[1:])
        pairable_sizes = [
            size for size, n in other_counts.items() for _ in range(min(n, 2))
        ]
        swap_ranges = [(1, waste), *((size + 1, size + waste) for size in other_counts)]
        swap_ranges += [
            (a + b, a + b + waste) for a, b in combinations(pairable_sizes, 2)
        ]
        if len(completion) > 3:
            swap_ranges.append((sum(completion[1:]), sum(completion[1:]) + waste))
        self.steps_left -= len(swap_ranges)
        return any(
            self.counts[self.sizes[pos]] > used[self.sizes[pos]]
            for low, high in swap_ranges
            for pos in range(
                bisect_left(self.sizes, low), bisect_right(self.sizes, high)
            )
        )
