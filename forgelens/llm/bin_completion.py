"""Bin packing by bin completion (Korf, 2002 and 2003), for the items of a single task.

The branch-and-bound search fills one bin at a time, starting with the largest remaining item. It
branches on the undominated completions of that bin, and prunes once the accumulated waste rules out
beating the incumbent. Best-fit decreasing provides the initial incumbent and completes partial
packings into further candidates.

Sets of sizes and sums are stored as bitsets in Python integers.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

Bin = tuple[int, ...]


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: float) -> list[Bin]:
    """Pack ``sizes``, each between 1 and ``capacity``, into as few bins as the search can find.

    The result is optimal if the search finishes within ``max_steps``. Otherwise it is the best
    packing found so far, which is never worse than best-fit decreasing.
    """
    best, min_bins, total_size = (
        best_fit_decreasing(sizes, capacity),
        lower_bound(sizes, capacity),
        sum(sizes),
    )
    state = _SearchState(sizes, capacity, max_steps)
    packing: list[Bin] = []
    deepest_packing: list[Bin] = []
    waste = 0

    def waste_budget() -> int:
        return (len(best) - 1) * capacity - total_size - waste

    stack = [state.fillings(waste_budget())]
    while stack and len(best) > min_bins:
        completion = next(stack[-1], None)
        if completion is not None and capacity - sum(completion) <= waste_budget():
            state.change(completion, -1)
            packing.append(completion)
            waste += capacity - sum(completion)
            if not state.present:
                best = packing.copy()
            stack.append(state.fillings(waste_budget()))
            continue
        stack.pop()
        if len(packing) > len(deepest_packing):
            deepest_packing = packing.copy()
        if packing:
            waste -= capacity - sum(packing[-1])
            state.change(packing.pop(), +1)

    if len(best) == min_bins:
        return best
    remaining = Counter(sizes) - Counter(
        size for completion in deepest_packing for size in completion
    )
    return min(
        best,
        deepest_packing + best_fit_decreasing(remaining.elements(), capacity),
        key=len,
    )


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack items in descending size order, placing each in the fullest bin that can hold it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        free_space, bin_index = (
            open_bins.pop(position)
            if position < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return [tuple(contents) for contents in bins]


def lower_bound(sizes: Sequence[int] | Mapping[int, int], capacity: int) -> int:
    """Return the wasted-space lower bound on the number of bins.

    Waste is the space left by large items that smaller ones can't fill, even if split.
    ``sizes`` is either a sequence of sizes or a mapping from size to count.
    """
    counts = Counter(sizes)
    waste = carry = 0
    for free_space in range(1, (capacity + 1) // 2):
        carry += free_space * (counts[free_space] - counts[capacity - free_space])
        waste = waste + max(0, -carry)
        carry = max(0, carry)
    total_size = sum(size * count for size, count in counts.items())
    return -(-(total_size + waste) // capacity)


class _SearchState:
    """Tracks the unpacked items and the remaining step budget."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: float):
        self.present = 0
        self._mirrored = 0
        self._counts = [0] * (capacity + 1)
        self._capacity = capacity
        self._steps = steps
        self.change(sizes, +1)

    def change(self, sizes: Iterable[int], delta: int) -> None:
        for size in sizes:
            previous_count = self._counts[size]
            self._counts[size] += delta
            if not previous_count or not self._counts[size]:
                self.present ^= 1 << size
                self._mirrored ^= 1 << (self._capacity - size)

    def fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins holding the largest item, by least waste and then fewest items."""
        if not self.present:
            return
        largest = self.present.bit_length() - 1
        smallest = (self.present & -self.present).bit_length() - 1
        free_space = self._capacity - largest
        for target_sum in self._totals(free_space, max_waste):
            for count in range(-(-target_sum // largest), target_sum // smallest + 1):
                for completion in self._extend((largest,), target_sum, count):
                    if not self._is_dominated(completion, free_space - target_sum):
                        yield completion
                if self._steps <= 0:
                    return

    def _totals(self, free_space: int, max_waste: int) -> Iterator[int]:
        """Yield candidate sums for a bin's remaining items, in descending order."""
        if max_waste < 0:
            return
        yield free_space
        subset_sums, mask = 1, (1 << free_space) - 1
        for size in _iter_set_bits_descending(self.present, 1, free_space):
            for _ in range(min(self._counts[size], free_space // size)):
                subset_sums |= (subset_sums << size) & mask
        yield from _iter_set_bits_descending(
            subset_sums, free_space - max_waste, free_space - 1
        )

    def _extend(self, partial_bin: Bin, target_sum: int, count: int) -> Iterator[Bin]:
        """Yield ``partial_bin`` plus ``count`` items, largest first, that sum to ``target_sum``."""
        stack = [iter([(partial_bin, target_sum, count)])]
        while stack and self._steps > 0:
            self._steps -= 1
            node = next(stack[-1], None)
            if node is None:
                stack.pop()
            elif node[2] == 0:
                yield node[0]
            else:
                stack.append(self._next_items(*node))

    def _next_items(
        self, partial_bin: Bin, target_sum: int, count: int
    ) -> Iterator[tuple[Bin, int, int]]:
        candidates = self.present
        if count == 2:
            candidates &= self._mirrored >> (self._capacity - target_sum)
        smallest = (self.present & -self.present).bit_length() - 1
        max_size = min(partial_bin[-1], target_sum - (count - 1) * smallest)
        for size in _iter_set_bits_descending(
            candidates, -(-target_sum // count), max_size
        ):
            if partial_bin.count(size) < self._counts[size]:
                yield (*partial_bin, size), target_sum - size, count - 1

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check if one unpacked item can replace a possibly empty subset without adding waste."""
        subset_sums, multi_item_sums = 1, 0
        for size in completion[1:]:
            multi_item_sums |= (subset_sums - 1) << size
            subset_sums |= subset_sums << size
        replacements = multi_item_sums
        for subset_sum in (
            _iter_set_bits_descending(subset_sums, 0, self._capacity) if waste else ()
        ):
            replacements |= ((1 << waste) - 1) << (subset_sum + 1)
        return any(
            self._counts[size] > completion.count(size)
            for size in _iter_set_bits_descending(
                replacements & self.present, 1, self._capacity
            )
        )


def _iter_set_bits_descending(bits: int, lowest: int, highest: int) -> Iterator[int]:
    """Yield the indices of set bits from ``highest`` down to ``lowest``, inclusive."""
    bits &= (1 << max(highest + 1, 0)) - 1
    while bits and (index := bits.bit_length() - 1) >= lowest:
        yield index
        bits ^= 1 << index
