"""Bin packing of one bounded group by bin completion (after Korf, 2002 and 2003).

Best fit decreasing provides the initial incumbent. A branch-and-bound search then fills one bin at a time, starting
with the largest remaining item and trying only undominated completions, least waste first. Beating the incumbent
puts an upper bound on total waste, so a branch is pruned as soon as it exceeds that budget.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

Bin = tuple[int, ...]


def pack_bins(sizes: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Return the item sizes in each bin of the best packing found, which is optimal unless ``steps`` runs out.

    If it does, the current partial packing is completed with best fit decreasing.
    """
    best, min_bins, total_size = (
        best_fit_decreasing(sizes, capacity),
        lower_bound(sizes, capacity),
        sum(sizes),
    )
    if len(best) == min_bins:
        return best
    remaining, path, total_waste = _RemainingItems(sizes, capacity, steps), [], 0

    def get_waste_budget() -> int:
        return (len(best) - 1) * capacity - total_size - total_waste

    branches = [remaining.completions(get_waste_budget())]
    while branches and len(best) > min_bins and remaining.steps > 0:
        if len(path) == len(branches):
            remaining.put_back(path[-1])
            total_waste -= capacity - sum(path.pop())
        completion = next(branches[-1], None)
        if completion is None or capacity - sum(completion) > get_waste_budget():
            branches.pop()
            continue
        remaining.take(completion)
        path.append(completion)
        total_waste += capacity - sum(completion)
        if remaining.present:
            branches.append(remaining.completions(get_waste_budget()))
        else:
            best = list(path)
    if path and len(best) > min_bins:
        return min(
            best,
            path + best_fit_decreasing(list(remaining.counts.elements()), capacity),
            key=len,
        )
    return best


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that can hold it."""
    bins = []
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        index = bisect_left(free_spaces, size)
        if index == len(free_spaces):
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        else:
            free_space = free_spaces.pop(index)
            target_bin = bins_by_free_space[free_space].pop()
        target_bin.append(size)
        if free_space > size:
            insort(free_spaces, free_space - size)
            bins_by_free_space[free_space - size].append(target_bin)
    return [tuple(items) for items in bins]


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total size plus unavoidable waste in bins with large items."""
    sorted_sizes = sorted(sizes)
    waste = 0
    carry = 0
    index = 0
    for size in reversed(sorted_sizes):
        free_space = capacity - size
        if free_space >= size:
            break
        while sorted_sizes[index] <= free_space:
            carry = carry + sorted_sizes[index]
            index = index + 1
        waste = waste + max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return -(-(sum(sorted_sizes) + waste) // capacity)


class _RemainingItems:
    """A multiset of unpacked items. Bit s of ``present`` is set if an item of size s remains."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self.capacity, self.steps = capacity, steps
        self.counts, self.present = Counter(), 0
        self.put_back(sizes)

    def take(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            self.counts[size] -= 1
            if not self.counts[size]:
                self.present ^= 1 << size

    def put_back(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            self.counts[size] += 1
            self.present |= 1 << size

    def largest(self, max_size: int) -> int:
        """Return the largest remaining size that is at most ``max_size``, or -1 if there is none."""
        return (self.present & (2 << max_size) - 1).bit_length() - 1

    def smallest(self, min_size: int) -> int:
        """Return the smallest remaining size that is at least ``min_size``, or -1 if there is none."""
        eligible_mask = self.present >> min_size << min_size
        return (eligible_mask & -eligible_mask).bit_length() - 1

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins containing the largest item, in order of increasing waste up to ``max_waste``."""
        first_item = self.largest(self.capacity)
        free_space = self.capacity - first_item
        for waste in range(min(max_waste, free_space) + 1):
            self.steps -= 1
            for completion in self._adding_up_to(free_space - waste, first_item):
                if not self._is_dominated(completion, waste):
                    yield completion

    def _adding_up_to(self, target_sum: int, first_item: int) -> Iterator[Bin]:
        """Yield bins containing ``first_item`` plus other items whose sizes sum to ``target_sum``.

        Bins with fewer, similarly sized items come first, which saves small items for gaps that only they can fill.
        """
        if not target_sum:
            yield (first_item,)
        max_size = self.largest(target_sum)
        min_size = self.smallest(1)
        for n_items in (
            range(-(-target_sum // max_size), target_sum // min_size + 1)
            if max_size > 0
            else ()
        ):
            stack = [((first_item,), target_sum, n_items, 0)]
            while stack and self.steps > 0:
                self.steps -= 1
                selected, remainder, n_needed, last_tried = stack.pop()
                size = self.smallest(max(last_tried + 1, -(-remainder // n_needed)))
                if (
                    not 0
                    < size
                    <= min(selected[-1], remainder - (n_needed - 1) * min_size)
                ):
                    continue
                stack.append((selected, remainder, n_needed, size))
                if selected.count(size) == self.counts[size]:
                    continue
                if n_needed == 1:
                    yield (*selected, size)
                else:
                    stack.append(((*selected, size), remainder - size, n_needed - 1, 0))

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether an excluded item could be added to the bin, or replace several items or one smaller item."""
        excluded_mask = self.present
        for size, count in Counter(completion).items():
            if count == self.counts[size]:
                excluded_mask ^= 1 << size
        single_sums = multi_sums = 0
        for size in completion[1:]:
            multi_sums |= (single_sums | multi_sums) << size
            single_sums |= 1 << size
        sums = 1 | single_sums | multi_sums
        return bool(excluded_mask & multi_sums) or any(
            excluded_mask & sums << slack for slack in range(1, waste + 1)
        )
