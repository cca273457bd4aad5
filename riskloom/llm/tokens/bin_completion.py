"""Bin completion (Korf, 2002): branch-and-bound bin packing that minimises the bin count for one task's items.

Each step takes the largest remaining item and branches over the undominated completions of its bin, fullest first.
A branch is pruned when its waste plus a lower bound on the remaining waste cannot beat the incumbent. Best-fit
decreasing provides the initial incumbent, and completes partial solutions during the search to improve it.

Sets of sizes and sums are stored as bitsets in Python integers.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

Bin = tuple[int, ...]

MAX_DEAD_ENDS = 300

# Rerun the bound check and best fit each time a path's item count shrinks to this fraction, keeping their cost linear.
_RECHECK_FRACTION = 0.8


class _RemainingItems:
    """The items that are not packed yet, as a count per size."""

    def __init__(self, sizes: list[int], capacity: int):
        self.capacity, self.n_items = capacity, len(sizes)
        self.counts = Counter(sizes)
        self.present = sum(1 << size for size in self.counts)

    def change(self, sizes: Bin, delta: int) -> None:
        """Add ``delta`` to the count of each size: positive to restore items, negative to remove them."""
        self.n_items += delta * len(sizes)
        for size in sizes:
            self.counts[size] += delta
            self.present = (
                self.present | 1 << size
                if self.counts[size]
                else self.present & ~(1 << size)
            )

    def largest(self, limit: int) -> int:
        """Return the largest size up to ``limit``, or 0 if there is none."""
        return max((self.present & (2 << limit) - 1).bit_length() - 1, 0)

    def descending(self, limit: int) -> Iterator[int]:
        """Yield the distinct sizes up to ``limit`` in descending order."""
        while limit := self.largest(limit):
            yield limit
            limit -= 1

    def unavoidable_waste(self) -> int:
        """Return a lower bound on waste: the space left beside large items even if small items could be split."""
        waste = surplus = 0
        for residual in range((self.capacity + 1) // 2):
            surplus += residual * (
                self.counts[residual] - self.counts[self.capacity - residual]
            )
            waste = waste + max(-surplus, 0)
            surplus = max(surplus, 0)
        return waste

    def best_fit(self) -> list[Bin]:
        """Return a best-fit decreasing packing of the remaining items, without removing them."""
        bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
        residual_mask = 1 << self.capacity
        for size in self.descending(self.capacity):
            for _ in range(self.counts[size]):
                feasible_mask = residual_mask >> size
                residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
                bin_items = (
                    bins_by_residual[residual].pop() if residual < self.capacity else []
                )
                if bin_items and not bins_by_residual[residual]:
                    residual_mask ^= 1 << residual
                bin_items.append(size)
                bins_by_residual[residual - size].append(bin_items)
                residual_mask |= 1 << residual - size
        return [
            tuple(bin_items) for bins in bins_by_residual.values() for bin_items in bins
        ]

    def completions(self) -> Iterator[Bin]:
        """Yield the undominated bins containing the largest item, in order of increasing waste."""
        largest_item = self.largest(self.capacity)
        residual = self.capacity - largest_item
        self.change((largest_item,), -1)
        best_single = self.largest(residual)
        # An exact fit dominates every other completion, and any item dominates completions with a smaller total.
        candidates = (
            {}
            if best_single == residual
            else {size: self.counts[size] for size in self.descending(residual)}
        )
        self.change((largest_item,), 1)

        sums = _SubsetSums(candidates, residual)
        for total in range(residual, best_single, -1):
            for completion in sums.subsets(total):
                if not _is_dominated(completion, residual - total, candidates):
                    yield (largest_item, *completion)
        if not best_single:
            yield (largest_item,)
        elif not _is_dominated((best_single,), residual - best_single, candidates):
            yield (largest_item, best_single)


class _SubsetSums:
    """A subset-sum table for totals up to ``limit``. The sizes in ``counts`` must be in descending order."""

    def __init__(self, counts: dict[int, int], limit: int):
        self._items = list(counts.items())
        full_mask = (2 << limit) - 1
        self._reachable = [1]
        for size, count in reversed(self._items):
            sums = self._reachable[-1]
            for _ in range(0 if sums == full_mask else min(count, limit // size)):
                sums |= sums << size & full_mask
            self._reachable.append(sums)
        self._reachable.reverse()

    def subsets(self, total: int) -> Iterator[Bin]:
        """Yield the multisets that sum to ``total``, those with larger items first."""
        stack = [((), 0, total)]
        while stack:
            subset, index, remaining = stack.pop()
            if not remaining:
                yield subset
            elif self._reachable[index] >> remaining & 1:
                while self._items[index][0] > remaining:
                    index += 1
                size, count = self._items[index]
                for n_copies in range(min(count, remaining // size) + 1):
                    stack.append(
                        (
                            subset + (size,) * n_copies,
                            index + 1,
                            remaining - size * n_copies,
                        )
                    )


def _is_dominated(completion: Bin, slack: int, counts: dict[int, int]) -> bool:
    """Return whether an excluded item fits in the bin, either as an addition or replacing a subset no larger in sum."""
    sums, multi_item_sums = 1, 0
    for size in completion:
        multi_item_sums |= (sums - 1) << size
        sums |= sums << size
    slack_mask = (1 << slack) - 1
    return any(
        (multi_item_sums >> size & 1 or sums << slack >> size & slack_mask)
        and count > completion.count(size)
        for size, count in counts.items()
    )


@dataclass
class _Branch:
    options: Iterator[Bin]
    waste: int
    reviewed_at: int


def pack_bins(
    sizes: list[int], capacity: int, max_dead_ends: int = MAX_DEAD_ENDS
) -> list[Bin]:
    """Pack items with sizes from 1 to ``capacity``, and return the item sizes in each bin.

    The result is never worse than best-fit decreasing. It is optimal unless the search reaches ``max_dead_ends``.
    """
    remaining = _RemainingItems(sizes, capacity)
    total_size = sum(sizes)
    incumbent = remaining.best_fit()
    min_waste = remaining.unavoidable_waste()
    path: list[Bin] = []
    branches = [_Branch(remaining.completions(), 0, remaining.n_items)]
    dead_ends = 0
    while dead_ends < max_dead_ends and min_waste <= (
        max_waste := (len(incumbent) - 1) * capacity - total_size
    ):
        branch = branches[-1]
        bin_items = next(branch.options, None)
        if (
            bin_items is None
            or (waste := branch.waste + capacity - sum(bin_items)) > max_waste
        ):
            if not path:
                break
            branches.pop()
            remaining.change(path.pop(), 1)
            dead_ends += 1
            continue

        remaining.change(bin_items, -1)
        should_recheck = remaining.n_items <= _RECHECK_FRACTION * branch.reviewed_at
        if should_recheck and waste + remaining.unavoidable_waste() > max_waste:
            remaining.change(bin_items, 1)
            dead_ends += 1
            continue
        path.append(bin_items)
        if should_recheck:
            incumbent = min(incumbent, path + remaining.best_fit(), key=len)
        options = remaining.completions() if remaining.n_items else iter(())
        branches.append(
            _Branch(
                options,
                waste,
                remaining.n_items if should_recheck else branch.reviewed_at,
            )
        )
    return incumbent
