"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best fit decreasing.

Items of equal length are interchangeable, so bins are planned in *groups* with identical contents.
Running time and group count depend only on the capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice
from typing import NamedTuple


class BinGroup(NamedTuple):
    """A group of identical bins, each holding the ``(length, count)`` pairs in ``content``."""

    bins: int
    content: tuple[tuple[int, int], ...]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack all items into bins, given the item count for each length."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    fixed_groups, remaining = fix_dominant_bins(histogram, capacity)
    return fixed_groups + best_fit_decreasing(remaining, capacity)


def fix_dominant_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], Counter]:
    """Return bins that belong to some optimal packing, along with the remaining items.

    Bin A dominates bin B with the same first item if B's items can be partitioned so that each
    subset is no longer than a distinct item of A. Swapping them never increases the bin count.
    Removing items only eliminates alternatives, so a dominant bin repeats until its items run out.
    """
    remaining, fixed_groups = +Counter(histogram), []
    while True:
        previous_count = len(fixed_groups)
        for length in sorted(remaining, reverse=True):
            while remaining[length] and (
                items := _find_dominant_bin(length, remaining, capacity)
            ):
                item_counts = Counter(items)
                num_bins = min(
                    remaining[size] // count for size, count in item_counts.items()
                )
                remaining -= Counter(
                    {size: num_bins * count for size, count in item_counts.items()}
                )
                fixed_groups.append(BinGroup(num_bins, tuple(item_counts.items())))
        if len(fixed_groups) == previous_count:
            return fixed_groups, remaining


def _find_dominant_bin(
    first: int, remaining: Counter, capacity: int
) -> list[int] | None:
    """Return a dominant bin of up to three items, including one of length ``first``, or None."""
    free_space = capacity - first
    lengths = sorted(remaining)
    feasible = lengths[: bisect_right(lengths, free_space)]

    def iter_available(candidates: Iterable[int], *reserved: int) -> Iterator[int]:
        for length in candidates:
            yield from [length] * min(
                remaining[length] - (first, *reserved).count(length), 3
            )

    def can_fit(count: int, candidates: Iterable[int]) -> bool:
        smallest = list(islice(iter_available(candidates), count))
        return len(smallest) == count and sum(smallest) <= free_space

    second = next(iter_available(reversed(feasible)), None)
    if second is None:
        return [first]
    if second == free_space or not can_fit(2, feasible):
        return [first, second]
    if can_fit(3, feasible):
        return None

    def find_largest_fit(length: int) -> int:
        return next(
            iter_available(
                reversed(feasible[: bisect_right(feasible, free_space - length)]),
                length,
            ),
            0,
        )

    # At this point, any alternative bin holds at most two additional items.
    if third := find_largest_fit(second):
        longer = feasible[bisect_right(feasible, third) :]
        return None if can_fit(2, longer) else [first, second, third]
    max_fill = max(
        length + find_largest_fit(length) for length in set(iter_available(feasible))
    )
    return [first, second] if max_fill <= second else None


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Assign each item, longest first, to the fullest bin with enough free space."""
    groups: list[tuple[int, BinGroup]] = []
    for length, num_pending in sorted(histogram.items(), reverse=True):
        while num_pending:
            index = bisect_left(groups, (length,))
            free_space, group = (
                groups.pop(index)
                if index < len(groups)
                else (capacity, BinGroup(num_pending, ()))
            )
            # The chosen bin remains the best fit after each item, so add as many as will fit.
            per_bin = min(free_space // length, num_pending)
            num_bins = min(group.bins, num_pending // per_bin)
            num_pending -= num_bins * per_bin
            insort(
                groups,
                (
                    free_space - per_bin * length,
                    BinGroup(num_bins, (*group.content, (length, per_bin))),
                ),
            )
            if group.content and num_bins < group.bins:
                insort(
                    groups, (free_space, BinGroup(group.bins - num_bins, group.content))
                )
    return [group for _, group in groups]
