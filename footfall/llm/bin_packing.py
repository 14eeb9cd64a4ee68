"""Bin packing on a size histogram: dominance reduction (Martello and Toth 1990), then best fit.

Identical bins are represented as one *pattern* with a count. Running time therefore depends only on
the capacity, and the result is the same as placing the items one at a time.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

# At most this many items of one size can affect whether a bin of up to three items is dominant.
_MAX_RELEVANT_COPIES = 4


class BinPattern(NamedTuple):
    """``n_bins`` identical bins, where ``sizes`` maps each item size to its count per bin."""

    sizes: Counter[int]
    n_bins: int


def pack(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack items into bins, given the number of items of each size."""
    fixed_bins, remaining = fix_dominant_bins(counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def fix_dominant_bins(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter[int]]:
    """Return bins of up to three items that belong to an optimal packing, and the remaining counts.

    Among the sets that can share a bin with an item, A dominates B if B can be partitioned into
    subsets that each fit in place of one member of A. Swapping them never requires an extra bin, so
    a set that dominates all alternatives is fixed, and repeated while enough items remain.
    """
    remaining = Counter(counts)
    available = []
    patterns = []

    def refresh_available(size: int) -> None:
        copies = [size] * min(remaining[size], _MAX_RELEVANT_COPIES)
        available[bisect_left(available, size) : bisect_right(available, size)] = copies

    for size in sorted(remaining):
        refresh_available(size)
    for size in sorted(remaining, reverse=True):
        while remaining[size]:
            del available[bisect_left(available, size)]
            dominant_sizes = _find_dominant_partners(available, capacity - size)
            insort(available, size)
            if dominant_sizes is None:
                break
            sizes = Counter([size, *dominant_sizes])
            patterns.append(
                BinPattern(
                    sizes,
                    min(remaining[item_size] // n for item_size, n in sizes.items()),
                )
            )
            for item_size, n in sizes.items():
                remaining[item_size] -= n * patterns[-1].n_bins
                refresh_available(item_size)
    return patterns, +remaining


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Place each item, in decreasing size order, into the fullest bin that can hold it.

    That bin remains the best fit for further items of the same size until they no longer fit.
    """
    # Open bins sorted by residual capacity, initialized with enough empty bins for the worst case.
    residuals = [capacity]
    patterns = [BinPattern(Counter(), sum(counts.values()))]

    def insert_pattern(residual: int, pattern: BinPattern) -> None:
        if pattern.n_bins:
            patterns.insert(bisect_right(residuals, residual), pattern)
            insort(residuals, residual)

    for size, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            best_idx = bisect_left(residuals, size)
            residual, (sizes, n_bins) = residuals.pop(best_idx), patterns.pop(best_idx)
            n_per_bin = min(residual // size, n_remaining)
            n_filled = min(n_remaining // n_per_bin, n_bins)
            insert_pattern(
                residual - n_per_bin * size,
                BinPattern(sizes + Counter({size: n_per_bin}), n_filled),
            )
            insert_pattern(residual, BinPattern(sizes, n_bins - n_filled))
            n_remaining -= n_per_bin * n_filled
    return [pattern for pattern in patterns if pattern.sizes]


def _find_dominant_partners(available: list[int], residual: int) -> list[int] | None:
    """Return the sizes in sorted ``available`` that provably fill ``residual`` best, or None."""
    n_fitting = bisect_right(available, residual)
    if not n_fitting:
        return []
    largest = available[n_fitting - 1]
    if largest == residual:
        return [largest]
    if n_fitting >= 3 and sum(available[:3]) <= residual:
        return None
    if not _has_pair_sum_between(available, largest, residual):
        return [largest]
    # The largest item and its largest feasible partner dominate unless two larger partners fit.
    n_compatible = bisect_right(available, residual - largest, hi=n_fitting - 1)
    next_pair = available[n_compatible : n_compatible + 2]
    if n_compatible and (len(next_pair) < 2 or sum(next_pair) > residual):
        return [largest, available[n_compatible - 1]]
    return None


def _has_pair_sum_between(sizes: list[int], low: int, high: int) -> bool:
    """Return whether any two items in sorted ``sizes`` have a sum in ``(low, high]``."""
    left = 0
    while left < len(sizes) and 2 * sizes[left] <= high:
        right = bisect_right(sizes, high - sizes[left]) - 1
        if right > left and sizes[left] + sizes[right] > low:
            return True
        left = bisect_right(sizes, sizes[left])
    return False
