"""Column generation solver for the cutting-stock problem over a histogram of item sizes.

Implements the method of Gilmore and Gomory (1961). Its cost depends on the number of distinct sizes
and the capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]

# The LP solver stops once the solution is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 1e-5
PIVOTS_PER_SIZE = 40


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> dict[Pattern, int]:
    """Return the number of bins to fill with each size pattern to pack exactly the given items.

    The LP relaxation's bin counts are rounded down. This leaves less than one bin's worth of items
    per pattern, and those remaining items are packed with first-fit decreasing.
    """
    sizes = np.array(sorted(histogram, reverse=True), dtype=np.int64)
    if not len(sizes):
        return {}
    if not 0 < sizes[-1] <= sizes[0] <= capacity:
        raise ValueError(f"sizes must lie between 1 and {capacity}")
    remaining = np.array([histogram[size] for size in sizes.tolist()], dtype=np.int64)
    patterns, bin_counts = solve_relaxation(sizes, remaining, capacity)

    plan: Counter[Pattern] = Counter()
    for pattern, fractional_bins in zip(patterns, bin_counts):
        used = pattern > 0
        n_bins = min(
            int(fractional_bins + 1e-6), int((remaining[used] // pattern[used]).min())
        )
        remaining -= n_bins * pattern
        plan[tuple(np.repeat(sizes, pattern).tolist())] += n_bins
    plan.update(_first_fit(np.repeat(sizes, remaining).tolist(), capacity))
    return dict(sorted((+plan).items(), reverse=True))


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning the patterns (one per row) and fractional bin counts.

    Minimises the number of bins with the revised simplex method, starting from single-size
    patterns. Each iteration solves a knapsack subproblem to find the highest-value pattern at the
    dual prices, which enters the basis if its value exceeds one bin. Every iterate is feasible, so
    reaching the iteration limit may give a suboptimal packing but never drops an item.
    """
    copies = np.minimum(capacity // sizes, demand)
    patterns = np.diag(copies)
    basis_inv = np.diag(1 / copies)
    bin_counts = demand / copies
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        value, entering = solve_knapsack(sizes, basis_inv.sum(axis=0), capacity)
        if value <= 1 + OPTIMALITY_GAP:
            break
        direction = basis_inv @ entering
        candidates = np.flatnonzero(direction > 1e-7)
        # Break ratio-test ties by the largest pivot to keep the inverse numerically stable.
        leaving = candidates[
            np.argmin((bin_counts[candidates] + 1e-9) / direction[candidates])
        ]
        step = bin_counts[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        bin_counts = np.maximum(bin_counts - step * direction, 0)
        basis_inv -= np.outer(direction, pivot_row)
        patterns[leaving], basis_inv[leaving], bin_counts[leaving] = (
            entering,
            pivot_row,
            step,
        )
    return patterns, bin_counts


def solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Solve the unbounded knapsack by dynamic programming; return its value and count per size."""
    # The best value for `space` is at index `capacity + space`. The -inf padding before it
    # excludes items that do not fit.
    best_values = np.concatenate([np.full(capacity, -np.inf), np.zeros(capacity + 1)])
    last_item = [-1] * (capacity + 1)
    offsets = capacity - sizes
    for space in range(int(sizes.min()), capacity + 1):
        candidate_values = best_values[space:][offsets] + prices
        item = candidate_values.argmax()
        if candidate_values[item] > 0:
            best_values[capacity + space], last_item[space] = (
                candidate_values[item],
                item,
            )

    pattern = np.zeros(len(sizes), np.int64)
    space = capacity
    while (item := last_item[space]) >= 0:
        pattern[item] += 1
        space -= sizes[item]
    return float(best_values[-1]), pattern


def _first_fit(item_sizes: list[int], capacity: int) -> list[Pattern]:
    bins: list[list[int]] = []
    free_space = np.full(len(item_sizes) + 1, capacity)
    for size in item_sizes:
        bin_idx = int(np.argmax(free_space[: len(bins) + 1] >= size))
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(size)
        free_space[bin_idx] -= size
    return list(map(tuple, bins))
