"""Bin compaction: redistribute the least-loaded bins into the free space of the others.

Packing whole items wastes space when their sizes combine poorly, for example when most are just
over half a bin. Splitting items removes that limit. The plan is computed from a histogram of bin
loads, so like the cutting-stock patterns it scales with the number of distinct loads, not the
number of bins.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from typing import NamedTuple


class Move(NamedTuple):
    """The destination of units [`first`, `end`) in the concatenation of all bins of load `size`.

    Counting from `origin`, each block of `width` units goes to the next bin, starting at
    `first_bin`, and is placed after the `base` units already in that bin.
    """

    size: int
    first: int
    end: int
    origin: int
    width: int
    first_bin: int
    base: int


def plan_moves(histogram: Mapping[int, int], capacity: int, min_gap: int) -> list[Move]:
    """Assign every unit a position in the renumbered bins, using at most three moves per size.

    Gaps smaller than `min_gap` are left unfilled, and the rest are filled largest first. Total
    unused space is therefore less than `min_gap` per bin plus the capacity of one bin.
    """
    if min_gap < 1:
        raise ValueError("min_gap must be at least 1")
    fillable_sizes = [size for size in histogram if capacity - size >= min_gap]
    bins_to_remove = (
        sum((capacity - size) * histogram[size] for size in fillable_sizes) // capacity
    )

    moves = []
    source_ranges = []
    gaps = deque()
    next_bin = 0
    for size, n_bins in sorted(histogram.items()):
        n_retained = max(n_bins - bins_to_remove, 0)
        bins_to_remove -= n_bins - n_retained
        source_ranges.append((size, n_retained * size, n_bins * size))
        if n_retained:
            moves.append(Move(size, 0, n_retained * size, 0, size, next_bin, 0))
            gaps.append((size, next_bin, n_retained * (capacity - size)))
            next_bin += n_retained

    filled = 0
    for size, start, end in source_ranges:
        while start < end:
            base, first_bin, gap_capacity = gaps[0]
            move_end = min(end, start + gap_capacity - filled)
            moves.append(
                Move(
                    size,
                    start,
                    move_end,
                    start - filled,
                    capacity - base,
                    first_bin,
                    base,
                )
            )
            start, filled = move_end, (filled + move_end - start) % gap_capacity
            if not filled:
                gaps.popleft()
    return moves
