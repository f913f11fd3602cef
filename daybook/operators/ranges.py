"""Range filters on a string key that enable Parquet page skipping on sorted data."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nsmallest
from itertools import batched, chain, pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, expr, isnull

MAX_RANGES = 256
MAX_GROUPS = 20_000

# Number of trailing characters to drop when grouping keys by prefix, from finest to coarsest.
_COARSENESS = (2, 4, 6, 8, 12, 1 << 30)


def build_key_range_filter(rows: DataFrame, key: str) -> Column:
    """Build a predicate that matches null and every key in `rows`, limiting false positives.

    Keys are grouped into a bounded number of prefixes, then merged into at most `MAX_RANGES`
    ranges separated by the widest gaps. Sequential keys give narrow ranges. Scattered keys give
    wide ranges, which skip no data but never exclude a matching key.
    """
    keys = rows.select(key).dropna()
    prefixes = [
        expr(f"left({key}, length({key}) - {suffix_len})") for suffix_len in _COARSENESS
    ]
    counts = keys.select(*map(approx_count_distinct, prefixes)).first()
    finest_prefix = next(
        prefix for prefix, count in zip(prefixes, counts) if count <= MAX_GROUPS
    )
    group_bounds = keys.groupBy(finest_prefix).agg(F.min(key), F.max(key)).collect()

    intervals: list[list[str]] = []
    for low, high in sorted(group[1:] for group in group_bounds):
        if intervals and low <= intervals[-1][1]:
            intervals[-1][1] = max(intervals[-1][1], high)
        else:
            intervals.append([low, high])
    if not intervals:
        return isnull(key)
    gaps = [(before[1], after[0]) for before, after in pairwise(intervals)]
    widest_gaps = nsmallest(
        MAX_RANGES - 1, gaps, key=lambda gap: len(commonprefix(gap))
    )
    bounds = sorted(
        [intervals[0][0], *chain.from_iterable(widest_gaps), intervals[-1][1]]
    )
    # This is always true. A lambda keeps the filter out of whole-stage code generation, which
    # would put all comparisons into one method that is too large to compile.
    codegen_barrier = expr(f"forall(array({key}), value -> value <=> {key})")
    return (
        isnull(key) | expr(_in_ranges_sql(key, list(batched(bounds, 2))))
    ) & codegen_barrier


def _in_ranges_sql(key: str, ranges: Sequence[tuple[str, str]]) -> str:
    """Build a SQL predicate that nests the ranges as a binary search to limit comparisons."""
    # The bounds come from the data, so hex-encode them to prevent SQL injection.
    low, high = (
        f"string(X'{bound.encode().hex()}')" for bound in (ranges[0][0], ranges[-1][1])
    )
    in_bounds = f"{key} >= {low} AND {key} <= {high}"
    if len(ranges) == 1:
        return in_bounds
    mid = len(ranges) // 2
    return f"{in_bounds} AND ({_in_ranges_sql(key, ranges[:mid])} OR {_in_ranges_sql(key, ranges[mid:])})"
