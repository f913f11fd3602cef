"""MinHash over all word spans of a text, and near-duplicate alignment of two spans.

The Cartesian tree of a text's shingle hashes has the minimum hash at its root, and the trees of
the subarrays to its left and right as children. Every run of shingles that lies within a node's
span and includes its centre has that centre's hash as its min-hash. One *compact window* therefore
represents all those runs, and a text of n words has only about 2n / t windows of at least t words
(Peng, Wang and Deng, 2023).
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from math import inf
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import xxhash

from daybook.llm.batches import ranges

_BLOCK_CELLS = 1 << 18
_ROUNDING_TOLERANCE = 1e-6
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
# 64-bit and 32-bit golden ratio constants: odd multipliers that scatter consecutive integers.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MULTIPLIER = np.uint64(0x9E3779B9)
_POSITION_MULTIPLIER_INVERSE = np.uint64(pow(0x9E3779B9, -1, 1 << 32))


def word_hashes(text: bytes) -> np.ndarray:
    """Split the text on ASCII whitespace and return a 32-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh32_intdigest, text.split()), np.uint32)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` word hashes."""
    n_shingles = max(len(words) - width + 1, 0)
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(width):
        hashes += words[offset : offset + n_shingles]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def rehash(shingles: np.ndarray, seed: int) -> np.ndarray:
    """Rehash shingles with one of several independent permutations, selected by `seed`."""
    return shingles * np.uint64(xxhash.xxh64_intdigest(b"", seed) | 1)


def run_hashes(shingles: np.ndarray, width: int) -> np.ndarray:
    """Return an order-independent rolling hash of each run of `width` shingles."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    return prefix_sums[width:] - prefix_sums[:-width]


def compact_windows(
    hashes: np.ndarray,
    positions: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the Cartesian tree nodes that span at least `width` hashes, for a batch of texts.

    `starts` and `ends` delimit each text's hashes, and `positions` is relative to each text's
    start. Returns each node's centre, and the first and last start of the runs of `width` hashes
    that have their minimum there. The trees are built level by level. Ties are broken by hashed
    position, so the tree stays shallow even for a text consisting of one repeated word.
    """
    keys = np.append(
        hashes & ~_LOW_32_MASK | positions * _POSITION_MULTIPLIER & _LOW_32_MASK,
        np.uint64(0),
    )
    levels = [np.empty((3, 0), np.int64)]
    while (wide_enough := ends - starts >= width).any():
        starts = starts[wide_enough]
        ends = ends[wide_enough]
        min_keys = np.minimum.reduceat(
            keys[: ends[-1] + 1], _interleave_arrays(starts, ends)
        )[::2]
        centre_positions = min_keys * _POSITION_MULTIPLIER_INVERSE & _LOW_32_MASK
        centres = starts + (centre_positions - positions[starts]).astype(np.int64)
        first = np.maximum(starts, centres - width + 1)
        last = np.minimum(centres, ends - width)
        levels.append(np.stack([centres, first, last]))
        starts = _interleave_arrays(starts, centres + 1)
        ends = _interleave_arrays(centres, ends)
    return tuple(np.hstack(levels))


class Match(NamedTuple):
    """Half-open shingle ranges in two texts; `shared` counts the aligned, matching shingles."""

    start: int
    end: int
    source_start: int
    source_end: int
    shared: int

    @property
    def similarity(self) -> float:
        total_length = self.end - self.start + self.source_end - self.source_start
        return self.shared / (total_length - self.shared)


class _ChainLink(NamedTuple):
    """An exact match, its predecessor's index (`before`), and its chain's `earliest` start.

    A chain is similar enough if it has a surplus: more shared shingles than the threshold requires.
    `worth` is the chaining score: the maximum surplus of a chain ending at this run, plus the
    threshold times the sum of its two end offsets.
    """

    run: Match
    before: int | None
    earliest: int
    worth: float


def find_similar_spans(
    query: np.ndarray, source: np.ndarray, shift: int, min_length: int, threshold: float
) -> Iterator[tuple[int, int, float]]:
    """Yield `query` spans of at least `min_length` shingles with a near-duplicate in `source`.

    Exact matches are chained across gaps of any length. A chain qualifies if the Jaccard similarity
    of its two shingle sets, which is yielded with the span, meets the threshold. Spans may overlap.
    `shift` is the expected offset of `query` in `source`, used to resolve ambiguous alignments.
    """
    runs = list(_find_exact_matches(query, source, shift))
    if sum(run.shared for run in runs) < int(threshold * min_length):
        return
    covered_start = len(query)
    links = _links(runs, threshold)
    for link in reversed(links):
        if link.earliest >= covered_start or link.run.end - link.earliest < min_length:
            continue
        for match in reversed(list(_iter_chains(links, link, threshold))):
            length = min(match.end - match.start, match.source_end - match.source_start)
            if match.start >= covered_start or length < min_length:
                break
            similarity = match.similarity
            if threshold <= similarity < 1:
                query_set = set(query[match.start : match.end].tolist())
                source_set = set(source[match.source_start : match.source_end].tolist())
                similarity = len(query_set & source_set) / len(query_set | source_set)
            if similarity >= threshold:
                yield match.start, match.end, similarity
                covered_start = match.start


def estimate_shift(query: np.ndarray, source: np.ndarray) -> int:
    """Estimate the offset of `query` in `source` as the most common offset of shared shingles.

    The inputs must share at least one shingle.
    """
    _, query_idx, source_idx = np.intersect1d(query, source, return_indices=True)
    return int(np.bincount(source_idx - query_idx + len(query)).argmax()) - len(query)


def may_repeat(
    in_source: np.ndarray,
    is_target: np.ndarray,
    is_first: np.ndarray,
    min_length: int,
    threshold: float,
    positions: np.ndarray | None = None,
) -> np.ndarray:
    """Check whether each source could match a span of the text containing an `is_target` shingle.

    `in_source` and `positions` have one row per source: which of the text's shingles the source
    contains, and their first and last positions in it. `is_first` marks each shingle's first
    occurrence in the text. A span from `find_similar_spans` starts and ends with shingles in the
    source, and each check here uses an upper bound on its similarity, so there are no false
    negatives.
    """
    indices = np.arange(len(is_target))
    latest_start = np.minimum(
        indices - min_length + 1,
        np.maximum.accumulate(np.where(is_target, indices, -1)),
    )

    def max_gain(start_scores: np.ndarray, end_scores: np.ndarray) -> np.ndarray:
        prefix_min = np.minimum.accumulate(
            np.where(in_source, start_scores, np.inf), axis=-1
        )
        return (
            end_scores
            - prefix_min.take(latest_start, axis=-1, mode="clip")
            + _ROUNDING_TOLERANCE
        )

    n_shared = np.cumsum(in_source, axis=-1)
    surplus = n_shared - threshold * indices
    valid_ends = (
        in_source & (latest_start >= 0) & (max_gain(surplus, surplus) >= threshold - 1)
    )
    if positions is not None and valid_ends.any():
        first_scores, last_scores = (
            surplus + threshold * (n_shared - positions[..., side]) for side in (0, 1)
        )
        valid_ends &= max_gain(last_scores, first_scores) >= threshold - 1
    if not is_first.all() and valid_ends.any():
        miss_penalty = -threshold * np.cumsum(is_first & ~in_source, axis=-1)
        valid_ends &= max_gain(miss_penalty, miss_penalty) >= (
            threshold - 1
        ) * np.cumsum(is_first & in_source, axis=-1)
    return valid_ends.any(axis=-1)


class ShingleIndex:
    """Inverted index from each shingle to the spans that contain it and its positions in them."""

    def __init__(self, spans: Sequence[np.ndarray]) -> None:
        shingles = np.concatenate(spans)
        span_ids = np.repeat(
            np.arange(len(spans), dtype=np.int32), list(map(len, spans))
        )
        positions = np.concatenate(
            [np.arange(len(span), dtype=np.int32) for span in spans]
        )
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        span_ids = span_ids[order]
        positions = positions[order]
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (span_ids[1:] != span_ids[:-1])
        self._shingles = shingles[is_first]
        self._numbers = span_ids[is_first]
        self._places = np.column_stack(
            [positions[is_first], positions[np.roll(is_first, -1)]]
        )

    def first_holders(self, shingles: np.ndarray) -> np.ndarray:
        return self._numbers[self._shingles.searchsorted(shingles)]

    def holders(
        self, shingles: np.ndarray, id_limit: int, min_shared: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of span ids below `id_limit` with at least `min_shared` of the shingles.

        Each span comes with the first and last position of every shingle in it, or -1 if absent.
        """
        distinct, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        starts, ends = (
            self._shingles.searchsorted(distinct, side) for side in ("left", "right")
        )
        postings = ranges(starts, ends)
        span_ids = self._numbers[postings]
        columns = np.repeat(np.arange(len(distinct)), ends - starts)
        candidates = np.flatnonzero(
            np.bincount(span_ids, counts[columns])[:id_limit] >= min_shared
        )
        block_size = max(_BLOCK_CELLS // len(shingles), 1)
        for offset in range(0, len(candidates), block_size):
            block = candidates[offset : offset + block_size]
            in_block = np.isin(span_ids, block)
            positions = np.full((len(block), len(distinct), 2), -1, np.int32)
            rows = block.searchsorted(span_ids[in_block])
            positions[rows, columns[in_block]] = self._places.take(
                postings[in_block], axis=0
            )
            yield block, positions.take(inverse, axis=1)


def _interleave_arrays(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()


def _find_exact_matches(
    query: np.ndarray, source: np.ndarray, shift: int
) -> Iterator[Match]:
    if not len(query) or not len(source):
        return
    positions = np.clip(np.arange(len(query)) + shift, 0, len(source) - 1)
    mismatches = np.flatnonzero(source[positions] != query)
    order = np.argsort(source, kind="stable")
    positions[mismatches] = order.take(
        np.searchsorted(source[order], query[mismatches]), mode="clip"
    )
    matched = source[positions] == query
    extends_run = matched[:-1] & matched[1:] & (np.diff(positions) == 1)
    starts = np.flatnonzero(matched & ~np.append(False, extends_run))
    ends = np.flatnonzero(matched & ~np.append(extends_run, False)) + 1
    for start, end, source_start in zip(
        starts.tolist(), ends.tolist(), positions[starts].tolist()
    ):
        yield Match(start, end, source_start, source_start + end - start, end - start)


def _links(runs: Sequence[Match], threshold: float) -> list[_ChainLink]:
    """Link each run to the highest-scoring run that precedes it in both texts.

    `frontier` is the Pareto frontier of candidate predecessors: the later a run ends in the
    source, the higher its score.
    """
    links, frontier = [], []
    for run_idx, run in enumerate(runs):
        n_eligible = bisect_right(frontier, (run.source_start, inf))
        _, score, prev_idx = frontier[n_eligible - 1] if n_eligible else (0, -inf, None)
        new_chain_score = threshold * (run.start + run.source_start)
        score = max(score, new_chain_score) + (1 + threshold) * run.shared
        links.append(
            _ChainLink(
                run,
                prev_idx,
                links[prev_idx].earliest if n_eligible else run.start,
                score,
            )
        )
        insert_idx = bisect_right(frontier, (run.source_end, inf))
        if not insert_idx or frontier[insert_idx - 1][1] < score:
            dominated_end = bisect_right(frontier, score, key=itemgetter(1))
            frontier[insert_idx:dominated_end] = [(run.source_end, score, run_idx)]
    return links


def _iter_chains(
    links: Sequence[_ChainLink], link: _ChainLink, threshold: float
) -> Iterator[Match]:
    """Yield the chains ending at `link`, from the shortest to the longest that has a surplus."""
    tail, n_shared = link.run, 0
    min_score = threshold * (tail.end + tail.source_end) - _ROUNDING_TOLERANCE
    while link.worth + (1 + threshold) * n_shared >= min_score:
        n_shared += link.run.shared
        yield Match(
            link.run.start, tail.end, link.run.source_start, tail.source_end, n_shared
        )
        if link.before is None:
            return
        link = links[link.before]
