"""Cover tree construction over a bounded cell of unit vectors, and dual-tree traversal.

A node's children cover its points with balls of half its scale, their centres are separated by more
than that, and the first child shares its parent's centre (Beygelzimer, Kakade and Langford, 2006).
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from daybook.llm.batches import ranges, spanning_edges

# Distances derived from dot products lose half their precision near 0, so bounds are padded.
DISTANCE_TOLERANCE = 1e-6
# A dot product within this margin below a threshold is numerically indistinguishable from a tie.
FLOAT64_TOLERANCE = 4 * np.finfo(np.float64).eps
# Pruning uses single precision; this bounds its rounding error per dimension.
FLOAT32_TOLERANCE = 32 * float(np.finfo(np.float32).eps)
BLOCK_ROWS = 512


def chord_distance(cosine: float | np.ndarray) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree(NamedTuple):
    """Array-backed cover tree: points in tree order, nodes in breadth-first order from the root.

    A node covers the points in `[first, end)`, all within `radius` of its centre, point `first`.
    Its children are the nodes in `[first_child, end_child)`. A leaf is its own child.
    """

    ids: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    first: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    end_child: np.ndarray

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), *self)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        return cls(*np.load(io.BytesIO(data)).values())


def build_cover_tree(
    ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray
) -> CoverTree:
    order = np.arange(len(ids))
    spans, radii, children = [(0, len(ids))], [], []
    for node, (first, end) in enumerate(spans):
        if end - first == 1:
            radii.append(0.0)
            children.append((node, node + 1))
            continue
        members = order[first:end]
        points = vectors[members]
        radii.append(float(np.linalg.norm(points - points[0], axis=1).max()))
        centres = _assign_centres(points, radii[-1])
        order[first:end] = members[np.argsort(centres, kind="stable")]
        child_ends = (
            first + np.cumsum(np.unique(centres, return_counts=True)[1])
        ).tolist()
        children.append((len(spans), len(spans) + len(child_ends)))
        spans += zip([first, *child_ends], child_ends)
    points = ids[order], weights[order], vectors[order]
    return CoverTree(
        *points, *np.transpose(spans), np.array(radii), *np.transpose(children)
    )


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to its first covering centre, at the next power of two below `radius`."""
    centres = np.arange(len(points))
    if radius > DISTANCE_TOLERANCE:
        scale = 2.0 ** (np.ceil(np.log2(radius - DISTANCE_TOLERANCE / 2)) - 1)
        uncovered = np.ones(len(points), bool)
        for centre in range(len(points)):
            if uncovered[centre]:
                in_ball = points[centre:] @ points[centre] >= 1 - scale**2 / 2
                covered = centre + np.flatnonzero(in_ball & uncovered[centre:])
                centres[covered], uncovered[covered] = centre, False
    return centres


class DualTraversal:
    """Dual-tree search for all cross-tree point pairs with cosine similarity >= `threshold`.

    A node pair is pruned if the distance between its centres exceeds the sum of both radii and the
    distance threshold. If all its point pairs must match, it is counted without descending. Only
    the remaining pairs are expanded into their children, and leaf pairs are compared directly.
    """

    def __init__(self, left: CoverTree, right: CoverTree, threshold: float):
        point_offset = len(left.ids)
        node_offset = len(left.first)
        right = right._replace(
            first=right.first + point_offset,
            end=right.end + point_offset,
            first_child=right.first_child + node_offset,
            end_child=right.end_child + node_offset,
        )
        self._both = forest = CoverTree(*map(np.concatenate, zip(left, right)))
        self._threshold = threshold - FLOAT64_TOLERANCE
        self._distance = chord_distance(threshold)
        self._is_leaf = forest.end - forest.first == 1
        prefix_sums = np.concatenate([[0], np.cumsum(forest.weights)])
        self._weights = prefix_sums[forest.end] - prefix_sums[forest.first]
        self._credits = np.zeros(len(forest.first), np.int64)
        self._links: list[tuple[np.ndarray, np.ndarray]] = []
        self.compared = 0

        self._row_balls, column_balls = _bounding_ball_vectors(forest, self._distance)
        stack = [(0, np.array([node_offset]))]
        while stack:
            node, candidates = stack.pop()
            columns = ranges(
                forest.first_child[candidates], forest.end_child[candidates]
            )
            balls = column_balls[columns].T
            children = np.arange(forest.first_child[node], forest.end_child[node])
            for start in range(0, len(children), BLOCK_ROWS):
                stack += self._visit(
                    children[start : start + BLOCK_ROWS], columns, balls
                )

    def linked_weights(self) -> np.ndarray:
        """Return the total weight of each point's matches, for the left tree and then the right."""
        forest = self._both
        deltas = np.zeros(len(self._both.ids) + 1, np.int64)
        np.add.at(deltas, forest.first, self._credits)
        np.subtract.at(deltas, forest.end, self._credits)
        return np.cumsum(deltas[:-1])

    def hubs(self) -> np.ndarray:
        """Return the representative id of each point's connected component in the match graph."""
        forest = self._both
        linked_nodes = np.flatnonzero(self._credits)
        first = forest.first[linked_nodes]
        end = forest.end[linked_nodes]
        intra_node_edges = ranges(first, end), np.repeat(first, end - first)
        points, roots = spanning_edges(
            *map(np.concatenate, zip(intra_node_edges, *self._links))
        )
        component_ids = forest.ids.copy()
        component_ids[points] = forest.ids[roots]
        return component_ids

    def _visit(
        self, rows: np.ndarray, columns: np.ndarray, balls: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        """Evaluate a block of node pairs; return each node to expand and its remaining candidates."""
        forest = self._both
        self.compared += len(rows) * len(columns)
        overlaps = np.flatnonzero(
            self._row_balls[rows] @ balls >= 1 - len(balls) * FLOAT32_TOLERANCE
        )
        if not len(overlaps):
            return []
        rows = rows[overlaps // len(columns)]
        columns = columns[overlaps % len(columns)]
        cosines = _paired_cosines(
            forest.vectors, forest.first[rows], forest.first[columns]
        )

        is_leaf_pair = self._is_leaf[rows] & self._is_leaf[columns]
        max_distance = (
            chord_distance(cosines)
            + forest.radius[rows]
            + forest.radius[columns]
            + DISTANCE_TOLERANCE
        )
        is_linked = np.where(
            is_leaf_pair, cosines >= self._threshold, max_distance <= self._distance
        )
        # A point present in both trees always matches itself, despite rounding error in its norm.
        is_linked |= is_leaf_pair & (
            forest.ids[forest.first[rows]] == forest.ids[forest.first[columns]]
        )
        if is_linked.any():
            left, right = rows[is_linked], columns[is_linked]
            np.add.at(self._credits, left, self._weights[right])
            np.add.at(self._credits, right, self._weights[left])
            self._links.append(spanning_edges(forest.first[left], forest.first[right]))

        rows = rows[~is_linked & ~is_leaf_pair]
        columns = columns[~is_linked & ~is_leaf_pair]
        expand_row = self._is_leaf[columns] | (
            forest.radius[rows] > forest.radius[columns]
        )
        to_expand = np.where(expand_row, rows, columns)
        candidates = np.where(expand_row, columns, rows)
        order = np.argsort(to_expand, kind="stable")
        nodes, starts = np.unique(to_expand[order], return_index=True)
        return list(zip(nodes.tolist(), np.split(candidates[order], starts[1:])))


def _bounding_ball_vectors(
    tree: CoverTree, distance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build per-node row and column vectors whose dot product is >= 1 if two nodes may match.

    Padded by half the distance, two nodes are balls of radii p and q. They intersect if
    `cosine + p q + p p / 2 + q q / 2 >= 1`, which is a dot product with three extra dimensions.
    """
    padded_radii = tree.radius + (distance + DISTANCE_TOLERANCE) / 2
    shared = [tree.vectors[tree.first], padded_radii]
    half_squares = padded_radii * padded_radii / 2
    ones = np.ones_like(padded_radii)
    row_vectors = np.column_stack([*shared, half_squares, ones]).astype(np.float32)
    return row_vectors, np.column_stack([*shared, ones, half_squares]).astype(
        np.float32
    )


def _paired_cosines(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    blocks = [
        slice(start, start + BLOCK_ROWS) for start in range(0, len(left), BLOCK_ROWS)
    ]
    return np.concatenate(
        [np.vecdot(vectors[left[block]], vectors[right[block]]) for block in blocks]
    )
