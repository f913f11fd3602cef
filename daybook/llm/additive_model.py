"""A generalized additive model with pairwise interactions (Lou et al., 2013).

The log odds are an intercept plus one lookup table entry per feature and per selected feature pair.
The tables are learned by cyclic gradient boosting, fitting shallow trees to one term at a time.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. The L2 `penalty` is added to each leaf's Hessian to shrink small leaves."""

    bins: int = 64
    pairs: int = 6
    feature_cycles: int = 80
    pair_cycles: int = 40
    learning_rate: float = 0.1
    penalty: float = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: interior bin `edges` per feature and a table of log odds by bin per term."""

    features: list[str]
    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, values: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, values.T)
        ]

    def score(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        bins = self.bins(values)
        log_odds = np.full(len(values), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)

    def to_json(self) -> str:
        fields = vars(self) | {"tables": list(self.tables.items())}
        return json.dumps(fields, default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> AdditiveModel:
        fields = json.loads(text)
        tables = {tuple(term): np.array(table) for term, table in fields["tables"]}
        edges = list(map(np.array, fields["edges"]))
        return cls(fields["features"], edges, fields["intercept"], tables)


def fit(
    features: Sequence[str],
    values: np.ndarray,
    labels: np.ndarray,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    With no training rows, every score is 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    edges = [_quantile_bin_edges(column, boosting.bins) for column in values.T]
    model = AdditiveModel(list(features), edges, intercept, {})
    bins = model.bins(values)
    log_odds = np.full(len(labels), intercept)

    def build_histograms(term: Term) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's cell index and the per-cell sums of residuals and Hessians."""
        shape = [len(edges[feature]) + 1 for feature in term]
        cell_indices = np.ravel_multi_index([bins[feature] for feature in term], shape)
        probabilities = _sigmoid(log_odds)
        weights = (labels - probabilities, probabilities * (1 - probabilities))
        sums = [np.bincount(cell_indices, weight, np.prod(shape)) for weight in weights]
        return cell_indices, np.reshape(sums, [2, *shape])

    def boost(terms: Sequence[Term], cycles: int) -> None:
        for term in list(terms) * cycles:
            cell_indices, sums = build_histograms(term)
            fit_tree = _fit_univariate_tree if len(term) == 1 else _fit_interaction_tree
            step = boosting.learning_rate * fit_tree(sums, boosting.penalty)
            model.tables[term] = model.tables.get(term, 0) + step
            np.add(log_odds, step.ravel()[cell_indices], out=log_odds)

    def score_interaction(pair: Term) -> float:
        _, sums = build_histograms(pair)
        return float((sums[0] * _fit_interaction_tree(sums, boosting.penalty)).sum())

    nonconstant_features = [
        feature for feature, feature_edges in enumerate(edges) if len(feature_edges)
    ]
    boost([(feature,) for feature in nonconstant_features], boosting.feature_cycles)
    ranked_pairs = sorted(
        combinations(nonconstant_features, 2), key=score_interaction, reverse=True
    )
    boost(ranked_pairs[: boosting.pairs], boosting.pair_cycles)
    return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _quantile_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return edges for roughly equal-frequency bins, each the midpoint of two observed values."""
    distinct, counts = np.unique(column, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= num_bins:
        return midpoints
    indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, num_bins) * len(column) / num_bins
    )
    return midpoints[np.unique(np.minimum(indices, len(midpoints) - 1))]


def _gain(sums: np.ndarray, penalty: float) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + penalty)


def _leaf_value(sums: np.ndarray, penalty: float) -> np.ndarray:
    """Return a single Newton step shared by all cells in the leaf."""
    return np.full(sums.shape[1:], sums[0].sum() / (sums[1].sum() + penalty))


def _fit_univariate_tree(
    sums: np.ndarray, penalty: float, depth: int = 2
) -> np.ndarray:
    """Fit a greedy tree on one feature and return its value for each bin."""
    if depth == 0 or sums.shape[1] == 1:
        return _leaf_value(sums, penalty)
    cumulative = sums.cumsum(axis=1)
    left_sums = cumulative[:, :-1]
    right_sums = cumulative[:, -1:] - cumulative[:, :-1]
    split_index = 1 + int(
        np.argmax(_gain(left_sums, penalty) + _gain(right_sums, penalty))
    )
    children = np.split(sums, [split_index], axis=1)
    return np.concatenate(
        [_fit_univariate_tree(child, penalty, depth - 1) for child in children]
    )


def _fit_interaction_tree(sums: np.ndarray, penalty: float) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return its value per cell."""
    cumulative = sums.cumsum(axis=1).cumsum(axis=2)
    top_left = cumulative[:, :-1, :-1]
    top = cumulative[:, :-1, -1:]
    left = cumulative[:, -1:, :-1]
    bottom_right = cumulative[:, -1:, -1:] - top - left + top_left
    gains = sum(
        _gain(quadrant, penalty)
        for quadrant in (top_left, top - top_left, left - top_left, bottom_right)
    )
    row, column = np.add(np.unravel_index(np.argmax(gains), gains.shape), 1)
    return np.block(
        [
            [
                _leaf_value(quadrant, penalty)
                for quadrant in np.split(row_block, [column], axis=2)
            ]
            for row_block in np.split(sums, [row], axis=1)
        ]
    )
