"""A generalized additive model with pairwise interactions, trained by cyclic boosting.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions",
2013. Each tree uses one feature or feature pair, so a term's trees sum to a single lookup table.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    Each cycle grows one tree of `depth` per term, round-robin. `l2` regularizes the leaf values.
    """

    bins: int = 64
    pair_bins: int = 16
    n_pairs: int = 8
    cycles: int = 50
    pair_cycles: int = 25
    depth: int = 2
    learning_rate: float = 0.05
    l2: float = 2.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two binned features; `edges` holds their bin edges."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, X: np.ndarray) -> np.ndarray:
        """Return each row's flat index into the lookup table."""
        bins = [
            np.searchsorted(edges, X[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        X: np.ndarray,
        y: np.ndarray,
        settings: BoostingSettings = BoostingSettings(),
    ) -> Self:
        """Fit the main effects, then the pairwise interactions that best explain the residuals.

        Labels in `y` are 0 or 1. With no training rows, the model always predicts 0.5.
        """
        if not len(y):
            return cls(0.0, [])
        intercept = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        log_odds = np.full(len(y), intercept)
        edges = _quantile_edges(X, settings.bins)
        main_effects = [_empty_term((feature,), edges) for feature in range(X.shape[1])]
        log_odds = _boost_terms(main_effects, X, y, log_odds, settings.cycles, settings)
        interactions = _select_top_interactions(X, y, log_odds, settings)
        _boost_terms(interactions, X, y, log_odds, settings.pair_cycles, settings)
        return cls(intercept, main_effects + interactions)

    @classmethod
    def from_fields(cls, fields: dict) -> Self:
        """Deserialize a model from a nested dict of its fields, in which arrays may be lists."""
        terms = []
        for term in fields["terms"]:
            edges = tuple(map(np.array, term["edges"]))
            terms.append(Term(tuple(term["features"]), edges, np.array(term["table"])))
        return cls(fields["intercept"], terms)

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(X), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(X))
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _quantile_edges(X: np.ndarray, n_bins: int) -> list[np.ndarray]:
    """Compute each feature's bin edges, midway between each quantile and the next larger value."""
    edges = []
    for values in X.T:
        distinct = np.unique(values)
        quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
        lower_idx = np.unique(
            np.searchsorted(distinct, quantiles[quantiles < distinct[-1]])
        )
        edges.append((distinct[lower_idx] + distinct[lower_idx + 1]) / 2)
    return edges


def _empty_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(bin_edges) + 1 for bin_edges in term_edges])
    )


def _boost_terms(
    terms: list[Term],
    X: np.ndarray,
    y: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    settings: BoostingSettings,
) -> np.ndarray:
    """Add trees to the terms' lookup tables in place and return the updated log-odds."""
    cells_by_term = [term.cells(X) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term):
            hist = _histogram(cells, term.table.shape, _loss_derivatives(y, log_odds))
            step = settings.learning_rate * _grow_tree(
                hist, settings.depth, settings.l2
            )
            term.table[...] += step
            log_odds = log_odds + step.take(cells)
    return log_odds


def _loss_derivatives(
    y: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradients (residuals) and Hessians of the logistic loss."""
    probabilities = sigmoid(log_odds)
    return y - probabilities, probabilities * (1 - probabilities)


def _histogram(
    cells: np.ndarray,
    shape: tuple[int, ...],
    derivatives: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Sum the residuals and Hessians per cell, stacked along a new first axis."""
    return np.stack(
        [np.bincount(cells, d, np.prod(shape)).reshape(shape) for d in derivatives]
    )


def _gain(sums: np.ndarray, l2: float) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + l2)


def _quadrant_gains(hist: np.ndarray, l2: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the gains of the upper and lower quadrants for a split after each row and column."""
    top_left = hist.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    upper_gain = _gain(top_left, l2) + _gain(top - top_left, l2)
    lower_gain = _gain(left - top_left, l2) + _gain(total - top - left + top_left, l2)
    return upper_gain, lower_gain


def _grow_tree(hist: np.ndarray, depth: int, l2: float) -> np.ndarray:
    """Fit a regression tree to a histogram and return the Newton step for each cell.

    For feature pairs, each split is scored with a lookahead to the best splits on the other
    feature, since a pure interaction has no gain from the first split alone.
    """
    shape = hist.shape[1:]
    total = hist.reshape(2, -1).sum(axis=1, keepdims=True)
    best_gain, best_split = _gain(total, l2)[0], None
    for axis in np.flatnonzero(np.array(shape) > 1) if depth else ():
        child_gains = _quadrant_gains(
            hist.swapaxes(1, axis + 1).reshape(2, shape[axis], -1), l2
        )
        gains = sum(
            gain.max(axis=1) if depth > 1 else gain[:, -1] for gain in child_gains
        )[:-1]
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (axis, gains.argmax() + 1)
    if best_split is None:
        return np.full(shape, total[0, 0] / (total[1, 0] + l2))
    axis, split_idx = best_split
    children = np.split(hist, [split_idx], axis + 1)
    return np.concatenate(
        [_grow_tree(child, depth - 1, l2) for child in children], axis
    )


def _select_top_interactions(
    X: np.ndarray, y: np.ndarray, log_odds: np.ndarray, settings: BoostingSettings
) -> list[Term]:
    """Return the top feature pairs, ranked by their best four-quadrant split of the residuals."""
    edges = _quantile_edges(X, settings.pair_bins)
    bins = [np.searchsorted(bin_edges, values) for bin_edges, values in zip(edges, X.T)]
    derivatives = _loss_derivatives(y, log_odds)

    def score_interaction(term: Term) -> float:
        cells = np.ravel_multi_index(
            [bins[feature] for feature in term.features], term.table.shape
        )
        hist = _histogram(cells, term.table.shape, derivatives)
        return sum(_quadrant_gains(hist, settings.l2)).max()

    candidates = [
        _empty_term(pair, edges) for pair in combinations(range(X.shape[1]), 2)
    ]
    return sorted(candidates, key=score_interaction, reverse=True)[: settings.n_pairs]
