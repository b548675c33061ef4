"""A generalized additive classifier with pairwise interactions, trained by cyclic boosting.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions"
(KDD 2013). The log-odds are a sum of lookup tables, each indexed by the bins of one or two features.
Boosting cycles through the tables and adds to each a shallow tree fitted on that table's features.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

N_BINS = 32

_LEARNING_RATE = 0.1

# Added to each leaf's Hessian sum to shrink the values of small leaves toward zero.
_L2_REGULARIZATION = 5.0


@dataclass(frozen=True)
class AdditiveModel:
    """A model with per-feature bin ``edges`` and log-odds ``tables`` keyed by feature indices."""

    edges: Sequence[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_cycles: int = 40,
        n_pairs: int = 6,
    ) -> "AdditiveModel":
        """Fit a model to a feature matrix with one row per example and binary ``labels``.

        Main effects are fitted first, then the ``n_pairs`` interactions that best explain the
        residuals. If either class is absent, the model always predicts the smoothed positive rate.
        """
        n_features = features.shape[1]
        n_positive = int(labels.sum())
        intercept = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
        if n_positive in (0, len(labels)):
            return cls([np.empty(0)] * n_features, intercept)
        model = cls([_bin_edges(column) for column in features.T], intercept)
        bins = model._bins(features)
        model._boost([(i,) for i in range(n_features)], bins, labels, n_cycles)
        grad_hess = _gradients_and_hessians(model._log_odds(bins), labels)
        strengths = {
            pair: _interaction_strength(
                model._sums(pair, model._cells(pair, bins), grad_hess)
            )
            for pair in combinations(range(n_features), 2)
        }
        top_pairs = sorted(strengths, key=strengths.get, reverse=True)[:n_pairs]
        model._boost(top_pairs, bins, labels, n_cycles)
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return _logistic(self._log_odds(self._bins(features)))

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.array(list(map(np.searchsorted, self.edges, features.T)))

    def _log_odds(self, bins: np.ndarray) -> np.ndarray:
        contributions = (
            table[*bins[list(term)]] for term, table in self.tables.items()
        )
        return sum(contributions, np.full(bins.shape[1], self.intercept))

    def _shape(self, term: tuple[int, ...]) -> list[int]:
        return [len(self.edges[i]) + 1 for i in term]

    def _cells(self, term: tuple[int, ...], bins: np.ndarray) -> np.ndarray:
        return np.ravel_multi_index(bins[list(term)], self._shape(term))

    def _sums(
        self, term: tuple[int, ...], cells: np.ndarray, grad_hess: np.ndarray
    ) -> np.ndarray:
        """Build a term's histogram, with per-cell gradient and Hessian sums on the last axis."""
        shape = self._shape(term)
        sums = [np.bincount(cells, values, np.prod(shape)) for values in grad_hess]
        return np.stack(sums, -1).reshape(*shape, 2)

    def _boost(
        self,
        terms: Sequence[tuple[int, ...]],
        bins: np.ndarray,
        labels: np.ndarray,
        n_cycles: int,
    ) -> None:
        self.tables.update({term: np.zeros(self._shape(term)) for term in terms})
        log_odds = self._log_odds(bins)
        cells = {term: self._cells(term, bins) for term in terms}
        for _ in range(n_cycles):
            for term in terms:
                hist = self._sums(
                    term, cells[term], _gradients_and_hessians(log_odds, labels)
                )
                step = _LEARNING_RATE * (
                    _fit_main_effect_tree(hist)
                    if len(term) == 1
                    else _fit_interaction_tree(hist)
                )
                self.tables[term] += step
                log_odds += step.ravel()[cells[term]]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _gradients_and_hessians(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    probs = _logistic(log_odds)
    return np.array([labels - probs, probs * (1 - probs)])


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantiles of the distinct values, so one frequent value cannot dominate the bins."""
    return np.unique(
        np.quantile(np.unique(values), np.arange(1, N_BINS) / N_BINS, method="lower")
    )


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] / (sums[..., 1] + _L2_REGULARIZATION)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] * _leaf_value(sums)


def _fit_main_effect_tree(hist: np.ndarray, depth: int = 2) -> np.ndarray:
    """Greedily fit a tree on one feature and return the leaf value for each bin."""
    if not depth or len(hist) == 1:
        return np.full(len(hist), _leaf_value(hist.sum(axis=0)))
    left_sums = np.cumsum(hist, axis=0)
    split = 1 + np.argmax(_gain(left_sums[:-1]) + _gain(left_sums[-1] - left_sums[:-1]))
    return np.concatenate(
        [
            _fit_main_effect_tree(child, depth - 1)
            for child in (hist[:split], hist[split:])
        ]
    )


def _quadrant_sums(hist: np.ndarray) -> np.ndarray:
    """Return the four quadrant sums for every pair of split points on two features."""
    top_left = hist.cumsum(axis=0).cumsum(axis=1)
    top = top_left[:, -1:]
    left = top_left[-1:]
    total = top_left[-1, -1]
    return np.array(
        [[top_left, top - top_left], [left - top_left, total - top - left + top_left]]
    )


def _interaction_strength(hist: np.ndarray) -> float:
    """Return the extra gain of the best two-feature split over the best single-feature split."""
    gains = _gain(_quadrant_sums(hist)).sum(axis=(0, 1))
    return gains.max() - max(gains[-1].max(), gains[:, -1].max())


def _fit_interaction_tree(hist: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits each of two features once and return each cell's leaf value."""
    leaves = _quadrant_sums(hist)
    split_row, split_col = np.unravel_index(
        _gain(leaves).sum(axis=(0, 1)).argmax(), hist.shape[:2]
    )
    rows, cols = np.indices(hist.shape[:2])
    return _leaf_value(leaves[:, :, split_row, split_col])[
        1 * (rows > split_row), 1 * (cols > split_col)
    ]
