"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

A sample's log-odds are a sum of entries from small lookup tables: one per binned feature and one
per selected feature pair. The tables can be plotted directly.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 64
PAIR_BINS = 16
# Added to each leaf's Hessian sum to shrink updates for leaves with few samples or confident
# predictions.
L2_REGULARIZATION = 5.0


@dataclass(frozen=True)
class Term:
    """A lookup table over one or two features, each binned by its ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, samples: np.ndarray, features: tuple[int, ...], num_bins: int
    ) -> "Term":
        edges = tuple(_bin_edges(samples[:, feature], num_bins) for feature in features)
        return cls(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's flat index into the lookup table."""
        bin_indices = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted binary classifier consisting of an intercept and additive terms."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_rounds: int = 60,
        learning_rate: float = 0.1,
        pairs: int = 6,
    ) -> "AdditiveModel":
        """Fit 0/1 labels by cyclic boosting: main effects first, then the strongest interactions.

        Each round updates every term in turn by a small step from a depth-2 tree, so correlated
        features share their effect. With no training samples, the model always predicts 0.5.
        """
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return cls(intercept, ())
        trainer = _BoostingTrainer(samples, labels, np.full(len(labels), intercept))
        features = range(samples.shape[1])
        main_effects = [Term.blank(samples, (feature,), BINS) for feature in features]
        trainer.run(main_effects, num_rounds, learning_rate)
        candidates = [
            Term.blank(samples, pair, PAIR_BINS) for pair in combinations(features, 2)
        ]
        interactions = sorted(
            candidates, key=trainer.interaction_strength, reverse=True
        )[:pairs]
        trainer.run(interactions, num_rounds, learning_rate)
        return cls(intercept, (*main_effects, *interactions))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _logistic(log_odds)


@dataclass
class _BoostingTrainer:
    rows: np.ndarray
    labels: np.ndarray
    log_odds: np.ndarray

    def run(self, terms: list[Term], num_rounds: int, learning_rate: float) -> None:
        term_cells = [(term, term.cells(self.rows)) for term in terms]
        for _ in range(num_rounds):
            for term, cell_indices in term_cells:
                hist = self._histogram(term, cell_indices)
                step = learning_rate * (
                    _fit_single_feature_tree(hist, 2)
                    if hist.ndim == 2
                    else _fit_pairwise_tree(hist)
                )
                np.add(term.table, step, out=term.table)
                self.log_odds += step.ravel()[cell_indices]

    def interaction_strength(self, term: Term) -> float:
        """Score a feature pair by the loss reduction from fitting one tree to it."""
        return _find_best_splits(self._histogram(term, term.cells(self.rows)))[0]

    def _histogram(self, term: Term, cell_indices: np.ndarray) -> np.ndarray:
        """Sum the residuals and log-loss Hessians in each cell."""
        predicted = _logistic(self.log_odds)
        weights = (self.labels - predicted, predicted * (1 - predicted))
        sums = [
            np.bincount(cell_indices, weight, term.table.size) for weight in weights
        ]
        return np.reshape(sums, (2, *term.table.shape))


def _fit_single_feature_tree(hist: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return the Newton step for each bin."""
    if depth == 0 or hist.shape[1] == 1:
        return np.full(hist.shape[1], _leaf_value(hist))
    split = int(_split_gains(hist)[:-1].argmax()) + 1
    return np.concatenate(
        [
            _fit_single_feature_tree(child, depth - 1)
            for child in np.split(hist, [split], axis=1)
        ]
    )


def _fit_pairwise_tree(hist: np.ndarray) -> np.ndarray:
    """Return per-cell Newton steps from the best tree that splits one feature, then the other."""
    step = np.zeros(hist.shape[1:])
    orientations = [(hist, step), (hist.transpose(0, 2, 1), step.T)]
    oriented_hist, step_view = max(
        orientations, key=lambda orientation: _find_best_splits(orientation[0])[0]
    )
    _, root_split, child_splits = _find_best_splits(oriented_hist)
    for rows, child_split in zip(
        (slice(root_split), slice(root_split, None)), child_splits
    ):
        for columns in (slice(child_split), slice(child_split, None)):
            step_view[rows, columns] = _leaf_value(oriented_hist[:, rows, columns])
    return step


def _find_best_splits(hist: np.ndarray) -> tuple[float, int, list[int]]:
    """Return the gain, the root split on the first feature and the child splits on the second."""
    left_sums = hist.cumsum(axis=1)
    child_gains = [_split_gains(left_sums), _split_gains(left_sums[:, -1:] - left_sums)]
    gains = child_gains[0].max(axis=1) + child_gains[1].max(axis=1)
    best_index = int(gains.argmax())
    return (
        float(gains[best_index]),
        best_index + 1,
        [int(child[best_index].argmax()) + 1 for child in child_gains],
    )


def _split_gains(hist: np.ndarray) -> np.ndarray:
    """Return the gain of splitting after each bin on the last axis; the last bin means no split."""
    left = hist.cumsum(axis=-1)
    right = left[..., -1:] - left
    return left[0] ** 2 / (left[1] + L2_REGULARIZATION) + right[0] ** 2 / (
        right[1] + L2_REGULARIZATION
    )


def _leaf_value(hist: np.ndarray) -> float:
    return hist[0].sum() / (hist[1].sum() + L2_REGULARIZATION)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return quantile bin edges, plus equal-width edges to preserve resolution in sparse tails."""
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -40, 40)))
