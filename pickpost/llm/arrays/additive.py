"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, each indexed by the bins of one or two features. The tables
are trained by cyclic gradient boosting, using shallow trees restricted to each table's features.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

SINGLE_BINS, PAIR_BINS = 256, 16
LEARNING_RATE = 0.05

# Minimum samples per leaf, and the L2 regularization term added to each leaf's Hessian.
LEAF_ROWS, RIDGE = 3, 1.0

# A split's gain (twice the log-likelihood improvement) must exceed this threshold.
MIN_SPLIT_GAIN = 0.5


@dataclass(frozen=True)
class Term:
    """Lookup table of log-odds contributions for each combination of its features' bins."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], bin_edges: list[np.ndarray]) -> "Term":
        term_edges = tuple(bin_edges[feature] for feature in features)
        return cls(
            features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, num_rounds: int, num_pairs: int
    ) -> "AdditiveModel":
        """Boost the main effects, then the pairwise interactions that best explain the residuals."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(rows):
            return cls(intercept, ())
        logits, features = np.full(len(rows), intercept), range(rows.shape[1])
        fine_edges, coarse_edges = (
            [_compute_bin_edges(column, bins) for column in rows.T]
            for bins in (SINGLE_BINS, PAIR_BINS)
        )
        main_effects = [Term.blank((feature,), fine_edges) for feature in features]
        logits = _boost(main_effects, rows, labels, logits, num_rounds)

        def compute_gain(term: Term) -> float:
            sums = _build_histogram(term, term.cells(rows), labels, logits)
            return float((_fit_tree(sums) * sums[0]).sum())

        candidates = [
            Term.blank(pair, coarse_edges) for pair in combinations(features, 2)
        ]
        interactions = sorted(candidates, key=compute_gain, reverse=True)[:num_pairs]
        _boost(interactions, rows, labels, logits, num_rounds)
        return cls(intercept, (*main_effects, *interactions))

    def probability(self, rows: np.ndarray) -> np.ndarray:
        logits = np.full(len(rows), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(rows))
        return _logistic(logits)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges at quantile midpoints, plus a uniform grid to separate rare outliers."""
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, num_bins), method="nearest")
    )
    grid = np.linspace(quantiles[0], quantiles[-1], PAIR_BINS)[1:-1]
    return np.union1d((quantiles[1:] + quantiles[:-1]) / 2, grid)


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    num_rounds: int,
) -> np.ndarray:
    """Update each term's table in place with one shallow tree per round, and return the new logits."""
    cells_by_term = [term.cells(rows) for term in terms]
    for _ in range(num_rounds):
        for term, cells in zip(terms, cells_by_term):
            step = LEARNING_RATE * _fit_tree(
                _build_histogram(term, cells, labels, logits)
            )
            term.table[...] += step
            logits = logits + step.take(cells)
    return logits


def _build_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, logits: np.ndarray
) -> np.ndarray:
    """Return the gradient sum, Hessian sum and row count for each cell of a term."""
    probabilities = _logistic(logits)
    weights = (labels - probabilities, probabilities * (1 - probabilities), None)
    sums = [np.bincount(cells, weight, term.table.size) for weight in weights]
    return np.reshape(sums, (3, *term.table.shape))


def _fit_tree(sums: np.ndarray) -> np.ndarray:
    """Fit a tree with up to four leaves to a histogram and return the Newton step for each cell."""
    return _fit_intervals(sums, depth=2) if sums.ndim == 2 else _fit_quadrants(sums)


def _fit_intervals(sums: np.ndarray, depth: int) -> np.ndarray:
    left = sums.cumsum(axis=1)
    right = left[:, -1:] - left
    gains = _leaf_gain(left) + _leaf_gain(right) - _leaf_gain(left[:, -1])
    gains[np.minimum(left[2], right[2]) < LEAF_ROWS] = 0
    if not depth or gains.max() <= MIN_SPLIT_GAIN:
        return _fit_leaf(sums)
    # Tied gains indicate a run of empty bins, so split at its midpoint.
    best_splits = np.flatnonzero(gains == gains.max())
    halves = np.split(sums, [best_splits[len(best_splits) // 2] + 1], axis=1)
    return np.concatenate([_fit_intervals(half, depth - 1) for half in halves])


def _fit_quadrants(sums: np.ndarray) -> np.ndarray:
    """Choose both splits jointly, since an interaction may not be visible in either feature alone."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:]
    total = top_left[:, -1:, -1:]
    quadrants = np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=1,
    )
    gains = np.where(
        quadrants[2].min(axis=0) >= LEAF_ROWS,
        _leaf_gain(quadrants).sum(axis=0) - _leaf_gain(total),
        0,
    )
    if gains.max() <= MIN_SPLIT_GAIN:
        return _fit_leaf(sums)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    halves = np.split(sums, [row + 1], axis=1)
    return np.block(
        [list(map(_fit_leaf, np.split(half, [column + 1], axis=2))) for half in halves]
    )


def _fit_leaf(sums: np.ndarray) -> np.ndarray:
    return np.full(sums.shape[1:], sums[0].sum() / (sums[1].sum() + RIDGE))


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + RIDGE)
