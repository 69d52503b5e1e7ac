"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookup tables, one per binned feature and one per selected feature pair. Training uses
cyclic gradient boosting: each step fits a shallow tree on one table's bins and adds it, scaled by the learning rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS, PAIR_BINS = 64, 12
MAX_INTERACTION_PAIRS = 6
FEATURE_CYCLES, PAIR_CYCLES = 60, 20
LEARNING_RATE = 0.05
TREE_DEPTH = 2

# Added to each leaf's Hessian to shrink the updates of leaves with few examples.
L2_REGULARIZATION = 10.0


@dataclass
class Term:
    """A lookup table of log odds over the bins of one feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def over(
        cls, examples: np.ndarray, features: Sequence[int], num_bins: int
    ) -> "Term":
        """Create a zero-initialised term with bin edges computed from the examples."""
        edges = tuple(
            _compute_bin_edges(examples[:, feature], num_bins) for feature in features
        )
        return cls(tuple(features), edges, np.zeros([len(cuts) + 1 for cuts in edges]))

    def cells(self, examples: np.ndarray) -> np.ndarray:
        """Return each example's flat index into the table."""
        bin_indices = [
            np.searchsorted(cuts, examples[:, feature])
            for feature, cuts in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log odds are an intercept plus the sum of its terms."""

    intercept: float
    terms: Sequence[Term]

    def predict(self, examples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        logits = np.full(len(examples), self.intercept)
        for term in self.terms:
            logits += term.table.ravel()[term.cells(examples)]
        return _sigmoid(logits)


def fit_additive_model(
    examples: np.ndarray, labels: np.ndarray, max_pairs: int = MAX_INTERACTION_PAIRS
) -> AdditiveModel:
    """Boost the main effects, then the pairwise interactions with the highest gain on the residuals.

    With no examples the model predicts 0.5. With a single class it is intercept-only and favours that class.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, [])
    logits = np.full(len(labels), intercept)
    features = range(examples.shape[1])
    main_effects = [
        Term.over(examples, [feature], FEATURE_BINS) for feature in features
    ]
    _boost(main_effects, examples, labels, logits, FEATURE_CYCLES)

    candidates = [
        Term.over(examples, pair, PAIR_BINS) for pair in combinations(features, 2)
    ]
    derivatives = _gradients_and_hessians(labels, logits)
    gains = [
        _fit_tree(*_build_histograms(term, term.cells(examples), derivatives))[1]
        for term in candidates
    ]
    interactions = [
        candidates[index]
        for index in np.argsort(gains, kind="stable")[::-1][:max_pairs]
    ]
    _boost(interactions, examples, labels, logits, PAIR_CYCLES)
    return AdditiveModel(intercept, main_effects + interactions)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Combine quantile and equal-width bin edges, so that a wide gap between two clusters also gets an edge."""
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    low, high = np.quantile(values, [0.005, 0.995])
    return np.unique(
        np.concatenate([np.quantile(values, fractions), low + fractions * (high - low)])
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _gradients_and_hessians(
    labels: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negated Hessian of each example's log likelihood."""
    probabilities = _sigmoid(logits)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histograms(
    term: Term, cells: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray]
) -> list[np.ndarray]:
    return [
        np.bincount(cells, values, term.table.size).reshape(term.table.shape)
        for values in derivatives
    ]


def _boost(
    terms: Sequence[Term],
    examples: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    cycles: int,
) -> None:
    """Boost the terms round-robin, updating their tables and `logits` in place."""
    term_cells = [(term, term.cells(examples)) for term in terms]
    for _ in range(cycles):
        for term, cells in term_cells:
            step = (
                LEARNING_RATE
                * _fit_tree(
                    *_build_histograms(
                        term, cells, _gradients_and_hessians(labels, logits)
                    )
                )[0]
            )
            term.table += step
            logits += step.ravel()[cells]


def _fit_tree(gradients: np.ndarray, hessians: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a shallow tree to a term's histograms and return the Newton step per cell and the total leaf gain."""
    return (
        _fit_main_effect_tree(gradients, hessians, TREE_DEPTH)
        if gradients.ndim == 1
        else _fit_interaction_tree(gradients, hessians)
    )


def _gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + L2_REGULARIZATION)


def _fit_main_effect_tree(
    gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, float]:
    """Split the bins greedily. A split within a run of empty bins is placed at the run's midpoint."""
    grad_sum = gradients.sum()
    hess_sum = hessians.sum()
    left_grad = np.cumsum(gradients)[:-1]
    left_hess = np.cumsum(hessians)[:-1]
    gains = _gain(left_grad, left_hess) + _gain(
        grad_sum - left_grad, hess_sum - left_hess
    )
    if not depth or not (gains > _gain(grad_sum, hess_sum)).any():
        return np.full(
            len(gradients), grad_sum / (hess_sum + L2_REGULARIZATION)
        ), _gain(grad_sum, hess_sum)
    best_splits = np.flatnonzero(gains == gains.max())
    split_point = [best_splits[len(best_splits) // 2] + 1]
    children = zip(
        np.split(gradients, split_point), np.split(hessians, split_point), strict=True
    )
    steps, gains = zip(
        *(_fit_main_effect_tree(*child, depth - 1) for child in children), strict=True
    )
    return np.concatenate(steps), sum(gains)


def _fit_interaction_tree(
    gradients: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, float]:
    """Search all pairs of splits, since in a pure interaction neither split has any gain on its own."""

    def quadrant_sums(values: np.ndarray) -> np.ndarray:
        top_left = values.cumsum(axis=0).cumsum(axis=1)
        top, left = top_left[:, -1:], top_left[-1:, :]
        return np.stack(
            [
                top_left,
                top - top_left,
                left - top_left,
                top_left[-1, -1] - top - left + top_left,
            ]
        )

    grad_sums = quadrant_sums(gradients)
    hess_sums = quadrant_sums(hessians)
    gains = _gain(grad_sums, hess_sums).sum(axis=0)
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    rows, cols = np.indices(gains.shape)
    steps = grad_sums[:, split_row, split_col] / (
        hess_sums[:, split_row, split_col] + L2_REGULARIZATION
    )
    return steps[2 * (rows > split_row) + (cols > split_col)], gains.max()
