"""A generalised additive model with pairwise interactions (after Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, each indexed by the bins of one or two features. Cyclic gradient boosting
updates the tables round-robin with shallow trees and a low learning rate, so feature order does not bias the fit.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Features = Mapping[str, np.ndarray]

# L2 regularisation added to each leaf's Hessian, which shrinks leaves supported by few rows.
_RIDGE = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: ``bins`` and ``cycles`` apply to main effects, ``pair_*`` to the top ``pairs`` interactions."""

    bins: int = 64
    cycles: int = 100
    pairs: int = 8
    pair_bins: int = 16
    pair_cycles: int = 40
    step: float = 0.05


@dataclass(frozen=True)
class Term:
    """A lookup ``table`` of log-odds, with one axis per feature, binned by ``edges``."""

    edges: dict[str, np.ndarray]
    table: np.ndarray

    def cells(self, features: Features) -> np.ndarray:
        bin_indices = [
            np.searchsorted(edges, features[name]) for name, edges in self.edges.items()
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)

    def histogram(self, cells: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(cells, values, self.table.size).reshape(self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def probability(self, features: Features) -> np.ndarray:
        return _sigmoid(
            sum(
                (term.table.ravel()[term.cells(features)] for term in self.terms),
                self.intercept,
            )
        )


def fit_additive_model(
    features: Features,
    labels: np.ndarray,
    boosting: BoostingConfig = BoostingConfig(),
    prior: float = 0.5,
) -> AdditiveModel:
    """Fit the model to binary labels. ``prior`` is one pseudo-observation, and the prediction if there are no labels."""
    base_rate = (labels.sum() + prior) / (len(labels) + 1)
    intercept = float(np.log(base_rate / (1 - base_rate)))
    log_odds = np.full(len(labels), intercept)

    def compute_derivatives() -> tuple[np.ndarray, np.ndarray]:
        probability = _sigmoid(log_odds)
        return labels - probability, probability * (1 - probability)

    def boost(
        terms: list[Term],
        cycles: int,
        fit_tree: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> list[Term]:
        for term, cells in [(term, term.cells(features)) for term in terms] * cycles:
            update = boosting.step * fit_tree(
                *(term.histogram(cells, values) for values in compute_derivatives())
            )
            term.table[...] += update
            log_odds[:] += update.ravel()[cells]
        return terms

    main_terms = [
        _init_term({name: _quantile_bin_edges(values, boosting.bins)})
        for name, values in features.items()
    ]
    main_effects = boost(main_terms, boosting.cycles, _fit_univariate_tree)
    residual, curvature = compute_derivatives()

    def score_pair(term: Term) -> float:
        cells = term.cells(features)
        residual_sums = term.histogram(cells, residual)
        return float(
            (
                residual_sums
                * _fit_interaction_tree(residual_sums, term.histogram(cells, curvature))
            ).sum()
        )

    pair_edges = {
        name: _quantile_bin_edges(values, boosting.pair_bins)
        for name, values in features.items()
    }
    pairs = sorted(
        (_init_term(dict(pair)) for pair in combinations(pair_edges.items(), 2)),
        key=score_pair,
        reverse=True,
    )
    return AdditiveModel(
        intercept,
        main_effects
        + boost(pairs[: boosting.pairs], boosting.pair_cycles, _fit_interaction_tree),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _init_term(edges: dict[str, np.ndarray]) -> Term:
    return Term(
        edges, np.zeros([len(feature_edges) + 1 for feature_edges in edges.values()])
    )


def _quantile_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each at the midpoint of two adjacent observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_indices = np.unique(
        np.searchsorted(np.cumsum(counts), np.arange(1, n_bins) * len(values) / n_bins)
    )
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _gain(residual: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return residual**2 / (curvature + _RIDGE)


def _fit_univariate_tree(
    residual: np.ndarray, curvature: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Fit a tree of the given ``depth`` to one feature and return the Newton step for each bin."""
    if depth == 0 or len(residual) == 1:
        return np.full(len(residual), residual.sum() / (curvature.sum() + _RIDGE))
    cum_grad = np.cumsum(residual)
    cum_hess = np.cumsum(curvature)
    split = 1 + np.argmax(
        (
            _gain(cum_grad, cum_hess)
            + _gain(cum_grad[-1] - cum_grad, cum_hess[-1] - cum_hess)
        )[:-1]
    )
    children = (slice(split), slice(split, None))
    return np.concatenate(
        [
            _fit_univariate_tree(residual[child], curvature[child], depth - 1)
            for child in children
        ]
    )


def _fit_interaction_tree(residual: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Fit a tree with one split on each of two features and return the Newton step for each cell."""

    def sum_quadrants(values: np.ndarray) -> np.ndarray:
        top_left = values.cumsum(0).cumsum(1)
        top, left = top_left[:, -1:], top_left[-1:, :]
        return np.stack(
            [
                top_left,
                top - top_left,
                left - top_left,
                top_left[-1, -1] - top - left + top_left,
            ]
        )

    grad_sums = sum_quadrants(residual)
    hess_sums = sum_quadrants(curvature)
    split_row, split_col = np.unravel_index(
        np.argmax(_gain(grad_sums, hess_sums).sum(0)), residual.shape
    )
    rows, columns = np.indices(residual.shape)
    return (grad_sums / (hess_sums + _RIDGE))[
        2 * (rows > split_row) + (columns > split_col), split_row, split_col
    ]
