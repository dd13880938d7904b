"""NumPy routines for training a linear classifier with positive-unlabelled (PU) learning."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_TRAINING_STEPS = 150
_LEARNING_RATE = 0.05
# L2 regularisation strength, relative to the loss of one misclassified positive row.
_L2_PENALTY = 2.0


class NegativeRisk(NamedTuple):
    """The sigmoid risk of labelling rows as negative (their mean score) and its gradient."""

    value: float
    gradient: np.ndarray


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def acceptance(rows: np.ndarray, weights: np.ndarray) -> NegativeRisk:
    score = sigmoid(rows @ weights.astype(rows.dtype))
    return NegativeRisk(float(score.mean()), (score * (1 - score)) @ rows / len(rows))


def fit_ranker(positive: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit a positive-vs-unlabelled logistic regression. The last column is the intercept.

    This needs no class prior and ranks rows as a positive-vs-negative classifier would.
    """

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        weights = weights.astype(positive.dtype)
        positive_term = sigmoid(-positive @ weights) @ positive / len(positive)
        return (
            sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled) - positive_term
        )

    initial_weights = np.zeros(positive.shape[1])
    return (
        _minimise_with_adam(compute_gradient, initial_weights, len(positive))
        if len(positive) and len(unlabelled)
        else initial_weights
    )


def estimate_prior(positive_hist: np.ndarray, unlabelled_hist: np.ndarray) -> float:
    """Estimate the fraction of positives among unlabelled rows from held-out score histograms.

    Above a high enough score only positives remain, so the ratio of the two tails is the prior.
    The threshold is chosen as in best bin estimation (Garg et al., NeurIPS 2021). The estimate is
    then reduced by its standard error: overestimating the prior admits low-quality text, while
    slightly underestimating it is harmless.
    """
    n_positive = positive_hist.sum()
    n_unlabelled = unlabelled_hist.sum()
    tail = np.cumsum(positive_hist[::-1]) / n_positive
    ratio = (np.cumsum(unlabelled_hist[::-1]) / n_unlabelled)[tail > 0] / tail[tail > 0]
    std_error = (math.sqrt(0.25 / n_positive) + math.sqrt(0.25 / n_unlabelled)) / tail[
        tail > 0
    ]
    best_bin = np.argmin(ratio + 3 * std_error)
    return float(min(ratio[best_bin], 1) / (1 + std_error[best_bin]))


def minimise_risk(
    positive: np.ndarray,
    unlabelled_risk_fn: Callable[[np.ndarray], NegativeRisk],
    prior: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimise the non-negative PU risk of Kiryo et al. (NeurIPS 2017) under the sigmoid loss.

    The risk is  prior * R(positive as +) + max(0, R(unlabelled as -) - prior * R(positive as -)).
    The difference inside max() is an unbiased estimate of the risk on negatives. A value below
    zero indicates overfitting, in which case the step performs gradient ascent on it instead.
    """

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_term = acceptance(positive, weights)
        unlabelled_term = unlabelled_risk_fn(weights)
        negative_risk = unlabelled_term.value - prior * positive_term.value
        negative_gradient = unlabelled_term.gradient - prior * positive_term.gradient
        if negative_risk < 0:
            return -negative_gradient
        return negative_gradient - prior * positive_term.gradient

    return _minimise_with_adam(compute_gradient, initial_weights, len(positive))


def _minimise_with_adam(
    gradient_fn: Callable, initial_weights: np.ndarray, n_positive: int
) -> np.ndarray:
    """Run full-batch Adam with linear learning rate decay and an L2 penalty (intercept excluded)."""
    weights = initial_weights.astype(np.float64)
    moment1 = 0.0
    moment2 = 0.0
    l2_penalty = np.append(np.full(len(weights) - 1, _L2_PENALTY / n_positive), 0)
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = gradient_fn(weights) + l2_penalty * weights
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return weights
