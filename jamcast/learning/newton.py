"""Newton solver for L2-regularised multinomial logistic regression with intercepts, used for long histories.

Newton's method needs about ten passes over the examples, and each pass computes only sums.
These can therefore be aggregated in one task or across many, with the same result.

Weights are indexed by class and standardised feature, with the intercept last.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from jamcast.functions.speeds import N_CLASSES
from jamcast.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_PASSES = 60

# A fit has converged when the largest absolute gradient component is below this value.
_TOLERANCE = 1e-6
# Keeps the intercept of an unobserved class finite and the Hessian invertible.
_NUMERICAL_FLOOR = 1e-11


class Search(NamedTuple):
    """Solver state: the best flattened ``weights`` so far, their ``loss``, the next ``step`` and a convergence flag."""

    weights: np.ndarray
    loss: float
    step: np.ndarray
    converged: bool

    @classmethod
    def starting_at(cls, weights: np.ndarray) -> "Search":
        """Create the initial state, whose first pass evaluates ``weights``."""
        return cls(weights, np.inf, np.zeros_like(weights), False)


def _prior_weights(class_priors: np.ndarray, n_features: int) -> np.ndarray:
    """Return the flattened weights of the optimal intercept-only model."""
    return np.column_stack(
        [np.zeros((N_CLASSES, n_features)), np.log(class_priors + _NUMERICAL_FLOOR)]
    ).ravel()


def _inverse_std(std: np.ndarray) -> np.ndarray:
    return np.divide(1.0, std, out=np.zeros_like(std), where=std > 1e-9)


def standardise(features: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    """Centre and scale the features, setting constant ones to zero, and append an intercept column of ones."""
    return np.column_stack(
        [(features - mean) * _inverse_std(std), np.ones(len(features))]
    )


def unscale_weights(
    weights: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Convert standardised weights to coefficients and intercepts that give the same scores on raw features."""
    weights = weights.reshape(N_CLASSES, -1)
    coefficients = weights[:, :-1] * _inverse_std(std)
    return list(coefficients), weights[:, -1] - coefficients @ mean


def compute_loss_statistics(
    weights: np.ndarray,
    inputs: np.ndarray,
    labels: np.ndarray,
    with_hessian: bool = True,
) -> np.ndarray:
    """Return the count, log-loss, gradient and optional Hessian as a flat array that can be summed across batches."""
    logits = inputs @ weights.reshape(N_CLASSES, -1).T
    logits -= logits.max(axis=1, keepdims=True)
    log_probs = logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
    probs = np.exp(log_probs)
    one_hot = np.eye(N_CLASSES)[labels]
    sums = np.concatenate(
        [
            [len(inputs), -(log_probs * one_hot).sum()],
            ((probs - one_hot).T @ inputs).ravel(),
        ]
    )
    if not with_hessian:
        return sums
    weighted = (probs[:, :, None] * inputs[:, None, :]).reshape(len(inputs), -1)
    hessian = -(weighted.T @ weighted)
    block_size = inputs.shape[1]
    for start in range(0, len(hessian), block_size):
        class_block = slice(start, start + block_size)
        hessian[class_block, class_block] += weighted[:, class_block].T @ inputs
    return np.concatenate([sums, hessian.ravel()])


def advance_search(
    state: Search, sums: np.ndarray, penalty: float, tolerance: float = _TOLERANCE
) -> Search:
    """Return the next solver state after a full pass at ``weights + step``, halving the step if it overshoots."""
    trial_weights = state.weights + state.step
    n_weights = len(state.weights)
    means = sums[1:] / sums[0]
    l2_penalties = np.tile(
        np.append(np.full(n_weights // N_CLASSES - 1, penalty), 0), N_CLASSES
    )
    loss = means[0] + l2_penalties @ trial_weights**2 / 2
    gradient = means[1 : 1 + n_weights] + l2_penalties * trial_weights
    hessian = means[1 + n_weights :]
    if np.abs(gradient).max() < tolerance:
        return Search(trial_weights, loss, np.zeros(n_weights), True)
    if loss > state.loss or not len(hessian):
        return state._replace(step=state.step / 2)
    step = -np.linalg.solve(
        hessian.reshape(n_weights, n_weights)
        + np.diag(l2_penalties + _NUMERICAL_FLOOR),
        gradient,
    )
    return Search(trial_weights, loss, step, False)


def fit_regularisation_path(
    inputs: np.ndarray, labels: np.ndarray, penalties: Sequence[float]
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield each penalty with its fitted weights for in-memory examples, warm-starting from the previous fit.

    Regularised weights lie in the span of the examples. Fitting in a basis of that span gives the same
    result at lower cost, which would otherwise grow cubically with the number of related monitors.
    """
    basis, _ = np.linalg.qr(np.linalg.qr(inputs[:, :-1], mode="r").T)
    inputs = np.column_stack([inputs[:, :-1] @ basis, inputs[:, -1]])
    weights = _prior_weights(np.eye(N_CLASSES)[labels].mean(axis=0), basis.shape[1])
    for penalty in sorted(penalties, reverse=True):
        state = Search.starting_at(weights)
        for _ in range(MAX_PASSES):
            state = advance_search(
                state,
                compute_loss_statistics(state.weights + state.step, inputs, labels),
                penalty,
                _TOLERANCE / 10,
            )
            if state.converged:
                break
        weights = state.weights
        weights_by_class = weights.reshape(N_CLASSES, -1)
        yield penalty, np.column_stack(
            [weights_by_class[:, :-1] @ basis.T, weights_by_class[:, -1]]
        )
