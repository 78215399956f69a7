"""Batched softmax regression, run within each task to fit the hourly per-target classifiers.

Each model has only a few dozen examples, too few to justify even one NumPy call per step. Models
of equal shape are therefore batched along a leading axis and optimised with vectorised L-BFGS.
They remain independent: a model's weights do not depend on the rest of its batch.
"""

import numpy as np

from jamcast.functions.speeds import N_CLASSES
from jamcast.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

PADDING = -1
MAX_ITERATIONS = 100
TOLERANCE = 1e-6

_LBFGS_HISTORY_SIZE = 10
_MAX_HALVINGS = 30
_SUFFICIENT_DECREASE = 1e-4
_STEPS_PER_CHECK = 5


def _batch_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return one inner product per model, shaped to broadcast against the weights."""
    return left.reshape(len(left), 1, -1) @ right.reshape(len(right), -1, 1)


def _reciprocal(values: np.ndarray) -> np.ndarray:
    """Return the reciprocal of each positive value, and zero elsewhere."""
    return np.divide(1.0, values, out=np.zeros_like(values), where=values > 1e-300)


def _log_loss(
    weights: np.ndarray, inputs: np.ndarray, label_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's loss and gradient. ``label_weights`` is one-hot by class and example, scaled by 1 / n."""
    logits = weights @ inputs.transpose(0, 2, 1)
    logits -= logits.max(axis=1, keepdims=True)
    # Clip to avoid slow denormal numbers; smaller values are negligible relative to the top class.
    exp_logits = np.exp(np.maximum(logits, -200))
    normaliser = exp_logits.sum(axis=1, keepdims=True)
    sample_weights = label_weights.sum(axis=1, keepdims=True)
    loss = _batch_dot(sample_weights, np.log(normaliser)) - _batch_dot(
        label_weights, logits
    )
    return loss, (exp_logits * (sample_weights / normaliser) - label_weights) @ inputs


def _descent_direction(
    gradient: np.ndarray, history: list[tuple], scale: np.ndarray
) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for step, gradient_delta, inverse_curvature in reversed(history):
        alphas.append(inverse_curvature * _batch_dot(step, direction))
        direction -= alphas[-1] * gradient_delta
    direction *= scale
    for step, gradient_delta, inverse_curvature in history:
        direction += (
            alphas.pop() - inverse_curvature * _batch_dot(gradient_delta, direction)
        ) * step
    return direction


def _line_search(
    weights: np.ndarray,
    loss: np.ndarray,
    gradient: np.ndarray,
    step: np.ndarray,
    data: tuple,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Armijo backtracking per model and return the step, loss and gradient. The step is zero on failure."""
    new_loss, new_gradient = _log_loss(weights + step, *data)
    for factor in [0.5] * _MAX_HALVINGS + [0.0]:
        rejected = np.flatnonzero(
            ~(new_loss <= loss + _SUFFICIENT_DECREASE * _batch_dot(step, gradient))
        )
        if not rejected.size:
            break
        step[rejected] *= factor
        retry_result = _log_loss(
            weights[rejected] + step[rejected], *(array[rejected] for array in data)
        )
        new_loss[rejected], new_gradient[rejected] = retry_result
    return step, new_loss, new_gradient


def _minimise(inputs: np.ndarray, label_weights: np.ndarray) -> np.ndarray:
    """Return the weights after up to ``MAX_ITERATIONS`` L-BFGS steps from zero. Converged or stalled models stop early."""
    fitted_weights = np.zeros((len(inputs), N_CLASSES, inputs.shape[2]))
    active_indices, weights, data, history = (
        np.arange(len(inputs)),
        fitted_weights.copy(),
        (inputs, label_weights),
        [],
    )
    loss, gradient = _log_loss(weights, *data)
    scale = _reciprocal(np.sqrt(_batch_dot(gradient, gradient)))
    for iteration in range(1, MAX_ITERATIONS + 1):
        direction = _descent_direction(gradient, history, scale)
        step, loss, new_gradient = _line_search(
            weights, loss, gradient, direction, data
        )
        weights = weights + step
        gradient_delta = new_gradient - gradient
        gradient = new_gradient
        fitted_weights[active_indices] = weights

        curvature = _batch_dot(step, gradient_delta)
        history = [*history, (step, gradient_delta, _reciprocal(curvature))][
            -_LBFGS_HISTORY_SIZE:
        ]
        scale = np.where(
            curvature > 0,
            curvature * _reciprocal(_batch_dot(gradient_delta, gradient_delta)),
            scale,
        )

        if iteration % _STEPS_PER_CHECK == 0:
            is_active = (np.abs(gradient).max(axis=(1, 2)) > TOLERANCE) & step.any(
                axis=(1, 2)
            )
            if not is_active.any():
                break
            state = active_indices, weights, loss, gradient, scale, *data
            active_indices, weights, loss, gradient, scale, *data = (
                array[is_active] for array in state
            )
            history = [tuple(array[is_active] for array in entry) for entry in history]
    return fitted_weights


def fit_softmax_batch(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit multinomial logistic regressions without intercept or penalty; return coefficients for unscaled features.

    ``features`` has axes (model, example, feature) and ``labels`` has axes (model, example),
    right-padded with ``PADDING``. Features are scaled to unit standard deviation for training,
    and constant features get zero weight, as in Spark ML.
    """
    is_valid = (labels != PADDING)[:, :, None]
    has_variance = ((features != features[:, :1]) & is_valid).any(axis=1, keepdims=True)
    scale = (
        _reciprocal(features.std(axis=1, keepdims=True, where=is_valid)) * has_variance
    )
    label_weights = (
        labels[:, None, :] == np.arange(N_CLASSES)[:, None]
    ) / is_valid.sum(axis=1, keepdims=True)
    weights = _minimise(features * scale, label_weights)

    # Weights of unseen classes differ only by rounding error. Equalise them so ties go to the lowest class.
    is_unseen = ~label_weights.any(axis=2, keepdims=True)
    first_unseen_weights = np.take_along_axis(
        weights, is_unseen.argmax(axis=1, keepdims=True), axis=1
    )
    return np.where(is_unseen, first_unseen_weights, weights) * scale


def predict(coefficients: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return one model's predicted class for each vector along the last axis of ``features``.

    Terms are summed left to right, as Spark does at serving time, so both break ties the same way.
    """
    return np.cumsum(features[..., None, :] * coefficients, axis=-1)[..., -1].argmax(
        axis=-1
    )
