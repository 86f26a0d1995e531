"""A linear classifier trained on positive and unlabelled (PU) examples (Kiryo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEPS = 400
LEARNING_RATE = 0.1

_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class Examples:
    """A sparse COO feature matrix, with positive and unlabelled example counts for each row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    positives: np.ndarray
    unlabelled: np.ndarray


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def non_negative_risk(
    margins: np.ndarray, examples: Examples, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative risk under sigmoid loss and its gradient with respect to `margins`.

    The risk on negatives is the risk on unlabelled examples minus the contribution of the positives
    among them, whose proportion is `prior`. A negative estimate can only result from overfitting,
    so it is clipped to zero.
    """
    scores = sigmoid(margins)
    pos_weights = prior * examples.positives / examples.positives.sum()
    neg_weights = examples.unlabelled / examples.unlabelled.sum() - pos_weights
    negative_risk = np.sum(neg_weights * scores)
    risk = np.sum(pos_weights * (1 - scores)) + max(negative_risk, 0)
    return float(risk), (neg_weights * (negative_risk > 0) - pos_weights) * scores * (
        1 - scores
    )


def fit(
    examples: Examples, n_features: int, prior: float, l1_penalty: float
) -> np.ndarray:
    """Minimise the L1-regularised risk with Adam and return the weights, with the bias last.

    Feature weights are kept non-negative so that unrelated content cannot cancel a positive signal.
    """
    weights = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        contributions = weights[examples.columns] * examples.values
        margins = weights[-1] + np.bincount(
            examples.rows, contributions, len(examples.positives)
        )
        _, margin_grads = non_negative_risk(margins, examples, prior)
        entry_grads = margin_grads[examples.rows] * examples.values
        feature_grads = np.bincount(examples.columns, entry_grads, n_features)
        gradient = np.append(feature_grads + l1_penalty, margin_grads.sum())
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MOMENTUM) * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - _SCALE_MOMENTUM**step)) + 1e-12
        weights -= LEARNING_RATE * first_moment / (1 - _MOMENTUM**step) / denominator
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights
