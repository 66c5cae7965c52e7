"""Sparse multinomial logistic regression with FTRL-Proximal (McMahan et al., KDD 2013) and temperature scaling."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tickloom.llm.arrays import Groups, lengths_to_segment_ids

SparseVector = tuple[np.ndarray, np.ndarray]

_TEMPERATURES = np.geomspace(1 / 8, 8, 241)


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL-Proximal hyperparameters.

    Attributes:
        alpha, beta: The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
        l1, l2: Elastic-net penalties; ``l1`` keeps the weights of uninformative features at exactly zero.
        min_steps: Minimum number of mini-batch updates. Small datasets train beyond ``epochs`` to reach it.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    batch_size: int = 32
    epochs: int = 2
    min_steps: int = 150
    seed: int = 0


def fit_weights(
    examples: Sequence[SparseVector],
    labels: np.ndarray,
    shape: tuple[int, int],
    settings: FtrlSettings,
) -> np.ndarray:
    """Fit a weight matrix of ``shape`` (features, classes) to sparse ``(feature indices, values)`` examples."""
    z = np.zeros(shape, np.float32)
    grad_sq_sum = np.zeros(shape, np.float32)
    rng = np.random.default_rng(settings.seed)
    num_batches = math.ceil(len(examples) / settings.batch_size)
    for _ in range(
        max(settings.epochs, math.ceil(settings.min_steps / num_batches))
        if num_batches
        else 0
    ):
        for batch in np.array_split(rng.permutation(len(examples)), num_batches):
            active_features, matrix = _to_dense_batch([examples[row] for row in batch])
            weights = _solve_weights(
                z[active_features], grad_sq_sum[active_features], settings
            )
            errors = softmax(matrix @ weights)
            errors[np.arange(len(batch)), labels[batch]] -= 1
            gradients = matrix.T @ errors
            prev_norm = np.sqrt(grad_sq_sum[active_features])
            grad_sq_sum[active_features] += gradients**2
            z[active_features] += (
                gradients
                - (np.sqrt(grad_sq_sum[active_features]) - prev_norm)
                / settings.alpha
                * weights
            )
    return _solve_weights(z, grad_sq_sum, settings)


def _solve_weights(
    z: np.ndarray, grad_sq_sum: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    """Return the weights that minimise the cumulative linearised loss plus the proximal and elastic-net penalties."""
    soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
    return -soft_thresholded / (
        (settings.beta + np.sqrt(grad_sq_sum)) / settings.alpha + settings.l2
    )


def _to_dense_batch(examples: Sequence[SparseVector]) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's active feature indices and a dense matrix of the batch over those features."""
    features, values = (np.concatenate(part) for part in zip(*examples))
    feature_groups = Groups(features)
    matrix = np.zeros((len(examples), len(feature_groups)), np.float32)
    matrix[
        lengths_to_segment_ids([len(indices) for indices, _ in examples]),
        feature_groups.labels(),
    ] = values
    return features[feature_groups.first_rows()], matrix


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises held-out log loss (Guo et al., 2017), or 1 if there are no examples.

    Label smoothing equivalent to one example prevents overconfidence on a small held-out set with no errors.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    target_logits = (1 - smoothing) * logits[
        np.arange(len(labels)), labels
    ] + smoothing * logits.mean(axis=1)
    losses = [
        (np.logaddexp.reduce(logits / temp, axis=1) - target_logits / temp).sum()
        for temp in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
