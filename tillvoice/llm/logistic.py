"""Logistic regression on soft targets, for training sets of bounded size."""

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tillvoice.llm.ragged import runs

_BUCKETS_AT_ONCE = 1 << 16


class Features(NamedTuple):
    """Per-row ``dense`` features and L2-normalised sparse features, stored as hash ``buckets``."""

    dense: np.ndarray
    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def only_dense(cls, dense: np.ndarray) -> "Features":
        return cls(dense, np.zeros(0, np.int64), np.zeros(len(dense) + 1, np.int64))

    @property
    def scale(self) -> np.ndarray:
        return 1 / np.sqrt(np.maximum(np.diff(self.bounds), 1))

    def portions(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield chunks of rows with their buckets and bounds, to keep temporary arrays small."""
        for chunk in runs(np.diff(self.bounds), _BUCKETS_AT_ONCE):
            bounds = self.bounds[chunk.start : chunk.stop + 1]
            yield chunk, self.buckets[bounds[0] : bounds[-1]].astype(
                np.int64
            ), bounds - bounds[0]


class LinearModel(NamedTuple):
    bias: float
    dense: np.ndarray
    buckets: np.ndarray

    def log_odds(self, features: Features) -> np.ndarray:
        sparse_scores = np.zeros(len(features.dense))
        for chunk, buckets, bounds in features.portions():
            non_empty = np.diff(bounds) > 0
            sparse_scores[chunk][non_empty] = np.add.reduceat(
                self.buckets[buckets], bounds[:-1][non_empty]
            )
        return self.bias + features.dense @ self.dense + sparse_scores * features.scale


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: Features,
    targets: np.ndarray,
    num_buckets: int = 0,
    dense_penalty: float = 0.01,
    bucket_penalty: float = 1.0,
) -> LinearModel:
    """Fit a model by minimising L2-regularised cross-entropy against the probabilities ``targets``."""
    bucket_offset = 1 + features.dense.shape[1]
    penalty = np.repeat([dense_penalty, bucket_penalty], [bucket_offset, num_buckets])
    scale = features.scale

    def as_model(weights: np.ndarray) -> LinearModel:
        return LinearModel(
            float(weights[0]), weights[1:bucket_offset], weights[bucket_offset:]
        )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = as_model(weights).log_odds(features)
        errors = sigmoid(log_odds) - targets
        bucket_gradient = np.zeros(num_buckets)
        for chunk, buckets, bounds in features.portions():
            np.add.at(
                bucket_gradient,
                buckets,
                np.repeat(errors[chunk] * scale[chunk], np.diff(bounds)),
            )
        gradient = np.concatenate(
            [[errors.sum()], errors @ features.dense, bucket_gradient]
        )
        loss = np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
        return loss + 0.5 * np.sum(penalty * weights**2), gradient + penalty * weights

    return as_model(_minimise_lbfgs(objective, np.zeros(len(penalty))))


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, max_steps: int = 150
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=10)
    for _ in range(max_steps):
        direction = -_apply_inverse_hessian(gradient, history)
        for step in 0.5 ** np.arange(40):
            new_loss, new_gradient = objective(params + step * direction)
            if new_loss <= loss + 1e-4 * step * _dot(gradient, direction):
                break
        if loss - new_loss <= 1e-5 * (1 + loss):
            break
        history.append((step * direction, new_gradient - gradient))
        params = params + step * direction
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / (1 + np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append(_dot(param_delta, result) / _dot(param_delta, grad_delta))
        result -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    result *= _dot(param_delta, grad_delta) / _dot(grad_delta, grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (
            alpha - _dot(grad_delta, result) / _dot(param_delta, grad_delta)
        ) * param_delta
    return result


def _dot(one: np.ndarray, other: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threading overhead dominates at this vector size."""
    return np.einsum("i,i", one, other)
