"""Fitting small linear models to a bounded sample of labelled documents."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, xxhash64

from tillhouse.llm.documents import doc_id

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_labels(labels: DataFrame, label_column: str, limit: int) -> DataFrame:
    """Sample up to `limit` rows of `doc_id` and `label` by hashing the id.

    Null ids and null or negative labels are dropped. An id with multiple labels gets the highest.
    """
    valid_df = labels.select(
        doc_id(), col(label_column).cast("int").alias("label")
    ).dropna()
    valid_df = valid_df.where("label >= 0")
    # Prefilter to the lowest hashes before sorting; otherwise every task would send `limit` rows.
    (num_ids,) = valid_df.agg(approx_count_distinct("doc_id")).first()
    hash_fraction = xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_df = valid_df.where(hash_fraction * num_ids <= 1.5 * limit + 100)
    deduplicated_df = sampled_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    return deduplicated_df.orderBy(xxhash64("doc_id")).limit(limit)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    objective: Objective, initial_params: np.ndarray, max_iterations: int = 200
) -> np.ndarray:
    """Minimise a smooth function with L-BFGS. `objective` must return its value and gradient."""
    params, history = initial_params, deque(maxlen=10)
    value, gradient = objective(params)
    for _ in range(max_iterations):
        direction = -_inverse_hessian_times(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(params + step_size * direction)
            if new_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
        step = step_size * direction
        gradient_delta = new_gradient - gradient
        if not value - new_value > 1e-7 * max(abs(value), 1):
            break
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
        params = params + step
        value = new_value
        gradient = new_gradient
    return params


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - gradient_delta @ result / (step @ gradient_delta)) * step
    return result


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression on dense features."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float
    ) -> LogisticModel:
        """Fit with Platt's label smoothing to avoid overconfidence on separable data."""
        num_positives = labels.sum()
        num_negatives = len(labels) - num_positives
        targets = np.where(
            labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
        )
        feature_means = features.sum(axis=0) / max(len(labels), 1)

        def build_model(params: np.ndarray) -> LogisticModel:
            return cls(params[1:], params[0] - feature_means @ params[1:])

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            logits = build_model(params).logits(features)
            weights = params[1:]
            errors = sigmoid(logits) - targets
            loss = (np.logaddexp(0, logits) - targets * logits).sum()
            weight_gradient = (
                errors.astype(features.dtype) @ features - errors.sum() * feature_means
            )
            loss += penalty / 2 * weights @ weights
            return loss, np.append(errors.sum(), weight_gradient + penalty * weights)

        return build_model(
            minimise(compute_loss_and_gradient, np.zeros(features.shape[1] + 1))
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (features @ self.weights.astype(features.dtype)).astype(
            np.float64
        ) + self.intercept
