"""Fit small classifiers on a bounded sample of labelled documents."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.common.rows import bounded_sample
from tillworks.llm.common.texts import null_to_empty

_NEWTON_STEPS = 40
_SWEEPS_PER_STEP = 30
_MATMUL_BATCH_ROWS = 4096


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the decimal `doc_id`, modulo `num_folds`, equals `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample the `text` and `label` of at most `max_rows` labelled documents.

    `labels` has `doc_id` and `label` columns; labels other than 0 and 1 are ignored. Texts are
    deduplicated so that a large group of duplicates does not dominate the sample. If several texts share
    an id, the lexicographically smallest is used.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    sampled_labels = F.broadcast(bounded_sample(valid_labels, "doc_id", max_rows))
    labelled_docs = docs.select("doc_id", null_to_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return (
        labelled_docs.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
        .distinct()
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


def sigmoid_column(logit: Column) -> Column:
    """Compute `sigmoid` as a column expression."""
    return 0.5 * (1 + F.tanh(logit / 2))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    lasso: float,
    ridge: float = 1e-3,
    non_negative: bool = False,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the summed log loss plus the lasso and ridge penalties.

    Each Newton step solves its penalised quadratic by coordinate descent, which leaves uninformative
    weights at exactly zero (Friedman, Hastie and Tibshirani, 2010). Only the ridge penalty applies to the
    intercept, which keeps it finite for single-class or empty input.
    """
    l1_penalties = np.concatenate([[0.0], np.full(features.shape[1], lasso)])
    lower_bounds = np.concatenate(
        [[-np.inf], np.full(features.shape[1], 0.0 if non_negative else -np.inf)]
    )
    weights = np.zeros(len(l1_penalties))
    loss, gradient, hessian = _quadratic_model(features, labels, weights, ridge)
    for _ in range(_NEWTON_STEPS):
        prev_objective = loss + l1_penalties @ np.abs(weights)
        step = (
            _minimise_penalised_quadratic(
                weights, gradient, hessian, l1_penalties, lower_bounds
            )
            - weights
        )
        for step_size in 0.5 ** np.arange(10):
            candidate = weights + step_size * step
            loss, gradient, hessian = _quadratic_model(
                features, labels, candidate, ridge
            )
            improvement = prev_objective - loss - l1_penalties @ np.abs(candidate)
            if improvement >= 0:
                weights = candidate
                break
        if improvement <= 1e-4 * prev_objective:
            break
    return float(weights[0]), weights[1:]


def _quadratic_model(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the value, gradient and Hessian of the ridge-penalised log loss."""
    loss = ridge * (weights @ weights) / 2
    gradient = ridge * weights
    hessian = ridge * np.eye(len(weights))
    for start in range(0, len(labels), _MATMUL_BATCH_ROWS):
        targets = labels[start : start + _MATMUL_BATCH_ROWS]
        design = np.column_stack(
            [np.ones(len(targets)), features[start : start + _MATMUL_BATCH_ROWS]]
        )
        logits = design @ weights
        predicted = sigmoid(logits)
        loss += np.sum(np.logaddexp(0, logits) - targets * logits)
        gradient += design.T @ (predicted - targets)
        design *= np.sqrt(predicted * (1 - predicted))[:, None]
        hessian += design.T @ design
    return loss, gradient, hessian


def _minimise_penalised_quadratic(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l1_penalties: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    current_gradient = gradient.copy()
    for _ in range(_SWEEPS_PER_STEP):
        for index in np.flatnonzero(
            (weights != 0) | (np.abs(current_gradient) > l1_penalties)
        ):
            curvature = hessian[index, index]
            rho = curvature * weights[index] - current_gradient[index]
            new_weight = max(
                np.sign(rho) * max(abs(rho) - l1_penalties[index], 0) / curvature,
                lower_bounds[index],
            )
            current_gradient += hessian[index] * (new_weight - weights[index])
            weights[index] = new_weight
    return weights
