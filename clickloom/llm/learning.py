"""Fit small classifiers on a bounded sample of labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, exp, xxhash64

from clickloom.llm.corpus import sanitize_text

_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 50, 30, 1e-5


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled document ids by hash and return their deduplicated texts.

    ``labels_df`` has ``doc_id`` and ``label``. Only labels 0 and 1 are used, and multiple labels for a text are
    averaged. The sampled ids are few enough to broadcast, so the corpus is scanned but not shuffled.
    """
    valid_labels_df = labels_df.select("doc_id", col("label").cast("double")).filter(
        "label IN (0, 1) AND doc_id IS NOT NULL"
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(avg("label").alias("label"))
    sampled_df = doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled_df = docs_df.select("doc_id", sanitize_text()).join(
        broadcast(sampled_df), "doc_id"
    )
    return labelled_df.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), avg("label").alias("label")
    )


def collect_examples(examples_df: DataFrame, max_examples: int) -> pa.Table:
    """Collect features to the driver in a deterministic order. The row limit holds even if many texts share an id."""
    features_df = examples_df.drop("doc_id")
    return (
        features_df.orderBy(xxhash64(*features_df.columns))
        .limit(max_examples)
        .toArrow()
    )


def probability(margin: Column) -> Column:
    """Convert a margin column to a probability with the logistic function."""
    return 1 / (1 + exp(-margin))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    lasso: float = 0,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit a regularised logistic regression with the proximal Newton method and return the intercept and weights.

    The objective is the summed log loss, plus ``ridge / 2`` times the squared L2 distance from ``prior``, plus
    ``lasso`` times the L1 norm of the weights. Returns the prior if there are no examples.
    """
    design = np.column_stack([np.ones(len(features)), features])
    prior = np.zeros(design.shape[1]) if prior is None else prior
    l1_penalties = np.append(0, np.full(features.shape[1], lasso))

    def compute_loss(weights: np.ndarray) -> float:
        margins = design @ weights
        penalty = ridge / 2 * np.sum((weights - prior) ** 2) + l1_penalties @ np.abs(
            weights
        )
        return np.sum(np.logaddexp(0, margins) - labels * margins) + penalty

    weights, best_loss = prior, compute_loss(prior)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - labels) + ridge * (weights - prior)
        scaled = design * np.sqrt(probs * (1 - probs))[:, None]
        step = _newton_step(
            weights,
            gradient,
            scaled.T @ scaled + ridge * np.eye(len(weights)),
            l1_penalties,
        )
        while (new_loss := compute_loss(weights + step)) > best_loss:
            step /= 2
        weights, improvement, best_loss = weights + step, best_loss - new_loss, new_loss
        if improvement <= _TOLERANCE * best_loss:
            break
    return weights


def _newton_step(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l1_penalties: np.ndarray,
) -> np.ndarray:
    """Return the step minimising the quadratic approximation of the loss, using coordinate descent for L1 penalties."""
    if not l1_penalties.any():
        return -np.linalg.solve(hessian, gradient)
    new_weights = weights.copy()
    new_gradient = gradient.copy()
    for _ in range(_SWEEPS):
        for i, curvature in enumerate(hessian.diagonal()):
            linear_term = new_weights[i] * curvature - new_gradient[i]
            soft_thresholded = (
                np.sign(linear_term)
                * max(abs(linear_term) - l1_penalties[i], 0)
                / curvature
            )
            if soft_thresholded != new_weights[i]:
                new_gradient += hessian[i] * (soft_thresholded - new_weights[i])
                new_weights[i] = soft_thresholded
    return new_weights - weights
