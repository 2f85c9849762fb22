"""Shared training utilities: bounded label sampling and in-memory logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

NEWTON_STEPS = 50


def sample_labels(labels_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``doc_id`` and ``label`` (0 or 1) deterministically by hashing the id.

    Null ids and invalid labels are ignored, labels are deduplicated, and documents with conflicting labels are dropped.
    """
    valid_df = labels_df.where("doc_id IS NOT NULL AND label IN (0, 1)")
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(F.min("label").alias("low"), F.max("label").alias("high"))
        .where("low = high")
    )
    ordered_df = consistent_df.selectExpr(
        "doc_id", "CAST(low AS INT) AS label"
    ).orderBy(xxhash64("doc_id"), "doc_id")
    return ordered_df.limit(max_rows)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit weights that minimise logistic loss plus the L2 penalty ``ridge / 2 * ||weights - prior||^2``.

    ``targets`` are probabilities and ``counts`` are frequency weights. Uses Newton's method with step halving.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return counts @ (
            np.logaddexp(0, logits) - targets * logits
        ) + ridge / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + ridge * (weights - prior)
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights
