"""Bounded samples of labelled documents, and the small logistic model fitted to them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Up to ``rows`` labelled documents: the columns of ``docs`` used here and ``label``.

    ``labels`` has ``doc_id`` and ``label``; null labels do not count, and of repeated
    ids one label is taken. The sample is the same on every run and independent of
    the order of rows. It is small by construction, so it is sent to the documents
    rather than the other way round.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min(label).alias(label))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return docs.join(F.broadcast(chosen), "doc_id")


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray | None = None, ridge: float = 1.0, steps: int = 30,
) -> np.ndarray:
    """Weights and, last, the intercept of a logistic model, drawn towards ``prior`` by ``ridge``.

    The intercept is not penalised beyond a trace, which keeps the fit defined when
    only one class, or no row at all, is present.
    """
    x = np.column_stack([features, np.ones(len(features))])
    prior = np.zeros(x.shape[1]) if prior is None else prior
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-2
    weights = prior.astype(float).copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - labels) + penalty * (weights - prior)
        curvature = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        weights -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights
