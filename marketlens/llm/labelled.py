"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer texts are not used for fitting; they are scored like all others.
LONGEST = 100_000


def is_held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept out of fitting, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_column: str = "doc_id"
) -> tuple[list[str], np.ndarray, float]:
    """Texts and labels for fitting, at most ``per_class`` of each label, and the share of label 1.

    The documents are those with the smallest hash of their id among the ones
    that are not held out.  Null labels, null texts and repeated texts are
    left out.  The share is taken over all labels that may be used.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~is_held_out(id_column)).select(id_column, F.col(label).alias("label"))
    counts = {row["label"]: row["count"] for row in usable.groupBy("label").count().collect()}
    chosen = None
    for value in (0, 1):
        some = usable.where(F.col("label") == value).orderBy(F.xxhash64(id_column), id_column).limit(per_class)
        chosen = some if chosen is None else chosen.union(some)
    # Two times per_class ids at most, which is why this side is broadcast.
    rows = (
        docs.select(id_column, "text").where(F.length("text") <= LONGEST).join(F.broadcast(chosen), id_column)
        .dropDuplicates(["text"]).orderBy(F.xxhash64(id_column), "text").select("text", "label").collect()
    )
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return [row["text"] for row in rows], np.array([row["label"] for row in rows], np.float64), share


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Coefficients of a weighted logistic regression by Newton's method; the first column is the constant."""
    ridge = np.full(features.shape[1], penalty)
    ridge[0] = 1e-6
    beta = np.zeros(features.shape[1])
    for _ in range(30):
        p = sigmoid(features @ beta)
        slope = features.T @ (weights * (p - labels)) + ridge * beta
        bend = (features * (weights * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ features + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        beta -= step * min(1.0, 5.0 / max(1e-12, np.abs(step).max()))
    return beta


def class_weights(labels: np.ndarray, share: float) -> np.ndarray:
    """Weights that give label 1 its share of all labels in a sample with other shares."""
    ones = max(labels.mean(), 1e-9) if len(labels) else 1.0
    zeros = max(1 - ones, 1e-9)
    return np.where(labels == 1, share / ones, (1 - share) / zeros)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)
