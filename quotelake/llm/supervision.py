"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, isnotnull

from quotelake.llm.frames import hash_sample
from quotelake.llm.words import to_valid_utf8


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int, doc_id: str, text: str
) -> DataFrame:
    """Return ``text`` and ``label`` for a hash-based sample of at most ``max_labels`` document ids.

    ``labels`` has two columns: an id and a 0/1 label. Null ids, invalid labels, ids with
    conflicting labels and null texts are dropped. The size limit allows the labels to be broadcast,
    which avoids shuffling the texts.
    """
    labels_df = labels.toDF("id", "label").withColumn("label", col("label").cast("int"))
    labels_df = labels_df.filter(isnotnull("id") & col("label").isin(0, 1))
    consistent_df = (
        labels_df.groupBy("id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    sample_df = broadcast(hash_sample(consistent_df, "id", max_labels))
    texts_df = docs.filter(isnotnull(text)).select(
        col(doc_id).alias("id"), to_valid_utf8(text)
    )
    joined_df = texts_df.toDF("id", "text").join(sample_df, "id")
    return joined_df.select("text", col("label").cast("int"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a non-decreasing logistic map from raw score to P(label = 1) (Platt, 1999)."""

    slope: float
    intercept: float

    def __call__(self, raw_scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * raw_scores + self.intercept)

    def loss(
        self, raw_scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> float:
        """Return the negative log-likelihood of the labels, weighted by ``counts``."""
        log_odds = self.slope * raw_scores + self.intercept
        return float(
            counts @ np.logaddexp(0.0, np.where(labels == 1, -log_odds, log_odds))
        )

    @classmethod
    def fit(
        cls,
        raw_scores: np.ndarray,
        labels: np.ndarray,
        counts: np.ndarray,
        default: int,
    ) -> "Calibration":
        """Fit the calibration curve using Newton's method.

        With only one class, the result always predicts that class. With no examples, it always
        predicts ``default``.
        """
        n_positive = counts[labels == 1].sum()
        n_negative = counts[labels == 0].sum()
        if not n_positive or not n_negative:
            return cls(
                0.0, np.inf if n_positive or (default and not n_negative) else -np.inf
            )
        baseline = cls(0.0, float(np.log(n_positive / n_negative)))
        if np.ptp(raw_scores) < 1e-9:
            return baseline
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        design_matrix = np.column_stack([raw_scores, np.ones(len(raw_scores))])

        def loss(weights: np.ndarray) -> float:
            log_odds = design_matrix @ weights
            return counts @ (np.logaddexp(0.0, log_odds) - targets * log_odds)

        weights = np.array([0.0, baseline.intercept])
        for _ in range(50):
            probs = sigmoid(design_matrix @ weights)
            hessian = design_matrix.T * (counts * probs * (1 - probs)) @ design_matrix
            step = np.linalg.pinv(hessian) @ (
                design_matrix.T @ (counts * (probs - targets))
            )
            while loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
        return cls(*weights.tolist()) if weights[0] > 0 else baseline
