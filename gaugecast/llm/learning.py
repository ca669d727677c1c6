"""Shared utilities for the text classifiers: bounded sampling of labelled texts and probability calibration."""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugecast.llm.blocks import select_id_and_text
from gaugecast.session import create_small_dataframe

DEDUP_SHINGLE_WORDS = 5
MAX_NEWTON_ITERATIONS = 50


@dataclass(frozen=True)
class Sample:
    """Distinct UTF-8 texts in random order, with boolean labels (true for label 1).

    `base_rate` is the positive rate of the population that was sampled, if it differs from the sample's.
    """

    texts: pa.Array
    labels: np.ndarray
    base_rate: float | None = None

    def where(self, mask: np.ndarray) -> "Sample":
        """Return the rows selected by a boolean mask."""
        return Sample(
            self.texts.filter(pa.array(mask, pa.bool_())),
            self.labels[mask],
            self.base_rate,
        )

    def without_near_copies(self) -> "Sample":
        """Remove near-duplicates, keeping the first text for each label and MinHash of word shingles.

        Edited copies of a text would otherwise count as independent examples and leak across folds.
        """
        first_index_by_key: dict[tuple, int] = {}
        for index, (text, label) in enumerate(zip(self.texts.to_pylist(), self.labels)):
            words = text.split()
            starts = range(max(len(words) - DEDUP_SHINGLE_WORDS, 0) + 1)
            min_hash = min(
                zlib.crc32(b" ".join(words[start : start + DEDUP_SHINGLE_WORDS]))
                for start in starts
            )
            first_index_by_key.setdefault((label, min_hash), index)
        return self.where(
            np.isin(np.arange(len(self.labels)), list(first_index_by_key.values()))
        )

    def folds(self, n_folds: int) -> np.ndarray:
        """Return a fold index for each row, stratified by label."""
        return (
            np.where(self.labels, np.cumsum(self.labels), np.cumsum(~self.labels))
            % n_folds
        )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Sample at most `max_rows` texts and `max_bytes` bytes per label, ordered by a hash of `doc_id`.

    `labels` has `doc_id` and a `label` of 0 or 1. Null ids, other labels and empty texts are
    excluded, a document or text with both labels counts as 1, and duplicate texts count once.
    """
    texts = select_id_and_text(docs)
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    valid_labels = (
        labels.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("label").cast("int").alias("label"),
        )
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched_labels = valid_labels.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    negatives, positives = (
        matched_labels.where(F.col("label") == label)
        .orderBy(*sample_order)
        .limit(max_rows)
        for label in (0, 1)
    )
    sampled_labels = create_small_dataframe(
        docs.sparkSession,
        negatives.union(positives).collect(),
        "doc_id long, label int",
    )
    text_bytes = F.octet_length("text")
    rows = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .where(text_bytes.between(1, max_bytes))
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn(
            "bytes_so_far",
            F.sum(text_bytes).over(Window.partitionBy("label").orderBy(*sample_order)),
        )
        .where(F.col("bytes_so_far") <= max_bytes)
        .select("label", "bytes_so_far", F.col("text").cast("binary"))
        .collect()
    )
    label_by_text = {bytes(text): label == 1 for label, _, text in sorted(rows)}
    (base_rate,) = valid_labels.agg(F.avg("label")).first()
    return Sample(
        pa.array(list(label_by_text), pa.binary()),
        np.array(list(label_by_text.values()), bool),
        base_rate,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps a few text features to the probability of label 1."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, sample: Sample, slope_penalty: float
    ) -> "Calibration":
        """Fit Platt scaling on one row of `features` per sampled text, and adjust the intercept to the base rate.

        Label smoothing keeps the weights finite. If either class is missing, the model predicts the smoothed prior.
        """
        labels = sample.labels
        n_positive = int(labels.sum())
        n_negative = int((~labels).sum())
        prior_logit = float(np.log((n_positive + 1) / (n_negative + 1)))
        if not n_positive or not n_negative:
            return cls(np.zeros(features.shape[1]), prior_logit)
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        design_matrix = np.column_stack([features, np.ones(len(labels))])
        penalty = np.append(np.full(features.shape[1], slope_penalty), 1e-9)

        def loss(weights: np.ndarray) -> float:
            logits = design_matrix @ weights
            return (
                np.sum(np.logaddexp(0, logits) - targets * logits)
                + penalty @ weights**2 / 2
            )

        weights = np.append(np.zeros(features.shape[1]), prior_logit)
        for _ in range(MAX_NEWTON_ITERATIONS):
            probabilities = _sigmoid(design_matrix @ weights)
            hessian = (
                design_matrix.T * (probabilities * (1 - probabilities))
            ) @ design_matrix + np.diag(penalty)
            step = np.linalg.solve(
                hessian, design_matrix.T @ (probabilities - targets) + penalty * weights
            )
            weights = min(
                (weights - step / 2**halvings for halvings in range(8)), key=loss
            )
        base_rate = sample.base_rate
        prior_correction = (
            0
            if base_rate is None
            else np.log(base_rate / (1 - base_rate) * n_negative / n_positive)
        )
        return cls(weights[:-1], float(weights[-1] + prior_correction))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((features * self.slopes).sum(axis=1) + self.intercept)
