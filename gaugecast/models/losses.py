"""Boosting loss functions, each expressed as a weighted least-squares problem that MLlib can fit.

`margin` is the raw prediction of the current ensemble. Each iteration reduces the loss (`value`) by fitting
a tree to `residual`, with `emphasis` as the row weight. `of_arrays` computes the same value, residual and
weight on NumPy arrays, for use inside a task.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bound on the row weight (`emphasis`), reached when the predicted probability saturates at 0 or 1.
MIN_LOSS_WEIGHT = 1e-6


@dataclass(frozen=True)
class SquaredLoss:
    """Squared error loss, minimized by the mean label."""

    def value(self, label: Column, margin: Column) -> Column:
        return (label - margin) * (label - margin)

    def residual(self, label: Column, margin: Column) -> Column:
        return label - margin

    def emphasis(self, label: Column, margin: Column) -> Column:
        return F.lit(1.0)

    def of_arrays(
        self, label: np.ndarray, margin: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (label - margin) ** 2, label - margin, np.ones_like(margin)

    def output(self, margin: Column) -> Column:
        return margin


@dataclass(frozen=True)
class HuberLoss(SquaredLoss):
    """Quadratic for absolute errors up to `delta` and linear beyond, which bounds each row's gradient.

    Labels are not clipped. Instead, rows are down-weighted at each stage according to their current error.
    """

    delta: float

    def value(self, label: Column, margin: Column) -> Column:
        abs_error = F.abs(label - margin)
        return F.when(abs_error <= self.delta, abs_error * abs_error).otherwise(
            self.delta * (2 * abs_error - self.delta)
        )

    def emphasis(self, label: Column, margin: Column) -> Column:
        return self.delta / F.greatest(F.abs(label - margin), F.lit(self.delta))

    def of_arrays(
        self, label: np.ndarray, margin: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        abs_error = abs(label - margin)
        loss = np.where(
            abs_error <= self.delta,
            abs_error * abs_error,
            self.delta * (2 * abs_error - self.delta),
        )
        return loss, label - margin, self.delta / np.maximum(abs_error, self.delta)


@dataclass(frozen=True)
class LogisticLoss:
    """Log loss for 0/1 labels, with the margin as log-odds. Leaf values are Newton steps (Friedman et al., 2000)."""

    def value(self, label: Column, margin: Column) -> Column:
        return F.log1p(F.exp((1 - 2 * label) * margin))

    def residual(self, label: Column, margin: Column) -> Column:
        return (label - self.output(margin)) / self.emphasis(label, margin)

    def emphasis(self, label: Column, margin: Column) -> Column:
        return F.greatest(0.5 / (1 + F.cosh(margin)), F.lit(MIN_LOSS_WEIGHT))

    def of_arrays(
        self, label: np.ndarray, margin: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        probability = 1 / (1 + np.exp(-margin))
        hessian = np.maximum(probability * (1 - probability), MIN_LOSS_WEIGHT)
        return (
            np.log1p(np.exp((1 - 2 * label) * margin)),
            (label - probability) / hessian,
            hessian,
        )

    def output(self, margin: Column) -> Column:
        return 1 / (1 + F.exp(-margin))


Loss = SquaredLoss | LogisticLoss
SQUARED, LOGISTIC = SquaredLoss(), LogisticLoss()
