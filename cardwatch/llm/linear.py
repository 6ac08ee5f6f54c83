"""Sparse multinomial logistic regression for a bounded sample of labelled rows."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TEMPERATURES = np.geomspace(0.02, 10.0, 120)


class SparseRows(NamedTuple):
    """CSR matrix: row i's distinct `features` and their `values` span offsets i to i + 1."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` by row, given one term per stored entry."""
        is_nonempty = np.diff(self.offsets) > 0
        row_sums = np.zeros(len(is_nonempty))
        row_sums[is_nonempty] = np.add.reduceat(terms, self.offsets[:-1][is_nonempty])
        return row_sums

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the rows by a weight matrix of shape (features, classes)."""
        class_logits = [
            self.sums(column.take(self.features) * self.values) for column in weights.T
        ]
        return np.stack(class_logits, axis=1)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with elastic-net penalties (McMahan et al., 2013).

    Each weight has its own learning rate, `alpha / (beta + sqrt(sum of squared gradients))`, and is
    exactly zero while the magnitude of its accumulated gradient is at most `l1`.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.05
    epochs: int = 3
    seed: int = 0

    def fit(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        train_indices: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Train on the rows at `train_indices` and return weights of shape (features, classes)."""
        linear_acc = np.zeros(shape)
        squared_acc = np.zeros(shape)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for row in rng.permutation(train_indices):
                row_slice = slice(rows.offsets[row], rows.offsets[row + 1])
                features = rows.features[row_slice]
                values = rows.values[row_slice]
                prev_linear = linear_acc[features]
                prev_squared = squared_acc[features]
                weights = self._weights(prev_linear, prev_squared)
                error = softmax(values @ weights)
                error[labels[row]] -= 1.0
                gradient = np.outer(values, error)
                squared_acc[features] = new_squared = prev_squared + gradient**2
                sigma = (np.sqrt(new_squared) - np.sqrt(prev_squared)) / self.alpha
                linear_acc[features] = prev_linear + gradient - sigma * weights
        return self._weights(linear_acc, squared_acc)

    def _weights(self, linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(linear_acc, -self.l1, self.l1) - linear_acc
        return soft_thresholded / (
            (self.beta + np.sqrt(squared_acc)) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def split_for_calibration(
    labels: np.ndarray, every: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (training, calibration) row indices of a stratified split.

    One in `every` rows of each class is held out, never the first row of the class.
    """
    order = np.argsort(labels, kind="stable")
    rank_in_class = np.arange(len(labels)) - np.searchsorted(
        labels[order], labels[order]
    )
    is_held_out = rank_in_class % every == every - 1
    return order[~is_held_out], order[is_held_out]


def calibration_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    """Compute cross-entropy with label smoothing of 1 / (n + 2) to prevent overconfidence."""
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    smoothing = 1 / (len(labels) + 2)
    label_log_probs = log_probs[np.arange(len(labels)), labels]
    return -float(
        (1 - smoothing) * label_log_probs.mean() + smoothing * log_probs.mean()
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises held-out loss, or 1 if there are no rows."""
    if not len(labels):
        return 1.0
    return float(
        min(_TEMPERATURES, key=lambda scale: calibration_loss(logits / scale, labels))
    )
