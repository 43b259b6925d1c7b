"""Logistic regression on a bounded sample of sparse rows."""

from typing import NamedTuple, Self

import numpy as np

NEWTON_STEPS = 25
CONJUGATE_GRADIENT_STEPS = 30


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with ``values`` stored at indices ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
    ) -> Self:
        """Build a count matrix from (row, column) pairs, with entries sorted by row."""
        packed_indices, counts = np.unique(
            rows.astype(np.int64) << 32 | columns, return_counts=True
        )
        return cls(
            packed_indices >> 32,
            packed_indices & 0xFFFFFFFF,
            counts.astype(float),
            shape,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )

    def holders(self, row_weights: np.ndarray) -> np.ndarray:
        """For each column, sum the weights of the rows that have an entry in it."""
        return np.bincount(self.columns, row_weights[self.rows], self.shape[1])

    def gram_times(self, row_weights: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Multiply the weighted Gram matrix ``X.T @ diag(row_weights) @ X`` by ``vector``."""
        return self.column_sums(row_weights * self.times(vector))

    def with_column(self, values: np.ndarray) -> Self:
        n_rows, n_columns = self.shape
        new_entries = np.arange(n_rows), np.full(n_rows, n_columns), values
        return self._make(
            [*map(np.append, self[:3], new_entries), (n_rows, n_columns + 1)]
        )

    def where(self, chosen: np.ndarray) -> Self:
        """Filter rows by the boolean mask ``chosen``."""
        entry_mask = chosen[self.rows]
        rows = (np.cumsum(chosen) - 1)[self.rows[entry_mask]]
        return self._make(
            [
                rows,
                self.columns[entry_mask],
                self.values[entry_mask],
                (int(chosen.sum()), self.shape[1]),
            ]
        )

    def scaled(self, factors: np.ndarray) -> Self:
        """Scale each column by its factor and drop entries that become zero."""
        values = self.values * factors[self.columns]
        return self._make(
            [
                self.rows[values != 0],
                self.columns[values != 0],
                values[values != 0],
                self.shape,
            ]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))


def fit_logistic(
    features: SparseRows, labels: np.ndarray, ridge: float = 1.0
) -> np.ndarray:
    """Fit weights by truncated Newton, minimising log loss plus the L2 penalty ``ridge / 2 * ||weights||^2``."""
    logits, weights = map(np.zeros, features.shape)

    def compute_loss(candidate: np.ndarray, logits: np.ndarray) -> float:
        return (
            np.logaddexp(0.0, logits).sum()
            - (logits * labels).sum()
            + ridge / 2 * candidate @ candidate
        )

    for _ in range(NEWTON_STEPS):
        probabilities = sigmoid(logits)
        gradient = features.column_sums(probabilities - labels) + ridge * weights
        step = _newton_step(
            features, probabilities * (1 - probabilities), ridge, gradient
        )
        if gradient @ step < 1e-4:
            break
        current_loss = compute_loss(weights, logits)
        logit_step = features.times(step)
        while compute_loss(weights - step, logits - logit_step) > current_loss:
            step, logit_step = step / 2, logit_step / 2
        weights, logits = weights - step, logits - logit_step
    return weights


def _newton_step(
    features: SparseRows, curvature: np.ndarray, ridge: float, gradient: np.ndarray
) -> np.ndarray:
    """Approximately solve ``Hessian @ step = gradient`` by conjugate gradients, with a relative tolerance of 0.1."""
    solution = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    for _ in range(CONJUGATE_GRADIENT_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 0.01 * (gradient @ gradient):
            break
        hessian_product = features.gram_times(curvature, direction) + ridge * direction
        step_size = residual_norm_sq / (direction @ hessian_product)
        solution = solution + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution
