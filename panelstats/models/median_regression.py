"""Median (least absolute deviations) regression.

The absolute loss is smoothed to ``sqrt(r**2 + smoothing**2)`` and minimized by Newton steps, one scan
each, while the smoothing shrinks. At a smoothed optimum the derivatives ``r / sqrt(r**2 + smoothing**2)``
are feasible for the dual of the exact problem, which gives a lower bound on the error.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelstats.models.array_sums import as_matrix, sum_arrays
from panelstats.models.base import TrainingData
from panelstats.models.linear import (
    SINGULARITY_TOLERANCE,
    LinearModel,
    fit_ridge,
    solve_normal_equations,
)

LINE_SEARCH_STEPS = (1, 0.5, 0.2, 0.05, 0.005, 0.0001, 0)
MAX_SCANS = 200
# Errors below this fraction of the target's standard deviation are treated as rounding error.
EPSILON = 1e-10


@dataclass(frozen=True)
class MedianRegression:
    """Estimator that minimizes the absolute training error to within a relative ``tolerance``."""

    tolerance: float = 2e-4

    def fit(self, training: TrainingData, features: Sequence[str]) -> LinearModel:
        summary = training.summary
        ols_model = fit_ridge(summary, features, alpha=0)
        if not summary.target_squares:
            return ols_model
        feature_exprs = (
            f"{s.standardized_sql(name)} AS `{name}`"
            for name, s in ols_model.scalings.items()
        )
        design_df = training.rows.selectExpr(*feature_exprs, f"`{training.target}`")

        gram, cross = summary.products(features)
        target_std = np.sqrt(summary.target_squares / summary.rows)
        unexplained_fraction = (
            1 - ols_model.coefficients @ cross / summary.target_squares
        )
        smoothing = (
            target_std * np.sqrt(max(unexplained_fraction, SINGULARITY_TOLERANCE)) / 4
        )
        basis = _whitening_basis(gram / summary.rows)
        params = np.array([ols_model.intercept, *(cross @ basis / summary.rows)])
        step = np.zeros(len(params))
        for _ in range(MAX_SCANS):
            candidates = params + np.outer(LINE_SEARCH_STEPS, step)
            losses, neg_gradients, hessians = _evaluate_candidates(
                design_df, basis, candidates, smoothing
            )
            best = losses[:, 0].argmin()
            params = candidates[best]
            step = solve_normal_equations(hessians[best], neg_gradients[best])
            _, error, lower_bound = losses[best]
            max_gap = self.tolerance * error + EPSILON * target_std * summary.rows
            duality_gap = error - lower_bound
            expected_decrease = neg_gradients[best] @ step
            if duality_gap <= max_gap and expected_decrease <= max_gap / 100:
                return LinearModel(
                    ols_model.scalings, basis @ params[1:], float(params[0])
                )
            if duality_gap > max_gap and expected_decrease <= duality_gap:
                smoothing /= 4
        raise ArithmeticError(
            f"Median regression did not converge in {MAX_SCANS} scans"
        )


def _whitening_basis(correlations: np.ndarray) -> np.ndarray:
    """Return a basis in which the features are uncorrelated and have unit variance.

    One extreme outlier can make all features nearly collinear, leaving the Newton steps ill-conditioned.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    eigenvectors[np.diag(correlations) == 0] = 0
    return eigenvectors / np.sqrt(np.maximum(eigenvalues, SINGULARITY_TOLERANCE))


def _evaluate_candidates(
    design_df: DataFrame, basis: np.ndarray, candidates: np.ndarray, smoothing: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each candidate's losses (smoothed, exact and dual), negative gradient and Hessian."""
    num_candidates, num_params = candidates.shape

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            matrix = as_matrix(batch)
            x = np.column_stack([np.ones(len(matrix)), matrix[:, :-1] @ basis])
            stats = []
            for residual in matrix[:, -1] - candidates @ x.T:
                smoothed_loss = np.sqrt(residual * residual + smoothing * smoothing)
                derivative = residual / smoothed_loss
                losses = (
                    smoothed_loss.sum(),
                    np.abs(residual).sum(),
                    derivative @ residual,
                )
                hessian = (x.T * ((smoothing / smoothed_loss) ** 2 / smoothed_loss)) @ x
                stats.append(np.concatenate([losses, derivative @ x, hessian.ravel()]))
            yield np.array(stats)

    totals = sum_arrays(
        design_df,
        evaluate_batches,
        (num_candidates, 3 + num_params + num_params * num_params),
    )
    losses, neg_gradients, hessians = np.split(totals, [3, 3 + num_params], axis=1)
    return (
        losses,
        neg_gradients,
        hessians.reshape(num_candidates, num_params, num_params),
    )
