"""Linear models fitted from a training summary without rescanning the data."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, when

from panelstats.columns import TARGET
from panelstats.functions.aggregates import has_multiple_values
from panelstats.models.base import Regressor, TrainingData
from panelstats.models.features import FeatureScaling, to_double_literal
from panelstats.models.summary import TrainingSummary
from panelstats.sources.folders import Location
from panelstats.sources.tables import create_small_df

# Directions with less than this fraction of the largest variance are treated as exactly collinear.
SINGULARITY_TOLERANCE = 1e-12
LASSO_TOLERANCE = 1e-11
LASSO_MAX_ITERATIONS = 1000


@dataclass(frozen=True, eq=False)
class LinearModel(Regressor):
    """An intercept plus a coefficient per standardized feature. The target is not scaled."""

    effect_type = "standardized_coefficient"
    coefficients: Sequence[float]
    intercept: float

    def _score(self, df: DataFrame, output_col: str) -> DataFrame:
        terms = (
            f"{to_double_literal(coefficient)} * {self.scalings[name].standardized_sql(name)}"
            for name, coefficient in self.effects().items()
        )
        return df.withColumn(
            output_col, expr(" + ".join([to_double_literal(self.intercept), *terms]))
        )

    def effects(self) -> dict[str, float]:
        return dict(zip(self.scalings, map(float, self.coefficients), strict=True))

    def save(self, folder: Location) -> None:
        terms = {"coefficients": self.effects(), "intercept": self.intercept}
        (folder / "terms.json").write_text(json.dumps(terms, indent=2))

    @classmethod
    def load(cls, folder: Location, scalings: dict[str, FeatureScaling]) -> Self:
        terms = json.loads((folder / "terms.json").read_text())
        return cls(
            scalings,
            [terms["coefficients"][name] for name in scalings],
            terms["intercept"],
        )


def solve_normal_equations(
    gram: np.ndarray, cross: np.ndarray, alpha: float = 0.0
) -> np.ndarray:
    """Return the minimum-norm least-squares coefficients with L2 penalty ``alpha``."""
    non_constant = np.flatnonzero(np.diag(gram) > 0)
    system = gram[np.ix_(non_constant, non_constant)] + alpha * np.eye(
        len(non_constant)
    )
    coefficients = np.zeros(len(cross))
    coefficients[non_constant] = np.linalg.lstsq(
        system, cross[non_constant], rcond=SINGULARITY_TOLERANCE
    )[0]
    return coefficients


def fit_ridge(
    summary: TrainingSummary, features: Sequence[str], alpha: float = 1.0
) -> LinearModel:
    """Minimize the sum of squared errors plus alpha times the sum of squared coefficients.

    The intercept is not penalized. With alpha 0 this is ordinary least squares.
    """
    coefficients = solve_normal_equations(*summary.products(features), alpha)
    return LinearModel(summary.usable(features), coefficients, summary.target_mean)


def fit_lasso(
    summary: TrainingSummary, features: Sequence[str], alpha: float
) -> LinearModel:
    """Minimize half the mean squared error plus alpha times the sum of absolute coefficients.

    Coordinate descent selects the active set. It converges slowly on nearly collinear features, so
    the active coefficients are solved for directly after each sweep.
    """
    gram, cross = (
        product / max(summary.rows, 1) for product in summary.products(features)
    )
    tolerance = LASSO_TOLERANCE * np.abs(cross).max(initial=alpha)
    coefficients = np.zeros(len(cross))
    for _ in range(LASSO_MAX_ITERATIONS):
        for i in np.flatnonzero(np.diag(gram) > 0):
            partial_cov = (
                cross[i] - gram[i] @ coefficients + gram[i, i] * coefficients[i]
            )
            coefficients[i] = (
                partial_cov - min(max(partial_cov, -alpha), alpha)
            ) / gram[i, i]
        coefficients = _solve_active_set(gram, cross, alpha, coefficients)
        neg_gradient = cross - gram @ coefficients
        subgradient = np.where(
            coefficients,
            alpha * np.sign(coefficients),
            neg_gradient.clip(-alpha, alpha),
        )
        if np.allclose(neg_gradient, subgradient, rtol=0, atol=tolerance):
            return LinearModel(
                summary.usable(features), coefficients, summary.target_mean
            )
    raise ArithmeticError(f"The lasso with alpha {alpha} did not converge")


def _solve_active_set(
    gram: np.ndarray, cross: np.ndarray, alpha: float, initial_coefficients: np.ndarray
) -> np.ndarray:
    """Solve the lasso with fixed signs, removing coefficients from the active set as they reach zero."""
    coefficients = initial_coefficients.copy()
    while len(active := np.flatnonzero(coefficients)):
        active_coefs = coefficients[active]
        system = gram[np.ix_(active, active)] + SINGULARITY_TOLERANCE * np.eye(
            len(active)
        )
        step = np.linalg.solve(
            system,
            (cross - gram @ coefficients)[active] - alpha * np.sign(active_coefs),
        )
        overshoot = -step / active_coefs
        coefficients[active] += step / max(overshoot.max(), 1)
        if overshoot.max() < 1:
            break
        coefficients[active[overshoot.argmax()]] = 0
    return coefficients


@dataclass(frozen=True)
class MeanBaseline:
    """Baseline that ignores the features and predicts the training mean."""

    def fit(self, training: TrainingData, features: Sequence[str]) -> LinearModel:
        target = training.target
        mean_expr = when(has_multiple_values(target), avg(target)).otherwise(
            F.min(target)
        )
        (mean,) = training.rows.agg(mean_expr).first()
        return LinearModel({}, [], np.nan if mean is None else mean)


@dataclass(frozen=True)
class LeastSquares:
    """Linear regression, or ridge regression if ``alpha`` is above zero."""

    alpha: float = 0.0

    def fit(self, training: TrainingData, features: Sequence[str]) -> LinearModel:
        return fit_ridge(training.summary, features, self.alpha)


def score_by_cell(
    df: DataFrame,
    cell_col: str,
    label_schema: str,
    fits: Iterable[tuple[Sequence, LinearModel]],
    target: str = TARGET,
) -> DataFrame:
    """Score each row with every model for its cell, adding the model's labels and ``residual``.

    ``label_schema`` describes the labels paired with each model and must include the join key
    ``cell_col``. Coefficients are joined in as data, so the plan does not grow with the model count.
    """
    fits = list(fits)
    features = sorted({name for _, model in fits for name in model.scalings})

    def build_terms(model: LinearModel) -> list[tuple[float, float, float]]:
        effects = model.effects()
        scalings = (
            model.scalings.get(name, FeatureScaling(0, 0, 1)) for name in features
        )
        return [
            (s.median, s.mean, effects.get(n, 0) / s.scale)
            for n, s in zip(features, scalings)
        ]

    models_df = create_small_df(
        df.sparkSession,
        [(*labels, model.intercept, build_terms(model)) for labels, model in fits],
        f"{label_schema}, _intercept double, _terms array<struct<fill:double,mean:double,slope:double>>",
    )
    contributions = (
        f"_terms[{i}].slope * (coalesce(`{name}`, _terms[{i}].fill) - _terms[{i}].mean)"
        for i, name in enumerate(features)
    )
    prediction = expr(" + ".join(["nanvl(_intercept, NULL)", *contributions]))
    # Safe to broadcast: one small row per model, regardless of the input size.
    scored_df = df.join(broadcast(models_df), cell_col).withColumn(
        "residual", col(target) - prediction
    )
    return scored_df.drop("_intercept", "_terms")
