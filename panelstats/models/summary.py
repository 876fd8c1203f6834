"""Sufficient statistics for imputation, feature scaling and linear model fitting.

An imputed feature is its observed value plus the median times a missing indicator. The cross products
of values and indicators therefore work for any median and are additive across folds or seasons, so the
same few scans cover one model, every cross-validation fold, or every season of a backtest.
"""

from collections.abc import Collection, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from panelstats.columns import FEATURES, TARGET
from panelstats.guards import InvalidInputError
from panelstats.models.array_sums import as_matrix, sum_arrays
from panelstats.models.features import FeatureScaling
from panelstats.operators.quantiles import (
    ScopeMembership,
    exact_quantiles,
    unpivot_features,
)
from panelstats.sources.tables import create_small_df

MAX_PERIODS = 1000

_SUMMARY_QUANTILES = {"low": 0, "median": 0.5, "high": 1}


@dataclass(frozen=True)
class TrainingSummary:
    """Sufficient statistics of a training set.

    ``scalings`` covers the features with at least one observed value. In the same order, ``gram`` holds
    the cross products of the standardized features and ``cross`` their products with the centred target.
    """

    rows: int
    scalings: dict[str, FeatureScaling]
    missing: dict[str, int]
    gram: np.ndarray
    cross: np.ndarray
    target_mean: float
    target_range: tuple[float, float]
    target_squares: float

    def usable(self, features: Sequence[str]) -> dict[str, FeatureScaling]:
        """Return the scalings for the given features, skipping features that have none."""
        return {name: self.scalings[name] for name in features if name in self.scalings}

    def products(self, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return ``gram`` and ``cross`` for the usable subset of ``features``."""
        indices = [list(self.scalings).index(name) for name in self.usable(features)]
        return self.gram[np.ix_(indices, indices)], self.cross[indices]


def summarize(
    df: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET
) -> TrainingSummary:
    """Compute a training summary over all rows. The target must not have missing values."""
    columns = [*features, target]
    long_df = unpivot_features(df.withColumn("scope", lit(0)), ["scope"], columns)
    quantiles = _min_median_max(long_df, columns)[0]
    centre = np.nan_to_num(quantiles[1])
    products = _cross_products(df.select(lit(0).alias("_cell"), *columns), [0], centre)[
        0
    ]
    return _finish(features, products, centre, *quantiles)


def summarize_scopes(
    df: DataFrame,
    cell_col: str,
    scopes: Mapping[Hashable, Collection[int]],
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
) -> dict[Hashable, TrainingSummary]:
    """Compute a training summary for each scope, defined as a set of ``cell_col`` values.

    Scopes may overlap, and each gets its own exact medians. Empty scopes are omitted.
    """
    if not scopes:
        return {}
    columns = [*features, target]
    cells = sorted(set().union(*scopes.values()))
    # Cells are folds or periods, so this table and the summaries do not grow with the row count.
    members = [
        (cell, index)
        for index, scope_cells in enumerate(scopes.values())
        for cell in scope_cells
    ]
    members_df = create_small_df(
        df.sparkSession, members, f"`{cell_col}` bigint, scope int"
    )
    long_df = unpivot_features(df, [cell_col], columns)
    quantiles = _min_median_max(
        long_df, columns, len(scopes), ScopeMembership(members_df, cell_col, "scope")
    )
    centre = np.ma.median(np.ma.masked_invalid(quantiles[:, 1]), axis=0).filled(0)
    products = _cross_products(
        df.select(col(cell_col).alias("_cell"), *columns), cells, centre
    )
    summaries = {
        scope: _finish(
            features,
            products[np.isin(cells, list(scope_cells))].sum(axis=0),
            centre,
            *stats,
        )
        for (scope, scope_cells), stats in zip(scopes.items(), quantiles)
    }
    return {scope: summary for scope, summary in summaries.items() if summary.rows}


def collect_periods(
    df: DataFrame, column: str, max_periods: int = MAX_PERIODS
) -> list[int]:
    """Collect the sorted distinct values of a period column, such as season, for per-period fitting."""
    period_rows = df.select(column).distinct().take(max_periods + 1)
    if len(period_rows) > max_periods:
        raise InvalidInputError(
            f"{column} has too many values: max_periods is {max_periods}"
        )
    return sorted(row[0] for row in period_rows)


def _min_median_max(
    long_df: DataFrame,
    columns: list[str],
    num_scopes: int = 1,
    members: ScopeMembership | None = None,
) -> np.ndarray:
    """Return the min, median and max per scope and column, or NaN where there are no values."""
    quantiles = np.full((num_scopes, len(_SUMMARY_QUANTILES), len(columns)), np.nan)
    quantiles_df = exact_quantiles(
        long_df, ["scope", "feature"], "value", _SUMMARY_QUANTILES, members=members
    )
    for scope, name, *stats in quantiles_df.collect():
        quantiles[scope, :, columns.index(name)] = stats
    return quantiles


def _cross_products(df: DataFrame, cells: list[int], centre: np.ndarray) -> np.ndarray:
    """Compute per-cell cross products of a constant, the centred values and their missing indicators."""
    num_columns = 1 + 2 * len(centre)
    shape = (len(cells), num_columns, num_columns)

    def compute_batch_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            matrix = as_matrix(batch)
            cell_ids = matrix[:, 0]
            values = matrix[:, 1:] - centre
            design = np.column_stack(
                [np.ones(len(matrix)), np.nan_to_num(values), np.isnan(values)]
            )
            products = np.zeros(shape)
            for index in np.flatnonzero(np.isin(cells, cell_ids)):
                cell_design = design[cell_ids == cells[index]]
                products[index] = cell_design.T @ cell_design
            yield products

    return sum_arrays(df, compute_batch_products, shape)


def _finish(
    features: Sequence[str],
    products: np.ndarray,
    centre: np.ndarray,
    minimum: np.ndarray,
    median: np.ndarray,
    maximum: np.ndarray,
) -> TrainingSummary:
    """Build a summary by imputing medians, centring and scaling directly on the cross-product matrix."""
    num_rows = round(products[0, 0])
    num_columns = len(centre)
    imputation = np.hstack(
        [np.eye(num_columns), np.diag(np.nan_to_num(median - centre))]
    )
    sums = imputation @ products[0, 1:]
    offsets = sums / max(num_rows, 1)
    scatter = imputation @ products[1:, 1:] @ imputation.T - np.outer(sums, offsets)

    has_variance = (minimum < maximum) & (np.diag(scatter) > 0)
    scatter *= np.outer(has_variance, has_variance)
    mean = np.where(has_variance, centre + offsets, median)
    scale = np.where(
        has_variance, np.sqrt(np.abs(np.diag(scatter)) / max(num_rows, 1)), 1.0
    )
    usable = np.flatnonzero(~np.isnan(median[:-1]))
    return TrainingSummary(
        rows=num_rows,
        scalings={
            features[i]: FeatureScaling(*map(float, (median[i], mean[i], scale[i])))
            for i in usable
        },
        missing=dict(zip(features, map(round, products[0, 1 + num_columns :]))),
        gram=(scatter / np.outer(scale, scale))[np.ix_(usable, usable)],
        cross=(scatter[:, -1] / scale)[usable],
        target_mean=float(mean[-1]),
        target_range=(float(minimum[-1]), float(maximum[-1])),
        target_squares=float(scatter[-1, -1]),
    )
