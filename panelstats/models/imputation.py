"""Impute missing values by ridge regression on each row's non-null features.

A row's *missingness pattern* is a bitmask of its non-null features. One model is fitted per pattern
and missing feature, on all training rows where that feature and the pattern's features are non-null.
One scan sums the cross products per pattern, from which all models are solved, and a second scan
evaluates them all. The coefficients are then joined to the rows as a lookup table. The number of
models depends on the features, not on the row count.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    when,
    zip_with,
)

from panelstats.guards import InvalidInputError
from panelstats.models.array_sums import as_matrix, sum_arrays
from panelstats.models.linear import solve_normal_equations
from panelstats.models.split import filter_train_rows
from panelstats.operators.quantiles import exact_quantiles, unpivot_features
from panelstats.sources.tables import create_small_df

MAX_FEATURES = 14
ESTIMATE_BATCH_SIZE = 2**20
ERROR_SCHEMA = """feature string, predictors string, predictor_count bigint, train_rows bigint,
    test_rows bigint, estimate_mae double, median_mae double"""


class ImputationFit(NamedTuple):
    """``terms`` holds the intercept and one slope per feature, or None if there were no training rows."""

    pattern: int
    feature: int
    train_rows: int
    terms: list[float] | None


@dataclass(frozen=True)
class Imputer:
    features: Sequence[str]
    medians: np.ndarray
    fits: list[ImputationFit]

    @classmethod
    def fit(
        cls, split_df: DataFrame, features: Sequence[str], alpha: float = 1.0
    ) -> Self:
        """Fit a model on the training set for each pattern and missing feature in the train or test set."""
        if len(features) > MAX_FEATURES:
            raise InvalidInputError(
                f"At most {MAX_FEATURES} features can be completed together"
            )
        values = unpivot_features(filter_train_rows(split_df), [], features)
        median_by_feature = dict(
            exact_quantiles(values, ["feature"], "value", {"median": 0.5}).collect()
        )
        medians = np.array([median_by_feature.get(name, 0.0) for name in features])
        patterns, mins, maxs = _patterns_with_ranges(split_df, features)
        products = _cross_products_by_pattern(
            filter_train_rows(split_df), features, patterns, medians
        )

        def fit_feature(pattern: int, target_index: int) -> ImputationFit:
            is_eligible = ~patterns & (pattern | 1 << target_index) == 0
            sums = products[is_eligible].sum(axis=0)
            if not (count := round(sums[0, 0])):
                return ImputationFit(pattern, target_index, 0, None)
            scatter = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / count
            has_variance = np.fmin.reduce(mins[is_eligible]) < np.fmax.reduce(
                maxs[is_eligible]
            )
            predictors = np.flatnonzero(
                _decode_pattern(pattern, features)
                & has_variance
                & (np.diag(scatter) > 0)
            )
            scales = np.sqrt(np.diag(scatter)[predictors] / count)
            slopes = np.zeros(len(features))
            gram = scatter[np.ix_(predictors, predictors)] / np.outer(scales, scales)
            slopes[predictors] = (
                solve_normal_equations(
                    gram, scatter[predictors, target_index] / scales, alpha
                )
                / scales
            )
            means = medians + sums[0, 1:] / count
            return ImputationFit(
                pattern,
                target_index,
                count,
                [means[target_index] - slopes @ means, *slopes],
            )

        targets = (
            (int(p), int(i))
            for p in patterns
            for i in np.flatnonzero(~_decode_pattern(p, features))
        )
        return cls(features, medians, [fit_feature(*target) for target in targets])

    def complete(self, df: DataFrame) -> DataFrame:
        """Impute missing values, clipping negative estimates to 0. Values with no fitted model stay null.

        ``estimated`` lists each row's missing features, and ``predictors`` names its non-null ones.
        """
        terms_by_pattern = {
            fit.pattern: [None] * len(self.features) for fit in self.fits
        }
        for fit in self.fits:
            terms_by_pattern[fit.pattern][fit.feature] = fit.terms
        schema = "_pattern int, _terms array<array<double>>"
        terms_df = broadcast(
            create_small_df(df.sparkSession, terms_by_pattern.items(), schema)
        )
        design_row = array(
            lit(1.0), *(coalesce(name, lit(0.0)) for name in self.features)
        )

        def impute_feature(index: int, name: str) -> Column:
            products = zip_with(
                col("_terms")[index], design_row, lambda term, value: term * value
            )
            estimate = aggregate(products, lit(0.0), lambda acc, x: acc + x)
            return coalesce(name, when(estimate < 0, 0.0).otherwise(estimate))

        missing_features = array_compact(
            array(*(when(isnull(name), name) for name in self.features))
        )
        predictors = array_join(
            array_except(lit(list(self.features)), missing_features), "|"
        )
        imputed_cols = {
            name: impute_feature(index, name)
            for index, name in enumerate(self.features)
        }
        return (
            df.withColumn("_pattern", _missingness_pattern(self.features))
            .join(terms_df, "_pattern", "left")
            .withColumns(
                imputed_cols | {"estimated": missing_features, "predictors": predictors}
            )
            .drop("_pattern", "_terms")
        )

    def errors(self, test_df: DataFrame) -> DataFrame:
        """Compare each model's MAE with median imputation, on rows with a non-null target and predictors."""
        num_features = len(self.features)
        target_indices = np.array([fit.feature for fit in self.fits], int)
        required_masks = (
            np.array([fit.pattern for fit in self.fits], int) | 1 << target_indices
        )
        terms = np.reshape(
            [fit.terms or [0] * (1 + num_features) for fit in self.fits],
            (-1, 1 + num_features),
        )
        medians = self.medians[target_indices]

        def sum_absolute_errors(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for matrix in map(as_matrix, batches):
                for chunk in np.array_split(
                    matrix, 1 + len(matrix) * len(target_indices) // ESTIMATE_BATCH_SIZE
                ):
                    patterns = chunk[:, :1].astype(int)
                    values = np.nan_to_num(chunk[:, 1:])
                    is_eligible, actual = (
                        ~patterns & required_masks == 0,
                        values[:, target_indices],
                    )
                    estimates = np.maximum(terms[:, 0] + values @ terms[:, 1:].T, 0)
                    abs_errors = (
                        np.abs(actual - predicted) * is_eligible
                        for predicted in (estimates, medians)
                    )
                    yield np.sum([is_eligible, *abs_errors], axis=1)

        def build_error_row(
            fit: ImputationFit, row_count: float, *error_sums: float
        ) -> tuple:
            predictors = np.array(self.features)[
                _decode_pattern(fit.pattern, self.features)
            ]
            maes = (
                total / row_count if row_count and fit.terms else None
                for total in error_sums
            )
            labels = self.features[fit.feature], "|".join(predictors), len(predictors)
            return *labels, fit.train_rows, round(row_count), *maes

        features_df = test_df.select(
            _missingness_pattern(self.features), *self.features
        )
        sums = sum_arrays(features_df, sum_absolute_errors, (3, len(target_indices)))
        return create_small_df(
            test_df.sparkSession, map(build_error_row, self.fits, *sums), ERROR_SCHEMA
        )


def _missingness_pattern(features: Sequence[str]) -> Column:
    bits = (
        col(name).isNotNull().cast("int") * 2**index
        for index, name in enumerate(features)
    )
    return sum(bits, lit(0)).alias("_pattern")


def _decode_pattern(pattern: int, features: Sequence[str]) -> np.ndarray:
    return pattern >> np.arange(len(features)) & 1 == 1


def _patterns_with_ranges(
    split_df: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct patterns, each with its minimum and maximum training value per feature."""
    train_values = [when(col("split") == "train", col(name)) for name in features]
    min_max_cols = (array(*map(agg_fn, train_values)) for agg_fn in (F.min, F.max))
    pattern_rows = sorted(
        split_df.groupBy(_missingness_pattern(features))
        .agg(array(*min_max_cols))
        .collect()
    )
    ranges = np.array([row[1] for row in pattern_rows], float).reshape(
        -1, 2, len(features)
    )
    return np.array([row[0] for row in pattern_rows], int), ranges[:, 0], ranges[:, 1]


def _cross_products_by_pattern(
    df: DataFrame, features: Sequence[str], patterns: np.ndarray, centre: np.ndarray
) -> np.ndarray:
    """Sum the cross products of the intercept and centred features per pattern. Missing values contribute 0."""
    shape = len(patterns), 1 + len(features), 1 + len(features)

    def sum_partition_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        products = np.zeros(shape)
        for matrix in map(as_matrix, batches):
            design = np.column_stack(
                [np.ones(len(matrix)), np.nan_to_num(matrix[:, 1:] - centre)]
            )
            for pattern in np.unique(matrix[:, 0]):
                pattern_design = design[matrix[:, 0] == pattern]
                products[patterns.searchsorted(pattern)] += (
                    pattern_design.T @ pattern_design
                )
        yield products

    return sum_arrays(
        df.select(_missingness_pattern(features), *features),
        sum_partition_products,
        shape,
    )
