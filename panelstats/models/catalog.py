"""Define the feature sets and models to compare, and fit every combination."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from panelstats.columns import DIRECT_SCORING_FEATURES, FEATURES
from panelstats.models.base import Learner, Regressor, TrainingData
from panelstats.models.boosting import GradientBoosting
from panelstats.models.decision_tree import DecisionTree
from panelstats.models.forest import RandomForest
from panelstats.models.linear import LeastSquares, MeanBaseline
from panelstats.models.split import filter_train_rows
from panelstats.session import run_as_completed
from panelstats.sources.scratch import memoize_in_scope
from panelstats.sources.tables import content_digest, create_small_df


@dataclass(frozen=True)
class FeatureSet:
    key: str
    label: str
    order: int
    features: tuple[str, ...]


@dataclass(frozen=True)
class ModelSpec:
    key: str
    label: str
    order: int
    learner: Learner


# Feature sets, with the keys, labels and sort order used in reports.
FULL = FeatureSet("full", "Full Feature Set", 0, FEATURES)
# Attempts times percentages nearly reproduce points, so this set is the harder, fairer test.
NO_DIRECT_SCORING = FeatureSet(
    "no_direct_scoring",
    "No Direct Scoring Components",
    1,
    tuple(name for name in FEATURES if name not in DIRECT_SCORING_FEATURES),
)
FEATURE_SETS = (FULL, NO_DIRECT_SCORING)

# Model specs, each with its report metadata and a learner that holds its hyperparameters.
BASELINE = ModelSpec("dummy_mean", "Dummy Mean Baseline", 0, MeanBaseline())
LINEAR = ModelSpec("linear_regression", "Linear Regression", 1, LeastSquares())
RIDGE = ModelSpec("ridge_regression", "Ridge Regression", 2, LeastSquares(alpha=1.0))
TREE = ModelSpec("decision_tree", "Decision Tree Regressor", 3, DecisionTree())
FOREST = ModelSpec("random_forest", "Random Forest Regressor", 4, RandomForest())
BOOSTING = ModelSpec(
    "hist_gradient_boosting", "Hist Gradient Boosting Regressor", 5, GradientBoosting()
)
LINEAR_MODELS = (BASELINE, LINEAR, RIDGE)
ALL_MODELS = (*LINEAR_MODELS, TREE, FOREST, BOOSTING)

FIT_KEY_COLUMNS = ("fitted_model_key", "feature_set_key", "model_key")
FIT_LABEL_COLUMNS = (
    "fitted_model_key",
    "feature_set_key",
    "feature_set",
    "model_key",
    "model",
)


@dataclass(frozen=True)
class FittedModel:
    """One model fitted on one feature set."""

    feature_set: FeatureSet
    kind: ModelSpec
    regressor: Regressor

    @property
    def key(self) -> str:
        return f"{self.feature_set.key}__{self.kind.key}"

    @property
    def labels(self) -> tuple[str, ...]:
        """The values of ``FIT_LABEL_COLUMNS``."""
        feature_set, spec = self.feature_set, self.kind
        return self.key, feature_set.key, feature_set.label, spec.key, spec.label


def all_features(feature_sets: Sequence[FeatureSet]) -> list[str]:
    return list(
        dict.fromkeys(
            name for feature_set in feature_sets for name in feature_set.features
        )
    )


def fit_models(
    split: DataFrame,
    model_specs: Sequence[ModelSpec] = ALL_MODELS,
    feature_sets: Sequence[FeatureSet] = FEATURE_SETS,
) -> list[FittedModel]:
    """Fit every model on every feature set, using only the training rows of the split."""
    fits = {
        (fit.feature_set, fit.kind): fit
        for fit in iter_completed_fits(split, model_specs, feature_sets)
    }
    return [fits[combination] for combination in product(feature_sets, model_specs)]


def iter_completed_fits(
    split: DataFrame,
    model_specs: Sequence[ModelSpec],
    feature_sets: Sequence[FeatureSet],
) -> Iterator[FittedModel]:
    """Run the same fits as ``fit_models`` concurrently, yielding each as it completes."""
    training_data = TrainingData.of(
        filter_train_rows(split), all_features(feature_sets)
    )
    jobs = {
        (feature_set, spec): partial(
            _fit_or_reuse, spec.learner, training_data, feature_set.features
        )
        for feature_set in feature_sets
        for spec in model_specs
    }
    return (
        FittedModel(*combination, regressor)
        for combination, regressor in run_as_completed(split.sparkSession, jobs)
    )


def _fit_or_reuse(
    learner: Learner, training_data: TrainingData, features: tuple[str, ...]
) -> Regressor:
    """Fit a model. Ensembles are deterministic and take minutes, so they are cached per scratch scope."""
    fit = partial(learner.fit, training_data, features)
    if not isinstance(learner, RandomForest | GradientBoosting):
        return fit()
    input_df = training_data.rows.select(
        *training_data.keys, training_data.target, *features
    )
    cache_key = (
        input_df.sparkSession,
        learner,
        tuple(features),
        content_digest(input_df),
    )
    return memoize_in_scope(cache_key, fit, lambda regressor: regressor.is_intact())


def describe_fits(spark: SparkSession, fits: Sequence[FittedModel]) -> DataFrame:
    """Return one row per fitted model with its keys, labels, report sort order and feature count."""
    return create_small_df(
        spark,
        [
            (*fit.labels[:3], fit.feature_set.order, len(fit.feature_set.features))
            + (*fit.labels[3:], fit.kind.order)
            for fit in fits
        ],
        "fitted_model_key string, feature_set_key string, feature_set string,"
        " feature_set_order bigint, feature_count bigint,"
        " model_key string, model string, model_order bigint",
    )
