"""Queries that prepare model features from the player-season table."""

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from panelstats.columns import (
    DIRECT_SCORING_FEATURES,
    FEATURES,
    PLAYER_SEASON_KEYS,
    TARGET,
)
from panelstats.guards import require_columns
from panelstats.models.catalog import NO_DIRECT_SCORING, FeatureSet
from panelstats.models.features import (
    prepare_features,
    build_vectorizer,
    build_pipeline,
)
from panelstats.models.split import (
    filter_test_rows,
    select_labelled_rows,
    split_rows,
    filter_train_rows,
)
from panelstats.models.summary import summarize
from panelstats.operators import joins
from panelstats.queries import inputs
from panelstats.sources.scratch import ScratchFolder
from panelstats.sources.tables import create_small_df


def feature_set_projection(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet = NO_DIRECT_SCORING
) -> DataFrame:
    """Select the target and one feature set from the rows that have a target."""
    return select_labelled_rows(inputs.seasons(spark, data_dir), feature_set.features)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reproducible 80/20 train/test split shared by all models."""
    seasons = inputs.seasons(spark, data_dir)
    require_columns(seasons, [*FEATURES, TARGET], "the modeling table")
    return split_rows(select_labelled_rows(seasons, features=[])).select(
        *PLAYER_SEASON_KEYS, "split", TARGET
    )


def labelled_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test sets, labelling each row as ``fitted`` or ``held_out``."""
    split_df = train_test_split(spark, data_dir)
    subsets = {
        "fitted": filter_train_rows(split_df),
        "held_out": filter_test_rows(split_df),
    }
    return joins.union_with_label(subsets, "use").drop("split")


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's imputation and scaling statistics from the training rows only."""
    summary = summarize(filter_train_rows(inputs.split(spark, data_dir)))
    return create_small_df(
        spark,
        [
            (name, name in DIRECT_SCORING_FEATURES, summary.missing[name])
            + summary.scalings.get(name, (None, None, None))
            for name in FEATURES
        ],
        "feature string, direct_scoring boolean, missing_count bigint,"
        " median double, mean double, scale double",
    )


def _prepare_features(
    spark: SparkSession, data_dir: str, features: Sequence[str], standardize: bool
) -> DataFrame:
    split_df = inputs.split(spark, data_dir, features)
    scalings = summarize(filter_train_rows(split_df), features).scalings
    prepared = prepare_features(split_df, scalings, features, standardize)
    return prepared.select(*PLAYER_SEASON_KEYS, "split", TARGET, *features)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each feature's nulls with its training median, as input for the tree models."""
    return _prepare_features(spark, data_dir, FEATURES, standardize=False)


def standardize(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet = NO_DIRECT_SCORING
) -> DataFrame:
    """Convert one feature set to z-scores using the training means and standard deviations."""
    return _prepare_features(spark, data_dir, feature_set.features, standardize=True)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model-ready table, with all features imputed and standardized."""
    return _prepare_features(spark, data_dir, FEATURES, standardize=True)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vectors from the MLlib preprocessing stages, one row per element."""
    split_df = inputs.split(spark, data_dir)
    scalings = summarize(filter_train_rows(split_df)).scalings
    vectors = build_vectorizer(scalings, standardize=True, output="vector").transform(
        split_df
    )
    arrays = vectors.withColumn("vector", vector_to_array("vector"))
    return arrays.selectExpr(
        *PLAYER_SEASON_KEYS, "split", "posexplode(vector) AS (slot, value)"
    )


def feature_pipeline(
    spark: SparkSession, data_dir: str, estimator: Estimator | None = None
) -> DataFrame:
    """Fit, save and reload a pipeline (imputation, scaling, estimator), then score every row."""
    split_df = inputs.split(spark, data_dir)
    estimator = estimator or LinearRegression(labelCol=TARGET)
    pipeline = build_pipeline(
        summarize(filter_train_rows(split_df)).scalings, True, estimator
    )
    model_dir = str(ScratchFolder(spark, "pipeline"))
    pipeline.fit(filter_train_rows(split_df)).save(model_dir)
    scored = PipelineModel.load(model_dir).transform(split_df)
    return scored.select(
        *PLAYER_SEASON_KEYS, "split", TARGET, estimator.getOrDefault("predictionCol")
    )
