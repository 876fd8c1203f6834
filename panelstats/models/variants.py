"""Linear model variants: extended features, lasso, median regression and next-season forecasts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from panelstats.columns import FEATURES, TARGET
from panelstats.models.base import TrainingData
from panelstats.models.catalog import FEATURE_SETS, FeatureSet, all_features
from panelstats.models.evaluation import compute_metrics
from panelstats.models.explain import compute_linear_maes
from panelstats.models.linear import fit_lasso, fit_ridge, score_by_cell
from panelstats.models.median_regression import MedianRegression
from panelstats.models.split import filter_train_rows
from panelstats.models.summary import summarize
from panelstats.operators.careers import join_next_season
from panelstats.session import run_concurrently
from panelstats.sources.scratch import materialize
from panelstats.sources.tables import create_small_df

LASSO_ALPHAS = (0.01, 0.1, 1.0)


def compare_extra_features(
    split_df: DataFrame,
    extra_features: Sequence[str],
    feature_sets: Sequence[FeatureSet] = FEATURE_SETS,
) -> DataFrame:
    """Compare the ridge model's test error on each feature set with and without the extra features."""
    df = materialize(split_df)
    summary = summarize(
        filter_train_rows(df), [*all_features(feature_sets), *extra_features]
    )
    fits = (
        (
            (feature_set.key, extended, len(features), split),
            fit_ridge(summary, features),
        )
        for feature_set in feature_sets
        for extended, features in (
            (False, feature_set.features),
            (True, (*feature_set.features, *extra_features)),
        )
        for split in ("train", "test")
    )
    label_schema = (
        "feature_set_key string, extended boolean, feature_count bigint, split string"
    )
    scored_df = score_by_cell(df, "split", label_schema, fits)
    return compute_metrics(
        scored_df, by=["feature_set_key", "extended", "feature_count"]
    ).drop("mse")


def lasso_path(
    split_df: DataFrame,
    alphas: Sequence[float] = LASSO_ALPHAS,
    feature_sets: Sequence[FeatureSet] = FEATURE_SETS,
) -> DataFrame:
    """Return the lasso coefficients and test MAE for each alpha. Unselected features get exactly 0."""
    summary = summarize(filter_train_rows(split_df), all_features(feature_sets))
    models = {
        (feature_set, alpha): fit_lasso(summary, feature_set.features, alpha)
        for feature_set in feature_sets
        for alpha in alphas
    }
    test_maes = compute_linear_maes(split_df, models)
    return create_small_df(
        split_df.sparkSession,
        [
            (
                feature_set.key,
                alpha,
                name,
                model.effects().get(name, 0.0),
                test_maes[feature_set, alpha],
            )
            for (feature_set, alpha), model in models.items()
            for name in feature_set.features
        ],
        "feature_set_key string, alpha double, feature string, coefficient double, test_mae double",
    )


def fit_median_regressions(
    split_df: DataFrame, feature_sets: Sequence[FeatureSet] = FEATURE_SETS
) -> DataFrame:
    """Fit a median regression per feature set and return its coefficients with train and test MAE."""
    training = TrainingData.of(filter_train_rows(split_df), all_features(feature_sets))
    jobs = {
        s: partial(MedianRegression().fit, training, s.features) for s in feature_sets
    }
    models = run_concurrently(split_df.sparkSession, jobs)
    train_maes, test_maes = (
        compute_linear_maes(split_df, models, split) for split in ("train", "test")
    )
    rows = []
    for feature_set, model in models.items():
        coefficients = dict.fromkeys(feature_set.features, 0.0) | model.effects()
        terms = {"intercept": model.intercept} | coefficients
        rows += [
            (feature_set.key, *term, train_maes[feature_set], test_maes[feature_set])
            for term in terms.items()
        ]
    schema = "feature_set_key string, term string, coefficient double, train_mae double, test_mae double"
    return create_small_df(split_df.sparkSession, rows, schema)


def forecast_next_season(
    labelled_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Forecast one season ahead for the latest season's players, training on all consecutive season pairs."""
    df = materialize(labelled_df)
    input_cols = [*features, TARGET]
    train_df = materialize(
        join_next_season(df, {TARGET: "next"}).select(*input_cols, "next")
    )
    summary = summarize(train_df, input_cols, "next")
    latest_season = df.agg(F.max("season")).first()[0] if summary.rows else None
    forecast_col = f"forecast_{TARGET}"
    scored_df = fit_ridge(summary, input_cols).score(
        df.filter(col("season") == lit(latest_season)), forecast_col
    )
    return scored_df.selectExpr(
        "player_id",
        "player",
        "season + 1 AS forecast_season",
        f"{TARGET} AS last_{TARGET}",
        forecast_col,
    )
