"""Model explainability: feature importance, ablation, collinearity and forward selection."""

from collections.abc import Hashable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from panelstats.columns import FEATURES, PLAYER_SEASON_KEYS, TARGET
from panelstats.models.catalog import (
    FEATURE_SETS,
    FIT_LABEL_COLUMNS,
    FOREST,
    FeatureSet,
    FittedModel,
    all_features,
)
from panelstats.models.evaluation import error_metric_columns, with_prediction
from panelstats.models.linear import (
    LinearModel,
    fit_ridge,
    score_by_cell,
    solve_normal_equations,
)
from panelstats.models.split import SEED, filter_test_rows, filter_train_rows
from panelstats.models.summary import summarize
from panelstats.operators.ranking import top_k_per_group, with_running_total
from panelstats.sources.tables import create_small_df

ALL_FEATURE_SETS_LABEL = "All"
# Above this R-squared, a feature is treated as a linear combination of the others.
PERFECT_COLLINEARITY_R2 = 0.999999999


def feature_effects(spark: SparkSession, fits: Sequence[FittedModel]) -> DataFrame:
    """Return each fitted model's coefficients or importances, if any, by descending magnitude."""
    rows = [
        (*fit.labels, feature, fit.regressor.effect_type, value, abs(value))
        for fit in fits
        for feature, value in fit.regressor.effects().items()
    ]
    string_fields = ", ".join(
        f"{name} string" for name in (*FIT_LABEL_COLUMNS, "feature", "effect_type")
    )
    effects = create_small_df(
        spark, rows, f"{string_fields}, value double, rank_value double"
    )
    return effects.orderBy(*effect_order())


def effect_order() -> list[Column | str]:
    return ["feature_set_key", "model", desc("rank_value"), "feature"]


def rank_effects(effects: DataFrame) -> DataFrame:
    """Add each feature's ``rank`` within its fitted model."""
    rank_window = Window.partitionBy("fitted_model_key").orderBy(
        desc("rank_value"), "feature"
    )
    return effects.withColumn("rank", row_number().over(rank_window).cast("bigint"))


def top_effects(
    effects: DataFrame, model_key: str = FOREST.key, k: int = 10
) -> DataFrame:
    """Return one model's top k features by effect magnitude for each feature set."""
    model_effects = effects.filter(col("model_key") == model_key)
    top_features = top_k_per_group(
        model_effects, ["fitted_model_key"], [desc("rank_value"), "feature"], k
    )
    return top_features.orderBy("fitted_model_key", "rank")


def filter_effects(
    effects: DataFrame, feature_set_label: str = ALL_FEATURE_SETS_LABEL
) -> DataFrame:
    if feature_set_label == ALL_FEATURE_SETS_LABEL:
        return effects
    return effects.filter(col("feature_set") == feature_set_label)


def compute_linear_maes(
    split_df: DataFrame, models: dict[Hashable, LinearModel], split_name: str = "test"
) -> dict[Hashable, float | None]:
    """Compute the MAE of multiple linear models on the train or test set in a single scan."""
    indexed_models = [
        ((split_name, index), model) for index, model in enumerate(models.values())
    ]
    scored = score_by_cell(split_df, "split", "split string, fit int", indexed_models)
    maes = dict(scored.groupBy("fit").agg(*error_metric_columns("mae")).collect())
    return {label: maes.get(index) for index, label in enumerate(models)}


def run_ablation(
    split_df: DataFrame, feature_sets: Sequence[FeatureSet] = FEATURE_SETS
) -> DataFrame:
    """Measure the increase in test MAE when the ridge model is refitted without each feature."""
    summary = summarize(filter_train_rows(split_df), all_features(feature_sets))
    models = {
        (feature_set.key, excluded): fit_ridge(
            summary, [f for f in feature_set.features if f != excluded]
        )
        for feature_set in feature_sets
        for excluded in (None, *feature_set.features)
    }
    maes = compute_linear_maes(split_df, models)
    rows = [
        (key, name, mae, maes[key, None]) for (key, name), mae in maes.items() if name
    ]
    schema = (
        "feature_set_key string, feature string, mae_without double, mae_with double"
    )
    ablation_df = create_small_df(split_df.sparkSession, rows, schema)
    return ablation_df.withColumn("mae_increase", expr("mae_without - mae_with")).drop(
        "mae_with"
    )


def compute_collinearity(
    split_df: DataFrame, feature_sets: Sequence[FeatureSet] = FEATURE_SETS
) -> DataFrame:
    """Compute each feature's training R-squared against the others and its variance inflation factor."""
    summary = summarize(filter_train_rows(split_df), all_features(feature_sets))

    def compute_r2_and_vif(
        name: str, features: Sequence[str]
    ) -> tuple[float | None, float | None]:
        gram, _ = summary.products(
            [name, *(other for other in features if other != name)]
        )
        if name not in summary.scalings or gram[0, 0] == 0:
            return None, None
        r2 = float(
            np.clip(
                solve_normal_equations(gram[1:, 1:], gram[0, 1:])
                @ gram[0, 1:]
                / gram[0, 0],
                0,
                1,
            )
        )
        return r2, None if r2 > PERFECT_COLLINEARITY_R2 else 1 / (1 - r2)

    return create_small_df(
        split_df.sparkSession,
        [
            (feature_set.key, name, *compute_r2_and_vif(name, feature_set.features))
            for feature_set in feature_sets
            for name in feature_set.features
        ],
        "feature_set_key string, feature string, r2_from_others double, variance_inflation double",
    )


def forward_selection(
    split_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select features greedily, at each step adding the one that most reduces training error."""
    summary = summarize(filter_train_rows(split_df), features)
    selected: list[str] = []

    def compute_candidate_r2(candidate: str) -> float:
        gram, cross = summary.products([*selected, candidate])
        return float(
            solve_normal_equations(gram, cross) @ cross / (summary.target_squares or 1)
        )

    models = {}
    while remaining := sorted(set(summary.scalings) - set(selected)):
        r2_scores = {name: compute_candidate_r2(name) for name in remaining}
        best_r2 = max(r2_scores.values())
        selected.append(
            next(
                name
                for name in remaining
                if np.isclose(r2_scores[name], best_r2, 0, 1e-13)
            )
        )
        train_r2 = best_r2 if summary.target_squares else 1.0
        models[len(selected), selected[-1], train_r2] = fit_ridge(
            summary, selected, alpha=0
        )
    rows = [(*step, mae) for step, mae in compute_linear_maes(split_df, models).items()]
    schema = "step bigint, feature string, train_r2 double, test_mae double"
    return create_small_df(split_df.sparkSession, rows, schema)


def permutation_importance(
    split_df: DataFrame, fit: FittedModel, seed: int = SEED
) -> DataFrame:
    """Measure the increase in a model's test MAE when each feature is permuted across all test rows."""
    features = fit.feature_set.features
    paired = with_permuted_columns(
        filter_test_rows(split_df).select(*PLAYER_SEASON_KEYS, TARGET, *features),
        features,
        seed,
    )
    # The null variant permutes no feature and provides the baseline error.
    variants = paired.withColumn(
        "feature", explode(lit([None, *features]))
    ).withColumns(
        {
            name: when(col("feature") == name, col("donor")[name]).otherwise(col(name))
            for name in features
        }
    )
    scored = with_prediction(variants, fit.regressor)
    metrics_df = scored.groupBy("feature").agg(
        *error_metric_columns("test_rows", "mae")
    )
    metrics_by_feature = {row.feature: row for row in metrics_df.collect()}
    baseline = metrics_by_feature.pop(None, None)
    ranked = sorted(
        metrics_by_feature.values(), key=lambda row: (-(row.mae or 0), row.feature)
    )
    importance_df = create_small_df(
        split_df.sparkSession,
        [
            (row.feature, row.test_rows, baseline.mae, row.mae, rank)
            for rank, row in enumerate(ranked, 1)
        ],
        "feature string, test_rows bigint, base_mae double, shuffled_mae double, rank bigint",
    )
    return importance_df.selectExpr(
        "* EXCEPT (rank)", "shuffled_mae - base_mae AS mae_increase", "rank"
    )


def with_permuted_columns(
    df: DataFrame, columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add a ``donor`` struct holding ``columns`` from a single random permutation of all rows.

    The rows are numbered in two independent random orders and self-joined on row number.
    """
    duplicated = df.withColumn("_gives", explode(lit([False, True])))
    hashed = duplicated.withColumn(
        "_draw", xxhash64(lit(seed), "_gives", *PLAYER_SEASON_KEYS)
    )
    numbered = with_running_total(
        hashed, ["_gives"], ["_draw", *PLAYER_SEASON_KEYS], lit(1)
    )
    donors = numbered.filter("_gives").select(
        "running_total", struct(*columns).alias("donor")
    )
    paired = numbered.filter("NOT _gives").join(donors, "running_total")
    return paired.select(*df.columns, "donor")
