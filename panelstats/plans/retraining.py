"""Retrain models after updates and serve the better of each champion/challenger pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from panelstats.columns import PLAYER_SEASON_KEYS, TARGET
from panelstats.models.base import Regressor, TrainingData
from panelstats.models.catalog import (
    ALL_MODELS,
    FeatureSet,
    FittedModel,
    ModelSpec,
    all_features,
)
from panelstats.models.split import (
    filter_test_rows,
    select_labelled_rows,
    split_rows,
    filter_train_rows,
)
from panelstats.models.store import ModelStore
from panelstats.plans.build import load_or_build
from panelstats.sources.folders import PathLike
from panelstats.sources.scratch import materialize, scratch_scope
from panelstats.sources.tables import create_small_df

# A challenger must reduce the MAE by more than floating-point rounding error.
MIN_IMPROVEMENT = 1e-9
OUTCOME_SCHEMA = """role string, feature_set_key string, new_rows bigint, train_rows bigint,
    test_rows bigint, old_mae double, new_mae double, replaced boolean, served_mae double"""


def retrain(
    spark: SparkSession,
    data_dir: PathLike,
    model_dir: PathLike,
    model_spec: ModelSpec | None = None,
) -> DataFrame:
    """Train a challenger for each stored model, using the same spec unless ``model_spec`` is given.

    Existing player-seasons keep their train/test assignment and new ones are split separately, so
    neither model is trained on a test row. Return one row per role with the comparison result.
    """
    store = ModelStore(spark, model_dir)
    champions = _load_stored_fits(store)
    features = all_features([champion.feature_set for champion in champions.values()])
    with scratch_scope():
        labelled_df = select_labelled_rows(load_or_build(spark, data_dir)[0], features)
        joined_df = materialize(
            labelled_df.join(store.split.read(), list(PLAYER_SEASON_KEYS), "left")
        )
        new_df = split_rows(joined_df.filter("split IS NULL").drop("split"))
        split_df = joined_df.filter("split IS NOT NULL").unionByName(new_df)
        training_data = TrainingData.of(filter_train_rows(split_df), features)
        test_df = filter_test_rows(split_df)
        test_count = test_df.count()
        row_counts = new_df.count(), joined_df.count() - test_count, test_count
        serving_models, maes, outcomes = {}, {}, {}
        for role, champion in champions.items():
            feature_set, spec = champion.feature_set, model_spec or champion.kind
            challenger = FittedModel(
                feature_set, spec, spec.learner.fit(training_data, feature_set.features)
            )
            old_mae, new_mae = _compute_maes(
                test_df, [champion.regressor, challenger.regressor]
            )
            improved = (
                None not in (old_mae, new_mae) and old_mae - new_mae > MIN_IMPROVEMENT
            )
            serving_models[role], maes[role] = (
                (challenger, new_mae) if improved else (champion, old_mae)
            )
            outcomes[role] = (
                champion.feature_set.key,
                *row_counts,
                old_mae,
                new_mae,
                improved,
            )
        # Save the split assignments first: they are valid for both the old and the new models.
        store.split.replace(
            store.split.read().unionByName(new_df.select(*PLAYER_SEASON_KEYS, "split"))
        )
        if any(serving_models[role] is not champions[role] for role in champions):
            store.save(serving_models, maes)
        served_maes = _compute_maes(
            test_df, [store.load(role).regressor for role in champions]
        )
    records = [
        (role, *outcomes[role], mae) for role, mae in zip(champions, served_maes)
    ]
    return create_small_df(spark, records, OUTCOME_SCHEMA)


def _compute_maes(
    df: DataFrame, regressors: Sequence[Regressor]
) -> Sequence[float | None]:
    """Compute each model's mean absolute error in a single scan."""
    prediction_cols = [f"_predicted_{index}" for index in range(len(regressors))]
    for regressor, prediction_col in zip(regressors, prediction_cols):
        df = regressor.score(df, prediction_col)
    return df.agg(
        *(avg(F.abs(col(TARGET) - col(name))) for name in prediction_cols)
    ).first()


def _load_stored_fits(store: ModelStore) -> dict[str, FittedModel]:
    specs_by_key = {spec.key: spec for spec in ALL_MODELS}
    return {
        entry.role: FittedModel(
            FeatureSet(
                entry.feature_set_key, entry.feature_set, order, tuple(entry.features)
            ),
            specs_by_key[entry.model_key],
            store.load(entry.role).regressor,
        )
        for order, entry in enumerate(store.metadata().collect())
    }
