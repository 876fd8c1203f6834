"""Shared inputs for the query modules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelstats.columns import FEATURES, RATING_COLUMNS
from panelstats.models import evaluation
from panelstats.models.catalog import (
    FEATURE_SETS,
    FULL,
    LINEAR_MODELS,
    RIDGE,
    FeatureSet,
    ModelSpec,
    fit_models,
)
from panelstats.models.split import select_labelled_rows, split_rows
from panelstats.models.store import ModelStore
from panelstats.operators.consolidate import player_seasons
from panelstats.operators.enrich import SideTable, build_season_side_table
from panelstats.plans.raw import PACKED_DOWNLOAD
from panelstats.sources.scratch import ScratchFolder, materialize
from panelstats.sources.tables import read_table, table_path

SERVING_ROLE = "serving"


def totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_totals")


def read_update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "totals_updates")


def download_path(data_dir: str) -> str:
    return table_path(data_dir, PACKED_DOWNLOAD)


def seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player-season table lazily, so unused columns are pruned from the scan and sums."""
    return player_seasons(totals(spark, data_dir))


def materialize_seasons(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the given player-season columns for operators that scan more than once."""
    return materialize(seasons(spark, data_dir).select(*columns))


def load_experience_and_ratings(spark: SparkSession, data_dir: str) -> list[SideTable]:
    table_cols = {
        "player_season_info": ["experience"],
        "player_advanced": RATING_COLUMNS,
    }
    return [
        build_season_side_table(
            name, read_table(spark, data_dir, name), table_cols[name]
        )
        for name in table_cols
    ]


def split(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = FEATURES,
    keep: Sequence[str] = (),
) -> DataFrame:
    return split_rows(
        select_labelled_rows(seasons(spark, data_dir), features, keep=keep)
    )


def compute_predictions(
    spark: SparkSession,
    data_dir: str,
    model_specs: Sequence[ModelSpec] = LINEAR_MODELS,
    feature_sets: Sequence[FeatureSet] = FEATURE_SETS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fit the models and score every train and test row with each of them."""
    split_df = split(spark, data_dir, keep=keep)
    return evaluation.predict(split_df, fit_models(split_df, model_specs, feature_sets))


def create_ridge_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """Fit a ridge model on all features and save it to a new store under ``SERVING_ROLE``."""
    split_df = split(spark, data_dir)
    models = fit_models(split_df, [RIDGE], [FULL])
    metrics = evaluation.compute_metrics(
        evaluation.predict(split_df, models), by=[]
    ).first()
    store = ModelStore(spark, ScratchFolder(spark, "models"))
    store.save({SERVING_ROLE: models[0]}, {SERVING_ROLE: metrics.mae})
    return store
