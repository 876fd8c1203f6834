"""Queries that run a batch job end to end and return its output."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit

from panelstats.columns import FEATURES, PLAYER_SEASON_KEYS, TARGET
from panelstats.models import evaluation, explain
from panelstats.models.catalog import (
    LINEAR_MODELS,
    NO_DIRECT_SCORING,
    RIDGE,
    fit_models,
)
from panelstats.models.custom import CustomModel, Ridge
from panelstats.models.decision_tree import DecisionTree
from panelstats.models.split import filter_train_rows
from panelstats.models.store import ModelStore
from panelstats.operators.joins import union_with_label
from panelstats.operators.quantiles import unpivot_features
from panelstats.operators.ranking import top_k_rows, with_running_total
from panelstats.plans.build import build_dataset
from panelstats.plans.cleaning import clean_totals, compute_scoring_impact
from panelstats.plans.comparables import match_seasons
from panelstats.plans.explore import explore_results
from panelstats.plans.imputation import impute_dataset
from panelstats.plans.inspection import inspect_download
from panelstats.plans.intervals import calibrate_models
from panelstats.plans.modeling import (
    compare_models,
    store_best,
    train_models,
    write_predictions,
)
from panelstats.plans.profile import PROFILE_TABLES, profile_dataset
from panelstats.plans.project import Project
from panelstats.plans.refresh import refresh_dataset
from panelstats.plans.reports import Reports
from panelstats.plans.retraining import retrain
from panelstats.plans.scoring import score_delivery, verify_store
from panelstats.plans.totals import StoredTotals
from panelstats.queries import inputs
from panelstats.queries.players import DEFAULT_SEARCH
from panelstats.sources.scratch import ScratchFolder
from panelstats.sources.tables import create_small_df
from panelstats.streaming.replay import NUM_DELIVERIES, assign_delivery_by_arrival


def raw_inspection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspect a download, and return the summary of its files and repeated player-seasons."""
    return inspect_download(spark, data_dir, ScratchFolder(spark, "reports"))[
        "raw_summary"
    ].read()


def build_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset from the downloaded CSV files and read back its CSV export."""
    data = build_dataset(
        spark, inputs.download_path(data_dir), ScratchFolder(spark, "data")
    )
    return data.seasons_csv.read()


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job and return its five profile tables in long format."""
    project = Project(spark, ScratchFolder(spark, "project"))
    reports = profile_dataset(
        spark, project.data_dir, project.report_dir, raw_dir=data_dir
    )

    def unpivot_table(df: DataFrame) -> DataFrame:
        key, *measures = df.columns
        keyed = df.withColumn("row_key", col(key).cast("string"))
        return unpivot_features(keyed, ["row_key"], measures)

    tables = {name: unpivot_table(reports[name].read()) for name in PROFILE_TABLES}
    combined = union_with_label(tables, "table_name")
    return combined.selectExpr("table_name", "row_key", "feature AS measure", "value")


def modeling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return the metrics of its twelve fitted models."""
    project = Project(spark, ScratchFolder(spark, "project"))
    reports = train_models(
        spark, project.data_dir, project.report_dir, project.model_dir, data_dir
    )
    return reports["model_performance"].read()


def best_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the two best models and verify that their predictions match after reloading."""
    comparison = compare_models(inputs.seasons(spark, data_dir), score_training=False)
    store = ModelStore(spark, ScratchFolder(spark, "models"))
    store_best(comparison, store)
    return verify_store(store, comparison)


def rebuild_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the build stage, resume with all stages, and report which attempt wrote each output."""
    project = Project(spark, ScratchFolder(spark, "project"))
    tables = project.tables()
    project.run(data_dir, stages=["build"])
    first_attempt_folders = {key: table.folders() for key, table in tables.items()}
    project.run(data_dir)

    output_stats = {
        name: table.read().agg(
            lit(stage).alias("stage"),
            lit(
                1 if table.folders() == first_attempt_folders[name, stage] else 2
            ).alias("attempt"),
            count("*").alias("row_count"),
        )
        for (name, stage), table in tables.items()
    }
    return union_with_label(output_stats, "output_name").selectExpr(
        "output_name", "stage", "bigint(attempt) AS attempt", "row_count"
    )


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the downloaded CSV files with a stored model that was trained on other players."""
    model_dir = inputs.create_ridge_store(spark, data_dir).location
    input_path = inputs.download_path(data_dir)
    output_dir = ScratchFolder(spark, "scores")
    return score_delivery(
        spark, input_path, model_dir, output_dir, inputs.SERVING_ROLE
    ).read()


def totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the totals, upsert the update feed in batches by arrival order, and return the result."""
    totals = StoredTotals(spark, ScratchFolder(spark, "data"))
    totals.start_from(inputs.totals(spark, data_dir))
    messages = inputs.read_update_feed(spark, data_dir)
    batch_id_col = assign_delivery_by_arrival(messages)
    for batch_id in range(NUM_DELIVERIES):
        totals.merge(messages.filter(batch_id_col == batch_id))
    return totals.read()


def incremental_dataset_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, then apply the update feed, and return the player-seasons that it changed."""
    messages = inputs.read_update_feed(spark, data_dir)
    return refresh_dataset(
        spark, data_dir, ScratchFolder(spark, "data"), messages
    ).read()


def quarantine_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine suspect raw rows, rebuild without them, and report the impact on scoring."""
    cleaned = clean_totals(inputs.totals(spark, data_dir), ScratchFolder(spark, "data"))
    return compute_scoring_impact(cleaned, inputs.seasons(spark, data_dir))


def retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save ridge models, apply the update feed, retrain, and keep the better model of each pair."""
    split_df = inputs.split(spark, data_dir)
    store = ModelStore(spark, ScratchFolder(spark, "models"))
    models = fit_models(split_df, [RIDGE])
    metrics = evaluation.compute_metrics(
        evaluation.predict(split_df, models), by=["feature_set_key"]
    ).collect()
    store.split.replace(split_df.select(*PLAYER_SEASON_KEYS, "split"))
    store.save(
        {model.feature_set.key: model for model in models},
        {row[0]: row.mae for row in metrics},
    )
    dataset_dir = ScratchFolder(spark, "data")
    refresh_dataset(
        spark, data_dir, dataset_dir, inputs.read_update_feed(spark, data_dir)
    )
    return retrain(spark, dataset_dir, store.location, RIDGE).drop("role")


def custom_regressor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload three models (imputation, optional scaling, regressor) and score every row."""
    split_df = inputs.split(spark, data_dir)
    ridge = Ridge(alpha=1.0)
    model_configs = {
        "scaled_ridge_prediction": (True, ridge),
        "unscaled_ridge_prediction": (False, ridge),
        "tree_prediction": (False, DecisionTree().estimator()),
    }
    scored = split_df.withColumn(evaluation.ACTUAL_COL, col(TARGET))
    for prediction_col, (standardize, regressor) in model_configs.items():
        model_dir = ScratchFolder(spark, "models")
        CustomModel.fit(
            filter_train_rows(split_df), FEATURES, standardize, regressor
        ).save(spark, model_dir)
        scored = CustomModel.load(spark, model_dir).score(scored, prediction_col)
    return scored.select(
        *PLAYER_SEASON_KEYS, "split", evaluation.ACTUAL_COL, *model_configs
    )


def explore_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the linear models' results and run seven lookups against those tables only."""
    split_df = inputs.split(spark, data_dir, keep=["player"])
    models = fit_models(split_df, LINEAR_MODELS)
    reports = Reports(spark, ScratchFolder(spark, "reports"))
    write_predictions(evaluation.predict(split_df, models), reports)
    reports["feature_effects"].replace(explain.feature_effects(spark, models))
    run_lookups = partial(explore_results, spark, reports.folder, text=DEFAULT_SEARCH)
    results, _ = run_lookups("full__ridge_regression", explain.ALL_FEATURE_SETS_LABEL)
    restricted_results, errors = run_lookups(
        "full__random_forest", NO_DIRECT_SCORING.label
    )

    def format_choices(items: list[str]) -> DataFrame:
        records = [
            (item, position, None) for position, item in enumerate(items, start=1)
        ]
        return create_small_df(
            spark, records, "item string, position bigint, value double"
        )

    def format_rows(
        df: DataFrame, keys: Sequence[str], position_col: str, value_col: str
    ) -> DataFrame:
        projected = df.select(concat_ws("|", *keys), position_col, value_col)
        return projected.toDF("item", "position", "value")

    def rank_effects(df: DataFrame) -> DataFrame:
        ranked = top_k_rows(df, explain.effect_order(), df.count())
        return format_rows(ranked, ["fitted_model_key", "feature"], "rank", "value")

    matches = results["search"].withColumn("age_of_season", -col("season"))
    matches = with_running_total(
        matches, [], ["player", "age_of_season", "player_id"], lit(1)
    )
    responses = {
        "fits": format_choices(results["fits"]),
        "feature_sets": format_choices(results["feature_sets"]),
        "effects_all": rank_effects(results["effects"]),
        "effects_restricted": rank_effects(restricted_results["effects"]),
        "search": format_rows(matches, PLAYER_SEASON_KEYS, "running_total", "residual"),
        "misses": format_rows(
            results["misses"], PLAYER_SEASON_KEYS, "rank", "residual"
        ),
        "unknown_fit": format_choices(errors["misses"].offered),
    }
    return union_with_label(responses, "request").select(
        "request", "item", "position", "value"
    )


def era_imputation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute every unrecorded statistic and compare its model's test error with a median baseline."""
    project = Project(spark, ScratchFolder(spark, "project"))
    return impute_dataset(
        spark, project.data_dir, project.report_dir, data_dir
    ).estimates()


def prediction_interval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% prediction interval for each test row's ridge prediction."""
    project = Project(spark, ScratchFolder(spark, "project"))
    folders = project.data_dir, project.report_dir, project.model_dir
    reports = calibrate_models(spark, *folders, raw_dir=data_dir)
    return reports["test_intervals"].read().drop("fitted_model_key")


def comparable_seasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player-season's five most similar earlier seasons by other players.

    Each match includes that player's scoring in the following season.
    """
    project = Project(spark, ScratchFolder(spark, "project"))
    return match_seasons(spark, project.data_dir, project.report_dir, data_dir).read()
