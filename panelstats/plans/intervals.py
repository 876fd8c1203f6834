"""Prediction interval job: fit, calibrate and save models, then evaluate test set coverage."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelstats.columns import PLAYER_SEASON_KEYS, TARGET
from panelstats.functions.draws import assign_fold
from panelstats.guards import InvalidInputError
from panelstats.models.catalog import RIDGE, FittedModel, ModelSpec, fit_models
from panelstats.models.evaluation import ACTUAL_COL, PREDICTED_COL, with_prediction
from panelstats.models.intervals import (
    BAND_EDGES,
    CONFIDENCE_LEVEL,
    IntervalMargins,
    coverage,
    with_prediction_intervals,
)
from panelstats.models.split import (
    filter_test_rows,
    select_labelled_rows,
    split_rows,
    filter_train_rows,
)
from panelstats.models.store import ModelStore
from panelstats.models.validation import FOLDS
from panelstats.plans.build import load_or_build
from panelstats.plans.reports import Reports
from panelstats.session import run_concurrently
from panelstats.sources.folders import Location, PathLike
from panelstats.sources.scratch import scratch_scope


def get_calibrated_store(spark: SparkSession, model_dir: PathLike) -> ModelStore:
    """Return the calibrated model store, keyed by feature set and kept next to the best models."""
    return ModelStore(spark, Location(spark, model_dir) / "calibrated")


def calibrate_models(
    spark: SparkSession,
    data_dir: PathLike,
    report_dir: PathLike,
    model_dir: PathLike,
    raw_dir: PathLike | None = None,
    model_spec: ModelSpec = RIDGE,
    confidence_level: float = CONFIDENCE_LEVEL,
    edges: Sequence[float] = BAND_EDGES,
) -> Reports:
    """Calibrate, save and reload models, then write ``test_intervals`` and ``interval_coverage``.

    The first training fold is held out for calibration; the models are fitted on the other four.
    """
    store = get_calibrated_store(spark, model_dir)
    reports = Reports(spark, report_dir)
    with scratch_scope():
        split = split_rows(
            select_labelled_rows(load_or_build(spark, data_dir, raw_dir)[0])
        )
        train_df = filter_train_rows(split)
        is_calibration = assign_fold(PLAYER_SEASON_KEYS, FOLDS) == 0
        if train_df.filter(~is_calibration).isEmpty():
            raise InvalidInputError(
                "Too few rows have a target to fit and calibrate a model"
            )
        models = {
            model.feature_set.key: model
            for model in fit_models(train_df.filter(~is_calibration), [model_spec])
        }

        def calibrate_margins(model: FittedModel) -> dict:
            scored = with_prediction(train_df.filter(is_calibration), model.regressor)
            return IntervalMargins.calibrate(scored, confidence_level, edges)._asdict()

        margins = run_concurrently(
            spark,
            {key: partial(calibrate_margins, model) for key, model in models.items()},
        )
        store.save(models, test_mae=dict.fromkeys(models), notes=margins)
        interval_dfs = (
            _score_test_intervals(filter_test_rows(split), store, key) for key in models
        )
        reports["test_intervals"].replace(reduce(DataFrame.union, interval_dfs))
    summary = coverage(reports["test_intervals"].read(), ["fitted_model_key"])
    reports["interval_coverage"].replace(summary.orderBy("fitted_model_key", "band"))
    return reports


def _score_test_intervals(
    test_df: DataFrame, store: ModelStore, feature_set_key: str
) -> DataFrame:
    model = store.load(feature_set_key)
    return with_prediction_intervals(test_df, model).select(
        lit(model.key).alias("fitted_model_key"),
        lit(feature_set_key).alias("feature_set_key"),
        *PLAYER_SEASON_KEYS,
        "band",
        "calibration_rows",
        col(TARGET).alias(ACTUAL_COL),
        PREDICTED_COL,
        "pts_low",
        "pts_high",
        col(TARGET).between(col("pts_low"), col("pts_high")).alias("covered"),
    )
