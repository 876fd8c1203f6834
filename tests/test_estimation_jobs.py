"""Check imputation, prediction intervals and comparable seasons against single-node references."""

import math

import numpy as np
import pandas as pd
import pytest

from panelstats.columns import FEATURES, PLAYER_SEASON_KEYS, TARGET
from panelstats.guards import InvalidInputError
from panelstats.models.catalog import FEATURE_SETS, NO_DIRECT_SCORING
from panelstats.models.evaluation import PREDICTED_COL
from panelstats.models.imputation import Imputer
from panelstats.models.intervals import IntervalMargins, with_prediction_intervals
from panelstats.plans.intervals import calibrate_models, get_calibrated_store
from panelstats.queries import jobs
from panelstats.sources.tables import create_small_df
from tests.brute_force import ReferenceRidge, assign_folds, split_train_test
from tests.support import assert_close, from_pandas, collect_sorted, parametrize_queries


@parametrize_queries(jobs.era_imputation_job)
def test_imputed_values_match_ridge_fit_on_donor_rows(result, labelled):
    features = list(NO_DIRECT_SCORING.features)
    expected = []
    medians = split_train_test(labelled)[0][features].median()
    for _, group in labelled.groupby([labelled[name].isna() for name in features]):
        predictors = list(group[features].dropna(axis=1))
        for missing_col in set(features) - set(predictors):
            train, test = split_train_test(
                labelled.dropna(subset=[missing_col, *predictors])
            )
            model = ReferenceRidge(train, predictors, target=missing_col)
            predictions = model.predict(test).clip(0), medians[missing_col]
            errors = [
                (test[missing_col] - predicted).abs().mean()
                for predicted in predictions
            ]
            fit_metadata = missing_col, len(predictors), len(train), len(test)
            for *key, estimate in zip(
                group.season, group.player_id, model.predict(group).clip(0)
            ):
                expected.append((*key, *fit_metadata, estimate, *errors))
    assert len(expected) > 100
    assert_close(result.collect(), expected, 1e-7)


def test_imputer_handles_no_donors_no_predictors_and_negative_estimates(spark):
    rows = [
        ("train", 1.0, 2.0, None),
        ("train", 3.0, 8.0, None),
        ("train", None, None, None),
        ("test", -9.0, None, None),
        ("test", None, 1.0, 5.0),
    ]
    df = create_small_df(spark, rows, "split string, a double, b double, c double")
    imputer = Imputer.fit(df, ["a", "b", "c"])
    assert collect_sorted(imputer.complete(df), "a", "b", "c", "estimated") == [
        (None, 1, 5, ["a"]),
        (-9, 0, None, ["b", "c"]),
        (1, 2, None, ["c"]),
        (2, 5, None, ["a", "b", "c"]),
        (3, 8, None, ["c"]),
    ]
    errors = {
        row[:2]: row[3:]
        for row in collect_sorted(imputer.errors(df.where("split = 'test'")))
    }
    assert errors["b", ""] == (2, 1, 4, 4)
    assert errors["b", "a"] == (2, 0, None, None) and errors["c", ""] == (
        0,
        1,
        None,
        None,
    )


def test_imputer_is_noop_without_missing_values(spark):
    df = create_small_df(
        spark, [("train", 1.0), ("test", 2.0)], "split string, a double"
    )
    imputer = Imputer.fit(df, ["a"])
    assert collect_sorted(imputer.complete(df), "a", "estimated") == [(1, []), (2, [])]
    assert collect_sorted(imputer.errors(df)) == []


@parametrize_queries(jobs.prediction_interval_job)
def test_margins_are_order_statistics_of_calibration_fold(result, labelled):
    (train, test), expected = split_train_test(labelled), []
    is_calibration = assign_folds(train, list(PLAYER_SEASON_KEYS)) == 0
    for feature_set in FEATURE_SETS:
        model = ReferenceRidge(train[~is_calibration], feature_set.features)
        bands = np.digitize(model.predict(train[is_calibration]), [5, 10, 15])
        abs_errors = np.abs(model.residuals(train[is_calibration]))
        for (*key, actual), predicted in zip(
            test[[*PLAYER_SEASON_KEYS, TARGET]].values, model.predict(test)
        ):
            band = int(np.digitize(predicted, [5, 10, 15]))
            band_errors = np.sort(abs_errors[bands == band])
            interval = (None, None, None)
            if len(band_errors) >= 9:
                margin = band_errors[math.ceil(9 * (len(band_errors) + 1) / 10) - 1]
                interval = (
                    predicted - margin,
                    predicted + margin,
                    bool(abs(actual - predicted) <= margin),
                )
            expected.append(
                (
                    feature_set.key,
                    *key,
                    band,
                    len(band_errors),
                    actual,
                    predicted,
                    *interval,
                )
            )
    assert_close(result.collect(), expected, 1e-7)


def test_margins_count_tied_errors_and_require_enough_rows(spark):
    rows = [(5.0, residual) for residual in (1.0, -1.0, 1.0, 2.0, -7.0)] + [(4.9, 3.0)]
    scored_df = create_small_df(spark, rows, f"{PREDICTED_COL} double, residual double")
    assert IntervalMargins.calibrate(scored_df, 0.5, [5, 9])[2:] == (
        [1, 5, 0],
        [3, 1, None],
    )
    assert IntervalMargins.calibrate(scored_df, 0.8, [5, 9]).margins == [None, 7, None]
    with pytest.raises(InvalidInputError, match="between 0 and 1"):
        IntervalMargins.calibrate(scored_df, 90)


def test_stored_margins_apply_to_unlabelled_rows(spark, data_dir, labelled, tmp_path):
    reports = calibrate_models(spark, tmp_path, tmp_path, tmp_path, data_dir, edges=[])
    intervals = (
        reports["test_intervals"].read().where("feature_set_key = 'full'").toPandas()
    )
    unlabelled_df = from_pandas(
        spark, split_train_test(labelled)[1][[*PLAYER_SEASON_KEYS, *FEATURES]]
    )
    scored_df = with_prediction_intervals(
        unlabelled_df, get_calibrated_store(spark, tmp_path).load("full")
    )
    columns = [*PLAYER_SEASON_KEYS, "pts_low", "pts_high"]
    assert_close(
        collect_sorted(scored_df, *columns), intervals[columns].itertuples(index=False)
    )
    metrics = (
        len(intervals),
        intervals.covered.mean(),
        (intervals.pts_high - intervals.pts_low).mean(),
    )
    coverage_df = (
        reports["interval_coverage"].read().where("fitted_model_key LIKE 'full%'")
    )
    actual = collect_sorted(
        coverage_df, "band", "test_rows", "share_covered", "mean_width"
    )
    assert_close(actual, [(None, *metrics), (0, *metrics)])
    assert 0.8 < intervals.covered.mean() < 1


def assert_nearest(
    matches: pd.DataFrame, rows: pd.DataFrame, vectors: np.ndarray, k: int
) -> None:
    """Assert that each row is matched to its k nearest eligible neighbours with correct distances."""
    seasons = rows.season.to_numpy()
    players = rows.player_id.to_numpy()
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    distances[(seasons >= seasons[:, None]) | (players == players[:, None])] = np.inf
    index = pd.MultiIndex.from_frame(rows[list(PLAYER_SEASON_KEYS)])
    query_idx = index.get_indexer(list(zip(matches.season, matches.player_id)))
    match_idx = index.get_indexer(
        list(zip(matches.comp_season, matches.comp_player_id))
    )
    knn_distances = np.sort(distances, axis=1)[:, :k]
    assert (
        len(matches)
        == len(set(zip(query_idx, match_idx)))
        == np.isfinite(knn_distances).sum()
    )
    np.testing.assert_allclose(
        matches.distance, distances[query_idx, match_idx], atol=1e-7
    )
    np.testing.assert_allclose(
        matches.distance, knn_distances[query_idx, matches["rank"] - 1], atol=1e-7
    )


@parametrize_queries(jobs.comparable_seasons_job)
def test_matches_are_nearest_neighbours_and_include_next_season_scoring(
    result, labelled
):
    matches = result.toPandas()
    assert_nearest(
        matches,
        labelled,
        ReferenceRidge(split_train_test(labelled)[0], FEATURES).matrix(labelled),
        5,
    )
    target_by_key = labelled.set_index(list(PLAYER_SEASON_KEYS))[TARGET]
    for offset, name in enumerate((f"comp_{TARGET}", f"comp_next_{TARGET}")):
        expected = target_by_key.reindex(
            zip(matches.comp_season + offset, matches.comp_player_id)
        )
        np.testing.assert_allclose(matches[name], expected)
