"""Tests for data cleaning and custom regressors. The raw rows defined here are synthetic."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from panelstats.columns import FEATURES, PLAYER_SEASON_KEYS, TARGET
from panelstats.models.custom import CustomModel
from panelstats.operators.consolidate import player_seasons
from panelstats.plans.build import DataFolder
from panelstats.plans.cleaning import clean_totals, compute_scoring_impact
from panelstats.queries import jobs
from tests.brute_force import split_train_test
from tests.support import collect_sorted, parametrize_queries, make_totals_df


def test_invalid_rows_are_quarantined_with_first_failure_reason(spark, tmp_path):
    valid = {"g": 1, "pts": 2}
    invalid = {"player_id": "b", "g": 1, "gs": 2, "pts": 7}
    null_team = {"g": 1, "pts": 8, "team": None}
    totals_df = make_totals_df(
        spark, [valid, valid, null_team, invalid, invalid, invalid | {"lg": None}]
    )
    cleaned = clean_totals(totals_df, tmp_path)
    impact_df = compute_scoring_impact(cleaned, player_seasons(totals_df)).drop(
        "season", "lg", "team"
    )
    assert collect_sorted(impact_df) == [
        (2, "repeat", "a", 4, 5, False),
        (4, "contradiction", "b", 7, None, True),
        (5, "repeat", "b", 7, None, True),
        (6, "missing_key", "b", 7, None, True),
    ]
    assert collect_sorted(cleaned.kept.read()) == collect_sorted(
        totals_df.where("row_ord IN (1, 3)")
    )
    assert clean_totals(cleaned.kept.read(), tmp_path).quarantine.read().isEmpty()


@parametrize_queries(jobs.custom_regressor_job)
def test_custom_ridge_matches_closed_form_with_and_without_scaling(result, labelled):
    pdf = labelled.merge(result.toPandas(), on=[*PLAYER_SEASON_KEYS, "split"])
    is_train = (pdf.split == "train").to_numpy()
    y_train = split_train_test(pdf)[0][TARGET]
    imputed = (
        pdf[list(FEATURES)]
        .fillna(split_train_test(pdf)[0][list(FEATURES)].median())
        .to_numpy()
    )
    centred = imputed - imputed[is_train].mean(axis=0)
    for variant, x in (
        ("scaled", centred / centred[is_train].std(axis=0)),
        ("unscaled", centred),
    ):
        weights = np.linalg.solve(
            x[is_train].T @ x[is_train] + np.eye(14), x[is_train].T @ y_train
        )
        expected = x @ weights + y_train.mean()
        assert pdf[f"{variant}_ridge_prediction"].to_numpy() == pytest.approx(
            expected, abs=1e-7
        )
    assert pdf.tree_prediction.count() == len(labelled)


def test_custom_model_accepts_any_regressor_without_mutating_it(spark, tmp_path):
    df = spark.range(40).selectExpr("double(id % 2) AS x", f"3 * x AS {TARGET}")
    regressor = GBTRegressor(maxIter=1, maxDepth=1)
    CustomModel.fit(df, ["x"], False, regressor).save(spark, tmp_path)
    scored_df = CustomModel.load(spark, tmp_path).score(df, "guess")
    assert (
        set(collect_sorted(scored_df)) == {(0, 0, 0), (1, 3, 3)}
        and regressor.getLabelCol() == "label"
    )
    with pytest.raises(ValueError, match=f"{TARGET}, y"):
        CustomModel.fit(df.drop(TARGET), ["x", "y"], False, regressor)
