"""Tests for the train/test split, feature statistics and linear models on small, degenerate data."""

import math

import numpy as np
import pandas as pd
import pytest

from panelstats.columns import TARGET
from panelstats.guards import MissingColumnsError
from panelstats.models import evaluation, explain, split, summary
from panelstats.models.base import TrainingData
from panelstats.models.catalog import FeatureSet
from panelstats.models.features import prepare_features
from panelstats.models.linear import fit_lasso, fit_ridge
from panelstats.models.median_regression import MedianRegression
from panelstats.models.split import select_labelled_rows, split_rows
from panelstats.models.summary import summarize
from panelstats.sources.tables import create_small_df
from tests.brute_force import ReferenceRidge
from tests.support import from_pandas, collect_sorted

EDGE_CASE_FEATURES = ("a", "twin", "gappy", "constant", "absent", "far")


def keys(spark, count: int):
    return spark.range(count).selectExpr(
        "1950 + id % 70 AS season", "concat('é', id) AS player_id"
    )


@pytest.fixture(scope="module")
def odd_frame() -> pd.DataFrame:
    a, nullable, noise, shifted = np.random.default_rng(3).normal(size=(4, 200))
    columns = (
        a,
        3 * a + 1,
        np.where(a > 0.5, np.nan, nullable),
        0.1,
        np.nan,
        1e7 + shifted,
    )
    pdf = pd.DataFrame(dict(zip(EDGE_CASE_FEATURES, columns)))
    return pdf.assign(
        split="train", **{TARGET: 5 + 2 * a - nullable + shifted + noise / 10}
    )


@pytest.fixture(scope="module")
def odd_summary(spark, odd_frame):
    return summarize(from_pandas(spark, odd_frame), EDGE_CASE_FEATURES)


@pytest.mark.parametrize("count", [0, 1, 15, 25_319])
def test_split_holds_out_exactly_one_fifth(spark, count):
    sizes = dict(split_rows(keys(spark, count)).groupBy("split").count().collect())
    assert sizes.get("test", 0) == math.ceil(count / 5)
    assert sum(sizes.values()) == count


def test_split_is_independent_of_partitioning_and_search_depth(spark, monkeypatch):
    expected = collect_sorted(split_rows(keys(spark, 30_000)))
    monkeypatch.setattr(split, "SORTABLE_ROWS", 1)
    assert collect_sorted(split_rows(keys(spark, 30_000).repartition(5))) == expected


def test_error_lists_all_missing_modeling_columns(spark):
    with pytest.raises(MissingColumnsError, match=f"age, g, {TARGET}"):
        select_labelled_rows(keys(spark, 1), ["g", "age"])


def test_imputation_precedes_scaling(spark):
    df = create_small_df(
        spark, [(x, 0) for x in (1, 2, 3, 10, None)], f"x double, {TARGET} double"
    )
    actual = summarize(df, ["x"])
    assert actual.scalings["x"] == pytest.approx((2.5, 3.7, np.std([1, 2, 3, 10, 2.5])))
    assert actual.missing == {"x": 1}


def test_constant_and_all_null_features(spark, odd_frame, odd_summary):
    assert odd_summary.scalings["constant"] == (0.1, 0.1, 1)
    assert "absent" not in odd_summary.scalings
    df = prepare_features(
        from_pandas(spark, odd_frame), odd_summary.scalings, EDGE_CASE_FEATURES, True
    )
    assert set(collect_sorted(df, "constant", "absent")) == {(0, None)}


@pytest.mark.parametrize("alpha", [0, 1, 500])
def test_ridge_returns_minimum_norm_solution(odd_frame, odd_summary, alpha):
    effects = fit_ridge(odd_summary, EDGE_CASE_FEATURES, alpha).effects()
    expected = ReferenceRidge(odd_frame, EDGE_CASE_FEATURES, alpha).coefficients
    assert list(effects.values()) == pytest.approx(expected, abs=1e-8)
    assert effects["a"] == pytest.approx(effects["twin"]) and effects["constant"] == 0


def test_lasso_coefficients_shrink_as_penalty_increases(odd_summary):
    models = (
        fit_lasso(odd_summary, EDGE_CASE_FEATURES, alpha) for alpha in (0.01, 0.5, 99)
    )
    l1_norms = [np.abs(model.coefficients).sum() for model in models]
    assert l1_norms[0] > l1_norms[1] > l1_norms[2] == 0


def test_collinearity_of_degenerate_features(spark, odd_frame):
    feature_set = FeatureSet("odd", "Odd", 0, EDGE_CASE_FEATURES)
    collinearity_df = explain.compute_collinearity(
        from_pandas(spark, odd_frame), [feature_set]
    )
    actual = {row.feature: row[2:] for row in collinearity_df.collect()}
    assert actual["constant"] == actual["absent"] == (None, None)
    assert actual["twin"] == (pytest.approx(1), None)
    assert 1 <= actual["far"][1] < 1.1


@pytest.mark.parametrize("wild_rows", [0, 20])
def test_median_regression_is_robust_to_outliers(spark, odd_frame, wild_rows):
    pdf = odd_frame.assign(
        **{TARGET: 5 + 2 * odd_frame.a + 1e4 * (odd_frame.index < wild_rows)}
    )
    df = from_pandas(spark, pdf)
    model = MedianRegression().fit(
        TrainingData.of(df, EDGE_CASE_FEATURES), EDGE_CASE_FEATURES
    )
    scored_df = evaluation.with_prediction(df, model)
    mae = scored_df.agg(*evaluation.error_metric_columns("mae")).first().mae
    assert mae == pytest.approx(1e4 * wild_rows / len(pdf), rel=5e-4, abs=1e-8)


def test_solvers_converge_when_outlier_makes_features_collinear(spark):
    rng = np.random.default_rng(4)
    features = list("abcdefgh")
    x = rng.gamma(2, size=(30, 1)) + rng.normal(size=(30, 8)) / 50
    x[0] *= 1e4
    target = x @ rng.normal(size=8)
    target[1:3] += 15
    df = from_pandas(
        spark, pd.DataFrame(x, columns=features).assign(**{TARGET: target})
    )
    training = TrainingData.of(df, features)

    coefs = fit_lasso(training.summary, features, 0.01).coefficients
    neg_gradient = (training.summary.cross - training.summary.gram @ coefs) / 30
    assert np.abs(neg_gradient).max() == pytest.approx(0.01, abs=1e-6)
    assert neg_gradient[coefs != 0] == pytest.approx(
        0.01 * np.sign(coefs[coefs != 0]), abs=1e-6
    )

    scored_df = evaluation.with_prediction(
        df, MedianRegression().fit(training, features)
    )
    assert scored_df.agg(*evaluation.error_metric_columns("mae")).first().mae <= 1.001


def test_metrics_on_varied_and_constant_targets(spark):
    cases = {
        "varied": [(1, 0), (2, 0), (3, -2)],
        "perfect": [(4, 0)] * 2,
        "off": [(4, 0), (4, 2)],
    }
    rows = [(name, "test", *pair) for name, pairs in cases.items() for pair in pairs]
    schema = f"fitted_model_key string, split string, {TARGET} double, residual double"
    predictions_df = create_small_df(
        spark, [*rows, ("varied", "train", 50, 50)], schema
    )
    assert collect_sorted(evaluation.compute_metrics(predictions_df).drop("rmse")) == [
        ("off", 0, 2, 1, 2, 0),
        ("perfect", 0, 2, 0, 0, 1),
        ("varied", 1, 3, pytest.approx(2 / 3), pytest.approx(4 / 3), pytest.approx(-1)),
    ]


def test_permuted_column_is_a_permutation_of_the_original(spark):
    permuted_df = explain.with_permuted_columns(keys(spark, 500), ["player_id"])
    id_pairs = collect_sorted(permuted_df, "player_id", "donor.player_id")
    original_ids, permuted_ids = zip(*id_pairs)
    assert sorted(permuted_ids) == list(original_ids) and len(set(original_ids)) == 500
    assert sum(a == b for a, b in id_pairs) < 10


def test_collect_periods_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="too many"):
        summary.collect_periods(spark.range(summary.MAX_PERIODS + 1), "id")
    assert (
        len(summary.collect_periods(spark.range(1500), "id", max_periods=1500)) == 1500
    )
