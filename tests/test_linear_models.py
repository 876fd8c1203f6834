"""Check the linear models and the analyses built on them against row-level reference fits."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from panelstats.columns import TARGET
from panelstats.models.catalog import FEATURE_SETS
from panelstats.models.evaluation import ACTUAL_COL
from panelstats.queries import features, players
from tests.brute_force import ReferenceRidge, to_tuples, split_train_test
from tests.support import assert_close, parametrize_queries

FEATURES_BY_SET = {
    feature_set.key: list(feature_set.features) for feature_set in FEATURE_SETS
}
TOLERANCE = 1e-7


def assert_result_close(result, expected) -> None:
    if isinstance(expected, pd.DataFrame):
        expected = to_tuples(expected[result.columns])
    assert expected
    assert_close(result.collect(), expected, TOLERANCE)


def compute_ablation_metrics(
    df: pd.DataFrame, extra_features: list[str]
) -> list[tuple]:
    train, test = split_train_test(df)
    models = {
        (key, use_extras): ReferenceRidge(
            train, FEATURES_BY_SET[key] + extra_features * use_extras
        )
        for key, use_extras in product(FEATURES_BY_SET, (False, True))
    }
    return [
        (*model_key, len(model.features), len(train), len(test))
        + (model.mae(test), model.rmse(test), model.r2(test))
        for model_key, model in models.items()
    ]


@parametrize_queries(players.player_and_era_effects)
def test_player_and_season_effects_match_closed_form_ridge(result, labelled):
    design = pd.concat(
        {
            "player": pd.get_dummies(labelled.player_id),
            "season": pd.get_dummies(labelled.season),
        },
        axis=1,
    )
    x = design.to_numpy(float)
    y = labelled[TARGET].to_numpy()
    effects = np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ (y - y.mean()))
    expected = [
        (kind, str(label), int(size), y.mean() + effect)
        for (kind, label), size, effect in zip(design.columns, x.sum(axis=0), effects)
    ]
    assert_result_close(result, expected)
