"""Tests for the holdout accuracy and invariants of queries that fit full-size tree models."""

import pandas as pd
import pytest

from panelstats.columns import TARGET
from panelstats.models.evaluation import ACTUAL_COL
from panelstats.queries import jobs
from panelstats.sources.scratch import scratch_scope
from tests.brute_force import split_train_test
from tests.support import parametrize_queries

TOP_FEATURES = [("full", "fga_per_game"), ("no_direct_scoring", "mp_per_game")]


@pytest.fixture(scope="module")
def baseline_error(labelled) -> float:
    train, test = split_train_test(labelled)
    return (test[TARGET] - train[TARGET].mean()).abs().mean()


@pytest.fixture(scope="module")
def board(spark, data_dir, started_queries) -> pd.DataFrame:
    """Build the leaderboard in its own scope so it shares no ensemble with the queries under test."""
    with scratch_scope():
        return (
            jobs.modeling_job(spark, data_dir).toPandas().set_index("fitted_model_key")
        )


@parametrize_queries(jobs.best_model_store)
def test_best_models_reload_unchanged(result, board):
    rows_by_role = {row.role: row for row in result.collect()}
    assert rows_by_role["overall"].fitted_model_key == board.mae.idxmin()
    assert rows_by_role["no_direct_scoring"].mae >= rows_by_role["overall"].mae
    for row in rows_by_role.values():
        assert row.max_prediction_gap == 0 and row.test_rows == board.test_rows.max()
        assert row.reloaded_mae == pytest.approx(board.mae[row.fitted_model_key])
