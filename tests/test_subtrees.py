"""Tests for deep forests, where small nodes are grown into full subtrees after a single shuffle."""

import pytest

from panelstats.columns import TARGET
from panelstats.models import cuts, descent, forest, subtrees
from panelstats.models.base import TrainingData
from panelstats.models.forest import RandomForest
from tests.support import collect_sorted


def test_deep_forest_shuffles_small_nodes_once_and_avoids_joins(spark, monkeypatch):
    df = spark.range(600, numPartitions=2).selectExpr(
        "id",
        "double(hash(id)) AS x",
        "double(id % 37) AS z",
        f"sin(x / 1e9) + z / 9 AS {TARGET}",
    )
    training = TrainingData.of(df, ["x", "z"], keys=["id"])
    start_depths = []
    levelwise_model = RandomForest(trees=3, min_leaf_rows=12, max_depth=16).fit(
        training, training.features
    )
    expected = collect_sorted(levelwise_model.score(df, "p"))

    def spy_best_splits(*args):
        start_depths.append(args[-1].start)
        return cuts.best_splits(*args)

    monkeypatch.setattr(forest, "best_splits", spy_best_splits)
    monkeypatch.setattr(forest, "SPARSE_NODE_ROWS", 400)
    monkeypatch.setattr(forest, "MOST_SEATS_PER_TASK", 400)
    monkeypatch.setattr(subtrees, "WALKED_SEATS_PER_TASK", 400)
    monkeypatch.setattr(descent, "BROADCAST_NODES", 8)
    monkeypatch.setattr(descent, "_bundles", None)
    deep_model = RandomForest(trees=3, min_leaf_rows=12).fit(
        training, training.features
    )
    assert (
        start_depths == [0, 1]
        and deep_model.size() == levelwise_model.size()
        and deep_model.size()[2] > 4
    )
    assert collect_sorted(deep_model.score(df, "p")) == expected
    assert deep_model.effects() == pytest.approx(levelwise_model.effects())
    assert collect_sorted(deep_model.score(df.filter("id < 0"), "p")) == []
